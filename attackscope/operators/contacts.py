"""Whom devices deal with: regular calls to a service, and contacts shortly before an attack.

Both find infected devices and what controls them, from the flows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.constants import ATTACK_FAMILY
from attackscope.sources.tables import store

# Seconds without a flow of the family after which a new attack begins, and in which contacts precede it.
LEAD_SECONDS = 600
# Different seconds in which a device has to call a service before its rhythm is measured.
MIN_CALLS = 10


def periodic_contacts(flows: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """How regularly each source address calls each destination address and port.

    One row per source, destination and port with calls in at least ``min_calls``
    different seconds: ``flows``, ``calls`` (those seconds), ``median_interval``
    between them and ``interval_deviation``, the median distance from it (0 for a
    perfect heartbeat), ``first_seen`` and ``last_seen``. Flows that lack an
    address, the port or the time are left out.

    Flows become one row per second first, and then one per interval length, so a
    flood on one service weighs no more than the seconds it lasted.
    """
    service = ["source_ip", "destination_ip", "destination_port"]
    per_second = flows.dropna(subset=["timestamp", *service]).groupBy(*service, "timestamp").agg(F.count(F.lit(1)).alias("flows"))
    before = F.lag("timestamp").over(Window.partitionBy(*service).orderBy("timestamp"))
    intervals = (
        per_second.withColumn("interval", F.timestamp_diff("SECOND", before, F.col("timestamp")))
        .groupBy(*service, "interval")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("flows").alias("flows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn("median_interval", F.percentile("interval", F.lit(0.5), F.col("times")).over(Window.partitionBy(*service)))
    )
    return (
        intervals.groupBy(*service)
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("times").alias("calls"),
            F.first("median_interval").alias("median_interval"),
            F.percentile(F.abs(F.col("interval") - F.col("median_interval")), F.lit(0.5), F.col("times")).alias("interval_deviation"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .where(F.col("calls") >= min_calls)
    )


def _bucket(time: Column, seconds: int) -> Column:
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time) / seconds)


def attack_starts(ddos: DataFrame, lead: int = LEAD_SECONDS) -> DataFrame:
    """``attacker, start``: every time a source sends after at least ``lead`` seconds of silence."""
    active = ddos.select(F.col("source_ip").alias("attacker"), F.col("timestamp").alias("start")).distinct()
    before = F.lag("start").over(Window.partitionBy("attacker").orderBy("start"))
    silence = F.timestamp_diff("SECOND", before, F.col("start"))
    return active.withColumn("silence", silence).where(F.col("silence").isNull() | (F.col("silence") > lead)).drop("silence")


def pre_attack_contacts(flows: DataFrame, family: str = ATTACK_FAMILY, lead: int = LEAD_SECONDS) -> DataFrame:
    """Addresses that attackers were in contact with up to ``lead`` seconds before they began to flood.

    Contacts are flows of any other family between two different addresses, in
    either direction. One row per ``peer``: distinct ``attackers`` and
    ``attack_starts`` its ``contacts`` precede, and its ``partners`` over all time,
    which are many for a service that everyone uses and few for a command server.

    A start looks for contacts in its own and the previous stretch of ``lead``
    seconds, an equi-join, so no flow is compared with every start. Flows of a pair
    in one second are one row by then.
    """
    known = flows.dropna(subset=["timestamp", "source_ip", "destination_ip"])
    is_attack = F.coalesce(F.col("malware_name") == family, F.lit(False))
    per_second = store(
        known.groupBy("timestamp", "source_ip", "destination_ip", is_attack.alias("is_attack")).agg(F.count(F.lit(1)).alias("flows")),
        "pairs-per-second",
    )
    starts = attack_starts(per_second.where("is_attack"), lead)
    starts = starts.withColumn("bucket", F.explode(F.array(*(_bucket(F.col("start"), lead) - back for back in (0, 1)))))
    contacts = per_second.where("NOT is_attack AND source_ip <> destination_ip")
    ends = (("source_ip", "destination_ip"), ("destination_ip", "source_ip"))
    both = F.explode(F.array(*(F.struct(F.col(a).alias("device"), F.col(b).alias("peer")) for a, b in ends))).alias("side")
    sides = contacts.select("timestamp", "flows", both).select("timestamp", "flows", "side.*")

    seconds_before = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("start"))
    near = (
        sides.withColumns({"attacker": F.col("device"), "bucket": _bucket(F.col("timestamp"), lead)})
        .join(starts, ["attacker", "bucket"])
        .where(seconds_before.between(1, lead))
    )
    per_start = near.groupBy("peer", "attacker", "start").agg(F.sum("flows").alias("contacts"))
    found = (
        per_start.groupBy("peer", "attacker")
        .agg(F.count(F.lit(1)).alias("starts"), F.sum("contacts").alias("contacts"))
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("attackers"), F.sum("starts").alias("attack_starts"), F.sum("contacts").alias("contacts"))
    )
    partners = sides.select("peer", "device").distinct().groupBy("peer").agg(F.count(F.lit(1)).alias("partners"))
    return found.join(partners, "peer").select("peer", "attackers", "attack_starts", "contacts", "partners")
