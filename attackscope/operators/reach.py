"""How many sources, ports and targets attacks involve over any span of hours.

Distinct counts of a span can't be added up from those of its hours, but
HyperLogLog sketches can be merged. One small row per hour is stored, and every
span is answered from those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attackscope.constants import ATTACK_FAMILY

# Sketches of 2 ** 14 registers: under 1% standard error, and exact for small numbers.
SKETCH_BITS = 14


def hourly_reach(flows: DataFrame, family: str = ATTACK_FAMILY) -> DataFrame:
    """``hour, flows`` and a sketch each of ``sources``, ``source_ports`` and ``targets`` of a family's flows.

    A source port is a pair of address and port. Flows without a time are left out;
    a missing address or port is not counted.
    """
    port = F.concat(F.col("source_port").cast("string"), F.lit(" "), F.col("source_ip"))
    values = {"sources": F.col("source_ip"), "source_ports": port, "targets": F.col("destination_ip")}
    hour = F.timestamp_add("SECOND", -(F.minute("timestamp") * 60 + F.second("timestamp")), F.col("timestamp"))
    own = flows.where((F.col("malware_name") == family) & F.col("timestamp").isNotNull())
    return own.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"), *(F.hll_sketch_agg(value, SKETCH_BITS).alias(name) for name, value in values.items())
    )


def _merged() -> list[Column]:
    return [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("sources", "source_ports", "targets")]


def rolling_reach(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """For every clock hour, the reach of that hour and the ``hours - 1`` before it, where they hold any flow.

    ``hourly`` is the result of :func:`hourly_reach`; nothing else is read.
    """
    later = F.explode(F.sequence("hour", F.timestamp_add("HOUR", F.lit(hours - 1), F.col("hour")), F.expr("INTERVAL 1 HOUR")))
    return hourly.withColumn("hour", later).groupBy("hour").agg(F.sum("flows").alias("flows"), *_merged())


def reach_between(hourly: DataFrame, start: str, end: str) -> DataFrame:
    """One row: the reach of all clock hours from ``start`` to before ``end``, given as date-time text."""
    inside = (F.col("hour") >= F.lit(start).cast("timestamp_ntz")) & (F.col("hour") < F.lit(end).cast("timestamp_ntz"))
    return hourly.where(inside).agg(F.coalesce(F.sum("flows"), F.lit(0)).alias("flows"), *_merged())
