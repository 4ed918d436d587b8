"""Finding attack periods in the data, to the second.

The attack windows of the analysis are fixed constants; these operators
find such windows from the flows themselves, so a new capture can be
profiled without reading its timeline by eye.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.constants import ATTACK_FAMILY, TOP_K, VOLUME_METRICS
from attackscope.functions import band_column
from attackscope.operators.profile import family_is, profile_tagged
from attackscope.operators.volume import band_volume
from attackscope.sources.tables import store

# How many times the usual traffic an attack has at least.
ATTACK_FACTOR = 10
# Hourly counts that differ by a few flows are alike, however small they are.
FEW_FLOWS = 10
# Busy minutes and burst seconds this far apart still belong together.
MAX_GAP_MINUTES = 5
MAX_GAP_SECONDS = 60


def minute_of(col: Column) -> Column:
    """Start of the minute of a whole-second timestamp, in any session zone; null stays null."""
    return F.timestamp_add("SECOND", -F.second(col), col)


def traffic_per_minute(flows: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Per minute and key: flows and originator bytes (missing bytes add 0).

    Flows without a timestamp are left out. Partial aggregation on every
    task keeps a minute with a third of all flows one row per task.
    """
    return (
        flows.where(F.col("timestamp").isNotNull())
        .groupBy(minute_of(F.col("timestamp")).alias("minute"), *keys)
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.sum(F.coalesce(F.col("orig_bytes"), F.lit(0).cast("bigint"))).cast("bigint").alias("orig_bytes"),
        )
    )


def _quiet_levels(per_minute: DataFrame, factor: int) -> DataFrame:
    """``scope, day, quiet``: what an hour without an attack usually has around that day.

    In ascending order, the hourly counts of quiet times lie close together, and
    an attack begins with a jump to ``factor`` times as many. So neither the length
    of an attack nor the size of another one moves the level, which is the median
    of the hours below the first jump on the day itself and the days beside it.
    """
    hours = per_minute.groupBy("scope", F.to_date("minute").alias("day"), F.hour("minute").alias("hour")).agg(F.sum("flows").alias("flows"))
    ascending = Window.partitionBy("scope").orderBy("flows")
    jump = F.col("flows") + FEW_FLOWS >= factor * (F.lag("flows", 1, 0).over(ascending) + FEW_FLOWS)
    quiet = hours.withColumn("jump", jump.cast("int")).withColumn("jumps", F.sum("jump").over(ascending)).where("jumps = 0")
    near = F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day")
    return quiet.select("scope", near, "flows").groupBy("scope", "day").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY flows)").alias("quiet"))


def attack_windows(flows: DataFrame, family: str = ATTACK_FAMILY, key: str | None = None, factor: int = ATTACK_FACTOR) -> DataFrame:
    """When a family attacked: whole periods of far more flows than usual, and the burst inside each.

    1. Minutes busier than ``factor`` times the quiet level of their day join into
       periods. A period counts if it has more flows than ``factor`` quiet hours.
       It may be as short as a second, and other attacks don't matter to it.
    2. Seconds at its edges or inside it that are far below its median are left out.
    3. Seconds with ``factor`` times the period's median second are bursts; the
       one with the most flows is reported beside the period.

    One row per window: ``window_start`` and ``window_end`` (first and last
    second), ``seconds`` (those with flows), ``flows``, ``orig_bytes``,
    ``peak_flows`` (busiest second), and ``burst_start``, ``burst_end`` and
    ``burst_flows``, null where the traffic was steady. With ``key``, each value of
    that column is looked at on its own and comes first in the result.

    The flows are read once, into counts per second. All that follows works on
    those, which grow with the time span and not with the traffic.
    """
    own = flows.where((F.col("malware_name") == F.lit(family)) & F.col("timestamp").isNotNull())
    per_second = store(
        own.groupBy((F.col(key) if key else F.lit("")).alias("scope"), F.col("timestamp").alias("second"))
        .agg(F.count(F.lit(1)).alias("flows"), F.sum(F.coalesce("orig_bytes", F.lit(0).cast("bigint"))).cast("bigint").alias("orig_bytes"))
        .withColumn("minute", minute_of(F.col("second"))),
        "flows-per-second",
    )
    per_minute = per_second.groupBy("scope", "minute").agg(F.sum("flows").alias("flows"))
    in_order = Window.partitionBy("scope").orderBy("minute")
    gap = F.timestamp_diff("MINUTE", F.lag("minute").over(in_order), F.col("minute"))
    whole = Window.partitionBy("scope", "period")
    busy = (
        per_minute.withColumn("day", F.to_date("minute"))
        .join(_quiet_levels(per_minute, factor), ["scope", "day"], "left")
        .withColumn("quiet", F.coalesce("quiet", F.lit(0)))
        .where(F.col("flows") * 60 > factor * F.col("quiet"))
        .withColumn("period", F.sum(F.when(gap <= MAX_GAP_MINUTES, 0).otherwise(1)).over(in_order))
        .withColumn("stands_out", F.sum("flows").over(whole) > factor * F.max("quiet").over(whole))
        .where("stands_out")
    )
    seconds = per_second.join(busy.select("scope", "minute", "period"), ["scope", "minute"])
    seconds = seconds.join(seconds.groupBy("scope", "period").agg(F.median("flows").alias("typical")), ["scope", "period"])
    in_period = Window.partitionBy("scope", "period").orderBy("second")
    pause = F.timestamp_diff("SECOND", F.lag("second").over(in_period), F.col("second"))
    bursts = (
        seconds.where(F.col("flows") > factor * F.col("typical"))
        .withColumn("burst", F.sum(F.when(pause <= MAX_GAP_SECONDS, 0).otherwise(1)).over(in_period))
        .groupBy("scope", "period", "burst")
        .agg(F.sum("flows").cast("bigint").alias("burst_flows"), F.min("second").alias("burst_start"), F.max("second").alias("burst_end"))
        .groupBy("scope", "period")
        .agg(F.max(F.struct("burst_flows", "burst_start", "burst_end")).alias("largest"))
    )
    periods = (
        seconds.where(F.col("flows") * factor >= F.col("typical"))
        .groupBy("scope", "period")
        .agg(
            F.min("second").alias("window_start"),
            F.max("second").alias("window_end"),
            F.count(F.lit(1)).alias("seconds"),
            F.sum("flows").cast("bigint").alias("flows"),
            F.sum("orig_bytes").cast("bigint").alias("orig_bytes"),
            F.max("flows").alias("peak_flows"),
        )
    )
    return periods.join(bursts, ["scope", "period"], "left").select(
        *([F.col("scope").alias(key)] if key else []), *periods.columns[2:], "largest.burst_start", "largest.burst_end", "largest.burst_flows"
    )


def window_minutes(windows: DataFrame) -> DataFrame:
    """One row per minute covered by a window: ``minute, window_name, window_start, window_end``.

    ``window_name`` is the window's start as ``YYYY-MM-DD HH:MM`` text. The rows
    are stored, so Spark knows how few they are and sends them to the rows they
    are joined with, instead of shuffling those by minute.
    """
    minutes = windows.select(
        F.substring(F.col("window_start").cast("string"), 1, 16).alias("window_name"),
        "window_start",
        "window_end",
        F.explode(
            F.sequence(minute_of(F.col("window_start")), minute_of(F.col("window_end")), F.expr("INTERVAL 1 MINUTE"))
        ).alias("minute"),
    )
    return store(minutes, "window-minutes")


def _inside() -> Column:
    return F.col("timestamp").between(F.col("window_start"), F.col("window_end"))


def tag_by_windows(df: DataFrame, minutes: DataFrame) -> DataFrame:
    """Rows of ``df`` inside some window, with that window's name, start and end.

    A range condition alone would compare every row with every window;
    instead each row's minute is looked up in the minute-to-window map, an
    equi-join, and the bounds are checked on what that finds. Spark chooses how
    to join by the map's size, one row per minute of the detected windows.
    """
    tagged = df.where(F.col("timestamp").isNotNull()).withColumn("minute", minute_of(F.col("timestamp")))
    return tagged.join(minutes, "minute").where(_inside()).drop("minute")


def profile_detected_windows(
    flows: DataFrame,
    ddos_ip: DataFrame,
    ddos_conn: DataFrame,
    family: str = ATTACK_FAMILY,
    k: int = TOP_K,
) -> DataFrame:
    """The attack profile over the windows :func:`attack_windows` finds in ``flows``.

    One row per detected window, dimension and kept value:
    ``window_name, window_start, window_end, dimension, value, count, rank``.
    """
    minutes = window_minutes(attack_windows(flows, family))
    bounds = minutes.select("window_name", "window_start", "window_end").distinct()
    endpoint = tag_by_windows(family_is(ddos_ip, family), minutes)
    state = tag_by_windows(family_is(ddos_conn, family), minutes)
    ranked = profile_tagged(endpoint, state, k)
    return ranked.join(F.broadcast(bounds), "window_name").select(
        "window_name", "window_start", "window_end", "dimension", "value", "count", "rank"
    )


def edges_by_window(df: DataFrame, minutes: DataFrame, src: str, dst: str) -> DataFrame:
    """Flow-weighted edges ``(window_name, src, dst, count)`` of the rows inside each detected window.

    Pairs with a null end drop out; self-loops are kept.
    """
    tagged = tag_by_windows(df, minutes)
    return (
        tagged.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy("window_name", F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def in_detected_windows(df: DataFrame, minutes: DataFrame) -> DataFrame:
    """Adds ``in_attack``: whether the row's timestamp lies in a detected window.

    Windows don't overlap, so each row finds one at most. Rows without a
    timestamp are outside every window.
    """
    windows = minutes.select("minute", "window_start", "window_end")
    tagged = df.withColumn("_minute", minute_of(F.col("timestamp")))
    found = tagged.join(windows, (F.col("_minute") == F.col("minute")) & _inside(), "left")
    return found.withColumn("in_attack", F.col("window_start").isNotNull()).drop("_minute", *windows.columns)


def band_shift(
    volume: DataFrame,
    minutes: DataFrame,
    relative_error: float = 0.0,
    metrics: Sequence[str] = VOLUME_METRICS,
) -> DataFrame:
    """How each family's volume bands differ inside detected attack windows and outside them.

    ``volume`` holds the zero-filled metrics, ``label``, ``malware_name`` and
    ``timestamp`` of every flow; bands are cut on its benign baseline (exact
    cuts by default). One row per family, metric and band that occurs:
    ``inside_flows`` and ``outside_flows``, and each as a share of the
    family's flows on that side (null when the family has no flow there).
    """
    banded = in_detected_windows(band_volume(volume, relative_error, metrics), minutes)
    long = banded.select(
        "malware_name",
        "in_attack",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(band_column(m)).alias("band")) for m in metrics])
        ).alias("b"),
    ).select("malware_name", "in_attack", "b.metric", "b.band")
    counts = long.groupBy("malware_name", "metric", "band").agg(
        F.count_if(F.col("in_attack")).alias("inside_flows"),
        F.count_if(~F.col("in_attack")).alias("outside_flows"),
    )
    family = Window.partitionBy("malware_name", "metric")
    inside_total = F.sum("inside_flows").over(family)
    outside_total = F.sum("outside_flows").over(family)
    return counts.select(
        "malware_name",
        "metric",
        "band",
        "inside_flows",
        "outside_flows",
        F.when(inside_total > 0, F.col("inside_flows") / inside_total).alias("inside_share"),
        F.when(outside_total > 0, F.col("outside_flows") / outside_total).alias("outside_share"),
    )
