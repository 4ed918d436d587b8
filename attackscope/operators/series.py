"""Time series of the endpoint extract: byte points, history patterns, capped source bytes, bursts.

All of these are filters, projections and grouped sums on built-in
expressions. Series stay long (one row per point); the only wide form is
the pivot over a fixed watch list, whose width is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attackscope.constants import (
    ATTACK_1_HOUR,
    ATTACK_1_WIDE,
    ATTACK_2,
    BURST_BYTES,
    FLOW_BYTE_CAP,
    HISTORY_PATTERN,
    WATCHED_SOURCES,
    TimeWindow,
)
from attackscope.functions import cap, in_window, minute_text, ntz, pattern_count
from attackscope.operators.profile import within

# The attacks of the second-by-second timeline.
TIMELINE_EVENTS = (ATTACK_1_WIDE._replace(name="attack_1"), ATTACK_2)


def labelled(df: DataFrame) -> DataFrame:
    """Rows labelled benign (0) or malicious (1); null labels drop out."""
    return df.where(F.col("label").isin(0, 1))


def malicious(df: DataFrame) -> DataFrame:
    """Rows labelled malicious (1)."""
    return label_is(df, 1)


def label_is(df: DataFrame, label: int) -> DataFrame:
    """Rows with the given encoded label (0 benign, 1 malicious); null labels are in neither."""
    return df.where(F.col("label") == F.lit(label))


def history_contains(df: DataFrame, pattern: str = HISTORY_PATTERN) -> DataFrame:
    """Rows whose connection history contains ``pattern`` (case-sensitive, literal)."""
    return df.where(F.col("conn_history").contains(pattern))


def watched_sources(
    df: DataFrame, sources: Sequence[str] = WATCHED_SOURCES, window: TimeWindow | None = ATTACK_1_HOUR
) -> DataFrame:
    """Malicious rows from the watched source addresses (exact text) within a window."""
    return malicious(within(df, window)).where(F.col("source_ip").isin(*sources))


def bytes_series(df: DataFrame, window: TimeWindow | None = None) -> DataFrame:
    """One ``(timestamp, label, orig_bytes)`` point per labelled row, not aggregated."""
    return labelled(within(df, window)).select("timestamp", "label", "orig_bytes")


def distinct_by_label(df: DataFrame, column: str, window: TimeWindow | None = ATTACK_1_WIDE) -> DataFrame:
    """Distinct ``(label, column)`` pairs of benign and malicious rows; null is a value."""
    return labelled(within(df, window)).select("label", column).distinct()


def history_pattern_counts(
    df: DataFrame, pattern: str = HISTORY_PATTERN, window: TimeWindow | None = ATTACK_1_WIDE
) -> DataFrame:
    """For each row whose history contains ``pattern`` (case-sensitive): its non-overlapping count."""
    rows = history_contains(within(df, window), pattern)
    return rows.select("timestamp", "conn_history", pattern_count(F.col("conn_history"), pattern).alias("pattern_count"))


def history_pattern_per_minute(
    df: DataFrame, pattern: str = HISTORY_PATTERN, window: TimeWindow | None = ATTACK_1_HOUR, keys: Sequence[str] = ()
) -> DataFrame:
    """Per minute (and ``keys``) with matching rows: how many rows match ``pattern`` and how often it occurs."""
    rows = history_contains(within(df, window), pattern)
    points = rows.select(*keys, "timestamp", pattern_count(F.col("conn_history"), pattern).alias("pattern_count"))
    return points.groupBy(*keys, minute_text(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("pattern_count").cast("bigint").alias("pattern_total")
    )


def capped_bytes_by_source(
    df: DataFrame,
    sources: Sequence[str] = WATCHED_SOURCES,
    limit: int = FLOW_BYTE_CAP,
    window: TimeWindow | None = ATTACK_1_HOUR,
) -> DataFrame:
    """Per second and watched source, the sum of malicious bytes capped at ``limit`` per flow.

    The watch list is an ``IN`` predicate on literals; a hot source is summed
    partially on every task before the shuffle.
    """
    rows = watched_sources(df, sources, window)
    return rows.groupBy("timestamp", "source_ip").agg(
        F.sum(cap(F.col("orig_bytes"), limit)).cast("bigint").alias("capped_bytes")
    )


def source_column(ip: str) -> str:
    """Column name of a source address in the pivot, e.g. ``ip_192_168_1_196``."""
    return "ip_" + "".join(ch if ch.isalnum() else "_" for ch in ip)


def capped_bytes_pivot(per_source: DataFrame, sources: Sequence[str] = WATCHED_SOURCES) -> DataFrame:
    """One row per second, one column per watched source; null where a source has no row."""
    return per_source.groupBy("timestamp").agg(
        *[
            F.sum(F.when(F.col("source_ip") == F.lit(ip), F.col("capped_bytes"))).cast("bigint").alias(source_column(ip))
            for ip in sources
        ]
    )


def burst_flows(df: DataFrame, threshold: int = BURST_BYTES) -> DataFrame:
    """Malicious rows whose originator bytes are strictly above ``threshold``."""
    return malicious(df).where(F.col("orig_bytes") > F.lit(threshold))


def burst_time_range(df: DataFrame, threshold: int = BURST_BYTES) -> DataFrame:
    """Exactly one row: earliest and latest timestamp of the burst rows (nulls if none)."""
    return burst_flows(df, threshold).agg(
        F.min("timestamp").alias("time_min"), F.max("timestamp").alias("time_max")
    )


def in_events(df: DataFrame, events: Sequence[TimeWindow]) -> DataFrame:
    """Every row once for each event it lies in, named by ``event``."""
    names = F.array(*(F.when(in_window(F.col("timestamp"), e), F.lit(e.name)) for e in events))
    return df.withColumn("event", F.explode(F.array_compact(names)))


def event_values(df: DataFrame, events: Sequence[TimeWindow] = TIMELINE_EVENTS) -> DataFrame:
    """``event, label, column, value``: distinct sources, destinations and histories of each event by label."""
    columns = ("source_ip", "destination_ip", "conn_history")
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))).alias("v")
    return labelled(in_events(df, events)).select("event", "label", each).select("event", "label", "v.*").distinct()


def event_timeline(
    df: DataFrame,
    events: Sequence[TimeWindow] = TIMELINE_EVENTS,
    sources: Sequence[str] = WATCHED_SOURCES,
    limit: int = FLOW_BYTE_CAP,
    pattern: str = HISTORY_PATTERN,
) -> DataFrame:
    """Every second of every event with all series side by side; a quiet second has zeros.

    ``event, second``, flows and bytes of benign and of malicious rows, capped
    malicious bytes of the watched sources, and occurrences of ``pattern`` in
    the histories of all rows. Rows are summed per second first, so events may
    overlap and a busy second is one row by the time it meets them.
    """
    benign, attack = F.col("label") == 0, F.col("label") == 1
    measures = {
        "benign_flows": F.count_if(benign),
        "benign_bytes": F.sum(F.when(benign, F.col("orig_bytes"))),
        "malicious_flows": F.count_if(attack),
        "malicious_bytes": F.sum(F.when(attack, F.col("orig_bytes"))),
        "watched_capped_bytes": F.sum(F.when(attack & F.col("source_ip").isin(*sources), cap(F.col("orig_bytes"), limit))),
        "pattern_total": F.sum(pattern_count(F.col("conn_history"), pattern)),
    }
    inside = reduce(Column.__or__, (in_window(F.col("timestamp"), e) for e in events))
    per_second = df.where(inside).groupBy(F.col("timestamp").alias("second")).agg(*(m.alias(name) for name, m in measures.items()))
    spans = F.array(*(F.struct(F.lit(e.name).alias("event"), ntz(e.start).alias("start"), ntz(e.end).alias("end")) for e in events))
    seconds = (
        df.sparkSession.range(1)
        .select(F.inline(spans))
        .select("event", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 SECOND"))).alias("second"))
    )
    filled = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in measures]
    return seconds.join(per_second, "second", "left").select("event", "second", *filled)
