"""Attack profiles: which histories, states and port-spreading sources dominate.

Every ranking is a grouped count followed by a top-k. Spark plans an
``orderBy(...).limit(k)`` as ``TakeOrderedAndProject`` and a
``row_number() <= k`` filter with a partial ``WindowGroupLimit`` before the
shuffle, so only k rows per task and group ever move, however many distinct
values there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.constants import ATTACK_1, ATTACK_2, ATTACK_FAMILY, TOP_K, TimeWindow
from attackscope.functions import in_window, ntz

# The windows of the attack profile: the whole extract, then each attack.
PROFILE_WINDOWS: tuple[TimeWindow | None, ...] = (None, ATTACK_1, ATTACK_2)
_ALL = "all"


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None = TOP_K) -> DataFrame:
    """Rows by ``measure`` descending, ties by ``keys`` ascending (nulls last); the first ``k``.

    ``k=None`` sorts everything.
    """
    ordered = df.orderBy(F.desc(measure), *[F.asc_nulls_last(key) for key in keys])
    return ordered if k is None else ordered.limit(k)


def family_is(df: DataFrame, family: str = ATTACK_FAMILY) -> DataFrame:
    """Rows whose ``malware_name`` is exactly ``family`` (case-sensitive)."""
    return df.where(F.col("malware_name") == F.lit(family))


def within(df: DataFrame, window: TimeWindow | None) -> DataFrame:
    """Rows inside a closed time window; ``None`` keeps every row.

    On a table laid out by ``event_date`` the matching date range is added,
    so Spark reads only the partitions of the window's days.
    """
    if window is None:
        return df
    condition = in_window(F.col("timestamp"), window)
    if "event_date" in df.columns:
        condition = condition & F.col("event_date").between(
            F.to_date(ntz(window.start)), F.to_date(ntz(window.end))
        )
    return df.where(condition)


def value_counts(df: DataFrame, key: str, count_name: str = "total_count") -> DataFrame:
    """Rows per value of ``key``, repeats included; null is a value of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def top_values(
    df: DataFrame,
    key: str,
    window: TimeWindow | None = None,
    family: str = ATTACK_FAMILY,
    k: int | None = TOP_K,
    count_name: str = "total_count",
) -> DataFrame:
    """The ``k`` most frequent values of ``key`` among a family's rows in a window."""
    rows = within(family_is(df, family), window)
    return top_k(value_counts(rows, key, count_name), count_name, [key], k)


def distinct_ports_per_source(df: DataFrame, count_name: str = "total_unique_ports") -> DataFrame:
    """Distinct non-null source ports per source address (null address its own group)."""
    return df.groupBy("source_ip").agg(F.count_distinct("source_port").alias(count_name))


def unique_ports(
    df: DataFrame,
    window: TimeWindow | None = None,
    family: str = ATTACK_FAMILY,
    k: int | None = None,
    count_name: str = "total_unique_ports",
) -> DataFrame:
    """Sources of a family ranked by distinct source ports, descending; ``k=None`` keeps all."""
    rows = within(family_is(df, family), window)
    return top_k(distinct_ports_per_source(rows, count_name), count_name, ["source_ip"], k)


def unique_ports_approx(df: DataFrame, family: str = ATTACK_FAMILY, log2_size: int = 14) -> DataFrame:
    """Estimated distinct source ports per source address, from HyperLogLog sketches.

    A sketch starts as a short list and only grows to its full size for a source
    with many ports, so millions of sources with a few ports each stay cheap.
    The standard error is below 1%, which puts a 5% error five deviations out.
    Null ports are ignored and a source with none gets exactly 0.
    """
    sketch = F.hll_sketch_agg("source_port", log2_size)
    estimate = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return family_is(df, family).groupBy("source_ip").agg(estimate.alias("approx_unique_ports"))


def _window_names(windows: Sequence[TimeWindow | None]) -> Column:
    """Array of the names of the windows that contain a row's timestamp."""
    tags = [
        F.lit(_ALL) if w is None else F.when(in_window(F.col("timestamp"), w), F.lit(w.name))
        for w in windows
    ]
    return F.filter(F.array(*tags), lambda name: name.isNotNull())


def source_fan_out(
    ddos_ip: DataFrame,
    windows: Sequence[TimeWindow | None] = PROFILE_WINDOWS,
    family: str = ATTACK_FAMILY,
) -> DataFrame:
    """Per window and source of a family: flows, distinct destinations, destination and source ports.

    A flood hits few destinations from many source ports; a scan touches
    many destinations or ports. One row per window and source address (null
    its own); distinct counts ignore nulls.
    """
    tagged = family_is(ddos_ip, family).withColumn("window_name", F.explode(_window_names(windows)))
    return fan_out_tagged(tagged)


def fan_out_tagged(tagged: DataFrame) -> DataFrame:
    """Fan-out per ``window_name`` and source of rows already tagged with a window."""
    return tagged.groupBy("window_name", "source_ip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("destination_ip").alias("destinations"),
        F.count_distinct("destination_port").alias("destination_ports"),
        F.count_distinct("source_port").alias("source_ports"),
    )


def attack_profile(
    ddos_ip: DataFrame,
    ddos_conn: DataFrame,
    windows: Sequence[TimeWindow | None] = PROFILE_WINDOWS,
    family: str = ATTACK_FAMILY,
    k: int = TOP_K,
) -> DataFrame:
    """Top histories, states and port-spreading sources of a family, per window.

    One row per window, dimension and kept value: ``window_name, dimension,
    value, count, rank``. Each table is scanned once per dimension; a row
    belongs to every window that contains it (``all`` holds every row).
    """

    def tagged(df: DataFrame) -> DataFrame:
        return family_is(df, family).withColumn("window_name", F.explode(_window_names(windows)))

    return profile_tagged(tagged(ddos_ip), tagged(ddos_conn), k)


def profile_tagged(endpoint: DataFrame, state: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ranked profile of rows already tagged with a ``window_name``.

    ``endpoint`` rows give the history and source-port dimensions, ``state``
    rows the state dimension. Ranks are by count descending, then value
    ascending with null last; ranks 1 to ``k`` are kept.
    """
    histories = endpoint.groupBy("window_name", F.col("conn_history").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    ports = endpoint.groupBy("window_name", F.col("source_ip").alias("value")).agg(
        F.count_distinct("source_port").alias("count")
    )
    states = state.groupBy("window_name", F.col("conn_state").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    counts = (
        histories.withColumn("dimension", F.lit("history"))
        .unionByName(states.withColumn("dimension", F.lit("state")))
        .unionByName(ports.withColumn("dimension", F.lit("source_ports")))
    )
    order = Window.partitionBy("window_name", "dimension").orderBy(
        F.desc("count"), F.asc_nulls_last("value")
    )
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_name", "dimension", "value", "count", F.col("rank").cast("int"))
    )


def source_histories(df: DataFrame, source_ip: str, window: TimeWindow | None = None) -> DataFrame:
    """One source's flows in a window by connection history.

    Returns ``source_ip, conn_history, flows, orig_bytes, source_ports,
    destinations, first_seen, last_seen``. Both conditions are plain
    comparisons, so a table ordered by time and source skips what lies outside.
    """
    return (
        within(df, window)
        .where(F.col("source_ip") == F.lit(source_ip))
        .groupBy("source_ip", "conn_history")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.sum("orig_bytes").alias("orig_bytes"),
            F.count_distinct("source_port").alias("source_ports"),
            F.count_distinct("destination_ip").alias("destinations"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def top_source_histories(df: DataFrame, window: TimeWindow | None = None, family: str = ATTACK_FAMILY) -> DataFrame:
    """:func:`source_histories` of the source with most flows of ``family`` in the window; no rows if it has none."""
    rows = family_is(df, family)
    busiest = top_k(value_counts(within(rows, window).where(F.col("source_ip").isNotNull()), "source_ip"), "total_count", ["source_ip"], 1).first()
    return source_histories(rows if busiest else rows.limit(0), busiest.source_ip if busiest else "", window)


def source_targets(
    df: DataFrame, source_ip: str, windows: Sequence[TimeWindow] = (ATTACK_1, ATTACK_2), family: str = ATTACK_FAMILY
) -> DataFrame:
    """What one source did in each window: its flows of ``family`` per destination address and port.

    Returns ``window_name, destination_ip, destination_port, flows,
    source_ports, orig_bytes, first_seen, last_seen``. Each window is its own
    lookup, so a table ordered by time and source reads only the days, files
    and row groups that can hold it.
    """
    own = family_is(df, family).where(F.col("source_ip") == F.lit(source_ip))
    found = [
        within(own, window)
        .groupBy(F.lit(window.name).alias("window_name"), "destination_ip", "destination_port")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_distinct("source_port").alias("source_ports"),
            F.sum("orig_bytes").alias("orig_bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        for window in windows
    ]
    return reduce(DataFrame.unionByName, found)


def target_profile(df: DataFrame, family: str = ATTACK_FAMILY) -> DataFrame:
    """How hard each address was hit: flows, sources, bytes, time span and busiest second of a family's traffic.

    One row per destination (null its own). ``peak_second`` is the earliest of
    equally busy seconds; flows without a timestamp count in no second. The
    rows are read once and counted per second and per source side by side, so a
    victim of most of the traffic is many small groups before it is one.
    """
    sides = [F.col("destination_ip"), F.col("timestamp"), F.col("source_ip")]
    counts = (
        family_is(df, family)
        .groupingSets([sides[:2], [sides[0], sides[2]]], *sides)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("orig_bytes").alias("bytes"), F.grouping("source_ip").alias("by_second"))
    )
    by_second = F.col("by_second") == 1
    peak = F.min(F.when(by_second & F.col("timestamp").isNotNull(), F.struct((-F.col("n")).alias("n"), "timestamp")))
    return (
        counts.groupBy("destination_ip")
        .agg(
            F.sum(F.when(by_second, F.col("n"))).alias("flows"),
            F.count_if(~by_second & F.col("source_ip").isNotNull()).alias("sources"),
            F.sum(F.when(by_second, F.col("bytes"))).alias("orig_bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            peak.alias("peak"),
        )
        .select(
            "destination_ip",
            "flows",
            "sources",
            "orig_bytes",
            "first_seen",
            "last_seen",
            F.col("peak.timestamp").alias("peak_second"),
            F.coalesce(-F.col("peak.n"), F.lit(0)).cast("bigint").alias("peak_flows"),
        )
    )
