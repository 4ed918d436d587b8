"""Chart-ready rankings of families: positions, a benign flag and log-scaled counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attackscope.functions import log10_count


def _chart_columns(position_window: Window) -> list:
    return [
        F.row_number().over(position_window).cast("int").alias("position"),
        F.coalesce(F.col("malware_name") == F.lit("Benign"), F.lit(False)).alias("is_benign"),
        log10_count(F.col("count")).alias("log10_count"),
    ]


def rank_families(counts: DataFrame) -> DataFrame:
    """Families by flow count ascending (ties by name, null last), with chart columns.

    The input holds one row per family, a label set of a few dozen values,
    so a single ordered window over it is small.
    """
    order = Window.orderBy(F.asc("count"), F.asc_nulls_last("malware_name"))
    return counts.select("malware_name", "count", *_chart_columns(order))


def rank_families_by_band(long: DataFrame) -> DataFrame:
    """Within each metric and band, families by count descending (ties by name, null last)."""
    order = Window.partitionBy("metric", "band").orderBy(F.desc("count"), F.asc_nulls_last("malware_name"))
    return long.select("malware_name", "metric", "band", "count", *_chart_columns(order))
