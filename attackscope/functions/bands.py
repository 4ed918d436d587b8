"""Band expressions: grading a value against cuts, and reading report column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_of(value: Column, q25: Column, q75: Column, q95: Column) -> Column:
    """``low`` if at most q25, ``normal`` if at most q75, ``high`` if at most q95, else ``very_high``.

    Null cuts (an empty baseline) give a null band.
    """
    return (
        F.when(q25.isNull() | q75.isNull() | q95.isNull(), F.lit(None).cast("string"))
        .when(value <= q25, F.lit("low"))
        .when(value <= q75, F.lit("normal"))
        .when(value <= q95, F.lit("high"))
        .otherwise(F.lit("very_high"))
    )


def band_column(metric: str) -> str:
    """Name of the band column of a metric."""
    return f"{metric}_traffic_volume_category"


def band_count_column(metric: str, band: str) -> str:
    """Name of a band-count column of the band report."""
    return f"{band_column(metric)}_{band}_count"


def band_from_name(col: Column) -> Column:
    """The band named inside a report column name; null when none is named."""
    return F.nullif(F.regexp_extract(col, "_category_(.+)_count$", 1), F.lit(""))


def metric_from_name(col: Column) -> Column:
    """A report column name cut before ``_category``, e.g. ``orig_bytes_traffic_volume``."""
    return F.regexp_replace(col, "_category.*$", "")
