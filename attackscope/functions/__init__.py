"""Column expressions: every one is a built-in Spark expression, evaluated in the JVM."""

from attackscope.functions.bands import (
    band_column,
    band_count_column,
    band_from_name,
    band_of,
    metric_from_name,
)
from attackscope.functions.time import (
    epoch_to_timestamp,
    in_window,
    minute_text,
    ntz,
    parse_timestamp,
)
from attackscope.functions.values import (
    cap,
    duration_or_zero,
    empty_to_null,
    encode_label,
    fill_missing,
    integer_or_null,
    log10_count,
    number_or_null,
    pattern_count,
    whole_number_or_zero,
)

__all__ = [
    "band_column",
    "band_count_column",
    "band_from_name",
    "band_of",
    "cap",
    "duration_or_zero",
    "empty_to_null",
    "encode_label",
    "epoch_to_timestamp",
    "fill_missing",
    "in_window",
    "integer_or_null",
    "log10_count",
    "metric_from_name",
    "minute_text",
    "ntz",
    "number_or_null",
    "parse_timestamp",
    "pattern_count",
    "whole_number_or_zero",
]
