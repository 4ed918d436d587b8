"""Value parsing and cleaning expressions for log fields and extract columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
# Text that can be a number has a digit, or names NaN or infinity.
_MAY_BE_NUMBER = r"[0-9]|(?i)nan|inf"


def may_be_number(col: Column) -> Column:
    """False for text that no numeric cast accepts (``-``, ``NaN`` for integers aside).

    A failed cast costs far more than this check, and log fields are ``-``
    for a large share of rows, so casts are guarded by it. It only rules out
    text the cast would reject anyway, so results do not change.
    """
    return col.rlike(_MAY_BE_NUMBER)


def _has_digit(col: Column) -> Column:
    return col.rlike("[0-9]")


def empty_to_null(col: Column) -> Column:
    """An empty field is an absent value."""
    return F.nullif(col, F.lit(""))


def integer_or_null(col: Column, type_name: str = "bigint") -> Column:
    """Integer text as a number; anything else (``-``, ``NaN``, ``1.5``) gives null."""
    return F.when(_has_digit(col), col.try_cast(type_name))


def number_or_null(col: Column) -> Column:
    """Numeric text as a double; anything else gives null."""
    return F.when(may_be_number(col), col.try_cast("double"))


def whole_number_or_zero(col: Column) -> Column:
    """Numeric text such as ``1234.0`` as a 64-bit integer, fraction dropped.

    Null, non-numeric or out-of-range text gives 0. Exported byte counts are
    written from doubles, so the text goes through a decimal first.
    """
    whole = F.when(_has_digit(col), col.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(whole, F.lit(0).cast("bigint"))


def duration_or_zero(col: Column) -> Column:
    """Duration text as ``decimal(15,6)``; ``-``, null or non-numeric give 0."""
    return F.coalesce(F.when(_has_digit(col), col.try_cast("decimal(15,6)")), F.lit(0).cast("decimal(15,6)"))


def encode_label(col: Column) -> Column:
    """Label text to 0 (benign) or 1 (malicious) after trimming and lower-casing.

    Any other value, or null, gives null.
    """
    clean = F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))
    return (
        F.when(clean == "benign", F.lit(0))
        .when(clean == "malicious", F.lit(1))
        .otherwise(F.lit(None).cast("int"))
    )


def fill_missing(col: Column, marker: str = "NONE") -> Column:
    """Null becomes ``marker``; the log's own ``-`` is kept."""
    return F.coalesce(col, F.lit(marker))


def cap(col: Column, limit: int) -> Column:
    """Upper clip of a value; null stays null."""
    return F.when(col > limit, F.lit(limit).cast("bigint")).otherwise(col)


def pattern_count(col: Column, pattern: str) -> Column:
    """Non-overlapping occurrences of a literal pattern, scanning left to right.

    Removing every occurrence shortens the text by ``len(pattern)`` per match,
    which is exactly the left-to-right non-overlapping count.
    """
    if not pattern:
        raise ValueError("pattern must not be empty")
    removed = F.length(col) - F.length(F.replace(col, F.lit(pattern), F.lit("")))
    return (removed / F.lit(len(pattern))).cast("int")


def log10_count(col: Column) -> Column:
    """Base-10 logarithm of a positive count; null for 0."""
    return F.when(col > 0, F.log10(col))
