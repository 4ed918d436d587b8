"""Timestamp expressions.

All timestamps are ``TIMESTAMP_NTZ``: wall-clock values that do not move
with the session time zone, so the window literals mean the same thing in
every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attackscope.constants import TimeWindow

# Whole seconds representable as a timestamp (years 0001 to 9999).
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``YYYY-MM-DD HH:MM:SS`` text (constant-folded)."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_to_timestamp(col: Column, zone: str = "UTC") -> Column:
    """Epoch-seconds text to a whole-second wall-clock timestamp in ``zone`` (UTC by default).

    The fraction is dropped by flooring; text that is not a number, or a
    number outside the timestamp range, gives null. The result does not
    depend on the session time zone.
    """
    seconds = F.when(col.rlike("[0-9]"), F.floor(col.try_cast("decimal(38,18)")).try_cast("bigint"))
    in_range = F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    utc = F.timestamp_add("SECOND", in_range, ntz("1970-01-01 00:00:00"))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def parse_timestamp(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a timestamp; unparsable text gives null."""
    return col.try_cast("timestamp_ntz")


def in_window(col: Column, window: TimeWindow) -> Column:
    """True when ``col`` lies in the closed window; null timestamps are in none."""
    return col.between(ntz(window.start), ntz(window.end))


def minute_text(col: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM`` text."""
    return F.substring(col.cast("string"), 1, 16)
