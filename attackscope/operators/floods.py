"""Floods on single addresses, minute by minute, each judged against the hour before it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A flood has at least this many flows in every minute, and this many times the quiet level.
FLOOD_FLOWS = 20
FLOOD_FACTOR = 10
# Minutes before a flood whose mean is the quiet level.
QUIET_MINUTES = 60
FLOOD_SCHEMA = "first_minute timestamp_ntz, last_minute timestamp_ntz, flows bigint, peak_flows bigint, orig_bytes bigint"


def flood_periods(per_minute: DataFrame) -> DataFrame:
    """``destination_ip, first_minute, last_minute, flows, peak_flows, orig_bytes`` of every flood on an address.

    ``per_minute`` has one row per ``destination_ip`` and ``minute`` with its
    ``flows`` and ``orig_bytes``. A flood begins in a minute that has
    ``FLOOD_FACTOR`` times the mean of the hour before, and lasts as long as each
    next minute has as much. The minute that ends one may begin another. Only
    stretches of busy minutes leave Spark's own operators, each on its own.
    """

    # Defined here so that it travels to the executors by itself.
    def floods_of(busy: pd.DataFrame) -> pd.DataFrame:
        """The floods within one stretch of busy minutes, which follow each other without a gap."""
        found: list[list] = []
        quiet = None
        for minute, flows, before, size in busy.sort_values("minute")[["minute", "flows", "before", "orig_bytes"]].itertuples(index=False):
            if quiet is not None and flows * quiet_minutes >= factor * quiet:
                last = found[-1]
                last[1:] = [minute, last[2] + flows, max(last[3], flows), last[4] + size]
            elif flows * quiet_minutes >= factor * before:
                quiet = before
                found.append([minute, minute, flows, flows, size])
            else:
                quiet = None
        floods = pd.DataFrame(found, columns=["first_minute", "last_minute", "flows", "peak_flows", "orig_bytes"])
        floods.insert(0, "destination_ip", busy["destination_ip"].iloc[0])
        return floods

    quiet_minutes, factor = QUIET_MINUTES, FLOOD_FACTOR
    number = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("minute"))
    by_time = Window.partitionBy("destination_ip").orderBy("number")
    before = F.coalesce(F.sum("flows").over(by_time.rangeBetween(-QUIET_MINUTES, -1)), F.lit(0))
    busy = per_minute.withColumn("number", number).withColumn("before", before).where(F.col("flows") >= FLOOD_FLOWS)
    stretches = busy.withColumn("stretch", F.col("number") - F.row_number().over(by_time))
    return stretches.groupBy("destination_ip", "stretch").applyInPandas(floods_of, f"destination_ip string, {FLOOD_SCHEMA}")
