"""Continuous jobs over arriving capture files.

Row-level outputs (the flow table, the endpoint extract, high-volume flows)
go to Spark's file sink, whose commit log makes every micro-batch appear
exactly once, also after a restart.

Counts are kept as per-batch partial aggregates: each micro-batch groups
only its own new flows and overwrites the folder named after its batch id.
A replayed batch re-reads the same files (the source's offset log fixes
them) and overwrites the same folder, so nothing is lost or counted twice.
No state store is involved, so late rows (hours late) count in their own
second instead of being dropped by a watermark, and per-batch work stays
proportional to the batch. Readers add the partials up; every
``MERGE_EVERY`` batches everything so far is merged, so they read few folders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attackscope.constants import HIGH_VOLUME_BYTES
from attackscope.operators.clean import FLOW_SCHEMA, parse_flows
from attackscope.operators.extracts import endpoint_extract, high_volume_flows
from attackscope.operators.floods import FLOOD_SCHEMA, flood_periods
from attackscope.operators.windows import minute_of
from attackscope.sources.logs import conn_log_lines
from attackscope.sources.reports import TIMESTAMP_TEXT_FORMAT

# Keyword arguments of ``DataStreamWriter.trigger``, e.g. ``{"availableNow": True}``;
# the default is a micro-batch every 30 seconds.
Trigger = dict
# Micro-batches after which their outputs are merged into one.
MERGE_EVERY = 50


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, trigger: Trigger | None, **options) -> StreamingQuery:
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .options(**options)
    )
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def flow_stream(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed flows of a stream of log lines (the same parser as the batch ingest), with times in ``zone``."""
    return parse_flows(conn_log_lines(lines), zone=zone)


def start_flow_ingest(lines: DataFrame, table: str, checkpoint: str, trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Append the flows of newly arrived files to the Parquet flow table at ``table``."""
    return _start(flow_stream(lines, zone), "parquet", table, checkpoint, trigger)


def read_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of a streamed flow table."""
    return spark.read.schema(FLOW_SCHEMA).parquet(table)


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
}


def start_endpoint_extract(lines: DataFrame, folder: str, checkpoint: str, trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Append Benign and DDoS flows with endpoints to the CSV extract folder."""
    return _start(endpoint_extract(flow_stream(lines, zone)), "csv", folder, checkpoint, trigger, **_CSV_OPTIONS)


def start_high_volume(
    lines: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    zone: str = "UTC",
    threshold: int = HIGH_VOLUME_BYTES,
) -> StreamingQuery:
    """Append flows above the high-volume threshold to a CSV folder as their files arrive."""
    return _start(high_volume_flows(flow_stream(lines, zone), threshold), "csv", folder, checkpoint, trigger, **_CSV_OPTIONS)


class Totals(NamedTuple):
    """Sums that a stream keeps current: ``keys`` and ``sums`` as columns of its rows, and the types of both together."""

    keys: dict[str, Column]
    sums: dict[str, Column]
    schema: str

    def of(self, rows: DataFrame) -> DataFrame:
        """The totals of some rows of the stream."""
        return rows.groupBy(*(c.alias(name) for name, c in self.keys.items())).agg(*(F.sum(c).cast("bigint").alias(name) for name, c in self.sums.items()))

    def merged(self, partials: DataFrame) -> DataFrame:
        """The totals of several partial totals."""
        return partials.groupBy(*self.keys).agg(*(F.sum(name).cast("bigint").alias(name) for name in self.sums))


def _written(spark: SparkSession, folder: str, kind: str) -> dict[int, str]:
    """Completely written outputs ``<kind>=<number>`` of ``folder``, by number."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = [status.getPath().getParent() for status in found]
    return {int(path.getName().partition("=")[2]): path.toString() for path in paths}


def read_partials(spark: SparkSession, folder: str, schema: str, upto: float = math.inf) -> DataFrame:
    """The newest merged output of ``folder`` and all batches after it, up to batch ``upto``."""
    merged = {n: path for n, path in _written(spark, folder, "merged").items() if n <= upto}
    last = max(merged, default=-1)
    paths = [path for n, path in _written(spark, folder, "batch_id").items() if last < n <= upto] + [path for n, path in merged.items() if n == last]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_partial(partial: DataFrame, batch_id: int, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = MERGE_EVERY) -> None:
    """Write what one micro-batch adds, and after every ``every`` of them, everything so far in one piece.

    Both overwrite their own folder, so a repeated batch changes nothing. What has
    been merged is no longer read, and may be removed by whoever owns the folder.
    """
    partial.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    if (batch_id + 1) % every == 0:
        merge(read_partials(partial.sparkSession, folder, schema, batch_id)).write.mode("overwrite").parquet(f"{folder}/merged={batch_id}")


def _start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger | None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def start_totals(rows: DataFrame, totals: Totals, folder: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Keep ``totals`` of the stream ``rows`` in ``folder``."""
    return _start_batches(rows, lambda batch, n: write_partial(totals.of(batch), n, folder, totals.schema, totals.merged), checkpoint, trigger)


def read_totals(spark: SparkSession, folder: str, totals: Totals) -> DataFrame:
    """The current ``totals`` in ``folder``."""
    return totals.merged(read_partials(spark, folder, totals.schema))


def _family_counts() -> Totals:
    return Totals({"malware_name": F.col("malware_name")}, {"count": F.lit(1)}, "malware_name string, count bigint")


def _bytes_per_second() -> Totals:
    keys = {"second": F.col("timestamp"), "malware_name": F.col("malware_name")}
    return Totals(keys, {"flows": F.lit(1), "orig_bytes": _bytes()}, "second timestamp_ntz, malware_name string, flows bigint, orig_bytes bigint")


def _bytes() -> Column:
    return F.coalesce(F.col("orig_bytes"), F.lit(0).cast("bigint"))


def start_family_counts(lines: DataFrame, folder: str, checkpoint: str, trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Keep per-family flow counts of arriving files."""
    return start_totals(flow_stream(lines, zone), _family_counts(), folder, checkpoint, trigger)


def read_family_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current flows per family."""
    return read_totals(spark, folder, _family_counts())


def start_bytes_per_second(lines: DataFrame, folder: str, checkpoint: str, trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Keep flows and originator bytes per second and family of arriving files.

    Rows without a timestamp are left out; missing byte counts add 0.
    """
    flows = flow_stream(lines, zone).where(F.col("timestamp").isNotNull())
    return start_totals(flows, _bytes_per_second(), folder, checkpoint, trigger)


def read_bytes_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Current flows and originator bytes per second and family."""
    return read_totals(spark, folder, _bytes_per_second())


_ALERT_SCHEMA = f"destination_ip string, batch bigint, floods array<struct<{FLOOD_SCHEMA.replace(' ', ':').replace(',:', ',')}>>"


def _per_minute() -> Totals:
    keys = {"destination_ip": F.col("destination_ip"), "minute": minute_of(F.col("timestamp"))}
    return Totals(keys, {"flows": F.lit(1), "orig_bytes": _bytes()}, "destination_ip string, minute timestamp_ntz, flows bigint, orig_bytes bigint")


def _latest(alerts: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("batch", "floods"), "batch").alias("newest")
    return alerts.groupBy("destination_ip").agg(newest).select("destination_ip", "newest.*")


def start_attack_alerts(lines: DataFrame, folder: str, checkpoint: str, trigger: Trigger | None = None, zone: str = "UTC") -> StreamingQuery:
    """Keep the floods on every address current while files arrive: raised, closed or corrected with each batch.

    A batch adds its flows per address and minute, then judges only the addresses
    that it holds flows of, over all their minutes so far. So late flows count in
    their own minute, and the order of files doesn't matter.
    """
    minutes, per_minute = f"{folder}/minutes", _per_minute()

    def judge(batch: DataFrame, batch_id: int) -> None:
        write_partial(per_minute.of(batch), batch_id, minutes, per_minute.schema, per_minute.merged)
        spark = batch.sparkSession
        touched = spark.read.parquet(f"{minutes}/batch_id={batch_id}").select("destination_ip").distinct()
        so_far = read_partials(spark, minutes, per_minute.schema, batch_id).join(touched, "destination_ip", "left_semi")
        floods = flood_periods(per_minute.merged(so_far)).groupBy("destination_ip")
        floods = floods.agg(F.sort_array(F.collect_list(F.struct("first_minute", "last_minute", "flows", "peak_flows", "orig_bytes"))).alias("floods"))
        judged = touched.join(floods, "destination_ip", "left").select("destination_ip", F.lit(batch_id).cast("bigint").alias("batch"), "floods")
        write_partial(judged, batch_id, f"{folder}/alerts", _ALERT_SCHEMA, _latest)

    flows = flow_stream(lines, zone).where(F.col("timestamp").isNotNull() & F.col("destination_ip").isNotNull())
    return _start_batches(flows, judge, checkpoint, trigger)


def read_attack_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every flood known so far: ``destination_ip, first_minute, last_minute, flows, peak_flows, orig_bytes``."""
    return _latest(read_partials(spark, f"{folder}/alerts", _ALERT_SCHEMA)).select("destination_ip", F.inline("floods"))
