"""Streaming source: lines of connection-log files as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.constants import CONN_LOG_SUFFIX


def log_line_stream(
    spark: SparkSession,
    landing: str,
    suffix: str = CONN_LOG_SUFFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``file_path, line_no, line`` from files arriving anywhere under ``landing``.

    Only files whose name ends in ``suffix`` are read, each exactly once; the
    source's offset log records which files every micro-batch took, so a
    restarted query resumes after the last committed batch. Files should
    appear atomically (written elsewhere, then moved in). ``line_no`` is
    null: a stream reads each file whole and numbering is not needed to
    parse flows.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .option("lineSep", "\n")  # a carriage return can be part of a value
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
