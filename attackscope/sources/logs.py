"""Reading trees of connection log files as lines.

The text reader is used instead of the CSV reader: a log's header lines all
start with ``#``, and a CSV header option would swallow each file's first
flow. Lines come back as ``(file_path, line_no, line)``, the same shape as a
table of already-collected log lines, so both feed the same parser.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attackscope.constants import CONN_LOG_SUFFIX

# Ends of the names of all connection logs, for ``read_log_tree``: those with labels and those without.
ALL_LOGS = "{conn.log,conn.log.labeled}"


def read_log_tree(
    spark: SparkSession,
    root: str,
    suffix: str = CONN_LOG_SUFFIX,
    with_line_numbers: bool = False,
) -> DataFrame:
    """Lines of every file under ``root`` (any depth) whose name ends in ``suffix``.

    Returns ``file_path, line_no, line``; ``line_no`` is the 1-based line number
    within the file when ``with_line_numbers`` is set, else null. Directories
    whose names start with ``_`` or ``.`` are skipped by Spark's file listing.

    Line numbers are exact for split files too: each split's lines are
    numbered locally, and the line counts of earlier splits of the same file
    (one small row per split) are added as an offset.
    """
    raw = (
        spark.read.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .option("lineSep", "\n")  # a carriage return can be part of a value
        .load(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    if not with_line_numbers:
        return raw.select("file_path", F.lit(None).cast("bigint").alias("line_no"), "line")

    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("block_lines")
    )
    per_file = Window.partitionBy("file_path").orderBy("block_start")
    offsets = blocks.select(
        "file_path",
        "block_start",
        "first_row_id",
        (F.sum("block_lines").over(per_file) - F.col("block_lines")).alias("lines_before"),
    )
    return raw.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def union_captures(*captures: DataFrame) -> DataFrame:
    """Lines of several captures read apart, concatenated by column position; repeats are kept.

    A single :func:`read_log_tree` over the common root does the same in one
    scan; this is for captures that live under unrelated roots.
    """
    if not captures:
        raise ValueError("no captures to combine")
    return reduce(DataFrame.union, captures)


def has_flows() -> Column:
    """Whether a file is a connection log, with labels or (named exactly ``conn.log``) without."""
    return F.col("file_path").endswith(CONN_LOG_SUFFIX) | (F.substring_index("file_path", "/", -1) == "conn.log")


def conn_log_lines(lines: DataFrame, suffix: str = CONN_LOG_SUFFIX) -> DataFrame:
    """Keep lines of files whose name (last path segment) ends in ``suffix``.

    ``conn.log``, ``dns.log.labeled`` and ``conn.log.labeled.bak`` files are
    not connection logs and drop out.
    """
    return lines.where(F.col("file_path").endswith(suffix))
