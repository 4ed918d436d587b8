"""Taking stock of captures: what each log file holds, and each connection once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attackscope.constants import RAW_FIELDS
from attackscope.functions import epoch_to_timestamp
from attackscope.operators.clean import FLOW_COLUMNS, parse_flows

# Lines of one file that are put in order in one task.
BLOCK_LINES = 1_000_000


def distinct_flows(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """The flow table with every distinct line once, and how often and in how many files it occurs.

    Adds ``copies`` and ``files``. Only lines with exactly the same text are
    the same connection. Lines are counted before they are parsed, so a copied
    capture is parsed once.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
    return parse_flows(counted, carry=("copies", "files"), zone=zone).select(*FLOW_COLUMNS, "copies", "files")


def capture_inventory(lines: DataFrame, zone: str = "UTC", block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per log file: its flows, damaged, repeated and late lines, time span and whether it was closed.

    ``lines`` needs ``file_path, line_no, line``. A flow is late if a line
    further up in its file has a later timestamp. A file is put in order in
    blocks of ``block_lines`` lines, so a capture with most of the lines is
    spread over many tasks. What a block needs to know of the blocks before it
    is their latest timestamp, which is looked up on counts per second.
    """
    fields = F.split("line", "\t", -1)
    is_flow = (F.col("line") != "") & ~F.col("line").startswith("#")
    marks = lines.select(
        "file_path",
        "line_no",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        is_flow.alias("is_flow"),
        (is_flow & (F.size(fields) != len(RAW_FIELDS))).alias("malformed"),
        F.when(is_flow, epoch_to_timestamp(F.substring_index("line", "\t", 1), zone)).alias("timestamp"),
        F.col("line").startswith("#close").alias("closed"),
    )
    above = Window.partitionBy("file_path", "block").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.col("timestamp") < F.max("timestamp").over(above), F.lit(False))
    per_second = (
        marks.withColumn("late", late)
        .groupBy("file_path", "block", "late", F.when(~F.col("late"), F.col("timestamp")).alias("second"))
        .agg(
            F.count_if("is_flow").alias("flows"),
            F.count_if("malformed").alias("malformed"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.max("closed").alias("closed"),
        )
    )
    latest = per_second.groupBy("file_path", "block").agg(F.max("last_time").alias("latest"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select("file_path", "block", F.max("latest").over(before).alias("latest_before"))
    is_late = F.col("late") | F.coalesce(F.col("second") < F.col("latest_before"), F.lit(False))
    per_file = (
        per_second.join(latest, ["file_path", "block"])
        .groupBy("file_path")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("malformed").alias("malformed"),
            F.sum(F.when(is_late, F.col("flows")).otherwise(0)).alias("late"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("closed").alias("closed"),
        )
    )
    # Digests stand for the texts, so the shuffle does not carry whole lines.
    texts = lines.where(is_flow).groupBy("file_path").agg(F.count_distinct(F.unhex(F.sha2("line", 256))).alias("texts"))
    return per_file.join(texts, "file_path", "left").select(
        "file_path",
        "flows",
        "malformed",
        (F.col("flows") - F.coalesce("texts", F.lit(0))).alias("repeated"),
        "late",
        "first_time",
        "last_time",
        "closed",
    )


def port_protocol_counts(flows: DataFrame) -> DataFrame:
    """Per family, protocol, service and destination port: flows, distinct sources and originator bytes.

    Null is a value of its own in every key; missing bytes add 0.
    """
    return flows.groupBy("malware_name", "conn_proto", "app_proto_service", "destination_port").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("source_ip").alias("sources"),
        F.sum(F.coalesce("orig_bytes", F.lit(0).cast("bigint"))).alias("orig_bytes"),
    )
