"""Attack extracts: exporting them from flows, and typing them when loaded back.

The endpoint extract (``ddos_ip``) keeps addresses and ports; the state
extract (``ddos_conn``) keeps the connection state. Both hold the families
``Benign`` and ``DDoS``. When loaded from CSV text they are typed by name
and their dirty values cleaned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.constants import (
    ATTACK_1_DAYS,
    ENDPOINT_COLUMNS,
    EXTRACT_FAMILIES,
    HIGH_VOLUME_BYTES,
    HIGH_VOLUME_COLUMNS,
    STATE_FILE_COLUMNS,
    TimeWindow,
)
from attackscope.functions import (
    duration_or_zero,
    encode_label,
    fill_missing,
    in_window,
    integer_or_null,
    parse_timestamp,
    whole_number_or_zero,
)
from attackscope.sources.reports import select_by_header

ENDPOINT_SCHEMA = (
    "timestamp timestamp_ntz, label int, malware_name string, orig_bytes bigint, "
    "source_ip string, source_port int, destination_ip string, destination_port int, "
    "conn_duration decimal(15,6), conn_history string"
)
STATE_SCHEMA = (
    "timestamp timestamp_ntz, label int, malware_name string, orig_bytes bigint, "
    "conn_duration decimal(15,6), conn_state string, conn_history string"
)
ATTACK_SLICE_COLUMNS = ("timestamp", "malware_name", "source_ip", "conn_duration", "conn_history", "orig_bytes")


def endpoint_extract(flows: DataFrame, families: Sequence[str] = EXTRACT_FAMILIES) -> DataFrame:
    """Flows of the given families (exact match) with endpoints, in extract column order."""
    return flows.where(F.col("malware_name").isin(*families)).select(*ENDPOINT_COLUMNS)


def state_extract(flows: DataFrame, families: Sequence[str] = EXTRACT_FAMILIES) -> DataFrame:
    """Flows of the given families (exact match) with state, in extract file order."""
    return flows.where(F.col("malware_name").isin(*families)).select(*STATE_FILE_COLUMNS)


def high_volume_flows(flows: DataFrame, threshold: int = HIGH_VOLUME_BYTES) -> DataFrame:
    """Flows whose originator bytes are strictly above ``threshold``; null bytes never qualify."""
    return flows.where(F.col("orig_bytes") > F.lit(threshold)).select(*HIGH_VOLUME_COLUMNS)


def drop_header_rows(rows: DataFrame) -> DataFrame:
    """Remove header lines that arrived as data (timestamp text equal to ``timestamp``).

    Rows with a null timestamp are kept.
    """
    return rows.where(~F.col("timestamp").eqNullSafe(F.lit("timestamp")))


def type_endpoint_rows(rows: DataFrame) -> DataFrame:
    """Typed endpoint extract (``ddos_ip``) from CSV text rows, binding columns by name.

    Labels become 0/1 (else null), byte text such as ``123.0`` a 64-bit
    integer (missing is 0), durations a decimal (``-`` or missing is 0), a
    missing history ``NONE``, and ports integers.
    """
    text = select_by_header(drop_header_rows(rows), ENDPOINT_COLUMNS)
    return text.select(
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        encode_label(F.col("label")).alias("label"),
        F.col("malware_name"),
        whole_number_or_zero(F.col("orig_bytes")).alias("orig_bytes"),
        F.col("source_ip"),
        integer_or_null(F.col("source_port"), "int").alias("source_port"),
        F.col("destination_ip"),
        integer_or_null(F.col("destination_port"), "int").alias("destination_port"),
        duration_or_zero(F.col("conn_duration")).alias("conn_duration"),
        fill_missing(F.col("conn_history")).alias("conn_history"),
    )


def type_state_rows(rows: DataFrame) -> DataFrame:
    """Typed state extract (``ddos_conn``) from CSV text rows, binding columns by name.

    The file holds history before state; the table holds state before
    history, and each value lands in its named column. Missing states and
    histories become ``NONE``.
    """
    text = select_by_header(drop_header_rows(rows), STATE_FILE_COLUMNS)
    return text.select(
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        encode_label(F.col("label")).alias("label"),
        F.col("malware_name"),
        whole_number_or_zero(F.col("orig_bytes")).alias("orig_bytes"),
        duration_or_zero(F.col("conn_duration")).alias("conn_duration"),
        fill_missing(F.col("conn_state")).alias("conn_state"),
        fill_missing(F.col("conn_history")).alias("conn_history"),
    )


def attack_slice(ddos_ip: DataFrame, window: TimeWindow = ATTACK_1_DAYS) -> DataFrame:
    """Endpoint rows of a time window, any family or label, for repeated lookups."""
    return ddos_ip.where(in_window(F.col("timestamp"), window)).select(*ATTACK_SLICE_COLUMNS)


def with_event_date(df: DataFrame) -> DataFrame:
    """Adds ``event_date``, the calendar date of ``timestamp`` (null when it is null)."""
    return df.withColumn("event_date", F.to_date(F.col("timestamp")))


def clustered_by_time_source(df: DataFrame) -> DataFrame:
    """Lay rows out for time-range and source lookups.

    Range partitioning on ``(timestamp, source_ip)`` splits a busy day over
    many tasks by sampled boundaries, and the sort within each task orders
    every written file by date, time and source, so Parquet min/max
    statistics prune row groups for time and source predicates. A hash of
    the whole row is the last range key: a single second of a single source
    holding a large share of the rows is still cut into several ranges, and
    the hash is deterministic, so a retried task sends every row where the
    first attempt did.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    return (
        with_event_date(df)
        .repartitionByRange("timestamp", "source_ip", spread)
        .sortWithinPartitions("event_date", "timestamp", "source_ip")
    )
