"""Parsing connection log lines into the typed flow table.

One narrow projection over the lines: no shuffle, and every expression is a
built-in, so the whole parse runs inside one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.constants import RAW_FIELDS
from attackscope.functions import empty_to_null, epoch_to_timestamp, integer_or_null, number_or_null

FLOW_SCHEMA = (
    "timestamp timestamp_ntz, connection_uid string, source_ip string, source_port int, "
    "destination_ip string, destination_port int, conn_proto string, app_proto_service string, "
    "conn_duration double, orig_bytes bigint, resp_bytes bigint, conn_state string, "
    "missed_bytes bigint, conn_history string, orig_pkts bigint, orig_ip_bytes bigint, "
    "resp_pkts bigint, resp_ip_bytes bigint, label string, malware_name string"
)
FLOW_COLUMNS = tuple(part.strip().split()[0] for part in FLOW_SCHEMA.split(","))


def flow_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a flow: not empty and not a ``#`` comment or header line."""
    line = F.col("line")
    return lines.where((line != "") & ~line.startswith("#"))


def _raw_fields(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The 21 raw fields of each line by position; absent or empty fields are null.

    The line is split once, by a generator over a one-element array. A
    filter on a typed column (a time range, a family, a byte threshold) then
    runs on the split fields: Catalyst pushes filters below projections by
    inlining their expressions, which would split every line again for each
    use of a field, but it does not push them below a generator's output.
    """
    parts = lines.select(*carry, F.explode(F.array(F.split(F.col("line"), "\t", -1))).alias("_fields"))
    fields = [empty_to_null(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return parts.select(*carry, *fields)


def parse_flows(lines: DataFrame, carry: Sequence[str] = (), zone: str = "UTC") -> DataFrame:
    """Typed, cleaned flows from ``(file_path, line)`` rows of connection logs.

    Comment and empty lines are skipped, every other line is one flow
    (repeats and copied captures included). Missing fields are null, extra
    fields are ignored. The trailer splits on whitespace runs into tunnel
    parents, label and family; ``benign`` becomes ``Benign`` and the family
    ``-`` becomes ``Benign``. Counts and ports that are not integer text, and
    durations that are not numbers, are null. Columns named in ``carry``
    (such as ``file_path``) are passed through in front of the flow columns.
    Timestamps are wall-clock times in ``zone``.
    """
    raw = _raw_fields(flow_lines(lines), carry).withColumn("_trailer", F.split(F.col("trailer"), r"\s+", -1))
    # White space at the end leaves an empty token.
    label, family = (empty_to_null(F.get(F.col("_trailer"), i)) for i in (1, 2))
    return typed_flows(raw.withColumns({"label": label, "malware_name": family}), carry, zone)


def typed_flows(raw: DataFrame, carry: Sequence[str] = (), zone: str = "UTC") -> DataFrame:
    """The flow columns, typed and cleaned, from columns of the same names that hold the log's text."""
    raw = raw.withColumn("timestamp", epoch_to_timestamp(F.col("timestamp"), zone))
    label, family = F.col("label"), F.col("malware_name")
    typed = {
        "source_port": integer_or_null(F.col("source_port"), "int"),
        "destination_port": integer_or_null(F.col("destination_port"), "int"),
        "conn_duration": number_or_null(F.col("conn_duration")),
        "orig_bytes": integer_or_null(F.col("orig_bytes")),
        "resp_bytes": integer_or_null(F.col("resp_bytes")),
        "missed_bytes": integer_or_null(F.col("missed_bytes")),
        "orig_pkts": integer_or_null(F.col("orig_pkts")),
        "orig_ip_bytes": integer_or_null(F.col("orig_ip_bytes")),
        "resp_pkts": integer_or_null(F.col("resp_pkts")),
        "resp_ip_bytes": integer_or_null(F.col("resp_ip_bytes")),
        "label": F.when(label == "benign", F.lit("Benign")).otherwise(label),
        "malware_name": F.when(family == "-", F.lit("Benign")).otherwise(family),
    }
    return raw.select(*carry, *[typed.get(name, F.col(name)).alias(name) for name in FLOW_COLUMNS])


def malformed_lines(lines: DataFrame, expected_fields: int = len(RAW_FIELDS)) -> DataFrame:
    """Flow lines whose tab-separated field count is not ``expected_fields``.

    Returns ``file_path, line_no, field_count`` for quarantine; the same lines
    still parse into flows with null missing fields.
    """
    count = F.size(F.split(F.col("line"), "\t", -1)).alias("field_count")
    return (
        flow_lines(lines)
        .select("file_path", "line_no", count)
        .where(F.col("field_count") != expected_fields)
    )
