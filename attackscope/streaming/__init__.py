"""Structured Streaming jobs over capture files arriving in a landing folder."""

from attackscope.streaming.jobs import (
    read_attack_alerts,
    read_bytes_per_second,
    read_family_counts,
    read_flow_table,
    start_attack_alerts,
    start_bytes_per_second,
    start_endpoint_extract,
    start_family_counts,
    start_flow_ingest,
    start_high_volume,
)
from attackscope.streaming.sources import log_line_stream

__all__ = [
    "log_line_stream",
    "read_attack_alerts",
    "read_bytes_per_second",
    "read_family_counts",
    "read_flow_table",
    "start_attack_alerts",
    "start_bytes_per_second",
    "start_endpoint_extract",
    "start_family_counts",
    "start_flow_ingest",
    "start_high_volume",
]
