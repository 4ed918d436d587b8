"""Sources and sinks: log trees, CSV reports and extracts, stored tables."""

from attackscope.sources.logs import conn_log_lines, read_log_tree, union_captures
from attackscope.sources.reports import (
    read_csv_report,
    read_csv_text,
    select_by_header,
    write_csv_report,
)
from attackscope.sources.tables import run_folder, save_table, work_root

__all__ = [
    "conn_log_lines",
    "read_csv_report",
    "read_csv_text",
    "read_log_tree",
    "run_folder",
    "save_table",
    "select_by_header",
    "union_captures",
    "work_root",
    "write_csv_report",
]
