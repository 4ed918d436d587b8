"""End-to-end jobs: log lines to the flow table, and the flow table to every report.

Each job writes its results under a folder it is given and reads them back.
The flow table is written once and every report reads it, so the parse is
paid once, and a lost executor re-runs one report stage rather than the
parse of the whole log tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.constants import BAND_RELATIVE_ERROR, CONN_LOG_SUFFIX, HIGH_VOLUME_BYTES, TimeWindow
from attackscope.operators import labelling
from attackscope.operators.captures import capture_inventory, distinct_flows, port_protocol_counts
from attackscope.operators.clean import FLOW_SCHEMA, parse_flows
from attackscope.operators.contacts import periodic_contacts, pre_attack_contacts
from attackscope.operators.extracts import (
    ENDPOINT_SCHEMA,
    STATE_SCHEMA,
    clustered_by_time_source,
    endpoint_extract,
    high_volume_flows,
    state_extract,
    type_endpoint_rows,
    type_state_rows,
)
from attackscope.operators.graph import edges, event_edges
from attackscope.operators.headed import flows_by_header
from attackscope.operators.profile import attack_profile, value_counts, within
from attackscope.operators.reach import hourly_reach
from attackscope.operators.series import TIMELINE_EVENTS, event_timeline, event_values, malicious
from attackscope.operators.stages import infection_stages, stage_sequences
from attackscope.operators.volume import band_report, band_volume, volume_metrics, volume_summary
from attackscope.sources.logs import conn_log_lines, union_captures
from attackscope.sources.reports import read_csv_report, read_csv_text, write_csv_report
from attackscope.sources.tables import save_table

FAMILY_COUNTS_SCHEMA = "malware_name string, count bigint"
HIGH_VOLUME_SCHEMA = (
    "timestamp timestamp_ntz, label string, malware_name string, orig_bytes bigint, source_ip string, "
    "source_port int, destination_ip string, destination_port int, conn_proto string, "
    "app_proto_service string, conn_duration double, conn_history string"
)
ENDPOINT_REPORT_SCHEMA = (
    "timestamp timestamp_ntz, label string, malware_name string, orig_bytes bigint, source_ip string, "
    "source_port int, destination_ip string, destination_port int, conn_duration double, conn_history string"
)
STATE_REPORT_SCHEMA = (
    "timestamp timestamp_ntz, label string, malware_name string, orig_bytes bigint, "
    "conn_duration double, conn_history string, conn_state string"
)


def write_flow_table(flows: DataFrame, path: str) -> DataFrame:
    """Write flows as Parquet, each file sorted by time, and read the table back.

    Sorting within each task (no shuffle) gives every row group a narrow
    time range, so time-window filters skip most of them.
    """
    flows.sortWithinPartitions("timestamp").write.mode("overwrite").parquet(path)
    return flows.sparkSession.read.schema(FLOW_SCHEMA).parquet(path)


def ingest_log_lines(lines: DataFrame, path: str, zone: str = "UTC") -> DataFrame:
    """Parse the connection-log lines of ``lines``, with times in ``zone``, and store them as the flow table at ``path``."""
    return write_flow_table(parse_flows(conn_log_lines(lines), zone=zone), path)


def family_counts(flows: DataFrame) -> DataFrame:
    """Flows per family (null its own row), repeats included."""
    return value_counts(flows, "malware_name", "count")


def family_counts_by_file(lines: DataFrame) -> DataFrame:
    """Flows per connection-log file and family (null its own family), repeats included.

    A file that holds most of the flows is counted partially on every task
    that reads a piece of it.
    """
    flows = parse_flows(conn_log_lines(lines), carry=("file_path",))
    return flows.groupBy("file_path", "malware_name").agg(F.count(F.lit(1)).alias("flows"))


def write_family_counts(flows: DataFrame, path: str) -> DataFrame:
    """Write the family counts report (one small file) and read it back by header."""
    write_csv_report(family_counts(flows), path, single_file=True)
    return read_csv_report(flows.sparkSession, path, FAMILY_COUNTS_SCHEMA)


def write_high_volume_report(flows: DataFrame, path: str, threshold: int = HIGH_VOLUME_BYTES) -> DataFrame:
    """Write flows above the high-volume threshold as CSV and read them back by header."""
    write_csv_report(high_volume_flows(flows, threshold), path)
    return read_csv_report(flows.sparkSession, path, HIGH_VOLUME_SCHEMA)


def write_endpoint_extract(flows: DataFrame, path: str) -> DataFrame:
    """Write the Benign and DDoS endpoint extract as CSV and read it back by header."""
    write_csv_report(endpoint_extract(flows), path)
    return read_csv_report(flows.sparkSession, path, ENDPOINT_REPORT_SCHEMA)


def write_state_extract(flows: DataFrame, path: str) -> DataFrame:
    """Write the Benign and DDoS state extract as CSV and read it back by header."""
    write_csv_report(state_extract(flows), path)
    return read_csv_report(flows.sparkSession, path, STATE_REPORT_SCHEMA)


def band_report_schema(report: DataFrame) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a band report, for reading its CSV back."""
    return [("malware_name", "string")] + [(c, "bigint") for c in report.columns if c != "malware_name"]


def stored_volume(flows: DataFrame, path: str, with_timestamp: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The zero-filled volume metrics, label and family of the flows, written once as Parquet.

    Banding reads the volume twice (cuts, then bands); storing eight compact
    columns once is cheaper than parsing the raw log text twice.
    ``with_timestamp`` keeps each flow's timestamp as well, and ``extra``
    any other columns of ``flows``.
    """
    keep = (("timestamp",) if with_timestamp else ()) + tuple(extra)
    volume_metrics(flows, extra=keep).write.mode("overwrite").parquet(path)
    return flows.sparkSession.read.parquet(path)


def write_band_report(flows: DataFrame, path: str, relative_error: float = BAND_RELATIVE_ERROR, volume_path: str | None = None) -> DataFrame:
    """Write the per-family band report (one small file) and read it back by header.

    With ``volume_path`` the volume columns are stored there first and both
    passes read them; without it both passes read ``flows``.
    """
    volume = stored_volume(flows, volume_path) if volume_path else volume_metrics(flows)
    report = band_report(band_volume(volume, relative_error))
    write_csv_report(report, path, single_file=True)
    return read_csv_report(flows.sparkSession, path, band_report_schema(report))


def write_volume_summary(flows: DataFrame, path: str) -> DataFrame:
    """Write the summary of each volume metric (one small file) and read it back by header."""
    summary = volume_summary(volume_metrics(flows))
    write_csv_report(summary, path, single_file=True)
    return read_csv_report(flows.sparkSession, path, [(f.name, f.dataType.simpleString()) for f in summary.schema])


def store_by_time_source(ddos_ip: DataFrame, path: str) -> DataFrame:
    """Store endpoint rows partitioned by date, files ordered by time and source, and read them back.

    Lookups by time window and source then read only the days, files and row
    groups that can hold them.
    """
    laid_out = clustered_by_time_source(ddos_ip)
    laid_out.write.mode("overwrite").partitionBy("event_date").parquet(path)
    return ddos_ip.sparkSession.read.schema(laid_out.schema).parquet(path).select(*laid_out.columns)


def load_endpoint_extract(spark: SparkSession, csv_rows: DataFrame, path: str, table: str = "ddos_ip") -> DataFrame:
    """Type the endpoint extract's CSV rows and store them as table ``table`` at ``path``."""
    return save_table(type_endpoint_rows(csv_rows), table, path)


def load_state_extract(spark: SparkSession, csv_rows: DataFrame, path: str, table: str = "ddos_conn") -> DataFrame:
    """Type the state extract's CSV rows and store them as table ``table`` at ``path``."""
    return save_table(type_state_rows(csv_rows), table, path)


def load_extract_csv(spark: SparkSession, csv_path: str, kind: str, path: str) -> DataFrame:
    """Load an extract written as CSV (``kind`` is ``endpoint`` or ``state``) into its typed table."""
    rows = read_csv_text(spark, csv_path)
    if kind == "endpoint":
        return load_endpoint_extract(spark, rows, path)
    if kind == "state":
        return load_state_extract(spark, rows, path)
    raise ValueError(f"unknown extract kind {kind!r}")


def write_distinct_flows(lines: DataFrame, path: str, zone: str = "UTC") -> DataFrame:
    """Write the flow table with every distinct connection line once, and read it back."""
    distinct = distinct_flows(conn_log_lines(lines), zone)
    distinct.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(distinct.schema).parquet(path)


def write_port_protocol_report(flows: DataFrame, path: str) -> DataFrame:
    """Write which protocols, services and ports each family uses as CSV, and read it back by header."""
    report = port_protocol_counts(flows)
    write_csv_report(report, path)
    return read_csv_report(flows.sparkSession, path, [(f.name, f.dataType.simpleString()) for f in report.schema])


def write_event_graphs(ddos_ip: DataFrame, path: str, events: Sequence[TimeWindow] = TIMELINE_EVENTS) -> None:
    """Write the port graph and the address graph of each event's malicious flows under ``path/<event>``."""
    for event in events:
        rows = malicious(within(ddos_ip, event))
        for name, ends in {"ports": ("source_port", "destination_port"), "addresses": ("source_ip", "destination_ip")}.items():
            edges(rows, *ends).write.mode("overwrite").parquet(f"{path}/{event.name}/{name}")


def ingest_by_header(lines: DataFrame, path: str, zone: str = "UTC") -> DataFrame:
    """Store the flows of labelled and unlabelled logs, bound by their own headers, at ``path`` and read them back."""
    flows = flows_by_header(lines, zone)
    flows.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(flows.schema).parquet(path)


def write_stage_sequences(stages: DataFrame, path: str) -> None:
    """Write how many devices went through each sequence of stages (one small file)."""
    write_csv_report(stage_sequences(stages), path, single_file=True)


def device_study(flows: DataFrame, out: str) -> None:
    """Write what the flows tell of single devices: stages and their sequences, heartbeats, contacts before attacks, hourly reach."""
    results = {
        "infection_stages": infection_stages(flows),
        "periodic_contacts": periodic_contacts(flows),
        "pre_attack_contacts": pre_attack_contacts(flows),
        "hourly_reach": hourly_reach(flows),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    write_stage_sequences(flows.sparkSession.read.parquet(f"{out}/infection_stages"), f"{out}/stage_sequences")


def event_study(lines: DataFrame, out: str, events: Sequence[TimeWindow] = TIMELINE_EVENTS, zone: str = "UTC") -> DataFrame:
    """From log lines to the series, values and graphs of each event, all under ``out``; returns the graphs' edges.

    ``lines`` needs ``file_path, line_no, line``. Writes the endpoint extract and
    loads it again, then ``event_timeline`` (every second of every event),
    ``event_values`` (distinct sources, destinations and histories by label),
    ``event_edges`` and ``capture_inventory``.
    """
    spark = lines.sparkSession
    write_endpoint_extract(ingest_log_lines(lines, f"{out}/flows", zone), f"{out}/ddos_report")
    ddos_ip = load_extract_csv(spark, f"{out}/ddos_report", "endpoint", f"{out}/ddos_ip")
    results = {
        "event_timeline": event_timeline(ddos_ip, events),
        "event_values": event_values(ddos_ip, events),
        "event_edges": event_edges(ddos_ip, events),
        "capture_inventory": capture_inventory(conn_log_lines(lines), zone),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.schema(results["event_edges"].schema).parquet(f"{out}/event_edges")


def label_unlabelled(lines: DataFrame, out: str, zone: str = "UTC") -> DataFrame:
    """Judge every flow line of the logs without labels by what the labelled logs teach.

    Returns ``file_path, line_no, malicious_score, predicted_label``. How many
    labelled flows that were kept out of learning are judged right is written
    to ``out/held_out_accuracy`` as CSV.
    """
    spark, plain = lines.sparkSession, labelling.is_unlabelled()
    parsed = parse_flows(lines.where(plain | F.col("file_path").endswith(CONN_LOG_SUFFIX)), carry=("file_path", "line_no"), zone=zone)
    labelling.with_crowd(parsed).write.mode("overwrite").parquet(f"{out}/flows")  # read for learning, measuring and judging
    flows = spark.read.parquet(f"{out}/flows")
    known = labelling.known_labels(flows.where(~plain))
    model = labelling.learn_malicious(known.where(~F.col("held_out")))
    checked = labelling.malicious_scores(known.where("held_out"), model, ["malicious"])
    write_csv_report(labelling.held_out_accuracy(checked), f"{out}/held_out_accuracy", single_file=True)
    return labelling.malicious_scores(flows.where(plain), model, ["file_path", "line_no"])


def write_all_reports(lines: DataFrame, out: str, relative_error: float = BAND_RELATIVE_ERROR, zone: str = "UTC") -> dict[str, DataFrame]:
    """From log lines to every report under ``out``; returns each output by its name, which is also its folder.

    Writes the flow table, then the family counts, the band report, the volume
    summary, the high-volume report and both extracts, each as a CSV folder, and finally
    types both extracts into tables as the profiling stage loads them.
    """
    spark = lines.sparkSession
    flows = ingest_log_lines(lines, f"{out}/flows", zone)
    return {
        "flows": flows,
        "family_counts": write_family_counts(flows, f"{out}/family_counts"),
        "traffic_volume_by_name": write_band_report(flows, f"{out}/traffic_volume_by_name", relative_error),
        "traffic_volume_summary": write_volume_summary(flows, f"{out}/traffic_volume_summary"),
        "origin_bytes_high": write_high_volume_report(flows, f"{out}/origin_bytes_high"),
        "ddos_report": write_endpoint_extract(flows, f"{out}/ddos_report"),
        "ddos_report_conn": write_state_extract(flows, f"{out}/ddos_report_conn"),
        "ddos_ip": load_extract_csv(spark, f"{out}/ddos_report", "endpoint", f"{out}/ddos_ip"),
        "ddos_conn": load_extract_csv(spark, f"{out}/ddos_report_conn", "state", f"{out}/ddos_conn"),
    }


def all_reports(lines: DataFrame, out: str, relative_error: float = BAND_RELATIVE_ERROR, zone: str = "UTC") -> DataFrame:
    """:func:`write_all_reports`, returning ``report, path, rows`` of what was written."""
    sizes = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), F.lit(f"{out}/{name}").alias("path"), "rows")
        for name, df in write_all_reports(lines, out, relative_error, zone).items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def whole_study(captures: Sequence[DataFrame], out: str, relative_error: float = BAND_RELATIVE_ERROR, zone: str = "UTC") -> DataFrame:
    """From the log lines of several captures to every report and the attack profile, all under ``out``.

    The profile is taken from the two extracts as they were written and loaded
    again. Flows that several captures hold count each time.
    """
    written = write_all_reports(union_captures(*captures), out, relative_error, zone)
    profile = attack_profile(written["ddos_ip"], written["ddos_conn"])
    profile.write.mode("overwrite").parquet(f"{out}/attack_profile")
    return profile.sparkSession.read.schema(profile.schema).parquet(f"{out}/attack_profile")


__all__ = [
    "ENDPOINT_SCHEMA",
    "STATE_SCHEMA",
    "all_reports",
    "device_study",
    "event_study",
    "family_counts",
    "family_counts_by_file",
    "ingest_by_header",
    "ingest_log_lines",
    "label_unlabelled",
    "load_endpoint_extract",
    "load_extract_csv",
    "load_state_extract",
    "store_by_time_source",
    "stored_volume",
    "whole_study",
    "write_all_reports",
    "write_band_report",
    "write_distinct_flows",
    "write_endpoint_extract",
    "write_event_graphs",
    "write_family_counts",
    "write_flow_table",
    "write_high_volume_report",
    "write_port_protocol_report",
    "write_stage_sequences",
    "write_state_extract",
    "write_volume_summary",
]
