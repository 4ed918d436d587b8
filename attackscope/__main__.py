"""Command line: run the analysis jobs on a Spark session.

    python -m attackscope reports --logs LOG_TREE... --out FOLDER [--zone ZONE]
    python -m attackscope study   --logs LOG_TREE... --out FOLDER [--zone ZONE]
    python -m attackscope ingest  --logs LOG_TREE... --out FOLDER [--zone ZONE]
    python -m attackscope events  --logs LOG_TREE... --out FOLDER [--event NAME START END]... [--zone ZONE]
    python -m attackscope devices --logs LOG_TREE... --out FOLDER [--zone ZONE]
    python -m attackscope label   --logs LOG_TREE... --out FOLDER [--zone ZONE]
    python -m attackscope profile --endpoint-csv CSV --state-csv CSV --out FOLDER
    python -m attackscope stream  --landing FOLDER --out FOLDER [--job NAME] [--once] [--zone ZONE]

Paths may be any file system Spark can reach (HDFS, object stores). Submit
with ``spark-submit -m attackscope ...`` or run locally; the session's
``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from attackscope.constants import TimeWindow
from attackscope.operators.profile import attack_profile
from attackscope.operators.series import TIMELINE_EVENTS
from attackscope.plans import jobs
from attackscope.sources.logs import ALL_LOGS, read_log_tree, union_captures
from attackscope.sources.reports import write_csv_report
from attackscope.sources.tables import work_root
from attackscope.streaming import (
    log_line_stream,
    start_attack_alerts,
    start_bytes_per_second,
    start_endpoint_extract,
    start_family_counts,
    start_flow_ingest,
    start_high_volume,
)

# Stream jobs by name; counts are written as per-batch partials.
_STREAM_JOBS = {
    "attack_alerts": start_attack_alerts,
    "flows": start_flow_ingest,
    "family_counts": start_family_counts,
    "bytes_per_second": start_bytes_per_second,
    "endpoint_extract": start_endpoint_extract,
    "high_volume": start_high_volume,
}


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("attackscope").getOrCreate()
    work_root(spark)
    return spark


def _lines(spark: SparkSession, trees: list[str], **options) -> DataFrame:
    return union_captures(*(read_log_tree(spark, tree, **options) for tree in trees))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="attackscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="log tree to the flow table and every report")
    reports.add_argument("--logs", required=True, nargs="+", help="one or more log trees")
    reports.add_argument("--out", required=True)
    reports.add_argument("--exact", action="store_true", help="exact band cuts instead of the quantile sketch")
    study = sub.add_parser("study", help="log tree to every report and the attack profile")
    study.add_argument("--logs", required=True, nargs="+", help="one or more log trees")
    study.add_argument("--out", required=True)
    ingest = sub.add_parser("ingest", help="log tree to the Parquet flow table")
    ingest.add_argument("--logs", required=True, nargs="+", help="one or more log trees")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--by-header", action="store_true", help="also logs without labels, with columns bound by each log's own header")
    events = sub.add_parser("events", help="series, values and graphs of attacks, and an inventory of the captures")
    events.add_argument("--event", nargs=3, action="append", metavar=("NAME", "START", "END"), help="a named time range, both ends included")
    devices = sub.add_parser("devices", help="stages, heartbeats and contacts before attacks of each device")
    label = sub.add_parser("label", help="label the flows of logs without labels, learnt from those with labels")
    for command in (events, devices, label):
        command.add_argument("--logs", required=True, nargs="+", help="one or more log trees")
        command.add_argument("--out", required=True)
    profile = sub.add_parser("profile", help="attack profile of the two CSV extracts")
    profile.add_argument("--endpoint-csv", required=True)
    profile.add_argument("--state-csv", required=True)
    profile.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="append flows of capture files arriving in a landing folder")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--job", choices=sorted(_STREAM_JOBS), default="flows", help="what to keep current")
    stream.add_argument("--max-files", type=int, default=None, help="capture files per micro-batch")
    for command in (reports, study, ingest, events, devices, label, stream):
        command.add_argument("--zone", default="UTC", help="time zone of all timestamps, such as Europe/Prague")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "reports":
        manifest = jobs.all_reports(_lines(spark, args.logs), args.out, relative_error=0 if args.exact else 0.01, zone=args.zone)
        manifest.show(truncate=False)
    elif args.command == "study":
        captures = [read_log_tree(spark, tree) for tree in args.logs]
        jobs.whole_study(captures, args.out, zone=args.zone).orderBy("window_name", "dimension", "rank").show(200, truncate=False)
    elif args.command == "ingest":
        if args.by_header:
            flows = jobs.ingest_by_header(_lines(spark, args.logs, suffix=ALL_LOGS, with_line_numbers=True), args.out, args.zone)
        else:
            flows = jobs.ingest_log_lines(_lines(spark, args.logs), args.out, args.zone)
        print(f"{flows.count()} flows written to {args.out}")
    elif args.command == "events":
        named = [TimeWindow(*event) for event in args.event or []] or TIMELINE_EVENTS
        jobs.event_study(_lines(spark, args.logs, with_line_numbers=True), args.out, named, args.zone)
    elif args.command == "devices":
        jobs.device_study(jobs.ingest_log_lines(_lines(spark, args.logs), f"{args.out}/flows", args.zone), args.out)
    elif args.command == "label":
        lines = _lines(spark, args.logs, suffix=ALL_LOGS, with_line_numbers=True)
        jobs.label_unlabelled(lines, args.out, args.zone).write.mode("overwrite").parquet(f"{args.out}/labels")
    elif args.command == "profile":
        loaded = jobs.load_extract_csv(spark, args.endpoint_csv, "endpoint", f"{args.out}/ddos_ip")
        ddos_ip = jobs.store_by_time_source(loaded, f"{args.out}/ddos_ip_by_time")
        ddos_conn = jobs.load_extract_csv(spark, args.state_csv, "state", f"{args.out}/ddos_conn")
        write_csv_report(attack_profile(ddos_ip, ddos_conn), f"{args.out}/attack_profile", single_file=True)
    elif args.command == "stream":
        trigger = {"availableNow": True} if args.once else None
        lines = log_line_stream(spark, args.landing, max_files_per_trigger=args.max_files)
        start = _STREAM_JOBS[args.job]
        query = start(lines, f"{args.out}/{args.job}", f"{args.out}/_checkpoint_{args.job}", trigger, zone=args.zone)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
