"""The command line runs the jobs end to end on a small log tree made up for the test."""

from __future__ import annotations

import os

from test_edge_cases import flow_line

from attackscope.__main__ import main
from attackscope.streaming import read_family_counts


def _tree(root: str) -> None:
    os.makedirs(f"{root}/captures/a/bro")
    os.makedirs(f"{root}/captures/b")
    header = "#separator \\x09\n#fields\tts\n"
    with open(f"{root}/captures/a/bro/conn.log.labeled", "w") as f:
        f.write(header)
        for i in range(30):
            trailer = "-   Malicious   DDoS" if i % 3 else "-   Benign   -"
            f.write(flow_line(ts=f"{1545433680 + i}.5", uid=f"C{i}", orig_bytes=str(10 * i), trailer=trailer) + "\n")
        f.write("#close\n")
    with open(f"{root}/captures/b/conn.log.labeled", "w") as f:
        f.write(header + flow_line(uid="Cb", trailer="-   benign   -") + "\n")
    with open(f"{root}/captures/b/dns.log.labeled", "w") as f:
        f.write(flow_line(uid="decoy") + "\n")


def test_reports_command_writes_every_report(spark, scratch):
    _tree(f"{scratch}/logs")
    assert main(["reports", "--logs", f"{scratch}/logs", "--out", f"{scratch}/out"]) == 0
    flows = spark.read.parquet(f"{scratch}/out/flows")
    assert flows.count() == 31
    for name in ("family_counts", "traffic_volume_by_name", "origin_bytes_high", "ddos_report", "ddos_report_conn", "ddos_ip", "ddos_conn"):
        assert os.path.isdir(f"{scratch}/out/{name}")
    counts = {r[0]: r[1] for r in spark.read.option("header", True).csv(f"{scratch}/out/family_counts").collect()}
    assert counts == {"DDoS": "20", "Benign": "11"}


def test_profile_and_stream_commands(spark, scratch):
    _tree(f"{scratch}/logs")
    main(["reports", "--logs", f"{scratch}/logs", "--out", f"{scratch}/out"])
    assert main(
        ["profile", "--endpoint-csv", f"{scratch}/out/ddos_report", "--state-csv", f"{scratch}/out/ddos_report_conn", "--out", f"{scratch}/profile"]
    ) == 0
    profile = spark.read.option("header", True).csv(f"{scratch}/profile/attack_profile")
    assert {r.window_name for r in profile.collect()} >= {"all", "attack_1"}
    assert main(["stream", "--landing", f"{scratch}/logs", "--out", f"{scratch}/live", "--once"]) == 0
    assert spark.read.parquet(f"{scratch}/live/flows").count() == 31
    assert main(["stream", "--landing", f"{scratch}/logs", "--out", f"{scratch}/live", "--once", "--job", "family_counts", "--max-files", "1"]) == 0
    counts = {r.malware_name: r["count"] for r in read_family_counts(spark, f"{scratch}/live/family_counts").collect()}
    assert counts == {"DDoS": 20, "Benign": 11}


def test_events_devices_and_label_commands(spark, scratch):
    _tree(f"{scratch}/logs")
    with open(f"{scratch}/logs/captures/b/conn.log", "w") as f:
        f.write("#fields\tuid\tts\nCx\t1545433690.5\n")
    inputs = ["--logs", f"{scratch}/logs", "--out"]
    event = ["--event", "burst", "2018-12-21 23:08:00", "2018-12-21 23:08:09"]
    assert main(["events", *inputs, f"{scratch}/events", *event]) == 0
    timeline = spark.read.parquet(f"{scratch}/events/event_timeline")
    assert timeline.count() == 10 and timeline.select("event").distinct().collect()[0].event == "burst"
    edges = {(r.graph, r.flows) for r in spark.read.parquet(f"{scratch}/events/event_edges").collect()}
    assert edges == {("address", 6), ("port", 6)}
    assert spark.read.parquet(f"{scratch}/events/capture_inventory").count() == 2
    assert main(["devices", *inputs, f"{scratch}/devices"]) == 0
    assert [r.sequence for r in spark.read.option("header", True).csv(f"{scratch}/devices/stage_sequences").collect()] == ["DDoS"]
    assert main(["label", *inputs, f"{scratch}/label"]) == 0
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/label/labels").collect()] == [2]
    assert main(["ingest", *inputs, f"{scratch}/all", "--by-header"]) == 0
    flows = spark.read.parquet(f"{scratch}/all")
    assert flows.count() == 32 and flows.where("connection_uid = 'Cx'").first().timestamp.minute == 8
