"""Capture inventory, distinct flows, the event timeline and labels for logs without any."""

from __future__ import annotations

import datetime as dt

import pytest

from attackscope.constants import TimeWindow
from attackscope.operators import captures, labelling, profile, series
from attackscope.plans import jobs

# Log lines, flows and labels here are made up for the tests.


def _line(second, uid="C1", size=10, tail="-   Malicious   DDoS", state="S0") -> str:
    fields = [str(second), uid, "10.0.0.1", "1000", "10.0.0.2", "80", "tcp", "-", "0.5", str(size), "0", state, "-", "-", "0", "S", "1", str(size + 40), "0", "0"]
    return "\t".join([*fields, tail] if tail else fields)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, number, line) for path, lines in files.items() for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


@pytest.mark.parametrize("block_lines", [1, 2, 3, 100])
def test_inventory_does_not_depend_on_the_block_size(spark, block_lines):
    lines = _lines(
        spark,
        {
            "a/conn.log.labeled": ["#fields", _line(100), _line(90), _line(100), "broken", _line(95), _line(100), "#close", _line(101)],
            "b/conn.log.labeled": ["#fields", ""],
        },
    )
    rows = {r.file_path: r for r in captures.capture_inventory(lines, block_lines=block_lines).collect()}
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    assert tuple(rows["a/conn.log.labeled"])[1:] == (7, 1, 2, 2, at(90), at(101), True)
    assert tuple(rows["b/conn.log.labeled"])[1:] == (0, 0, 0, 0, None, None, False)


def test_distinct_flows_count_copies_and_files(spark):
    same, other = _line(5), _line(5) + " "
    lines = _lines(spark, {"a/conn.log.labeled": [same, same, other], "b/conn.log.labeled": ["#x", same]})
    assert sorted((r.copies, r.files) for r in captures.distinct_flows(lines).collect()) == [(1, 1), (3, 2)]


def test_target_profile_of_a_null_address_without_times(spark):
    rows = spark.createDataFrame([(None, None, None, 3, "DDoS"), (None, None, "s", 4, "DDoS"), ("d", None, "s", 1, "Benign")], "destination_ip string, timestamp timestamp_ntz, source_ip string, orig_bytes bigint, malware_name string")
    assert [tuple(r) for r in profile.target_profile(rows).collect()] == [(None, 2, 1, 7, None, None, None, 0)]


def test_timeline_of_overlapping_events_has_every_second(spark):
    rows = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 1), 1, 9000, "w", "DTDT"), (dt.datetime(2020, 1, 1, 0, 0, 1), None, 1, "w", "xDT"), (None, 1, 1, "w", "DT")], "timestamp timestamp_ntz, label int, orig_bytes bigint, source_ip string, conn_history string")
    events = [TimeWindow("e", "2020-01-01 00:00:00", "2020-01-01 00:00:02"), TimeWindow("f", "2020-01-01 00:00:01", "2020-01-01 00:00:01")]
    got = sorted((r.event, r.second.second, *tuple(r)[2:]) for r in series.event_timeline(rows, events, sources=["w"]).collect())
    busy = (0, 0, 1, 9000, 5000, 3)
    assert got == [("e", 0, *[0] * 6), ("e", 1, *busy), ("e", 2, *[0] * 6), ("f", 1, *busy)]


def test_logs_without_labels_are_judged_by_their_traffic(spark, scratch):
    attack = [_line(i, f"m{i}", 5) for i in range(60)]
    quiet = [_line(i * 5000, f"b{i}", 900 + i, "-   benign   -", "SF") for i in range(60)]
    plain = ["#fields", _line(7, "new", 5, None), _line(90_000, "other", 930, None, "SF"), "broken", _line(7, "new", 5, None)]
    lines = _lines(spark, {"a/conn.log.labeled": attack + quiet, "b/conn.log": plain, "b/xconn.log": plain})
    rows = {(r.file_path, r.line_no): r for r in jobs.label_unlabelled(lines, scratch).collect()}
    assert sorted(rows) == [("b/conn.log", n) for n in (2, 3, 4, 5)]
    assert [rows["b/conn.log", n].predicted_label for n in (2, 3, 5)] == ["Malicious", "Benign", "Malicious"]
    assert all(0 <= r.malicious_score <= 1 for r in rows.values())
    checked = spark.read.option("header", True).csv(f"{scratch}/held_out_accuracy").first()
    assert int(checked.right) == int(checked.flows) > 0


@pytest.mark.parametrize(("labelled", "expected"), [([], 0.0), ([_line(1), _line(2, "C2")], 1.0)])
def test_labels_without_both_kinds_to_learn_from(spark, scratch, labelled, expected):
    lines = _lines(spark, {"a/conn.log.labeled": ["#fields", *labelled], "b/conn.log": [_line(1, "n", 5, None)]})
    known = labelling.known_labels(jobs.parse_flows(lines))
    assert labelling.learn_malicious(known) == expected


def test_whole_study_reads_several_captures(spark, scratch):
    one, two = (_lines(spark, {f"{root}/conn.log.labeled": [_line(1), _line(2, "C2")]}) for root in "ab")
    found = {(r.window_name, r.dimension, r.value): r["count"] for r in jobs.whole_study([one, two], scratch).collect()}
    assert found == {("all", "history", "S"): 4, ("all", "state", "S0"): 4, ("all", "source_ports", "10.0.0.1"): 1}
