"""Hand-built inputs for the awkward cases of parsing, typing, windows, bands and graphs.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row

from attackscope.constants import ATTACK_1, ATTACK_1_DAYS, BURST_BYTES, HIGH_VOLUME_BYTES
from attackscope.operators import extracts, graph, profile, series, volume
from attackscope.operators.clean import malformed_lines, parse_flows
from attackscope.sources.logs import conn_log_lines, read_log_tree
from attackscope.sources.reports import read_csv_report, read_csv_text, write_csv_report

LINES_SCHEMA = "file_path string, line_no bigint, line string"
ENDPOINT_TEXT_SCHEMA = ", ".join(
    f"{c} string"
    for c in (
        "timestamp",
        "label",
        "malware_name",
        "orig_bytes",
        "source_ip",
        "source_port",
        "destination_ip",
        "destination_port",
        "conn_duration",
        "conn_history",
    )
)


def flow_line(ts="1545433690.123456", uid="Cuid", orig_bytes="10", orig_pkts="1", history="ShAD", trailer="-   Malicious   DDoS", **kw):
    fields = [
        ts, uid, kw.get("src", "192.168.1.196"), kw.get("sport", "40000"), kw.get("dst", "203.0.113.2"),
        kw.get("dport", "80"), "tcp", "-", kw.get("duration", "0.5"), orig_bytes, "5", "S0", "-", "-", "0",
        history, orig_pkts, "40", kw.get("resp_pkts", "0"), "0", trailer,
    ]
    return "\t".join(fields)


def lines_df(spark, rows):
    return spark.createDataFrame([(p, i + 1, line) for i, (p, line) in enumerate(rows)], LINES_SCHEMA)


def endpoint_rows(spark, rows):
    return spark.createDataFrame(rows, ENDPOINT_TEXT_SCHEMA)


# ---------------------------------------------------------------- log files


def test_log_tree_keeps_first_flow_and_skips_other_files(spark, scratch):
    os.makedirs(f"{scratch}/a/bro")
    os.makedirs(f"{scratch}/b/x/y")
    with open(f"{scratch}/a/bro/conn.log.labeled", "w") as f:
        f.write("#separator \\x09\n#fields\tts\n" + flow_line(uid="C1") + "\n#close\n")
    with open(f"{scratch}/b/x/y/2.conn.log.labeled", "w") as f:
        f.write("#separator \\x09\n#close\n")
    with open(f"{scratch}/b/dns.log", "w") as f:
        f.write(flow_line(uid="decoy") + "\n")
    with open(f"{scratch}/b/conn.log.labeled.bak", "w") as f:
        f.write(flow_line(uid="decoy") + "\n")
    lines = read_log_tree(spark, scratch, with_line_numbers=True)
    rows = sorted((r.file_path.rsplit("/", 3)[-3:], r.line_no, r.line[:2]) for r in lines.collect())
    assert [r[1] for r in rows if r[0][-1] == "conn.log.labeled"] == [1, 2, 3, 4]
    flows = parse_flows(lines).collect()
    assert [f.connection_uid for f in flows] == ["C1"]


def test_line_numbers_survive_file_splits(spark, scratch):
    body = "\n".join(f"#{i}" if i % 7 == 0 else flow_line(uid=f"C{i}") for i in range(1, 3001)) + "\n"
    with open(f"{scratch}/big.conn.log.labeled", "w") as f:
        f.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_log_tree(spark, scratch, with_line_numbers=True)
        numbered = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = dict(enumerate(body.split("\n")[:-1], start=1))
    assert numbered == expected


def test_same_flow_in_two_captures_counts_twice(spark):
    line = flow_line(uid="Csame")
    lines = lines_df(spark, [("a/conn.log.labeled", line), ("backup/a/conn.log.labeled", line)])
    assert parse_flows(conn_log_lines(lines)).count() == 2


def test_malformed_lines_are_listed_and_still_parsed(spark):
    short = "\t".join(flow_line().split("\t")[:15])
    lines = lines_df(spark, [("a/conn.log.labeled", short), ("a/conn.log.labeled", flow_line()), ("a/conn.log", short)])
    bad = malformed_lines(conn_log_lines(lines)).collect()
    assert [(r.line_no, r.field_count) for r in bad] == [(1, 15)]
    flows = parse_flows(conn_log_lines(lines)).collect()
    assert len(flows) == 2 and flows[0].label is None and flows[0].conn_state == "S0"


# ---------------------------------------------------------------- parsing values


def test_trailer_tokens_and_family_defaults(spark):
    lines = lines_df(
        spark,
        [
            ("c/conn.log.labeled", flow_line(trailer="-   Malicious")),
            ("c/conn.log.labeled", flow_line(trailer="-   Malicious   -")),
            ("c/conn.log.labeled", flow_line(trailer="(empty)   benign   -")),
        ],
    )
    rows = [(r.label, r.malware_name) for r in parse_flows(lines).collect()]
    assert rows == [("Malicious", None), ("Malicious", "Benign"), ("Benign", "Benign")]


def test_counts_are_integers_or_null(spark):
    lines = lines_df(
        spark,
        [
            ("c/conn.log.labeled", flow_line(orig_pkts="-", orig_bytes="NaN")),
            ("c/conn.log.labeled", flow_line(orig_pkts="3000000000", orig_bytes="23617321451")),
            ("c/conn.log.labeled", flow_line(orig_pkts="", orig_bytes="1.5", sport="99999999999")),
        ],
    )
    rows = [(r.orig_pkts, r.orig_bytes, r.source_port) for r in parse_flows(lines).collect()]
    assert rows == [(None, None, 40000), (3_000_000_000, 23_617_321_451, 40000), (None, None, None)]


def test_epoch_fraction_is_floored_at_window_edge(spark):
    lines = lines_df(
        spark,
        [
            ("c/conn.log.labeled", flow_line(ts="1545433695.999999", uid="in")),
            ("c/conn.log.labeled", flow_line(ts="1545433696.000000", uid="out")),
            ("c/conn.log.labeled", flow_line(ts="garbage", uid="none")),
        ],
    )
    flows = parse_flows(lines)
    stamps = {r.connection_uid: r.timestamp for r in flows.collect()}
    assert stamps == {"in": dt.datetime(2018, 12, 21, 23, 8, 15), "out": dt.datetime(2018, 12, 21, 23, 8, 16), "none": None}
    assert [r.connection_uid for r in profile.within(flows, ATTACK_1).collect()] == ["in"]


# ---------------------------------------------------------------- extracts


def test_endpoint_typing_cleans_values(spark):
    rows = endpoint_rows(
        spark,
        [
            ("2018-12-21 23:08:00", "\tBENIGN\t", "Benign", "123.0", "10.0.0.1", "1", "10.0.0.2", "2", "-", None),
            ("timestamp", "label", "malware_name", "orig_bytes", "source_ip", "source_port", "destination_ip", "destination_port", "conn_duration", "conn_history"),
            (None, "Malicious", "DDoS", None, "10.0.0.1", "x", "10.0.0.2", "2", "1.250000", "-"),
            ("bad time", "other", "DDoS", "abc", None, None, None, None, None, "DT"),
        ],
    )
    typed = extracts.type_endpoint_rows(rows).collect()
    assert len(typed) == 3
    first, second, third = typed
    assert (first.label, first.orig_bytes, float(first.conn_duration), first.conn_history) == (0, 123, 0.0, "NONE")
    assert (second.timestamp, second.label, second.orig_bytes, second.source_port, second.conn_history) == (None, 1, 0, None, "-")
    assert (third.timestamp, third.label, third.orig_bytes) == (None, None, 0)


def test_state_columns_bind_by_name(spark):
    rows = spark.createDataFrame(
        [("2019-01-10 15:00:00", "Malicious", "DDoS", "1.0", "0.1", "ShAD", "S0")],
        "timestamp string, label string, malware_name string, orig_bytes string, conn_duration string, conn_history string, conn_state string",
    )
    typed = extracts.type_state_rows(rows)
    assert typed.columns[-2:] == ["conn_state", "conn_history"]
    row = typed.first()
    assert (row.conn_state, row.conn_history) == ("S0", "ShAD")


def test_csv_round_trip_keeps_quotes_commas_spaces_and_nulls(spark, scratch):
    # Family names are invented to exercise quoting.
    df = spark.createDataFrame(
        [('Mirai, "v2"', 1), (" padded ", 2), ("", 3), (None, 4), ("C&C–HeartBeat", 5)], "malware_name string, count bigint"
    )
    write_csv_report(df, f"{scratch}/report", single_file=True)
    back = read_csv_report(spark, f"{scratch}/report", "malware_name string, count bigint")
    assert sorted(back.collect(), key=lambda r: r["count"]) == sorted(df.collect(), key=lambda r: r["count"])
    assert len([f for f in os.listdir(f"{scratch}/report") if f.endswith(".csv")]) == 1


def test_header_rows_dropped_but_null_timestamps_kept(spark):
    rows = endpoint_rows(
        spark,
        [
            ("2018-12-21 23:08:00", "Benign", "Benign", "1.0", "a", "1", "b", "2", "0.1", "S"),
            ("timestamp", "label", "malware_name", "orig_bytes", "source_ip", "source_port", "destination_ip", "destination_port", "conn_duration", "conn_history"),
            (None, "Benign", "Benign", "1.0", "a", "1", "b", "2", "0.1", "S"),
        ],
    )
    assert extracts.drop_header_rows(rows).count() == 2


def test_attack_slice_includes_first_instant_of_last_day(spark):
    rows = endpoint_rows(
        spark,
        [
            ("2018-12-23 00:00:00", "Benign", "Benign", "1.0", "a", "1", "b", "2", "0.1", "S"),
            ("2018-12-23 00:00:01", "Benign", "Benign", "1.0", "a", "1", "b", "2", "0.1", "S"),
        ],
    )
    sliced = extracts.attack_slice(extracts.type_endpoint_rows(rows), ATTACK_1_DAYS).collect()
    assert [r.timestamp for r in sliced] == [dt.datetime(2018, 12, 23)]


def test_thresholds_are_strict(spark):
    rows = endpoint_rows(
        spark,
        [
            ("2018-12-21 23:08:00", "Malicious", "DDoS", str(BURST_BYTES), "a", "1", "b", "2", "0.1", "S"),
            ("2018-12-21 23:08:01", "Malicious", "DDoS", str(BURST_BYTES + 1), "a", "1", "b", "2", "0.1", "S"),
        ],
    )
    typed = extracts.type_endpoint_rows(rows)
    assert series.burst_flows(typed).count() == 1
    parsed = parse_flows(spark.createDataFrame([("a.conn.log.labeled", "1545433695.5")], "file_path string, line string"))
    sizes = spark.createDataFrame([(HIGH_VOLUME_BYTES,), (HIGH_VOLUME_BYTES + 1,), (None,)], "orig_bytes bigint")
    assert extracts.high_volume_flows(parsed.drop("orig_bytes").crossJoin(sizes)).count() == 1


# ---------------------------------------------------------------- profiles and series


def _typed(spark, rows):
    return extracts.type_endpoint_rows(endpoint_rows(spark, rows))


def test_histories_are_case_sensitive_and_patterns_do_not_overlap(spark):
    base = ("2018-12-21 23:08:00", "Malicious", "DDoS", "1.0", "a", "1", "b", "2", "0.1")
    typed = _typed(spark, [base + ("DT",), base + ("dt",), base + ("DTdtDT",), base + ("DTD",)])
    groups = {r.conn_history: r.total_count for r in profile.top_values(typed, "conn_history").collect()}
    assert groups == {"DT": 1, "dt": 1, "DTdtDT": 1, "DTD": 1}
    counts = {r.conn_history: r.pattern_count for r in series.history_pattern_counts(typed).collect()}
    assert counts == {"DT": 1, "DTdtDT": 2, "DTD": 1}


def test_states_group_by_state_not_history(spark):
    rows = spark.createDataFrame(
        [("2019-01-10 15:00:00", "Malicious", "DDoS", "1.0", "0.1", "ShAD", s) for s in ("S0", "SF", "S0")],
        "timestamp string, label string, malware_name string, orig_bytes string, conn_duration string, conn_history string, conn_state string",
    )
    groups = {r.conn_state: r.total_count for r in profile.top_values(extracts.type_state_rows(rows), "conn_state").collect()}
    assert groups == {"S0": 2, "SF": 1}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(k, 1) for k in "edcba"] + [(None, 1)], "k string, n bigint")
    assert [r.k for r in profile.top_k(df, "n", ["k"], 3).collect()] == ["a", "b", "c"]
    assert [r.k for r in profile.top_k(df, "n", ["k"], None).collect()][-1] is None


def test_capped_bytes_per_second_and_pivot(spark):
    rows = [
        ("2018-12-21 23:30:00", "Malicious", "DDoS", "4000.0", "192.168.1.196", "1", "b", "2", "0.1", "S"),
        ("2018-12-21 23:30:00", "Malicious", "DDoS", "9000.0", "192.168.1.196", "1", "b", "2", "0.1", "S"),
        ("2018-12-21 23:30:00", "Benign", "DDoS", "9000.0", "192.168.1.195", "1", "b", "2", "0.1", "S"),
    ]
    per_source = series.capped_bytes_by_source(_typed(spark, rows))
    assert [(r.source_ip, r.capped_bytes) for r in per_source.collect()] == [("192.168.1.196", 9000)]
    pivot = series.capped_bytes_pivot(per_source).collect()
    assert [(r.ip_192_168_1_196, r.ip_192_168_1_195) for r in pivot] == [(9000, None)]


def test_burst_range_without_bursts_is_one_null_row(spark):
    rows = [("2018-12-21 23:30:00", "Malicious", "DDoS", "1.0", "a", "1", "b", "2", "0.1", "S")]
    got = series.burst_time_range(_typed(spark, rows)).collect()
    assert [(r.time_min, r.time_max) for r in got] == [(None, None)]


# ---------------------------------------------------------------- bands


def test_bands_at_cut_values_and_empty_baseline(spark):
    vol = spark.createDataFrame([(v, "Malicious", "DDoS") for v in (10, 20, 30, 31)], "orig_bytes bigint, label string, malware_name string")
    cuts = spark.createDataFrame([(10, 20, 30)], "orig_bytes_q25 bigint, orig_bytes_q75 bigint, orig_bytes_q95 bigint")
    banded = volume.assign_bands(vol, cuts, ["orig_bytes"]).collect()
    assert [r.orig_bytes_traffic_volume_category for r in banded] == ["low", "normal", "high", "very_high"]
    empty = volume.baseline_quantiles(vol, ["orig_bytes"], relative_error=0).collect()
    assert [(r.baseline_rows, r.q25, r.q75, r.q95) for r in empty] == [(0, None, None, None)]
    nulls = volume.assign_bands(vol, volume.cuts_row(volume.baseline_quantiles(vol, ["orig_bytes"]), ["orig_bytes"]), ["orig_bytes"])
    assert {r.orig_bytes_traffic_volume_category for r in nulls.collect()} == {None}


def test_baseline_is_case_insensitive_and_drops_null_labels(spark):
    vol = spark.createDataFrame(
        [(1, lab, "x") for lab in ("Malicious", "malicious", "Benign", None)], "orig_bytes bigint, label string, malware_name string"
    )
    assert [r.label for r in volume.benign_baseline(vol).collect()] == ["Benign"]


# ---------------------------------------------------------------- graphs


def test_port_graph_weights_and_degrees(spark):
    flows = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (None, 2)], "source_port int, destination_port int")
    edges = graph.edges(flows, "source_port", "destination_port")
    assert sorted((r.src, r.dst, r["count"]) for r in edges.collect()) == [(1, 2, 2), (2, 2, 1)]
    assert sorted((r.id, r.out_degree) for r in graph.out_degrees(edges).collect()) == [(1, 1), (2, 1)]
    assert sorted((r.id, r.in_degree) for r in graph.in_degrees(edges).collect()) == [(1, 0), (2, 2)]
    both = sorted(tuple(r) for r in graph.degrees(edges).collect())
    assert both == [(1, 1, 0), (2, 1, 2)]


def test_hub_is_destination_of_smallest_edge(spark):
    edges = spark.createDataFrame([(3, 80, 5), (1, 53, 1), (2, 80, 9)], "src int, dst int, count bigint")
    assert graph.hub(edges).collect() == [Row(hub_port=53)]
    none = spark.createDataFrame([], "src int, dst int, count bigint")
    assert graph.hub(none).collect() == [Row(hub_port=None)]


def test_first_rows_orders_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "a")], "timestamp int, label string")
    assert [r.label for r in graph.first_rows(df, 2, ["timestamp", "label"]).collect()] == ["z", "a"]


def test_read_csv_text_keeps_every_column_as_text(spark, scratch):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    write_csv_report(df, f"{scratch}/t")
    assert read_csv_text(spark, f"{scratch}/t").schema.simpleString() == "struct<a:string,b:string>"
