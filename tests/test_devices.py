"""Queries about single devices and groups of them, against plain Python where no statement covers them."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from support import data_dir
from test_edge_cases import flow_line

from attackscope import streaming
from attackscope.operators import clusters, reach, series
from attackscope.operators.clean import parse_flows
from attackscope.operators.headed import FIELD_NAMES, flows_by_header
from attackscope.plans import queries
from attackscope.sources.logs import read_log_tree

START = dt.datetime(2020, 5, 1)


# ---------------------------------------------------------------- reach


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_near_the_exact_counts(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip(f"no {folder} tables")
    ddos = queries.flows(spark, data_dir(folder)).where("malware_name = 'DDoS' AND timestamp IS NOT NULL")
    spans = defaultdict(lambda: (Counter(), set(), set(), set()))
    for r in ddos.select("timestamp", "source_ip", "source_port", "destination_ip").collect():
        for later in range(24):
            flows, *seen = spans[r.timestamp.replace(minute=0, second=0) + dt.timedelta(hours=later)]
            flows["n"] += 1
            for values, value in zip(seen, (r.source_ip, (r.source_ip, r.source_port), r.destination_ip), strict=True):
                if value is not None and not (isinstance(value, tuple) and None in value):
                    values.add(value)
    found = {r.hour: r for r in queries.rolling_attack_reach(spark, data_dir(folder)).collect()}
    assert found.keys() == spans.keys()
    for hour, (flows, *seen) in spans.items():
        assert found[hour].flows == flows["n"]
        for got, exact in zip(found[hour][2:], map(len, seen), strict=True):
            assert abs(got - exact) <= 0.05 * exact


def test_reach_between_two_hours(spark):
    rows = [(START + dt.timedelta(minutes=20 * i), "DDoS", f"s{i % 5}", i % 7, "t") for i in range(30)]
    hourly = reach.hourly_reach(spark.createDataFrame(rows, "timestamp timestamp_ntz, malware_name string, source_ip string, source_port int, destination_ip string"))
    assert tuple(reach.reach_between(hourly, "2020-05-01 01:00:00", "2020-05-01 03:00:00").first()) == (6, 5, 6, 1)
    assert reach.reach_between(hourly, "2021-01-01 00:00:00", "2021-01-02 00:00:00").first().flows == 0


# ---------------------------------------------------------------- groups


def modularity(links: dict, group: dict) -> float:
    total, degree = sum(links.values()), Counter()
    for pair, n in links.items():
        for end in pair:
            degree[group[end]] += n
    return sum(n for (a, b), n in links.items() if group[a] == group[b]) / total - sum((d / 2 / total) ** 2 for d in degree.values())


def one_by_one(links: dict) -> dict:
    """Each address in turn joins the group in which modularity is highest, until none moves."""
    total, near = sum(links.values()), defaultdict(Counter)
    for (a, b), n in links.items():
        near[a][b] += n
        near[b][a] += n
    size = {a: sum(near[a].values()) for a in near}
    group, weight, moved = {a: a for a in near}, Counter(size), True
    while moved:
        moved = False
        for a in sorted(near):
            weight[group[a]] -= size[a]
            towards = Counter({group[a]: 0, ("alone", a): 0})
            for b, n in near[a].items():
                towards[group[b]] += n
            worth = {g: n - size[a] * weight[g] / 2 / total for g, n in towards.items()}
            best = max(worth, key=lambda g: worth[g])
            if worth[best] > worth[group[a]] + 1e-9:
                group[a], moved = best, True
            weight[group[a]] += size[a]
    return group


def check_groups(df) -> None:
    links = Counter(tuple(sorted(r)) for r in df.select("source_ip", "destination_ip").dropna().collect() if r[0] != r[1])
    found = clusters.address_groups(df).collect()
    group, flows = {r.address: r.group_name for r in found}, {r.address: r.flows for r in found}
    assert len(found) == len(group) and flows == Counter(end for pair in links.elements() for end in pair)
    members = defaultdict(list)
    for address, name in group.items():
        members[name].append(address)
    assert all(name == min(own) for name, own in members.items())
    if links:
        assert modularity(links, group) >= 0.9 * modularity(links, one_by_one(links))


def test_groups_are_as_good_as_moving_one_by_one(spark):
    draw = random.Random(2)
    own = lambda i: f"d{i // 12}-{draw.randrange(12)}"
    rows = [(own(i), own(i) if draw.random() < 0.8 else own(draw.randrange(96))) for i in range(96) for _ in range(20)]
    schema = "source_ip string, destination_ip string"
    check_groups(spark.createDataFrame([*rows, (None, "x"), ("lonely", "lonely")], schema))
    check_groups(spark.createDataFrame([("a", "a"), (None, "b")], schema))
    check_groups(series.malicious(queries.ddos_ip(spark, data_dir("sf0.01"))))


# ---------------------------------------------------------------- headers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reordered_fields_change_no_row(spark, folder):
    lines = queries.read_table(spark, data_dir(folder), "conn_log_lines").where("file_path LIKE '%conn.log.labeled' OR file_path LIKE '%/conn.log'")
    usual = flows_by_header(lines)
    labelled = usual.where("file_path LIKE '%conn.log.labeled'").drop("file_path", "line_no")
    want = queries.flows(spark, data_dir(folder))
    assert labelled.count() == want.count() and labelled.exceptAll(want).count() == 0

    def turned(line: str) -> str:
        head, tab, fields = line.partition("\t") if line.startswith("#fields\t") else ("", "", line)
        cells = fields.split("\t")
        return line if line.startswith("#") and not tab or not line else head + tab + "\t".join([*(cells + [""] * 22)[:22][::-1]])

    rows = [(r.file_path, r.line_no, turned(r.line)) for r in lines.collect()]
    reordered = flows_by_header(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    assert reordered.count() == usual.count() and reordered.exceptAll(usual).count() == 0


def test_nearest_header_counts(spark):
    lines = ["1.5\tC1", "#fields\tuid\tother\tts\tuid\tlabel extra  detailed-label", "C2\tx\t2.5\tC9\tbenign  a -  ", "#fields\tts", "3.5\tC3", "", "4"]
    df = spark.createDataFrame([("a/conn.log", i, line) for i, line in enumerate(lines, 1)] + [("a/dns.log", 1, "9\tx")], "file_path string, line_no long, line string")
    found = [(r.line_no, r.timestamp.second, r.connection_uid, r.label, r.malware_name) for r in flows_by_header(df).orderBy("line_no").collect()]
    assert found == [(1, 1, "C1", None, None), (3, 2, "C2", "Benign", "Benign"), (5, 3, None, None, None), (7, 4, None, None, None)]
    assert len(FIELD_NAMES) == 20


def test_carriage_return_stays_in_its_value(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/conn.log.labeled", "w", newline="") as f:
        f.write(flow_line(uid="C\r1", trailer="-   Malicious   DDoS") + "\n" + flow_line(uid="C2") + "\n")
    assert sorted(r.connection_uid for r in parse_flows(read_log_tree(spark, f"{scratch}/logs")).collect()) == ["C\r1", "C2"]
    stream = streaming.log_line_stream(spark, f"{scratch}/logs")
    streaming.start_flow_ingest(stream, f"{scratch}/out", f"{scratch}/check", {"availableNow": True}).awaitTermination()
    assert sorted(r.connection_uid for r in streaming.read_flow_table(spark, f"{scratch}/out").collect()) == ["C\r1", "C2"]


# ---------------------------------------------------------------- alerts


def floods(flows: list[tuple[str, int, int]]) -> list[tuple]:
    """All floods by walking through every minute: (address, first minute, last minute, flows, peak, bytes)."""
    found = []
    for address in {a for a, *_ in flows}:
        n, size = Counter(), Counter()
        for a, minute, orig_bytes in flows:
            if a == address:
                n[minute] += 1
                size[minute] += orig_bytes
        open_level = None
        for minute in range(max(n) + 2):
            if n[minute] < 20:
                open_level = None
                continue
            before = sum(n[m] for m in range(minute - 60, minute)) / 60
            if open_level is not None and n[minute] < 10 * open_level:
                open_level = None
            if open_level is None:
                if n[minute] < 10 * before:
                    continue
                open_level = before
                found.append([address, minute, minute, 0, 0, 0])
            last = found[-1]
            last[2:] = [minute, last[3] + n[minute], max(last[4], n[minute]), last[5] + size[minute]]
    return sorted(map(tuple, found))


def test_alerts_follow_arriving_files(spark, scratch, monkeypatch):
    """Made-up floods over quiet traffic; their flows arrive in mixed order over several batches."""
    monkeypatch.setattr("attackscope.streaming.jobs.write_partial.__defaults__", (3,))
    draw, flows = random.Random(1), []
    for address, level in (("10.0.0.1", 1), ("10.0.0.2", 3), ("10.0.0.3", 0)):
        for minute in range(200):
            flood = {70: 25, 71: 40, 72: 31, 73: 19, 74: 300, 75: 400, 150: 60}.get(minute, 0)
            flows += [(address, minute, draw.randrange(9)) for _ in range(level + flood)]
    draw.shuffle(flows)
    seen = []
    for part in range(5):
        os.makedirs(f"{scratch}/in/{part}")
        with open(f"{scratch}/in/{part}/conn.log.labeled", "w") as f:
            for address, minute, size in flows[part::5] if part < 4 else flows[4::5]:
                time = (START - dt.datetime(1970, 1, 1)).total_seconds() + 60 * minute + draw.randrange(60)
                f.write(flow_line(ts=f"{time:.1f}", dst=address, orig_bytes=str(size)) + "\n")
        lines = streaming.log_line_stream(spark, f"{scratch}/in")
        streaming.start_attack_alerts(lines, f"{scratch}/out", f"{scratch}/check", {"availableNow": True}).awaitTermination()
        at = lambda t: int((t - START).total_seconds() // 60)
        rows = streaming.read_attack_alerts(spark, f"{scratch}/out").collect()
        seen.append(sorted((r[0], at(r[1]), at(r[2]), *r[3:]) for r in rows))
        assert seen[-1] == floods([f for other in range(part + 1) for f in flows[other::5]])
    assert seen[0] and seen[0] != seen[-1]
    assert os.path.isdir(f"{scratch}/out/minutes/merged=2")
