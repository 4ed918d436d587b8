"""Stream jobs give what the batch operators give, also after a restart or a repeated batch."""

from __future__ import annotations

import os

import pytest
from test_edge_cases import flow_line

from attackscope import streaming
from attackscope.operators.clean import parse_flows
from attackscope.operators.extracts import endpoint_extract, high_volume_flows
from attackscope.plans.jobs import ENDPOINT_REPORT_SCHEMA, HIGH_VOLUME_SCHEMA
from attackscope.sources.logs import read_log_tree
from attackscope.sources.reports import read_csv_report

ONCE = {"availableNow": True}


def _land(folder: str, capture: str, first: int) -> None:
    """A made-up capture of twelve flows, two a second, one of them without a time."""
    os.makedirs(f"{folder}/{capture}")
    with open(f"{folder}/{capture}/conn.log.labeled", "w") as f:
        for i in range(first, first + 12):
            trailer = "-   Malicious   DDoS" if i % 3 else "-   benign   -"
            ts = "-" if i == first else f"{1545433680 + i // 2}.5"
            f.write(flow_line(ts=ts, uid=f"C{i}", orig_bytes=str(10**10 * i), trailer=trailer) + "\n")


def _run(spark, start, base: str, **options) -> str:
    start(streaming.log_line_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/checkpoint", ONCE, **options).awaitTermination()
    return f"{base}/out"


@pytest.mark.parametrize(
    ("start", "batch", "schema"),
    [
        (streaming.start_endpoint_extract, endpoint_extract, ENDPOINT_REPORT_SCHEMA),
        (streaming.start_high_volume, high_volume_flows, HIGH_VOLUME_SCHEMA),
    ],
)
def test_row_streams_equal_the_batch_extracts(spark, scratch, start, batch, schema):
    for capture, first in (("a", 0), ("b", 12)):
        _land(f"{scratch}/landing", capture, first)
        out = _run(spark, start, scratch)
    got = read_csv_report(spark, out, schema)
    want = batch(parse_flows(read_log_tree(spark, f"{scratch}/landing"))).select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_repeated_batch_is_counted_once(spark, scratch):
    _land(f"{scratch}/landing", "a", 0)
    _run(spark, streaming.start_bytes_per_second, scratch)
    os.remove(f"{scratch}/checkpoint/commits/0")  # as if the job had died after writing, before its commit
    if os.path.exists(crc := f"{scratch}/checkpoint/commits/.0.crc"):
        os.remove(crc)
    _land(f"{scratch}/landing", "b", 12)
    counts = streaming.read_bytes_per_second(spark, _run(spark, streaming.start_bytes_per_second, scratch)).collect()
    assert sum(r.flows for r in counts) == 22
    assert sum(r.orig_bytes for r in counts) == 10**10 * (sum(range(24)) - 0 - 12)


def test_stream_times_are_in_the_given_zone(spark, scratch):
    _land(f"{scratch}/landing", "a", 0)
    table = _run(spark, streaming.start_flow_ingest, scratch, zone="Europe/Prague")
    hours = {r.timestamp.hour for r in streaming.read_flow_table(spark, table).where("timestamp is not null").collect()}
    assert hours == {0}  # 23:08 in UTC
