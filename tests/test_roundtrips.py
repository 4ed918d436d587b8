"""File round trips and invariance: what is written reads back the same, partitioning changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import data_dir, normalized_rows

from attackscope.functions import epoch_to_timestamp
from attackscope.operators import extracts, graph, profile, series, volume
from attackscope.operators.clean import parse_flows
from attackscope.plans import jobs, queries
from attackscope.sources import logs
from attackscope.sources.logs import conn_log_lines, union_captures
from attackscope.sources.reports import read_csv_report, write_csv_report

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    path = data_dir(FOLDER)
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_exported_extract_loads_into_the_typed_table(spark, tables, scratch):
    flows = queries.flows(spark, tables)
    jobs.write_endpoint_extract(flows, f"{scratch}/ddos_report")
    loaded = jobs.load_extract_csv(spark, f"{scratch}/ddos_report", "endpoint", f"{scratch}/ddos_ip")
    expected = extracts.endpoint_extract(flows).select(
        "timestamp",
        F.when(F.lower("label") == "benign", 0).when(F.lower("label") == "malicious", 1).alias("label"),
        "malware_name",
        F.coalesce("orig_bytes", F.lit(0).cast("bigint")).alias("orig_bytes"),
        "source_ip",
        "source_port",
        "destination_ip",
        "destination_port",
        F.coalesce(F.col("conn_duration").cast("decimal(15,6)"), F.lit(0).cast("decimal(15,6)")).alias("conn_duration"),
        F.coalesce("conn_history", F.lit("NONE")).alias("conn_history"),
    )
    assert normalized_rows(loaded.collect()) == normalized_rows(expected.collect())


def test_state_extract_round_trip_keeps_history_and_state_apart(spark, tables, scratch):
    flows = queries.flows(spark, tables)
    jobs.write_state_extract(flows, f"{scratch}/ddos_report_conn")
    loaded = jobs.load_extract_csv(spark, f"{scratch}/ddos_report_conn", "state", f"{scratch}/ddos_conn")
    pairs = loaded.groupBy("conn_state", "conn_history").count()
    expected = (
        extracts.state_extract(flows)
        .select(F.coalesce("conn_state", F.lit("NONE")).alias("conn_state"), F.coalesce("conn_history", F.lit("NONE")).alias("conn_history"))
        .groupBy("conn_state", "conn_history")
        .count()
    )
    assert normalized_rows(pairs.collect()) == normalized_rows(expected.collect())


def _results(spark, lines, endpoint_rows):
    flows = parse_flows(conn_log_lines(lines))
    ddos_ip = extracts.type_endpoint_rows(endpoint_rows)
    return {
        "families": jobs.family_counts(flows),
        "bands": volume.volume_band_report(flows, relative_error=0),
        "summary": volume.volume_summary(volume.volume_metrics(flows)),
        "histories": profile.top_values(ddos_ip, "conn_history", k=None),
        "ports": profile.unique_ports(ddos_ip),
        "edges": graph.edges(series.malicious(ddos_ip), "source_port", "destination_port"),
        "capped": series.capped_bytes_by_source(ddos_ip),
    }


def test_results_do_not_depend_on_partitioning(spark, tables):
    lines = spark.read.parquet(f"{tables}/conn_log_lines.parquet")
    rows = spark.read.parquet(f"{tables}/endpoint_rows.parquet")
    base = _results(spark, lines, rows)
    shuffled = _results(spark, lines.repartition(13), rows.repartition(5))
    for name in base:
        assert normalized_rows(base[name].collect()) == normalized_rows(shuffled[name].collect()), name


def test_union_of_captures_keeps_repeats(spark, tables):
    lines = spark.read.parquet(f"{tables}/conn_log_lines.parquet")
    both = union_captures(lines, lines)
    assert parse_flows(conn_log_lines(both)).count() == 2 * parse_flows(conn_log_lines(lines)).count()


def test_epoch_wall_time_in_another_zone(spark):
    df = spark.createDataFrame([("1545433695.5",)], "t string")
    row = df.select(
        epoch_to_timestamp(F.col("t")).alias("utc"), epoch_to_timestamp(F.col("t"), "America/New_York").alias("ny")
    ).first()
    assert str(row.utc) == "2018-12-21 23:08:15"
    assert str(row.ny) == "2018-12-21 18:08:15"


def test_line_numbers_with_a_split_size_in_units(spark, scratch):
    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.conn.log.labeled", "w") as f:
        f.write("#h\nx\ty\n\nz\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    try:
        numbered = sorted((r.line_no, r.line) for r in logs.read_log_tree(spark, scratch, with_line_numbers=True).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert numbered == [(1, "#h"), (2, "x\ty"), (3, ""), (4, "z")]


def test_a_carriage_return_stays_inside_its_value(spark, scratch):
    df = spark.createDataFrame([("S\rF", 1), ("plain", 2)], "conn_history string, n bigint")
    write_csv_report(df, f"{scratch}/report")
    assert sorted(map(tuple, read_csv_report(spark, f"{scratch}/report", "conn_history string, n bigint").collect())) == [("S\rF", 1), ("plain", 2)]
