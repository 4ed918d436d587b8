"""Jobs with outputs that have no single exact answer, or that write files: checked by their properties."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import data_dir

from attackscope.operators import extracts, profile, trend
from attackscope.plans import queries

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    path = data_dir(FOLDER)
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_ports_within_five_percent(spark, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    exact = {r.source_ip: r.total_unique_ports for r in queries.unique_ports_all(spark, tables).collect()}
    approx = {r.source_ip: r.approx_unique_ports for r in queries.unique_ports_all_approx(spark, tables).collect()}
    assert set(exact) == set(approx)
    for ip, n in exact.items():
        if n == 0:
            assert approx[ip] == 0
        else:
            assert abs(approx[ip] - n) <= 0.05 * n


def test_trend_matches_numpy_least_squares(spark):
    # Made-up series: a cubic in time plus a wobble, for two labels.
    rows = []
    for label, scale in ((0, 1.0), (1, -3.0)):
        for s in range(0, 3600, 7):
            x = s / 3599
            y = 100 + scale * (50 * x - 20 * x**2 + 5 * x**3) + (s % 13)
            rows.append((f"2018-12-21 {23 - 1 + (s // 3600):02d}:{(s // 60) % 60:02d}:{s % 60:02d}", label, round(y)))
    df = spark.createDataFrame(rows, "ts string, label int, orig_bytes bigint").select(
        F.col("ts").cast("timestamp_ntz").alias("timestamp"), "label", "orig_bytes"
    )
    fitted = {r.label: r for r in trend.bytes_trend(df).collect()}
    for label in (0, 1):
        pts = [(r[0], r[2]) for r in rows if r[1] == label]
        secs = np.array([int(t[11:13]) * 3600 + int(t[14:16]) * 60 + int(t[17:19]) for t, _ in pts], dtype=float)
        x = (secs - secs.min()) / (secs.max() - secs.min())
        y = np.array([v for _, v in pts], dtype=float)
        expected = np.polynomial.polynomial.polyfit(x, y, 3)
        got = [fitted[label][f"c{k}"] for k in range(4)]
        assert np.allclose(got, expected, rtol=1e-6, atol=1e-6)
        assert fitted[label].flows == len(pts)


def test_trend_query_gives_one_row_per_label(spark, tables):
    rows = queries.bytes_trend_polynomial(spark, tables).collect()
    assert sorted(r.label for r in rows) == [0, 1]
    assert all(r.t_start <= r.t_end and r.rmse >= 0 for r in rows)


def test_clustered_table_is_partitioned_and_sorted(spark, tables):
    df = queries.cluster_endpoint_table(spark, tables)
    assert df.count() == queries.ddos_ip(spark, tables).count()
    root = df.inputFiles()[0].split("/event_date=")[0].replace("file:", "")
    parts = sorted(os.path.basename(p) for p in glob.glob(f"{root}/event_date=*"))
    assert parts and all(p.startswith("event_date=") for p in parts)
    for path in glob.glob(f"{root}/event_date=*/*.parquet"):
        t = pq.ParquetFile(path).read(columns=["timestamp", "source_ip"]).to_pylist()
        keys = [(r["timestamp"] is not None, r["timestamp"], r["source_ip"] or "") for r in t]
        assert keys == sorted(keys)
    plan = df.where(F.col("event_date") == F.lit("2018-12-21").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_loaded_tables_are_registered(spark, tables):
    queries.load_endpoint_extract(spark, tables)
    queries.load_state_extract(spark, tables)
    queries.attack_slice_table(spark, tables)
    assert spark.table("ddos_ip").count() == queries.ddos_ip(spark, tables).count()
    assert spark.table("ddos_conn").columns[-2:] == ["conn_state", "conn_history"]
    assert spark.table("ddos_attack_ip").count() > 0


def test_all_reports_writes_every_output(spark, tables):
    manifest = {r.report: r for r in queries.all_reports_from_logs(spark, tables).collect()}
    assert set(manifest) == {
        "flows",
        "family_counts",
        "traffic_volume_by_name",
        "traffic_volume_summary",
        "origin_bytes_high",
        "ddos_report",
        "ddos_report_conn",
        "ddos_ip",
        "ddos_conn",
    }
    assert manifest["flows"].rows == queries.flows(spark, tables).count()
    assert manifest["ddos_report"].rows == manifest["ddos_ip"].rows == manifest["ddos_conn"].rows
    assert manifest["family_counts"].rows == manifest["traffic_volume_by_name"].rows
    assert manifest["traffic_volume_summary"].rows == 6
    for r in manifest.values():
        assert os.path.isdir(r.path.replace("file:", ""))


def test_attack_profile_ranks_are_dense_and_bounded(spark, tables):
    df = queries.attack_profile_by_window(spark, tables)
    groups = df.groupBy("window_name", "dimension").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).collect()
    assert {(g.window_name, g.dimension) for g in groups} == {
        (w, d) for w in ("all", "attack_1", "attack_2") for d in ("history", "state", "source_ports")
    }
    assert all(g.n == g.top <= 20 for g in groups)
    top = profile.top_values(extracts.type_endpoint_rows(spark.read.parquet(f"{tables}/endpoint_rows.parquet")), "conn_history")
    assert [r.total_count for r in top.collect()] == [
        r["count"] for r in df.where("window_name = 'all' AND dimension = 'history'").orderBy("rank").collect()
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detected_windows_are_the_two_attacks(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    found = queries.attack_windows_detected(spark, path).orderBy("window_start").collect()
    assert len(found) == 2
    hour, (s2, e2) = found[0], found[1][:2]
    # The hour of the first attack and its burst, to a few seconds, and the whole of the second attack.
    assert dt.datetime(2018, 12, 21, 22, 59) <= hour.window_start <= dt.datetime(2018, 12, 21, 23, 1)
    assert dt.datetime(2018, 12, 21, 23, 59) <= hour.window_end <= dt.datetime(2018, 12, 22, 0, 1)
    s1, e1 = hour.burst_start, hour.burst_end
    near = dt.timedelta(seconds=3)
    assert abs(s1 - dt.datetime(2018, 12, 21, 23, 7, 55)) <= near and abs(e1 - dt.datetime(2018, 12, 21, 23, 8, 24)) <= near
    assert dt.datetime(2019, 1, 10, 13, 25) <= s2 <= dt.datetime(2019, 1, 10, 14, 0)
    assert dt.datetime(2019, 1, 10, 18, 0) <= e2 <= dt.datetime(2019, 1, 10, 18, 35)
