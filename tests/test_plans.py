"""Physical plans: filters reach the scan, top-k stays partial, no Python in the hot paths."""

from __future__ import annotations

import os
import re

import pytest
from support import data_dir

from attackscope.constants import ATTACK_1
from attackscope.operators import profile, volume
from attackscope.plans import queries

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    path = data_dir(FOLDER)
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def plan_of(df) -> str:
    """The formatted physical plan, with untruncated scan details."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_parse_is_one_codegen_stage_without_python(spark, tables):
    plan = plan_of(queries.flows(spark, tables))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StringEndsWith(file_path,conn.log.labeled)" in plan


def test_parse_splits_each_line_once(spark, tables):
    plan = plan_of(queries.flows(spark, tables))
    assert plan.count("split(line") == 1


def test_top_k_is_take_ordered(spark, tables):
    plan = plan_of(queries.top_histories_attack1(spark, tables))
    assert "TakeOrderedAndProject" in plan and "Arguments: 20," in plan
    assert "PushedFilters: [IsNotNull(malware_name)" in plan


def test_profile_ranks_are_limited_before_the_shuffle(spark, tables):
    plan = plan_of(queries.attack_profile_by_window(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_window_on_stored_table_prunes_partitions_and_pushes_time(spark, tables):
    stored = queries.cluster_endpoint_table(spark, tables)
    plan = plan_of(profile.top_values(stored, "conn_history", ATTACK_1))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "GreaterThanOrEqual(timestamp,2018-12-21T23:07:59)" in plan


def test_source_lookup_on_stored_table_pushes_day_time_and_source(spark, tables):
    stored = queries.cluster_endpoint_table(spark, tables)
    plan = plan_of(profile.source_histories(stored, "192.168.1.196", ATTACK_1))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "GreaterThanOrEqual(timestamp,2018-12-21T23:07:59)" in plan and "EqualTo(source_ip,192.168.1.196)" in plan


def test_band_report_reads_flows_twice_and_broadcasts_one_row(spark, tables):
    report = volume.volume_band_report(queries.flows(spark, tables))
    plan = plan_of(report)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 2
    assert "BroadcastNestedLoopJoin" in plan
    assert "percentile_approx" in plan


def test_unique_ports_partially_aggregates_each_source(spark, tables):
    plan = plan_of(queries.unique_ports_all(spark, tables))
    assert "partial_count(distinct source_port" in plan


def test_detected_windows_join_rows_by_minute_not_by_range(spark, tables):
    plan = plan_of(queries.attack_profile_detected_windows(spark, tables))
    joins = re.findall(r"^\(\d+\) (\w*Join\w*)", plan, re.MULTILINE)
    assert joins and "BroadcastNestedLoopJoin" not in joins
    assert "WindowGroupLimit" in plan
