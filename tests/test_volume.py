"""Band cuts: exact cuts against brute force, approximate cuts against their rank bounds."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st
from support import data_dir, duckdb_rows

from attackscope.constants import BANDS, VOLUME_METRICS
from attackscope.functions import band_count_column
from attackscope.operators import volume
from attackscope.plans import queries
from attackscope.plans.expected_sql import FLOWS_CTE, VOLUME_CTE, BASELINE_CTE, _with

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(data_dir(name))]
PROBS = (0.25, 0.75, 0.95)


def brute_force_cut(values, p):
    """Smallest v with at least p * n values at most v."""
    ordered = sorted(values)
    need = max(1, math.ceil(round(p * len(ordered), 9)))
    return ordered[need - 1]


def _vol(spark, values):
    return spark.createDataFrame([(v, "Benign", "x") for v in values], "orig_bytes bigint, label string, malware_name string")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(min_value=-5, max_value=40),
            st.integers(min_value=-(2**62), max_value=2**62),
            st.sampled_from([0, 2**21 - 1, 2**21, 2**42 - 1, 2**42, -(2**42)]),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_exact_cuts_equal_brute_force(spark, values):
    got = volume.exact_quantiles(_vol(spark, values), ["orig_bytes"], PROBS).collect()[0]
    assert got.baseline_rows == len(values)
    assert (got.q25, got.q75, got.q95) == tuple(brute_force_cut(values, p) for p in PROBS)


def test_exact_cuts_with_many_repeats(spark):
    rng = random.Random(7)
    values = [rng.choice([0, 0, 0, 1, 5, 5, 10**9, 2**40]) for _ in range(2000)]
    got = volume.exact_quantiles(_vol(spark, values), ["orig_bytes"], PROBS).collect()[0]
    assert (got.q25, got.q75, got.q95) == tuple(brute_force_cut(values, p) for p in PROBS)


def _baseline_values(folder: str) -> dict[str, list[int]]:
    sql = _with(FLOWS_CTE, VOLUME_CTE, BASELINE_CTE) + "SELECT " + ", ".join(VOLUME_METRICS) + " FROM baseline"
    _, rows = duckdb_rows(sql, folder)
    return {m: sorted(r[i] for r in rows) for i, m in enumerate(VOLUME_METRICS)}


def acceptable(sorted_values, p, cut, error=0.01) -> bool:
    n = len(sorted_values)
    below = sum(1 for v in sorted_values if v < cut)
    at_or_below = sum(1 for v in sorted_values if v <= cut)
    return cut in sorted_values and below <= (p + error) * n and at_or_below >= (p - error) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_cuts_are_within_rank_error(spark, folder):
    path = data_dir(folder)
    values = _baseline_values(path)
    cuts = {r.metric: r for r in queries.baseline_quantiles(spark, path).collect()}
    assert list(cuts) == list(VOLUME_METRICS)
    for metric, row in cuts.items():
        assert row.baseline_rows == len(values[metric])
        assert row.q25 <= row.q75 <= row.q95
        for p, cut in zip(PROBS, (row.q25, row.q75, row.q95)):
            assert acceptable(values[metric], p, cut), (metric, p, cut)


@pytest.mark.parametrize("folder", FOLDERS)
def test_band_report_follows_its_cuts(spark, folder):
    """Every metric's four counts add up to the family's flows, and match the per-flow bands."""
    path = data_dir(folder)
    per_flow = queries.volume_bands_per_flow(spark, path)
    report = {r.malware_name: r for r in queries.volume_band_report(spark, path).collect()}
    flows_per_family = {r.malware_name: r["count"] for r in per_flow.groupBy("malware_name").count().collect()}
    assert set(report) == set(flows_per_family)
    for family, row in report.items():
        for m in VOLUME_METRICS:
            assert sum(row[band_count_column(m, b)] for b in BANDS) == flows_per_family[family]
    order = {b: i for i, b in enumerate(BANDS)}
    for m in VOLUME_METRICS:
        band = f"{m}_traffic_volume_category"
        spans = per_flow.groupBy(band).agg(F.min(m).alias("lo"), F.max(m).alias("hi")).collect()
        spans = sorted(spans, key=lambda r: order[r[band]])
        # Bands are contiguous, ordered value ranges, as cuts make them.
        assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
        counts = per_flow.groupBy("malware_name", band).count().collect()
        for r in counts:
            assert report[r.malware_name][band_count_column(m, r[band])] == r["count"]
