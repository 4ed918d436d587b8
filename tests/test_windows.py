"""Attack-window detection and what is tagged by it, on small made-up traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from attackscope.constants import VOLUME_METRICS
from attackscope.functions.values import whole_number_or_zero
from attackscope.operators.clean import parse_flows
from attackscope.operators.windows import attack_windows, band_shift, window_minutes

NOON = dt.datetime(2020, 5, 1, 12)
FLOWS = "timestamp timestamp_ntz, malware_name string, orig_bytes bigint, file_path string"


def traffic(spark, *parts):
    """Each part: (first second, seconds, step between them, flows in each)."""
    rows = spark.createDataFrame([], FLOWS).union(spark.sql("SELECT CAST(NULL AS timestamp_ntz), 'DDoS', 1L, 'a'"))
    for start, n, step, each in parts:
        flows = spark.range(0, (n + step - 1) // step * each).select(F.timestamp_add("SECOND", F.floor(F.col("id") / each) * step, F.lit(start).cast("timestamp_ntz")))
        rows = rows.union(flows.select("*", F.lit("DDoS"), F.lit(1).cast("bigint"), F.lit("a")))
    return rows


def bounds(found):
    return sorted((r.window_start, r.window_end) for r in found.collect())


def test_short_burst_over_quiet_traffic(spark):
    burst = NOON + dt.timedelta(hours=3, seconds=50)
    for hours in (4, 60):
        found = attack_windows(traffic(spark, (NOON, hours * 3600, 120, 1), (burst, 16, 1, 60)))
        assert bounds(found) == [(burst, burst + dt.timedelta(seconds=15))]


def test_small_attack_beside_a_large_one(spark):
    small = (NOON, 1800, 1, 5)
    large = (NOON + dt.timedelta(hours=8), 3600, 1, 278)
    quiet = (NOON - dt.timedelta(hours=9), 26 * 3600, 600, 1)
    ends = [(start, start + dt.timedelta(seconds=n - 1)) for start, n, *_ in (small, large)]
    for parts, want in (((small, quiet), ends[:1]), ((small, large, quiet), ends), ((small, large), ends)):
        assert bounds(attack_windows(traffic(spark, *parts))) == want


def test_flood_of_most_of_a_day(spark):
    morning = NOON.replace(hour=3)
    for hours in (11, 14, 21):
        flood = (morning, hours * 3600, 1, 2)
        for rest in ([], [(NOON.replace(hour=0), 24 * 3600 - 1, 240, 1)]):
            assert bounds(attack_windows(traffic(spark, flood, *rest))) == [(morning, morning + dt.timedelta(seconds=hours * 3600 - 1))]


def test_peak_is_reported_beside_the_whole_attack(spark):
    peak = NOON + dt.timedelta(minutes=20)
    found = attack_windows(traffic(spark, (NOON, 3600, 1, 10), (peak, 20, 1, 300))).first()
    last = dt.timedelta(seconds=1)
    assert (found.window_start, found.window_end, found.flows) == (NOON, NOON + dt.timedelta(hours=1) - last, 42_000)
    assert (found.burst_start, found.burst_end, found.burst_flows) == (peak, peak + dt.timedelta(seconds=20) - last, 6_200)


def test_capture_of_nothing_but_a_flood_is_one_window(spark):
    flood = (NOON, 200, 1, 20)
    whole = [(NOON, NOON + dt.timedelta(seconds=199))]
    assert bounds(attack_windows(traffic(spark, flood))) == whole
    assert bounds(attack_windows(traffic(spark, flood, (dt.datetime(1970, 1, 1), 1, 1, 1)))) == whole
    assert attack_windows(traffic(spark)).count() == 0


def test_each_file_has_its_own_windows(spark):
    later = NOON + dt.timedelta(hours=5)
    both = traffic(spark, (NOON, 30, 1, 9)).union(traffic(spark, (later, 30, 1, 9)).withColumn("file_path", F.lit("b")))
    found = {r.file_path: r.window_start for r in attack_windows(both, key="file_path").collect()}
    assert found == {"a": NOON, "b": later}


def test_flows_without_a_timestamp_count_as_outside(spark):
    flows = traffic(spark, (NOON, 60, 1, 5))
    volume = flows.select("timestamp", "malware_name", F.lit("Malicious").alias("label"), *(F.lit(3).cast("bigint").alias(m) for m in VOLUME_METRICS))
    shift = band_shift(volume, window_minutes(attack_windows(flows)))
    totals = shift.groupBy("metric").agg(F.sum("inside_flows"), F.sum("outside_flows")).collect()
    assert len(totals) == len(VOLUME_METRICS) and {tuple(t)[1:] for t in totals} == {(300, 1)}


def test_cleaning_of_odd_values(spark):
    line = "\t".join(["1588334400.5", *["-"] * 19, "-   Malicious   "])
    zoned = parse_flows(spark.createDataFrame([("f", line)], "file_path string, line string"), zone="America/New_York").first()
    assert (zoned.label, zoned.malware_name, zoned.timestamp) == ("Malicious", None, NOON - dt.timedelta(hours=4))
    sizes = spark.createDataFrame([("1.9999999",), ("7.0",)], "t string").select(whole_number_or_zero(F.col("t")))
    assert [r[0] for r in sizes.collect()] == [1, 7]
