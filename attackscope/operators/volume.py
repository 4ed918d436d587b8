"""Traffic volume: benign baseline cuts, per-flow bands and per-family band counts.

The cuts of all six metrics come from one aggregate over the benign
baseline, and one broadcast of that single row bands every flow, so the
whole band report costs two scans of the flows, whatever the number of
metrics.

Approximate cuts use Spark's mergeable quantile sketch (``percentile_approx``).
Exact cuts use a radix selection over per-value counts: each step ranks at
most 2^21 buckets of one metric, so no task ever holds all distinct values
of a metric, as a sorting percentile aggregate would.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attackscope.constants import (
    BAND_PROBABILITIES,
    BAND_RELATIVE_ERROR,
    BANDS,
    HIGH_VOLUME_COLUMNS,
    VOLUME_METRICS,
)
from attackscope.functions import band_column, band_count_column, band_from_name, band_of, metric_from_name
from attackscope.sources.tables import work_root

# Bits resolved per level of the exact selection: a level ranks at most
# 2^21 buckets of one metric and probability.
_RADIX_BITS = 21


def quantile_name(p: float) -> str:
    """Column name of a cut, e.g. ``q25`` for 0.25."""
    return f"q{round(p * 100):02d}"


def volume_metrics(flows: DataFrame, metrics: Sequence[str] = VOLUME_METRICS, extra: Sequence[str] = ()) -> DataFrame:
    """The volume metrics with null taken as 0, plus ``label``, ``malware_name`` and any ``extra`` columns."""
    filled = [F.coalesce(F.col(m).cast("bigint"), F.lit(0).cast("bigint")).alias(m) for m in metrics]
    return flows.select(*filled, "label", "malware_name", *extra)


def benign_baseline(volume: DataFrame) -> DataFrame:
    """Rows whose label, lower-cased, is not ``malicious``; null labels drop out."""
    return volume.where(F.lower(F.col("label")) != F.lit("malicious"))


def _metric_list(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per metric name, in the given order."""
    names = F.array(*[F.struct(F.lit(i).alias("metric_order"), F.lit(m).alias("metric")) for i, m in enumerate(metrics)])
    return df.sparkSession.range(1).select(F.explode(names).alias("m")).select("m.*")


def approx_quantiles(
    baseline: DataFrame,
    metrics: Sequence[str] = VOLUME_METRICS,
    probabilities: Sequence[float] = BAND_PROBABILITIES,
    relative_error: float = BAND_RELATIVE_ERROR,
) -> DataFrame:
    """Approximate cuts of every metric from one aggregate over the baseline.

    One row per metric: ``metric, baseline_rows, q25, q75, q95`` (for the
    default probabilities). Each cut is an observed value whose rank is
    within ``relative_error * n`` of the target; all null on an empty
    baseline.
    """
    accuracy = max(1, math.ceil(1.0 / relative_error))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    row = baseline.agg(
        F.count(F.lit(1)).alias("baseline_rows"),
        *[F.percentile_approx(F.col(m), probs, accuracy).alias(m) for m in metrics],
    )
    per_metric = F.array(
        *[
            F.struct(
                F.lit(i).alias("metric_order"),
                F.lit(m).alias("metric"),
                *[F.col(m)[j].cast("bigint").alias(quantile_name(p)) for j, p in enumerate(probabilities)],
            )
            for i, m in enumerate(metrics)
        ]
    )
    return (
        row.select("baseline_rows", F.explode(per_metric).alias("m"))
        .select("m.metric", "baseline_rows", *[f"m.{quantile_name(p)}" for p in probabilities])
    )


def exact_quantiles(
    baseline: DataFrame,
    metrics: Sequence[str] = VOLUME_METRICS,
    probabilities: Sequence[float] = BAND_PROBABILITIES,
) -> DataFrame:
    """Exact cuts: the smallest value v with at least ``p * n`` baseline values at most v.

    Same shape as :func:`approx_quantiles`; null cuts on an empty baseline.
    Works on counts per distinct value (computed once, with a checkpoint in
    the session's checkpoint folder), then narrows each target rank down
    through levels of value buckets (21 bits of the value per level),
    ranking at most 2^21 buckets per metric and probability at each level.
    The number of levels follows from the largest magnitude, read from the
    one-row-per-metric totals.
    """
    long = baseline.unpivot([], list(metrics), "metric", "value")
    work_root(baseline.sparkSession)
    # One row per metric and distinct value; every level reads it, so it is
    # checkpointed once to the shared folder instead of re-reading the input.
    counts = (
        long.groupBy("metric", F.col("value").cast("bigint").alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .checkpoint(eager=True)
    )
    totals = counts.groupBy("metric").agg(
        F.sum("cnt").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    # One row per metric: the value range decides how many levels are needed.
    bounds = totals.select("low", "high").collect()
    bits = 1 + max((abs(v).bit_length() for row in bounds for v in row if v is not None), default=0)
    shifts = [_RADIX_BITS * i for i in reversed(range(max(1, math.ceil(bits / _RADIX_BITS))))]
    probs = baseline.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(Decimal(str(p))).cast("decimal(20,10)") for p in probabilities])).alias("p")
    )
    # The target rank: at least p * n values at or below the cut (at least 1).
    targets = totals.crossJoin(probs).select(
        "metric",
        "p",
        F.greatest(F.ceil(F.col("p") * F.col("n")).cast("bigint"), F.lit(1).cast("bigint")).alias("need"),
        F.lit(0).cast("bigint").alias("before"),
        F.lit(None).cast("bigint").alias("prefix"),
    )
    previous_shift = None
    for shift in shifts:
        targets = _select_bucket(counts, targets, shift, previous_shift)
        previous_shift = shift
    cuts = targets.groupBy("metric").agg(
        *[F.max(F.when(F.col("p") == F.lit(Decimal(str(p))), F.col("prefix"))).alias(quantile_name(p)) for p in probabilities]
    )
    return (
        _metric_list(baseline, metrics)
        .join(totals, "metric", "left")
        .join(cuts, "metric", "left")
        .orderBy("metric_order")
        .select(
            "metric",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("baseline_rows"),
            *[quantile_name(p) for p in probabilities],
        )
    )


def _select_bucket(counts: DataFrame, targets: DataFrame, shift: int, previous_shift: int | None) -> DataFrame:
    """One radix step: per target, the first bucket of ``value >> shift`` that reaches the rank.

    ``targets`` holds at most one row per metric and probability, so joining
    it to the counts is a broadcast of a table whose size is fixed by the
    parameters.
    """
    joined = counts.join(F.broadcast(targets), "metric")
    if previous_shift is not None:
        joined = joined.where(F.shiftright(F.col("value"), previous_shift) == F.col("prefix"))
    buckets = joined.groupBy("metric", "p", "need", "before", F.shiftright(F.col("value"), shift).alias("key")).agg(
        F.sum("cnt").alias("c")
    )
    running = Window.partitionBy("metric", "p").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.withColumn("cum", F.col("before") + F.sum("c").over(running))
    first = (
        ranked.where(F.col("cum") >= F.col("need"))
        .groupBy("metric", "p", "need")
        .agg(F.min(F.struct(F.col("key"), (F.col("cum") - F.col("c")).alias("before"))).alias("hit"))
    )
    return first.select("metric", "p", "need", F.col("hit.before").alias("before"), F.col("hit.key").alias("prefix"))


def baseline_quantiles(
    volume: DataFrame,
    metrics: Sequence[str] = VOLUME_METRICS,
    probabilities: Sequence[float] = BAND_PROBABILITIES,
    relative_error: float = BAND_RELATIVE_ERROR,
) -> DataFrame:
    """Cuts over the benign baseline of ``volume``; ``relative_error=0`` gives exact cuts."""
    baseline = benign_baseline(volume)
    if relative_error == 0:
        return exact_quantiles(baseline, metrics, probabilities)
    return approx_quantiles(baseline, metrics, probabilities, relative_error)


def cuts_row(quantiles: DataFrame, metrics: Sequence[str] = VOLUME_METRICS, probabilities: Sequence[float] = BAND_PROBABILITIES) -> DataFrame:
    """The per-metric cuts as one row with columns ``<metric>_<q>``; always exactly one row."""
    return quantiles.agg(
        *[
            F.max(F.when(F.col("metric") == F.lit(m), F.col(quantile_name(p)))).alias(f"{m}_{quantile_name(p)}")
            for m in metrics
            for p in probabilities
        ]
    )


def assign_bands(volume: DataFrame, cuts: DataFrame, metrics: Sequence[str] = VOLUME_METRICS) -> DataFrame:
    """Adds ``<metric>_traffic_volume_category`` for every metric.

    ``cuts`` is the single row of :func:`cuts_row`; broadcasting one row
    costs the same at any scale. Bands use the default probabilities 0.25,
    0.75 and 0.95.
    """
    q25, q75, q95 = (quantile_name(p) for p in BAND_PROBABILITIES)
    banded = volume.crossJoin(F.broadcast(cuts))
    bands = [
        band_of(F.col(m), F.col(f"{m}_{q25}"), F.col(f"{m}_{q75}"), F.col(f"{m}_{q95}")).alias(band_column(m))
        for m in metrics
    ]
    return banded.select(*volume.columns, *bands)


def band_report(
    banded: DataFrame, metrics: Sequence[str] = VOLUME_METRICS, keys: Sequence[str] = ("malware_name",)
) -> DataFrame:
    """Per family (or other ``keys``), the flow count of every metric and band; empty cells are 0.

    One aggregate computes all 24 counts; partial aggregation on each task
    absorbs a family that holds a large share of the flows.
    """
    counts = [
        F.count_if(F.col(band_column(m)) == F.lit(b)).cast("bigint").alias(band_count_column(m, b))
        for m in metrics
        for b in BANDS
    ]
    return banded.groupBy(*keys).agg(*counts)


def band_volume(volume: DataFrame, relative_error: float = BAND_RELATIVE_ERROR, metrics: Sequence[str] = VOLUME_METRICS) -> DataFrame:
    """Bands of every row of a volume table (:func:`volume_metrics`), cut on its own benign baseline.

    ``volume`` is read twice, once for the cuts and once to band every row,
    so pass a stored table (or a cheap plan) rather than one that parses raw
    text.
    """
    cuts = cuts_row(baseline_quantiles(volume, metrics, BAND_PROBABILITIES, relative_error), metrics)
    return assign_bands(volume, cuts, metrics)


def band_flows(flows: DataFrame, relative_error: float = BAND_RELATIVE_ERROR, metrics: Sequence[str] = VOLUME_METRICS) -> DataFrame:
    """Every flow's zero-filled metrics, label, family and the band of each metric."""
    return band_volume(volume_metrics(flows, metrics), relative_error, metrics)


def volume_band_report(flows: DataFrame, relative_error: float = BAND_RELATIVE_ERROR) -> DataFrame:
    """The band report of a flow table: cuts from its benign baseline, counts per family."""
    return band_report(band_flows(flows, relative_error))


def flows_above_quantile(
    flows: DataFrame,
    metric: str = "orig_bytes",
    probability: float = 0.75,
    columns: Sequence[str] = HIGH_VOLUME_COLUMNS,
) -> DataFrame:
    """Flows (any label) whose non-null ``metric`` is strictly above the exact benign cut.

    The cut is computed from the data by :func:`exact_quantiles`; with an
    empty baseline no flow qualifies.
    """
    volume = volume_metrics(flows, [metric])
    cut = exact_quantiles(benign_baseline(volume), [metric], [probability]).select(
        F.col(quantile_name(probability)).alias("_cut")
    )
    return (
        flows.crossJoin(F.broadcast(cut))
        .where(F.col(metric).isNotNull() & (F.col(metric) > F.col("_cut")))
        .select(*columns)
    )


def volume_summary(volume: DataFrame, metrics: Sequence[str] = VOLUME_METRICS) -> DataFrame:
    """Per metric: ``rows, min, max, sum, mean`` of the zero-filled values.

    Sums are exact: they accumulate as ``decimal(38,0)`` and are null only if
    the total does not fit in 64 bits.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in metrics:
        aggs += [
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
            F.sum(F.col(m).cast("decimal(38,0)")).alias(f"{m}__sum"),
        ]
    row = volume.agg(*aggs)

    def stats(i: int, m: str) -> Column:
        total = F.col(f"{m}__sum")
        mean = F.when(F.col("rows") > 0, total.cast("double") / F.col("rows").cast("double"))
        return F.struct(
            F.lit(i).alias("metric_order"),
            F.lit(m).alias("metric"),
            F.col(f"{m}__min").cast("bigint").alias("min"),
            F.col(f"{m}__max").cast("bigint").alias("max"),
            total.try_cast("bigint").alias("sum"),
            mean.alias("mean"),
        )

    return row.select("rows", F.explode(F.array(*[stats(i, m) for i, m in enumerate(metrics)])).alias("s")).select(
        "s.metric", "rows", "s.min", "s.max", "s.sum", "s.mean"
    )


def volume_summary_by_family(volume: DataFrame, metrics: Sequence[str] = VOLUME_METRICS) -> DataFrame:
    """Per family and metric: ``rows, min, max, sum, mean`` of the zero-filled values.

    The metrics are unpivoted to one row per flow and metric, so a single
    grouped aggregate (partial on every task) covers all of them; sums are
    exact as in :func:`volume_summary`.
    """
    long = volume.unpivot(["malware_name"], list(metrics), "metric", "value")
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    rows = F.count(F.lit(1))
    return long.groupBy("malware_name", "metric").agg(
        rows.alias("rows"),
        F.min("value").cast("bigint").alias("min"),
        F.max("value").cast("bigint").alias("max"),
        total.try_cast("bigint").alias("sum"),
        (total.cast("double") / rows.cast("double")).alias("mean"),
    )


def band_report_long(report: DataFrame) -> DataFrame:
    """One row per family, metric and band from the wide band report, zeros kept.

    ``metric`` is the column name up to ``_category`` (``orig_bytes_traffic_volume``)
    and ``band`` the band it names.
    """
    count_columns = [c for c in report.columns if c != "malware_name"]
    long = report.unpivot(["malware_name"], count_columns, "column_name", "count")
    return long.select(
        "malware_name",
        metric_from_name(F.col("column_name")).alias("metric"),
        band_from_name(F.col("column_name")).alias("band"),
        F.col("count").cast("bigint").alias("count"),
    )
