"""Polynomial trend of originator bytes over time, fitted by least squares in one pass.

The normal equations of a degree-d fit need only the sums of x^0..x^2d and
x^0..x^d * y, so each task adds up its rows and only ``3d + 3`` numbers per
group leave it. Time is rescaled to [0, 1] per group first, which keeps the
system well conditioned. The small solve runs per group in pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.constants import TimeWindow
from attackscope.functions import ntz
from attackscope.operators.profile import within
from attackscope.operators.series import labelled
from attackscope.sources.tables import work_root

TREND_DEGREE = 3


def _trend_schema(degree: int) -> str:
    coefficients = ", ".join(f"c{k} double" for k in range(degree + 1))
    return (
        "label int, flows bigint, t_start timestamp_ntz, t_end timestamp_ntz, "
        f"{coefficients}, rmse double"
    )


def bytes_trend(df: DataFrame, degree: int = TREND_DEGREE, window: TimeWindow | None = None) -> DataFrame:
    """Per label, the least-squares polynomial of ``orig_bytes`` over time.

    One row per label with ``c0..c<degree>``: ``orig_bytes ~ sum(c_k * x^k)``
    where ``x = (timestamp - t_start) / (t_end - t_start)`` runs from 0 to 1
    (0 throughout when all rows share one second), plus the number of
    flows and the root-mean-square residual. Rows need a timestamp and a
    label of 0 or 1.
    """
    rows = labelled(within(df, window)).where(F.col("timestamp").isNotNull())
    bytes_sent = F.col("orig_bytes").cast("double")
    work_root(df.sparkSession)
    # Sums per second are all that the fit needs, so the rows are read once.
    seconds = (
        rows.groupBy("label", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(bytes_sent).alias("y"), F.sum(bytes_sent * bytes_sent).alias("yy"))
        .withColumn("s", F.timestamp_diff("SECOND", ntz("1970-01-01 00:00:00"), F.col("timestamp")))
        .checkpoint(eager=True)
    )
    spans = seconds.groupBy("label").agg(
        F.min("s").alias("s0"), F.max("s").alias("s1"), F.min("timestamp").alias("t_start"), F.max("timestamp").alias("t_end")
    )
    # One row per label: a broadcast of a table bounded by the label set.
    scaled = seconds.join(F.broadcast(spans), "label").select(
        "label",
        "t_start",
        "t_end",
        F.when(F.col("s1") > F.col("s0"), (F.col("s") - F.col("s0")) / (F.col("s1") - F.col("s0")))
        .otherwise(F.lit(0.0))
        .alias("x"),
        "n",
        "y",
        "yy",
    )
    sums = scaled.groupBy("label", "t_start", "t_end").agg(
        F.sum("n").alias("flows"),
        *[F.sum(F.pow(F.col("x"), k) * F.col("n")).alias(f"sx{k}") for k in range(2 * degree + 1)],
        *[F.sum(F.pow(F.col("x"), k) * F.col("y")).alias(f"sxy{k}") for k in range(degree + 1)],
        F.sum("yy").alias("syy"),
    )

    def solve(groups: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in groups.iterrows():
            xtx = np.array([[g[f"sx{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
            xty = np.array([g[f"sxy{i}"] for i in range(degree + 1)], dtype=float)
            beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
            sse = float(g["syy"] - 2.0 * beta @ xty + beta @ xtx @ beta)
            row = {"label": int(g["label"]), "flows": int(g["flows"]), "t_start": g["t_start"], "t_end": g["t_end"]}
            row.update({f"c{k}": float(beta[k]) for k in range(degree + 1)})
            row["rmse"] = float(np.sqrt(max(sse, 0.0) / g["flows"]))
            out.append(row)
        columns = ["label", "flows", "t_start", "t_end", *[f"c{k}" for k in range(degree + 1)], "rmse"]
        return pd.DataFrame(out, columns=columns)

    return sums.groupBy("label").applyInPandas(solve, _trend_schema(degree))
