"""Directed, flow-weighted graphs of malicious traffic: address pairs and port pairs.

Graphs are two DataFrames, ``edges(src, dst, count)`` and ``vertices(id)``.
The analysis is one hop deep (degrees and a hub), so it needs grouped
counts and equi-joins only; no graph library and no iteration. Degree
joins pair one row per vertex with one row per vertex, so a hub with a
third of the edges is a single row on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attackscope.constants import ENDPOINT_COLUMNS, GRAPH_SAMPLE_SIZE, TimeWindow
from attackscope.operators.series import in_events, malicious


def endpoint_pairs(df: DataFrame) -> DataFrame:
    """Distinct ``(source_ip, destination_ip)`` pairs; a null address is a value of its own."""
    return df.select("source_ip", "destination_ip").distinct()


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row: the number of non-null values of every column, named ``<column>_count``."""
    return df.agg(*[F.count(F.col(c)).alias(f"{c}_count") for c in df.columns])


def edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges ``(src, dst, count)`` weighted by rows, repeats included; pairs with a null end drop out.

    Self-loops are kept.
    """
    return (
        df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def event_edges(df: DataFrame, events: Sequence[TimeWindow]) -> DataFrame:
    """``event, graph, src, dst, flows, orig_bytes``: the address and port graphs of each event's malicious rows.

    Ends are text in both graphs; a row that lacks one gives no edge.
    """
    ends = {"address": ("source_ip", "destination_ip"), "port": ("source_port", "destination_port")}
    sides = (F.struct(F.lit(graph).alias("graph"), F.col(a).cast("string").alias("src"), F.col(b).cast("string").alias("dst")) for graph, (a, b) in ends.items())
    rows = malicious(in_events(df, events)).select("event", "orig_bytes", F.explode(F.array(*sides)).alias("e"))
    return (
        rows.where("e.src IS NOT NULL AND e.dst IS NOT NULL")
        .groupBy("event", "e.graph", "e.src", "e.dst")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("orig_bytes").cast("bigint").alias("orig_bytes"))
    )


def vertices(edge_df: DataFrame) -> DataFrame:
    """Every endpoint of some edge, once (a vertex seen on both sides is one vertex)."""
    return edge_df.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _degree(edge_df: DataFrame, side: str, name: str) -> DataFrame:
    # Edges are unique (src, dst) pairs, so counting edges per endpoint counts
    # distinct neighbours.
    return edge_df.groupBy(F.col(side).alias("id")).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edge_df: DataFrame) -> DataFrame:
    """Distinct successors of every vertex, unweighted; 0 for sinks."""
    return (
        vertices(edge_df)
        .join(_degree(edge_df, "src", "out_degree"), "id", "left")
        .select("id", F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"))
    )


def in_degrees(edge_df: DataFrame) -> DataFrame:
    """Distinct predecessors of every vertex, unweighted; 0 for sources."""
    return (
        vertices(edge_df)
        .join(_degree(edge_df, "dst", "in_degree"), "id", "left")
        .select("id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree"))
    )


def degrees(edge_df: DataFrame) -> DataFrame:
    """Out- and in-degree of every vertex; a self-loop counts in both."""
    return (
        vertices(edge_df)
        .join(_degree(edge_df, "src", "out_degree"), "id", "left")
        .join(_degree(edge_df, "dst", "in_degree"), "id", "left")
        .select(
            "id",
            F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )


def first_rows(df: DataFrame, n: int = GRAPH_SAMPLE_SIZE, columns=ENDPOINT_COLUMNS) -> DataFrame:
    """The first ``n`` rows in ``columns`` order (timestamp first), ascending with nulls first.

    A top-n per task and one merge (``TakeOrderedAndProject``): n rows move, not the table.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in columns]).limit(n)


def hub(edge_df: DataFrame) -> DataFrame:
    """One row: the ``dst`` of the smallest ``(src, dst)`` edge (null without edges).

    This is the node a circular drawing puts at its centre; it is not the
    busiest vertex.
    """
    return edge_df.agg(F.min(F.struct("src", "dst")).alias("e")).select(F.col("e.dst").alias("hub_port"))
