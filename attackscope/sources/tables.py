"""Stored tables and the shared work folder.

Intermediate and final tables are written under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. Writing a table
there (and reading it back) also cuts the lineage of long jobs, so a lost
executor costs one stage, not the whole pipeline.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` as the session names it.

    The folder also becomes the context's checkpoint folder if it is not one
    yet. Only a local session without the setting gets a fresh temporary
    folder (set as its checkpoint folder, so later calls agree); a cluster
    session without it is an error, because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="attackscope-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite a Parquet table at ``path``, register it as ``name`` and read it back."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.read.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared work folder and read it back.

    Unlike a checkpoint, the result has a known size, by which Spark picks the
    right join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
