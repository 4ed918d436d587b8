"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack.

Each stage reads what the stage before it kept, written as Parquet to the
shared work folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.llm import decontamination, near_duplicates, packing, quality_rules, repeated_words
from attackscope.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or earlier text of the same one, already has."""
    cut = repeated_words.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.keep_clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences, with the token ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
