"""Corpus preparation queries over a folder of tables (``documents``, ``labels``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attackscope.llm import (
    decontamination,
    filter_audit,
    language_mix,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    quality_score,
    repeated_bytes,
    repeated_words,
    sharding,
    web_archives,
)
from attackscope.llm.storage import stored
from attackscope.sources.tables import run_folder

#: Documents that score at least this much are predicted to be good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    scored = quality_score.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every tokenised piece of every document and its place in a training sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents mention, with how much of the notice was found."""
    return license_scan.license_notices(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-drop verdict of every document, by limits learnt per language and source."""
    verdicts = quality_rules.quality_verdicts(_table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from documents outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = language_mix.learn_languages(docs.where(~quality_score.held_out()))
    return language_mix.document_languages(docs, model).select("doc_id", quality_score.held_out().alias("held_out"), "lang_pred", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of the rest."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("_kept", F.lit("").cast("binary")), 256)
    return cut.select(
        "doc_id",
        F.col("_n_units").alias("n_bytes"),
        F.col("_n_removed").alias("n_removed"),
        F.col("_n_spans").alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and from which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        F.col("_n_hit").alias("n_hit"),
        F.size("_item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with nearly equal bytes in all shards."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    cut = repeated_words.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"), F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes, keeps and loses in every order of applying them, by language."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list what the archives hold, as read back."""
    archives = run_folder(spark, "web-archives")
    web_archives.write_archives(_table(spark, folder, "pages"), archives)
    found = stored(web_archives.read_archives(spark, archives, with_payload=False), "archive-records")
    page_of = lambda name: F.regexp_extract(name, "<urn:page:(.+)>", 1).try_cast("long")
    return found.where("not is_gap").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
