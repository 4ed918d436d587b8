"""Quality rules whose limits come from the corpus itself.

Each metric of a document is compared with how the documents of the same
language and source usually look. "Usually" is read from KLL quantile sketches,
which are built per task and merged: first per language and source, then per
language, then over everything. A small source borrows the limits of its
language, and a small language those of the whole corpus.

The spread is read near the median, so that junk does not widen the limits
until it makes up about a third of a group. A source with more junk than that is
held by its language and the corpus, far beyond whose limits its own cannot lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attackscope.llm.storage import stored
from attackscope.llm.text_stats import STATISTICS, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Metric: (numerator, denominator, least distance from the median that counts as unusual).
METRICS = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "capital_share": ("n_upper", "word_chars", 0.25),
    "mark_share": ("n_marks", "n_words", 0.3),
    "echo_share": ("n_echo_words", "n_words", 0.2),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.45),
    "word_length": ("word_chars", "n_words", 5.0),
}

#: The spread on either side is the distance from the median to these quantiles.
NEAR_MEDIAN = (0.35, 0.65)
#: Limits lie this many spreads away from the median, about five standard deviations of a normal distribution.
SPREADS = 13.0
#: A source's limits lie at most this many times as far out as those of its language or of the corpus.
LEEWAY = 2.0
#: Groups with fewer documents use the limits of the next larger group.
MIN_GROUP = 200


def base_failed(count: callable) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > MAX_REPEAT_PERCENT * count("n_words"))


def _statistic(name: str) -> Column:
    return F.col(f"_statistics.{name}")


def _metric(name: str) -> Column:
    above, below, _ = METRICS[name]
    return F.try_divide(_statistic(above).cast("double"), _statistic(below).cast("double"))


def group_limits(counted: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """``lang, source, _limits``: a struct of ``<metric>_low`` and ``<metric>_high`` for every group.

    ``counted`` is the result of ``text_statistics``. Texts without a word have
    no metrics and do not shape the limits. The limits are stored: knowing their
    size, Spark sends them to the documents rather than shuffling whole texts.
    """
    sketches = stored(
        counted.where(_statistic("n_words") > 0)
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(_metric(m)).alias(m) for m in METRICS)),
        "quality-sketches",
    )

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in METRICS)).where("n > 0")

    def limits(level: DataFrame, times: float = 1.0) -> Column:
        sides = []
        for m, (_, _, least) in METRICS.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(level[m], F.lit(q)) for q in (NEAR_MEDIAN[0], 0.5, NEAR_MEDIAN[1]))
            sides += [
                (middle - times * F.greatest(SPREADS * (middle - low), F.lit(least))).alias(f"{m}_low"),
                (middle + times * F.greatest(SPREADS * (high - middle), F.lit(least))).alias(f"{m}_high"),
            ]
        return F.struct(*sides)

    def bounded() -> Column:
        sides = []
        for m in METRICS:
            lowest, highest = F.least(f"lang_bound.{m}_low", f"all_bound.{m}_low"), F.greatest(f"lang_bound.{m}_high", f"all_bound.{m}_high")
            sides += [F.greatest(f"own.{m}_low", lowest).alias(f"{m}_low"), F.least(f"own.{m}_high", highest).alias(f"{m}_high")]
        return F.struct(*sides)

    own = sketches.select("lang", "source", "n", limits(sketches).alias("own"))
    by_lang = merged("lang")
    by_lang = by_lang.select(
        F.col("lang").alias("_lang"), F.col("n").alias("lang_n"), limits(by_lang).alias("of_lang"), limits(by_lang, LEEWAY).alias("lang_bound")
    )
    overall = merged()
    overall = overall.select(limits(overall).alias("of_all"), limits(overall, LEEWAY).alias("all_bound"))
    return stored(
        own.join(by_lang, own.lang.eqNullSafe(by_lang._lang))
        .crossJoin(F.broadcast(overall))  # one row
        .select(
            F.col("lang").alias("_lang"),
            F.col("source").alias("_source"),
            F.when(F.col("n") >= min_group, bounded())
            .when(F.col("lang_n") >= min_group, F.col("of_lang"))
            .otherwise(F.col("of_all"))
            .alias("_limits"),
        ),
        "quality-limits",
    )


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with ``_base_failed`` and ``_kept``."""
    usual = F.lit(True)
    for m in METRICS:
        usual = usual & F.coalesce(_metric(m).between(F.col(f"_limits.{m}_low"), F.col(f"_limits.{m}_high")), F.lit(True))
    failed = base_failed(_statistic)
    return (
        counted.join(limits, counted.lang.eqNullSafe(limits._lang) & counted.source.eqNullSafe(limits._source), "left")
        .withColumn("_base_failed", failed)
        .withColumn("_kept", ~failed & usual)
        .drop("_lang", "_source", "_limits")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the base rules and whether it is kept.

    ``docs`` has ``doc_id, text, lang, source``; other columns are ignored.
    Null and empty texts have no words and fail the base rules. Null languages
    and sources form groups of their own. Repeated rows are judged alike, an
    empty table gives an empty result.
    """
    counted = stored(text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"), "text-statistics")
    return judged(counted, group_limits(counted)).select(
        "doc_id", *(_statistic(n).alias(n) for n in STATISTICS), F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged and with all their columns."""
    limits = group_limits(text_statistics(docs.select("text", "lang", "source")))
    return judged(text_statistics(docs), limits).where("_kept").select(*docs.columns)
