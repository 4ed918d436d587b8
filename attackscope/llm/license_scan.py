"""Find licence notices in documents with MinHash over overlapping text windows.

Notices are sorted into length classes (8 words, 16, 32, ...). For each class,
texts are cut into windows of twice that length that overlap by half, so a
notice always lies whole in one of them. Shingles that no notice has cannot be
shared with one and are left out of the signatures. Each band is one minimum. A
notice of a single shingle makes up at least a twelfth of its window's, so 80
bands retrieve it with a probability of 99.9 %, and longer ones more surely.
Retrieved notices are verified by exact containment. Notices of different
licences can differ in a single word, such as the version. A notice that another
licence's would pass for therefore also needs a shingle that the other lacks.
Notices shorter than a shingle, such as a tag in a source file, are one shingle
of their own length.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attackscope.llm.license_texts import NOTICES

SHINGLE = 5  # words
SIMILARITY = 0.8
BANDS = 80
#: Parts of words that most notices have and few other texts.
USUAL_WORDS = ("licens", "gnu", "gpl", "clause", "commons")


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w]+|_", " ", text.lower()).split()


def _needed_words(notices: Iterable[set[str]]) -> list[str]:
    """Words of which a text must have one to hold enough of any notice's shingles.

    Words that are in more shingles than may be missing are needed by
    themselves; a long notice takes several. Few words serve many notices.
    """
    needed = [*USUAL_WORDS]
    for shingles in notices:
        may_miss = len(shingles) - math.ceil(SIMILARITY * len(shingles))
        if any(sum(word in s for s in shingles) > may_miss for word in needed):
            continue
        left = set(shingles)
        for word in sorted({w for s in shingles for w in s.split()}, key=lambda w: (-sum(w in s for s in shingles) if len(w) > 7 else 0, -len(w), w)):
            if len(shingles) - len(left) > may_miss:
                break
            needed.append(word)
            left = {s for s in left if word not in s}
    return needed


def _rivals(notice: set[str], others: Iterable[set[str]]) -> list[list[str]]:
    """For each other licence's notice that would pass for this one: the shingles that tell them apart."""
    telling = {tuple(sorted(notice - other)) for other in others if len(notice & other) >= SIMILARITY * len(notice)}
    return [list(t) for t in sorted(telling) if t]


def _shingles(words: Column, size: Column) -> Column:
    """Distinct runs of ``size`` words; none if there are fewer words."""
    last = F.size(words) - size + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.when(last > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def _lowest(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))


def _bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of ``BANDS`` hash functions, with its number."""
    return F.array(*(F.struct(F.lit(band).alias("band"), _lowest(shingles, band).alias("low")) for band in range(BANDS)))


def license_notices(docs: DataFrame, notices: Mapping[str, str | Iterable[str]] = NOTICES) -> DataFrame:
    """``doc_id, license, similarity, first_word`` for each licence that a document mentions.

    ``docs`` needs ``doc_id, text``; ``notices`` has one or more texts for each
    licence. ``similarity`` is the share of a notice's five-word shingles found
    in the best window for the licence's best notice, at least 0.8, and
    ``first_word`` where that window begins. A licence without a version (GPL)
    is left out where the document names one (GPL-3.0). Case and punctuation do
    not matter. Notices of fewer than five words must occur as they are. Null and
    empty texts match nothing; repeated rows are reported once. Notices without a
    word are refused.
    """
    texts = sorted({(name, " ".join(_words(t))) for name, own in notices.items() for t in ([own] if isinstance(own, str) else own)})
    if empty := [name for name, text in texts if not text]:
        raise ValueError(f"notices without a word: {empty}")
    known = [(name, w, {" ".join(w[i : i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))}) for name, w in ((n, t.split()) for n, t in texts)]
    vocabulary = sorted({s for _, _, shingles in known for s in shingles})
    rows = [
        (i, name, 1 << (len(w) - 1).bit_length(), min(SHINGLE, len(w)), sorted(shingles), _rivals(shingles, (other for n, _, other in known if n != name)))
        for i, (name, w, shingles) in enumerate(known)
    ]
    templates = docs.sparkSession.createDataFrame(rows, "id int, license string, step int, size int, notice array<string>, rivals array<array<string>>")
    banded = templates.select("id", "step", "size", F.explode(_bands(F.col("notice"))).alias("at")).select("id", "step", "size", "at.*")

    plain = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    needed = _needed_words(shingles for _, _, shingles in known)
    mentions = F.exists(F.array(F.lower("text")), lambda text: reduce(Column.__or__, (text.contains(word) for word in needed)))
    words = docs.where(mentions).select("doc_id", F.split(plain, " ").alias("words"))
    classes = F.array(*(F.struct(F.lit(step).alias("step"), F.lit(size).alias("size")) for step, size in sorted({row[2:4] for row in rows})))
    steps = words.select("doc_id", "words", F.inline(classes))

    def window(begin: Column) -> Column:
        shingles = _shingles(F.slice("words", begin + 1, 2 * F.col("step")), F.col("size"))
        return F.struct(begin.alias("first_word"), F.filter(shingles, lambda s: s.isin(vocabulary)).alias("shingles"))

    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.col("step")), window)
    windows = steps.select("doc_id", "step", "size", F.explode(F.filter(windows, lambda w: F.size(w["shingles"]) > 0)).alias("window")).select("doc_id", "step", "size", "window.*")
    retrieved = windows.select("*", F.explode(_bands(F.col("shingles"))).alias("at")).select("doc_id", "step", "size", "first_word", "shingles", "at.*")
    similarity = F.size(F.array_intersect("shingles", "notice")) / F.size("notice")
    found = (
        retrieved.join(F.broadcast(banded), ["step", "size", "band", "low"])  # a row per notice and band
        .join(F.broadcast(templates.drop("step", "size")), "id")  # a row per notice
        .where(F.forall("rivals", lambda telling: F.arrays_overlap(telling, "shingles")))
        .select("doc_id", "license", "first_word", similarity.alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "license")
        .agg(F.max("similarity").alias("similarity"), F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")).alias("first_word"))
    )
    of_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "similarity", "first_word")).alias("all"))  # one per licence at most
    named = F.filter("all", lambda one: ~F.exists("all", lambda other: other["license"].startswith(F.concat(one["license"], F.lit("-")))))
    return of_document.select("doc_id", F.inline(named))
