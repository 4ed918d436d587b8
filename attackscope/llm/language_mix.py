"""The languages of a document as a mixture, estimated by expectation-maximisation.

Each language is a table of byte-trigram probabilities. A word's likelihood
under a language is the product of its trigrams'; the document is a mixture of
languages with unknown shares. EM finds the shares, then languages are taken
out one by one as long as the penalised likelihood does not get worse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attackscope.llm import textops as ops

#: Documents that each language is learnt from, at most.
TRAINING_DOCUMENTS = 2_000
UNKNOWN = "und"
#: Text handled at once, times languages: what a task holds does not grow with the number of languages.
LANGUAGE_BYTES = 8 << 20
_CELLS = 1 << 16
_STEPS = 8  # of EM after each change of the language set

_LETTERS = np.full(256, 32, np.uint8)  # ASCII letters in lower case, other ASCII as space
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # language x trigram cell


def _letters(texts: ops.Texts) -> ops.Texts:
    """Words of lower-case letters, each between spaces."""
    data = _LETTERS[texts.data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 0x20  # capital letters with accents
    return ops.Texts(data, texts.bounds)


def _cells(data: np.ndarray) -> np.ndarray:
    """The table cell of the trigram around every byte."""
    framed = np.concatenate([[32], data, [32]]).astype(np.uint64)
    gram = framed[:-2] << np.uint64(16) | framed[1:-1] << np.uint64(8) | framed[2:]
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def learn_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Trigram tables from at most ``per_language`` documents of each value of ``lang``, picked by a hash of their id.

    The hash, as a share of its range, first cuts each language to about twice
    as many ids as needed; only those are ranked.
    """
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("_ids"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    near = known.join(F.broadcast(sizes), "lang").where(place * F.col("_ids") <= 2 * per_language).select("doc_id", "lang").distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    picked = near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language).drop("_rank")
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch, texts in ops.chunks(batches):
            letters = _letters(texts)
            cells, owner = _cells(letters.data), np.repeat(np.arange(texts.rows), np.diff(texts.bounds))
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(names):
                chosen = (names == lang)[owner] & (letters.data != 32)
                total[lang] = total.get(lang, 0) + np.bincount(cells[chosen], minlength=_CELLS)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "cell": seen, "n": counts[seen]}, schema=pa.schema([("lang", pa.string()), ("cell", pa.int64()), ("n", pa.int64())]))

    counted = sample.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = counted.column("lang").to_pylist()
    languages = sorted(set(names))
    table = np.full((len(languages), _CELLS), 0.5)
    at = {lang: i for i, lang in enumerate(languages)}
    np.add.at(table, (np.array([at[n] for n in names], np.int64), counted.column("cell").to_numpy()), counted.column("n").to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)) if languages else table)


def mixtures(texts: ops.Texts, model: LanguageModel) -> np.ndarray:
    """The share of each language in each text; zeros where a text has no word of letters."""
    letters = _letters(texts)
    words = ops.runs(letters, ops.NOT_SPACE)
    shares = np.zeros((texts.rows, len(model.languages)))
    n_words = np.diff(words.first)
    filled = np.flatnonzero(n_words)
    if not filled.size or not model.languages:
        return shares
    cells, inside = _cells(letters.data), letters.data != 32
    fit, running = np.empty((len(words.starts), len(model.languages))), np.zeros(len(cells) + 1)
    for i, table in enumerate(model.log_likelihood):
        np.cumsum(np.where(inside, table[cells], 0), out=running[1:])
        fit[:, i] = running[words.ends] - running[words.starts]
    best = fit.max(1, keepdims=True)
    chance = np.exp(np.maximum(fit - best, -30))  # of each word in each language, next to its likeliest
    n = n_words[filled]
    penalty = np.log(n + 1) / 2 + 1  # for each language in the set
    share, likelihood = _fitted(chance, n, np.full((len(filled), len(model.languages)), 1 / len(model.languages)))
    alone = np.eye(len(model.languages))[share.argmax(1)]
    _, now = _fitted(chance, n, alone, steps=0)
    mixed = now + penalty * (len(model.languages) - 1) < likelihood
    shares[filled] = alone
    if mixed.any():
        own = np.repeat(mixed, n)
        shares[filled[mixed]] = _fewest(chance[own], n[mixed], penalty[mixed], share[mixed], likelihood[mixed])
    return shares


def _fitted(chance: np.ndarray, n: np.ndarray, share: np.ndarray, steps: int = _STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some steps of EM, and the log-likelihood of each text under them. Text i has ``n[i]`` words."""
    owner, first = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
    for _ in range(steps):
        part = chance * share[owner]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / n[:, None]
    return share, np.add.reduceat(np.log((chance * share[owner]).sum(1)), first)


def _fewest(chance: np.ndarray, n: np.ndarray, penalty: np.ndarray, share: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Take out the weakest language of each text while the penalised likelihood does not fall."""
    for _ in range(share.shape[1] - 1):
        weakest = np.where(share > 0, share, 2).argmin(1)
        fewer = share.copy()
        fewer[np.arange(len(share)), weakest] = 0
        rest = fewer.sum(1, keepdims=True)
        fewer, now = _fitted(chance, n, np.where(rest > 0, fewer / np.where(rest > 0, rest, 1), share))
        better = now + penalty >= likelihood
        if not better.any():
            break
        share[better], likelihood[better] = fewer[better], now[better]
    return share


def _has_letter(texts: ops.Texts) -> np.ndarray:
    """Whether a text has any letter; only texts without ASCII letters are looked at one by one."""
    ascii_letters = texts.totals((_LETTERS[texts.data] != 32) & (texts.data < 128)) > 0
    for i in np.flatnonzero(~ascii_letters & (texts.totals(texts.data >= 128) > 0)):
        ascii_letters[i] = any(c.isalpha() for c in texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode())
    return ascii_letters


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` of every row of ``docs`` (``doc_id, text``).

    ``languages`` maps each language in the text to its share, ``lang_pred`` has
    the largest share and ``score`` is that share. Null texts, texts without a
    letter, and all texts if no language was learnt, are ``und`` with score 0. A
    text of several MiB is handled whole; a task needs about ten times its size for
    each language then.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select("doc_id", "text")
    schema = T.StructType([chosen.schema["doc_id"]]).add("lang_pred", "string").add("score", "double").add("languages", T.MapType(T.StringType(), T.DoubleType()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch, texts in ops.chunks(batches, size=min(ops.CHUNK_BYTES, LANGUAGE_BYTES // max(1, len(names)))):
            shares = mixtures(texts, shared.value)
            shares[~_has_letter(texts)] = 0
            padded = np.concatenate([shares, (shares.sum(1, keepdims=True) == 0).astype(float)], axis=1)
            best = padded.argmax(1)
            row, lang = np.nonzero(shares > 0)
            offsets = np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32)
            found = pa.MapArray.from_arrays(pa.array(offsets), pa.array(names[lang], pa.string()), pa.array(shares[row, lang]))
            score = np.minimum(shares.max(1, initial=0), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), found], schema.names)

    return chosen.mapInArrow(predict, schema)
