"""Per-document statistics of whole texts, the inputs of quality rules and quality scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from attackscope.llm import textops as ops

REPEAT_WINDOW = 5  # words

#: What is counted, in column order.
STATISTICS = {
    "n_words": "words: runs of anything but ASCII white space",
    "word_chars": "characters inside words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more in the text",
    "n_lines": "lines with a word",
    "n_upper": "capital letters A-Z",
    "n_marks": "exclamation and question marks",
    "n_digits": "digits",
    "n_echo_words": "words equal to the word before them",
    "n_distinct_words": "different words",
}

_SYMBOLS = ops.byte_class(b"#*$%&|<>")
_UPPER = ops.byte_class(bytes(range(65, 91)))
_MARKS = ops.byte_class(b"!?")
_DIGITS = ops.byte_class(b"0123456789")
_CHARACTER_START = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether another position holds the same, and whether an earlier one does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return ops.span_totals(flags, first[:-1], first[1:])


def count_statistics(texts: ops.Texts) -> dict[str, np.ndarray]:
    """``STATISTICS`` of every text of a chunk."""
    words = ops.runs(texts, ops.NOT_SPACE)
    owner = words.owner
    hashes = ops.byte_hashes(texts, words.starts, words.ends)
    per_owner = ops.scrambled(np.arange(1, texts.rows + 1, dtype=np.uint64))

    windows = ops.window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(ops.same_owner(owner, REPEAT_WINDOW))
    twice, _ = _repeated(windows[inside] ^ per_owner[owner[inside]])
    in_repeat = ops.covered(inside[twice], REPEAT_WINDOW, len(hashes))

    lines = ops.lines(texts)
    word_bytes = ops.looked_up(ops.NOT_SPACE, texts.data)
    with_word = np.flatnonzero(ops.span_totals(word_bytes, lines.starts, lines.ends))
    line_owner = lines.owner[with_word]
    _, line_again = _repeated(ops.byte_hashes(texts, lines.starts[with_word], lines.ends[with_word]) ^ per_owner[line_owner])

    _, word_again = _repeated(hashes ^ per_owner[owner])
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    n_words = np.diff(words.first)
    return {
        "n_words": n_words,
        "word_chars": texts.totals(word_bytes & ops.looked_up(_CHARACTER_START, texts.data)),
        "n_symbols": texts.totals(ops.looked_up(_SYMBOLS, texts.data)),
        "n_dup_lines": np.bincount(line_owner[line_again], minlength=texts.rows),
        "n_repeat_words": _per_text(in_repeat, words.first),
        "n_lines": np.bincount(line_owner, minlength=texts.rows),
        "n_upper": texts.totals(ops.looked_up(_UPPER, texts.data)),
        "n_marks": texts.totals(ops.looked_up(_MARKS, texts.data)),
        "n_digits": texts.totals(ops.looked_up(_DIGITS, texts.data)),
        "n_echo_words": _per_text(echo, words.first),
        "n_distinct_words": n_words - _per_text(word_again, words.first),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``_statistics``: a struct of ``STATISTICS`` of its ``text``.

    One pass without a shuffle. A null text counts as an empty one: all zeros.
    Equal lines and windows are found by 64-bit hashes within one document.
    """
    counts_type = T.StructType([T.StructField(n, T.LongType(), False) for n in STATISTICS])
    schema = T.StructType([*docs.schema.fields, T.StructField("_statistics", counts_type, False)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ops.chunks(batches):
            counts = count_statistics(texts)
            packed = pa.StructArray.from_arrays([pa.array(counts[n].astype(np.int64)) for n in STATISTICS], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], [*batch.schema.names, "_statistics"])

    return docs.mapInArrow(count, schema)
