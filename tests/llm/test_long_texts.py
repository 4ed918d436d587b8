"""A text longer than a block gets the same results as one that fits into it."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from attackscope.llm import near_duplicates, repeated_bytes, repeated_words
from attackscope.llm import textops as ops
from attackscope.llm.repeated_spans import Unit, anchors
from attackscope.llm.text_stats import count_statistics


@pytest.fixture()
def texts():
    chance = random.Random(5)
    words = ["a", "Über", "100%", "stop!", "日本", "\n", "\n\n", " ", "x" * 300, "line one\nline one\n"]
    made = ["", " ", *(" ".join(chance.choices(words, k=chance.randrange(100))) for _ in range(6)), ""]
    encoded = [t.encode() for t in made]
    return ops.Texts(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))


def _per_window(texts, unit):
    """The anchor of each window, by the window's first unit."""
    found = anchors(*unit.split(texts), unit)
    return {w: (k, o) for k, a, b, o in zip(*(x.tolist() for x in (found.key, found.first, found.last, found.owner)), strict=True) for w in range(a, b + 1)}


@pytest.mark.parametrize("block", [97, 1000])
def test_results_do_not_depend_on_the_block(texts, block, monkeypatch):
    units = [
        Unit(repeated_bytes._bytes, lambda t: t, 100, 32, None),
        Unit(lambda t: ops.runs(t, ops.NOT_SPACE), ops.single_spaced, 20, 6, None),
    ]

    def results():
        counts = {name: values.tolist() for name, values in count_statistics(texts).items()}
        return counts, near_duplicates.simhashes(texts).tolist(), [_per_window(texts, unit) for unit in units]

    whole = results()
    assert all(whole[2])
    monkeypatch.setattr(ops, "CHUNK_BYTES", block)
    monkeypatch.setattr(near_duplicates, "_SHINGLES", block)
    assert results() == whole


def test_a_text_of_many_blocks_is_cut_and_counted_whole(documents):
    chance = random.Random(6)
    words = [f"w{chance.randrange(10**9)}" for _ in range(300_000)]
    passage = " ".join(words[100:150])
    long = " ".join(words) + " " + passage
    docs = documents([long, f"before {passage} after"])
    cut = {r.doc_id: r for r in repeated_words.remove_repeated_passages(docs).collect()}
    assert (cut[0]._n_words, cut[0]._n_removed, cut[1]._n_removed) == (300_050, 50, 50)
    assert cut[0].text.split() == words and cut[1].text.split() == ["before", "after"]
    kept = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    size = len(passage) + 1  # with the space before it
    assert kept[0]._n_removed == size and kept[0]._n_units == len(long)
    assert hashlib.sha256(kept[0]._kept).digest() == hashlib.sha256(long[:-size].encode()).digest()
