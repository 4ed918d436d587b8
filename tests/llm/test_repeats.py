from __future__ import annotations

import random
import re

import pytest

from attackscope.llm import repeated_bytes, repeated_spans, repeated_words
from attackscope.llm.repeated_bytes import remove_repeated_bytes
from attackscope.llm.repeated_words import remove_repeated_passages


def removed_units(texts, length):
    """Flags per unit: covered by a window that also starts earlier. ``texts`` in corpus order."""
    seen, flags = set(), []
    for units in texts:
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            window = units[i : i + length]
            window = window if isinstance(window, bytes) else tuple(window)
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        flags.append(gone)
    return flags


def made_up_texts():
    """Copies, near copies, shared passages, periodic texts and odd ones, made up for the test."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passage = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 60, 200)]
    texts = [None, "", " \n\t", "x", "na " * 90, "ab " * 400, passage[4], passage[4]]
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), passage[i % 5].replace(" ", rng.choice([" ", " ", "\n"])))
        texts.append(" ".join(parts))
    for i in range(30):
        words = passage[4].split()
        words[rng.randrange(200)] = word()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("crowded", [False, True])
def test_bytes_equal_brute_force(documents, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(repeated_spans, "ANCHOR_SEGMENTS", 3)
        monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 5000)
        monkeypatch.setattr(repeated_spans, "PLACE_BYTES", 9000)
    texts = made_up_texts()
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (data, gone) in enumerate(zip(raw, removed_units(raw, repeated_bytes.LENGTH), strict=True)):
        spans = len(re.findall("x+", "".join("x" if g else "." for g in gone)))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (rows[i]._n_units, rows[i]._n_removed, rows[i]._n_spans, bytes(rows[i]._kept or b"")) == (len(data), sum(gone), spans, kept), i


@pytest.mark.parametrize("crowded", [False, True])
def test_words_equal_brute_force(documents, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(repeated_spans, "ANCHOR_SEGMENTS", 3)
        monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 5000)
        monkeypatch.setattr(repeated_spans, "PLACE_BYTES", 9000)
    texts = made_up_texts()
    docs = documents(texts).withColumnRenamed("n_chars", "place")  # a name that is used inside, too
    result = remove_repeated_passages(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = {r.doc_id: r for r in result.collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, (own, gone) in enumerate(zip(words, removed_units(words, repeated_words.LENGTH), strict=True)):
        kept = [w for w, g in zip(own, gone, strict=True) if not g]
        assert (rows[i]._n_words, rows[i]._n_removed) == (len(own), sum(gone)), i
        assert rows[i].text == texts[i] if not any(gone) else rows[i].text.split() == kept, i


def test_odd_tables(spark, documents):
    text = " ".join(f"w{i}" for i in range(50))
    twice = documents([text]).union(documents([text]))
    assert [r._n_removed for r in remove_repeated_passages(twice).collect()] == [0, 0]
    nameless = twice.selectExpr("cast(null as long) doc_id", "text").union(documents([text]).select("doc_id", "text"))
    assert [r._n_removed for r in remove_repeated_bytes(nameless).collect()] == [0, 0, 0]
    assert remove_repeated_passages(documents([text]).limit(0)).count() == 0
