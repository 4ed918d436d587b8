from __future__ import annotations

import re
from collections import Counter

import pytest

from attackscope.llm.quality_rules import keep_good_documents, quality_verdicts

SENTENCE = "the river {0} runs past old mill number {0} and turns north near a quiet town"


def counts(text):
    """The five counts, computed plainly."""
    text = text or ""
    words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def made_up_rows():
    clean = [(SENTENCE.format(f"w{i}"), "en", "web" if i % 3 else None) for i in range(240)]
    odd = [None, "", "\n\n", "a b", "a b c d e a b c d e", "x y\nx y\n\n\nx y ", "é ü # <b>\x0b|", "q " * 30000]
    junk = [(" ".join(f"{w}###" for w in SENTENCE.format(i).split()), "en", "web") for i in range(5)]
    return clean + [(t, None, "web") for t in odd] + junk


def test_counts_equal_plain_counting(spark, documents):
    docs = documents(made_up_rows())
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_verdicts(docs.union(docs.limit(3))).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        n_words, *_, n_repeat = want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)


def test_junk_goes_and_clean_documents_stay(documents):
    docs = documents(made_up_rows()).withColumnRenamed("n_chars", "n_words")  # clashes with a count
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(240))
    assert keep_good_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [15, 30, 60])
def test_much_junk_in_one_source_does_not_pass(documents, percent):
    """Clean texts and texts full of symbols, both made up for the test."""
    clean = [SENTENCE.format(f"w{i}") for i in range(1000)]
    junk = [" ".join(f"{w}###" for w in text.split()) for text in clean[: 4 * percent]]
    rows = [(t, "en", "hot") for t in clean[4 * percent : 400]] + [(t, "en", "web") for t in clean[400:]]
    kept = keep_good_documents(documents(rows + [(t, "en", "hot") for t in junk]))
    assert {r.doc_id for r in kept.collect()} == set(range(len(rows)))


def test_limits_travel_to_the_texts(spark, documents):
    """The documents are larger than the broadcast limit, their limits are not."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 200_000)
    try:
        kept = keep_good_documents(documents([(SENTENCE.format(i) * 30, "en", f"s{i % 3}") for i in range(900)]))
        kept.count()
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
