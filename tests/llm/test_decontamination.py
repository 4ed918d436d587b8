from __future__ import annotations

import random
import re

from attackscope.llm import decontamination
from attackscope.llm.decontamination import benchmark_matches, keep_clean_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def made_up_tables(spark, documents):
    rng = random.Random(5)
    pool = ["Ab", "cd", "ef", "é", "gh1", "x"]
    line = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([1, 3, 5, 12, 13, 14, 40, 40, 25])] + [(9, None), (10, "..."), (4, "ab ab ab")]
    texts = [None, "", " \n", "ab", "zz " * 300 + items[6][1].upper() + "," + "zz " * 300, items[7][1].replace(" ", " - ")]
    texts += [line(60) for _ in range(10)] + [line(8) + "\n" + items[8][1] + line(900)]
    return documents(texts + texts[:3]), spark.createDataFrame(items, "item_id long, text string"), items


def test_matches_equal_brute_force_in_one_block_or_many(spark, documents, monkeypatch):
    docs, benchmark, items = made_up_tables(spark, documents)
    for block in (decontamination.BLOCK_BYTES, 150):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for row in benchmark_matches(docs, benchmark).collect():
            assert (row._n_words, row._n_hit, row._item_ids, row._contaminated) == expected(row.text, items), row.doc_id


def test_clean_documents_stay_whole(spark, documents):
    docs, benchmark, items = made_up_tables(spark, documents)
    docs = docs.withColumnRenamed("source", "item_id")  # a name that the benchmark has too
    kept = keep_clean_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect() if not expected(r.text, items)[3]}
    assert keep_clean_documents(docs.limit(0), benchmark).count() == 0
    assert keep_clean_documents(docs, benchmark.limit(0)).count() == docs.count()
