"""Every count of the filter audit equals a plain walk through the documents."""

from __future__ import annotations

import re
from itertools import permutations

from attackscope.llm.filter_audit import filter_interactions

LABELS = "doc_id long, quality int, toxic int"
PROSE = " ".join(f"word{i}" for i in range(120))
# Made-up texts; each fails some of the filters.
TEXTS = [
    PROSE, PROSE, PROSE + " #", "few words", "few words", "few WORDS & SHOUTING", "same " * 150, "same " * 150, "CAPITALS " * 120,
    None, "", " \t\n\x0b", "é" * 50 + " A", PROSE.upper(), "x y " * 101, "50% off | " * 60, PROSE + " *", "one\ntwo",
]


def fails(text: str) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def walked(rows, labels) -> dict:
    """All counts by going through every order document by document."""
    quality, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    docs, report = [], {}
    for i, text, lang in rows:
        copy = any(j is not None and i is not None and j < i and (t or "") == (text or "") for j, t, _ in rows)
        docs.append((i, lang or "", fails(text or "") | {"E": copy}))
    for part in {p for _, p, _ in docs}:
        own = [(i, f) for i, p, f in docs if p == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            alive = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in alive if f[name]]
                alive = [(i, f) for i, f in alive if not f[name]]
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                redundant = sum(f[name] for _, f in own) - len(gone)
                losses = [sum(i in marked for i, _ in gone) for marked in (quality, toxic)]
                report[part, "".join(order), step] = [len(alive), len(gone), redundant, alone, *losses]
                totals[name] += len(gone)
        for (p, order, step), counts in report.items():
            if p == part:
                counts.append(totals[order[step - 1]])
    return report


def test_counts_equal_a_walk_through_every_order(spark):
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(TEXTS * 2)]
    rows += [(None, PROSE, "en"), (3, "few words", "de")]  # no id; a row twice
    labels = [(i, i % 2, (i % 5 == 0) + 0) for i in range(0, 30)] + [(4, 1, None), (2, None, 1), (2, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as part", "2 as row", "3 as filters")
    found = filter_interactions(docs, spark.createDataFrame(labels, LABELS).selectExpr("*", "'x' as part"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {tuple(r[:3]): list(r[3:]) for r in found.collect()}
    assert got == walked(rows, labels)


def test_empty_tables(spark, documents):
    assert filter_interactions(documents([]), spark.createDataFrame([], LABELS)).count() == 0
    assert filter_interactions(documents(["few"]), spark.createDataFrame([], LABELS)).count() == 600
