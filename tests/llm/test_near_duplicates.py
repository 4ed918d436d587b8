from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from attackscope.llm.components import connected_components
from attackscope.llm.near_duplicates import Probe, choose_probes, keep_one_of_each, links, near_duplicate_groups


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, distance):
    """Component of each value by plain search; named by the smallest position."""
    name = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    return name


def test_groups_equal_brute_force(documents):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aBcdé") for _ in range(4))
    base = [[word() for _ in range(150)] for _ in range(8)]
    texts = [None, "", "\n", "one", "one two", "ONE  two"] + [" ".join(b) for b in base] * 2
    for i in range(120):
        words = list(base[i % 8])
        words[rng.randrange(150)] = word()
        texts.append(" ".join(words))
    rows = {r.doc_id: r for r in near_duplicate_groups(documents(texts)).collect()}
    prints = [simhash(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    want = groups(prints, 3)
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert {r.doc_id for r in keep_one_of_each(documents(texts)).collect()} == set(want)
    assert keep_one_of_each(documents(texts).limit(0)).count() == 0


@pytest.mark.parametrize("shape", [None, [(32, 1), (32, 1)], [(32, 2), (32, 0)], [(32, 0), (16, 1), (16, 0)], [(16, 0)] * 4])
def test_no_link_is_missed_whatever_the_partitions(spark, shape):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 30)
    values = list({int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in np.repeat(centres, 12)})
    found = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    order = iter(rng.permutation(64).tolist())
    probes = [Probe(tuple(next(order) for _ in range(width)), t) for width, t in shape] if shape else choose_probes(found)
    got = {tuple(r) for r in links(found, probes).collect()}
    assert got == {(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= 3}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (1, 2), (2, 1), (2, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, *range(200, 260)], 7), 1: 1, 2: 1, 5: 1}
    assert connected_components(spark.createDataFrame([], "x long, y long").where(F.lit(True))).count() == 0
