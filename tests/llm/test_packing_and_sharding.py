from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from attackscope.llm.packing import RANK_FILE, encoder, pack_documents, plan_sequences
from attackscope.llm.sharding import shard_documents


def made_up_texts():
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["tree", "Größe", "x1", "ion's", "<|endoftext|>", "\n\n", "…"]) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    return [None, "", " ", "word " * 5000, *texts, *texts[:5]]


def test_packing_restores_every_token(documents):
    texts = made_up_texts()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(documents(texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert len(own) == -(-len(ids) // 1024) and all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pack_documents(documents(texts).limit(0)).count() == 0


def test_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert encoder(os.path.join(folder, RANK_FILE))(text) == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(("crowded", "waste"), [(False, 1.01), (True, 1.06)])
def test_plan_uses_every_piece_and_wastes_little(crowded, waste):
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 1025, 30_000), minlength=1025)
    if crowded:
        histogram[400] += 9_000  # two of these leave room that little else can use
    plan, used = plan_sequences(histogram), np.zeros(1025, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()
    assert sum(times for _, times in plan) <= waste * (histogram * np.arange(1025)).sum() / 1024


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    rng = random.Random(6)
    texts = [(rng.choice("abc") * rng.randint(0, 400) + str(i), rng.choice(["en", None]), f"s{min(i % 9, 4)}") for i in range(3000)]
    docs = documents([*texts, *[("same text", "en", "s1")] * 300, (None, None, None), ("", "de", "s0")])
    rows = shard_documents(docs, 8).collect()
    sizes, slots, places = {}, {}, {}
    for r, text in zip(sorted(rows, key=lambda r: r.doc_id), (d.text for d in sorted(docs.collect())), strict=True):
        assert (r.size, r.text_crc32) == (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault(text, set()).add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_shards_of_a_small_table_with_heavy_documents(documents):
    rng = random.Random(3)
    texts = [(f"{i} " + "x" * min(40_000, int(rng.paretovariate(0.9) * 100)), "en", "web") for i in range(1000)]
    sizes = [0] * 16
    for r in shard_documents(documents(texts)).collect():
        sizes[r.shard] += r.size
    assert max(sizes) < 1.05 * sum(sizes) / 16


def test_sharding_of_tiny_tables(documents):
    assert shard_documents(documents([]), 4).count() == 0
    assert len(shard_documents(documents(["big " * 500] * 40), 4).select("shard").distinct().collect()) == 4
    with pytest.raises(ValueError):
        shard_documents(documents(["a"]), 6)
