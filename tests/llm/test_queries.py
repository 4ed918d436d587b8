"""Every column of the corpus queries, against plain Python on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest
import xxhash

from attackscope.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
BENCHMARK = [("b1", "What is the capital city of the made up land beyond the seven hills and rivers"), ("b0", "Seven short words"), ("b2", None), ("b3", " \n")]


def made_up_documents() -> list[tuple]:
    draw = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 160))) for _ in range(40)]
    shared = " ".join(draw.choice(words) for _ in range(60))
    odd = [None, "", " \t\n", "ü", "A b", "a B", "12 34", "x " * 3000, f"{BENCHMARK[0][1].upper()}!", f"see: seven SHORT-words {prose[0]}", prose[3], prose[3] + " end"]
    texts = [*prose, *odd, *(f"{p} {shared}\n{shared[:150]}" for p in prose[:8])]
    return [(3 * i + 1, t, [None, "en", "de"][i % 3], f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with columns beyond those the queries need."""
    folder, docs = str(tmp_path_factory.mktemp("tables")), made_up_documents()
    extra = ["*", "'x' as length", "1 as n", "0 as node", "2 as task"]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").selectExpr(*extra).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 7 == 0)) for i, *_ in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, None, text) for i, text, *_ in docs]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, {i: text or "" for i, text, *_ in docs}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def repeated(sequences: dict, length: int) -> dict[int, set[int]]:
    """Positions of each sequence that a window covers which starts earlier as well."""
    seen, covered = set(), {i: set() for i in sequences}
    for i in sorted(sequences):
        for at in range(len(sequences[i]) - length + 1):
            window = tuple(sequences[i][at : at + length])
            if window in seen:
                covered[i].update(range(at, at + length))
            seen.add(window)
    return covered


def test_repeated_strings(spark, tables):
    folder, texts = tables
    data = {i: t.encode() for i, t in texts.items()}
    want = {}
    for i, cut in repeated(data, 100).items():
        spans = sum(p - 1 not in cut for p in cut)
        want[i] = (len(data[i]), len(cut), spans, sha256(bytes(b for p, b in enumerate(data[i]) if p not in cut)))
    assert by_id(queries.repeated_strings(spark, folder)) == want and any(w[1] for w in want.values())


def test_repeated_passages(spark, tables):
    folder, texts = tables
    words = {i: re.findall(WORD, t) for i, t in texts.items()}
    want = {i: (len(words[i]), len(cut), sha256(" ".join(w for p, w in enumerate(words[i]) if p not in cut).encode())) for i, cut in repeated(words, 20).items()}
    assert by_id(queries.repeated_passages(spark, folder)) == want and any(w[1] for w in want.values())


def test_near_duplicate_groups(spark, tables):
    folder, texts = tables
    prints = {}
    for i, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 3]), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert by_id(queries.near_duplicate_groups(spark, folder)) == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_benchmark_contamination(spark, tables):
    folder, texts = tables
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    want = {}
    for i, text in texts.items():
        words, hit, items = split(text), set(), set()
        for item, passage in BENCHMARK:
            own = split(passage)
            size = min(13, len(own))
            windows = {tuple(own[j : j + size]) for j in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    items.add(item)
        want[i] = (len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bool(hit) and 20 * len(hit) >= len(words))
    assert by_id(queries.benchmark_contamination(spark, folder)) == want and {w[4] for w in want.values()} == {True, False}


def test_document_shards(spark, tables):
    folder, texts = tables
    found = by_id(queries.document_shards(spark, folder))
    assert {i: r[:3] for i, r in found.items()} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes") for i, t in texts.items()}
    slots: dict[int, list[int]] = {}
    for *_, shard, slot, grown in found.values():
        slots.setdefault(shard, []).append(slot)
        assert grown is None and 0 <= shard < 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archived_pages(spark, tables):
    folder, texts = tables
    first: dict[str, int] = {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    want = {i: (len(t.encode()), digest(t), *(("response", None) if first[t] == i else ("revisit", first[t]))) for i, t in texts.items()}
    assert by_id(queries.archived_pages(spark, folder)) == want


def test_learned_columns(spark, tables):
    folder, texts = tables
    scores = by_id(queries.quality_scores(spark, folder))
    assert {i: r[0] for i, r in scores.items()} == {i: held_out(i) for i in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in scores.values())
    languages = by_id(queries.document_languages(spark, folder))
    assert {i: r[0] for i, r in languages.items()} == {i: held_out(i) for i in texts}
    assert all((lang == "und") == (not re.search(r"[^\W\d_]", texts[i])) and 0 <= score <= 1 for i, (_, lang, score) in languages.items())
