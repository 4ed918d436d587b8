"""Archives come back as they were written, and damage costs no more than the damaged records."""

from __future__ import annotations

import gzip
import random

import pytest

from attackscope.llm.web_archives import _record, payload_digest, read_archives, revisits, salvage, write_archives

PAGES = "page_id long, url string, html string"


def record(i: int, text: str) -> bytes:
    return _record(i, f"http://example.org/{i}", text.encode(), payload_digest(text.encode()), None, "2020-01-01T00:00:00Z")


def ids(found) -> list[str]:
    return [f.fields["warc-record-id"].removeprefix("<urn:page:").rstrip(">") for f in found if f.fields]


def gaps(found) -> list[tuple[int, int]]:
    return [(f.offset, f.length) for f in found if f.fields is None]


def test_pages_come_back(spark, scratch):
    # Made-up pages: shared payloads, empty ones, line ends and archive syntax inside a page.
    texts = ["<p>a</p>", "", None, "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\0" * 50, "<p>a</p>"]
    rows = [(i, f"http://x/{i} \n" if i % 3 else None, texts[i % 6] if i % 7 else f"page {i}") for i in range(400)]
    rows += [(None, None, "<p>a</p>"), (5, "again", "other"), (399, None, rows[399][2])]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'x' as digest", "1 as refers_to").repartition(3)
    write_archives(pages, f"{scratch}/w", archive_bytes=2_000)
    read = read_archives(spark, f"{scratch}/w")
    got = read.collect()
    assert not any(r.is_gap for r in got) and len({r.path for r in got}) > 5
    first: dict[str, int] = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in rows:
        text = html or ""
        other = None if i is None or first[text] == i else f"<urn:page:{first[text]}>"
        body = text.encode()
        want.append((f"<urn:page:{'' if i is None else i}>", "revisit" if other else "response", other or "", len(body), payload_digest(body), b"" if other else body))
    assert sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got) == sorted(want)
    assert "payload" not in read_archives(spark, f"{scratch}/w", with_payload=False).columns


def test_empty_table_and_common_payload(spark, scratch):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").count() == 0
    rows = [(i, b"same" if i % 2 else bytes([i % 90]), i % 2 * 4) for i in range(3000)]
    found = revisits(spark.createDataFrame(rows, "page_id long, digest binary, size long"), min_bytes=1).collect()
    assert sorted((r.page_id, r.refers_to) for r in found) == [(i, 1) for i in range(3, 3000, 2)]


def test_record_over_16_mib(spark, scratch):
    big = "x" * (17 << 20)
    write_archives(spark.createDataFrame([(1, None, big), (2, None, "small")], PAGES).coalesce(1), f"{scratch}/w")
    assert sorted((r.record_id, r.payload_bytes) for r in read_archives(spark, f"{scratch}/w", False).collect()) == [("<urn:page:1>", len(big)), ("<urn:page:2>", 5)]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_damage_costs_only_the_damaged_record(pack):
    # Deliberately corrupted archives.
    parts = [pack(record(i, f"text {i} " * 90)) for i in range(9)]
    whole = b"".join(parts)
    assert ids(salvage(whole)) == [str(i) for i in range(9)] and not gaps(salvage(whole))
    start = [sum(map(len, parts[:i])) for i in range(10)]
    flip = random.Random(4)
    for _ in range(60):
        hit = flip.randrange(9)
        at = flip.randrange(start[hit] + len(parts[hit]) // 2, start[hit + 1] - 8)
        damaged = whole[:at] + bytes([whole[at] ^ 0xFF]) + whole[at + 1 :]
        assert ids(salvage(damaged)) == [str(i) for i in range(9) if i != hit]
        assert gaps(salvage(damaged)) == [(start[hit], len(parts[hit]))]
    cut = parts[0] + parts[1][:-50] + parts[2] + b"junk WARC/1.1\r\n\x1f\x8b\x08 junk" + parts[3] + parts[4][:40]
    assert ids(salvage(cut)) == ["0", "2", "3"]
    assert sum(n for _, n in gaps(salvage(cut))) + sum(map(len, (parts[0], *parts[2:4]))) == len(cut)


def test_whole_file_compression_and_mixed_forms():
    together = gzip.compress(record(1, "a") + record(2, "b")) + record(3, "c") + gzip.compress(record(4, "d"))
    assert ids(salvage(together)) == ["1", "2", "3", "4"] and not gaps(salvage(together))
    assert gaps(salvage(b"no archive")) == [(0, 10)] and not list(salvage(b""))
