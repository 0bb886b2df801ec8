"""Archives of made-up pages: exact round trips, and reading after bytes were deliberately damaged."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from tenantry.llm import warc

LONG = "<p>äöü &amp; text\r\n\r\nWARC/1.1\r\nContent-Length: 5</p>" * 9
PAGES = [
    (5, "http://a.example/5", LONG),
    (2, "http://a.example/2\r\nX: 1", LONG),
    (9, None, LONG),
    (1, "u", "short"),
    (3, "u", "short"),
    (4, "u", None),
    (6, "u", ""),
    (-7, "u", "x" * 100),
    (8, "u", "x" * 100),
    (10, "u", "é" * 400_000),
    (None, "u", LONG),
    (None, "u", "no key, but long enough to be referred to " * 4),
]


def record(number: int, body: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nA: b\r\n\r\n{body}".encode()
    digest = hashlib.sha1(block).hexdigest()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    return head.encode() + f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def kept(data: bytes) -> tuple[list[str], list[tuple]]:
    """Payloads and gaps; all of them together must cover the data."""
    rows = list(warc.salvage(data))
    at = 0
    for start, end in sorted({r[:2] for r in rows}):
        assert start == at
        at = end
    assert at == len(data)
    return [r[5].decode() for r in rows if r[2] is None], [r[:3] for r in rows if r[2]]


def test_pages_come_back(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r.page_id, r.payload_digest): tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(PAGES)
    first = {LONG: 2, "x" * 100: -7}
    for key, _, html in PAGES:
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        again = html in first and first[html] != key
        assert got[key, digest] == (len(data), digest, "revisit" if again else "response", first[html] if again else None)


def test_no_pages_give_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(pack):
    parts = [pack(record(i, f"page {i} " * 50)) for i in range(6)]
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    want = [f"page {i} " * 50 for i in range(6)]
    data = b"".join(parts)
    assert kept(data) == (want, [])
    # Deliberately damaged copies: a changed byte, a cut, and foreign bytes in between.
    changed = bytearray(data)
    changed[starts[2] + len(parts[2]) // 2] ^= 1
    texts, gaps = kept(bytes(changed))
    assert texts == want[:2] + want[3:] and [g[:2] for g in gaps] == [(starts[2], starts[3])]
    texts, gaps = kept(data[: starts[5] + 40])
    assert texts == want[:5] and [g[:2] for g in gaps] == [(starts[5], starts[5] + 40)]
    texts, gaps = kept(data[: starts[1]] + b"\x1f\x8b\x08 WARC/1.1\r\n junk" + data[starts[1] :])
    assert texts == want and len(gaps) == 1 and gaps[0][0] == starts[1]
    texts, gaps = kept(data[: starts[1] + 30] + data[starts[3] :])
    assert texts == want[:1] + want[3:] and len(gaps) == 1


def test_random_damage_loses_only_touched_records():
    draw = random.Random(5)
    parts = [record(i, "".join(draw.choice("ab \r\n") for _ in range(200))) for i in range(12)]
    for _ in range(60):
        data, hit = bytearray(b"".join(parts)), draw.randrange(12)
        start = sum(map(len, parts[:hit]))
        at = start + draw.randrange(parts[hit].find(b"\r\n\r\n") + 4, len(parts[hit]))
        data[at] ^= 1 << draw.randrange(7)
        texts, gaps = kept(bytes(data))
        assert len(texts) == 11 and [g[:2] for g in gaps] == [(start, start + len(parts[hit]))]


def test_archives_in_files(spark, tmp_path):
    whole = gzip.compress(record(1, "one") + record(2, "two"))
    for name, data in [("a.warc", record(3, "x") + b"lost" + record(4, "y")), ("b.warc.gz", whole), ("c.warc", b"")]:
        with open(tmp_path / name, "wb") as out:
            out.write(data)
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    found = sorted((os.path.basename(r.archive), r.problem or bytes(r.payload).decode()) for r in rows)
    assert found == [("a.warc", "no version line"), ("a.warc", "x"), ("a.warc", "y"), ("b.warc.gz", "one"), ("b.warc.gz", "two")]
    assert {r.http["a"] for r in rows if r.http} == {"b"}
