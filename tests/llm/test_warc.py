import hashlib
from collections import Counter, defaultdict

import pytest

from incident_streams.llm.warc import archived_pages, read_archives, write_archives
from incident_streams.runtime import scratch_path

PAGE = "page_id long, url string, html string, digest string, refers_to long, payload string"


def expected(rows, smallest=1000):
    """Per row: id, digest, size, type and the id it refers to."""
    groups = defaultdict(list)
    for page_id, _, html in rows:
        groups[(html or "").encode()].append(page_id)
    out = Counter()
    for payload, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        for page_id in ids:
            revisit = len(payload) >= smallest and last is not None and page_id != last
            out[(page_id, hashlib.sha1(payload).hexdigest(), len(payload), "revisit" if revisit else "response", last if revisit else None)] += 1
    return out


def listed(records):
    return Counter((r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in records)


# made up for the test: payloads that look like records, odd characters, null values, repeated rows
FORGED = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 20
ROWS = [(1, "https://a.example/", "x" * 1000), (2, "https://b.example/ü?a b\r\nWARC-Type: x", "x" * 1000), (3, None, "x" * 999), (4, "", "x" * 999),
        (None, "https://c.example/", "x" * 1000), (5, "u", None), (6, "u", ""), (7, "u", FORGED), (8, "u", FORGED + "\r\n\r\n"),
        (9, "u", "é" * 500), (9, "u", "é" * 500), (10, "u", "é" * 499), (None, "u", "y" * 2000), (None, "u", "y" * 2000),
        (9, "u", "x" * 1000), (11, "u", "𝄞\x00" * 400_000)]


@pytest.mark.parametrize("archive_bytes", [1, 5000, 32 << 20])
def test_every_page_and_payload_comes_back(spark, archive_bytes):
    path = scratch_path(spark, "warc")
    write_archives(spark.createDataFrame([(*r, "x", 1, "y") for r in ROWS], PAGE), path, archive_bytes=archive_bytes)
    records = read_archives(spark, path).collect()
    assert listed(records) == expected(ROWS)
    stored = Counter((r.page_id, bytes(r.payload)) for r in records if r.record_type == "response")
    assert stored == Counter((i, (html or "").encode()) for i, _, html in ROWS if (i, html) not in [(1, "x" * 1000), (2, "x" * 1000), (None, "x" * 1000)])
    assert {r.url for r in records if r.page_id == 2} == {"https://b.example/ü?a%20b%0D%0AWARC-Type:%20x"}


def test_files_are_plain_warc(spark):
    path = scratch_path(spark, "warc")
    write_archives(spark.createDataFrame([(*r, "x", 1, "y") for r in ROWS[:2]], PAGE), path)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    assert all(f.startswith(b"WARC/1.1\r\n") and f.endswith(b"\r\n\r\n") for f in files)
    ids = Counter(line for f in files for line in f.split(b"\r\n") if b"urn:uuid" in line)
    assert {line.split(b": ")[1] for line in ids if line.startswith(b"WARC-Refers-To")} < {
        line.split(b": ")[1] for line in ids if line.startswith(b"WARC-Record-ID")}


def test_empty_table(spark):
    path = scratch_path(spark, "warc")
    write_archives(spark.createDataFrame([], PAGE), path)
    assert read_archives(spark, path).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_shared_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert listed(archived_pages(spark, folder).collect()) == expected(rows)
