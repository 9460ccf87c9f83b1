"""WARC archives of web pages in which equal payloads are stored once.

Headers (id, address, size and digest) are grouped by payload digest.  Of each
group one page becomes the response and the others become revisits that refer
to it.  Archives are written with fresh headers and without the payloads of
revisits, and can be read back record by record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import pinned, read_table
from incident_streams.runtime import scratch_path, ship_package

# Smaller payloads are always stored: a revisit would save next to nothing.
SMALLEST = 1000
# Size at which an archive is closed.
ARCHIVE_BYTES = 32 << 20
# The largest groups of equal payloads are broadcast, so no task gets more than a thousandth of all headers.
LARGEST_GROUPS = 1000
# Up to this many revisits are broadcast; payloads are shuffled only beyond it.
BROADCAST_REVISITS = 1_000_000
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def page_headers(pages: DataFrame) -> DataFrame:
    """Per page its id, address, payload size and SHA-1; a null payload counts as empty."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select("page_id", "url", F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.unhex(F.sha1(payload)).alias("digest"))


def find_revisits(headers: DataFrame, smallest: int = SMALLEST) -> DataFrame:
    """The headers of pages whose payload another page stores, with that page's id as ``refers_to``.

    The largest page_id stores the payload.  Pages without an id refer to it
    where there is one; rows that repeat its id store the payload again.
    """
    large = headers.filter(F.col("payload_bytes") >= smallest)
    groups = pinned(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
                    .filter("copies > 1 and refers_to is not null"))
    largest = F.broadcast(pinned(groups.orderBy(F.desc("copies"), "digest").limit(LARGEST_GROUPS)))
    others = groups.join(largest.select("digest"), "digest", "left_anti")
    found = large.join(largest, "digest").unionByName(
        large.join(largest.select("digest"), "digest", "left_anti").join(others, "digest"))
    return found.filter("page_id is null or page_id < refers_to").drop("copies")


def _record_id(page_id: int | None, digest: bytes) -> str:
    """The same page with the same payload always gets the same id, so revisits can name it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest.hex()}')}>"


def _record(row: dict, date: str) -> bytes:
    """One record without the blank lines that end it."""
    revisit, digest = row["refers_to"] is not None, row["digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]) if row["url"] is not None else None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(row["page_id"], digest),
        "WARC-Date": date, "WARC-Target-URI": address,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(row["refers_to"], digest) if revisit else None,
        "Page-ID": row["page_id"], "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode() + block


def write_archives(pages: DataFrame, path: str, smallest: int = SMALLEST, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per page into WARC files of about ``archive_bytes`` in a new folder.

    Equal payloads of at least ``smallest`` bytes are stored once (see
    :func:`find_revisits`).  White space and control characters of addresses
    are percent-encoded; a null address or id leaves out its field.
    """
    spark = pages.sparkSession
    ship_package(spark)
    columns = ["page_id", "url", "payload_bytes", "digest", "refers_to", "payload"]
    revisits = pinned(find_revisits(page_headers(pages), smallest)).withColumn("payload", F.lit(None).cast("binary"))
    stored = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
              .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
              .withColumn("digest", F.unhex(F.sha1("payload"))).withColumn("refers_to", F.lit(None).cast("long")))
    left_out = revisits.select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    if revisits.count() <= BROADCAST_REVISITS:
        left_out = F.broadcast(left_out)
    stored = stored.join(left_out, stored["page_id"].eqNullSafe(left_out["_id"]) & (stored["digest"] == left_out["_digest"]), "left_anti")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                held.append(_record(batch.slice(at, 1).to_pylist()[0], date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [END.join(held)]})
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"archive": [END.join(held)]})

    # one row is one file, which ends like every record
    (stored.select(columns).unionByName(revisits.select(columns)).mapInArrow(archive, "archive binary")
     .select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", END.decode()).text(path))


def parse_archive(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file: fields by lower-case name, and the block."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _read_record(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    http, _, payload = block.partition(END)
    revisit = fields["warc-type"] == "revisit"
    number = {name: int(fields[name]) if name in fields else None for name in ("page-id", "refers-to-page-id")}
    size = re.search(rb"(?im)^content-length: *(\d+)", http)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")) if revisit else hashlib.sha1(payload).digest()
    return {"page_id": number["page-id"], "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": number["refers-to-page-id"], "payload_digest": digest.hex(),
            "payload_bytes": int(size[1]) if revisit and size else len(payload),
            "payload": payload if payloads and not revisit else None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The responses and revisits in a folder of WARC files.

    Digest and size of a response are those of the payload as read; a revisit
    has those of the payload that it refers to, and no payload of its own.
    Other records are passed over.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for fields, block in parse_archive(io.BytesIO(content.as_buffer())):
                    if fields.get("warc-type") not in ("response", "revisit"):
                        continue
                    held.append(_read_record(fields, block, payloads))
                    size += len(block) if payloads else 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder, and list the records that it then holds."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return (read_archives(spark, path, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
