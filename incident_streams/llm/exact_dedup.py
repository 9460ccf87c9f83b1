"""Exact deduplication that takes frequent texts out before the shuffle.

Texts are compared by the SHA-256 of their text with each run of white space
made one space.  A Misra-Gries summary per task finds digests that may be
frequent; their exact counts verify them, and the winners (at most ``heavy``
rows) are broadcast, so rows of the largest groups are judged where they are
read.  All other digests are grouped with an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import SPACE_RUN, kept_rows, pinned, read_table
from incident_streams.runtime import ship_package

# Digests a summary tracks: every text with more than 1/1001 of all rows is found.
HEAVY = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text column whose white-space runs are one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256))


def summarise(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of the digests of one task, merged batch by batch."""
    held: dict[bytes, int] = {}
    for batch in batches:
        counted = pc.value_counts(batch.column("digest"))
        for digest, n in zip(counted.field("values").to_pylist(), counted.field("counts").to_pylist()):
            held[digest] = held.get(digest, 0) + n
        if len(held) > counters:
            less = sorted(held.values(), reverse=True)[counters]
            held = {digest: n - less for digest, n in held.items() if n > less}
    yield pa.RecordBatch.from_pydict({"digest": list(held), "least": list(held.values())},
                                     schema=pa.schema([("digest", pa.binary()), ("least", pa.int64())]))


def _groups(rows: DataFrame) -> DataFrame:
    """Per digest its size and the row that stays: the smallest doc_id, null ids last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))
    return (rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
            .select("digest", F.col("first.doc_id").alias("keep_id"),
                    F.col("first.row_no").alias("keep_row"), "group_size"))


def mark_copies(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size and whether it stays.

    Of equal texts the smallest doc_id stays.  Null and empty texts form one
    group.  Rows that repeat an id and a text count as copies too, and one of
    them stays; a null id stays only where its whole group has none.
    """
    ship_package(docs.sparkSession)
    rows = pinned(docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
                  .withColumn("row_no", F.monotonically_increasing_id()))
    likely = (rows.select("digest")
              .mapInArrow(lambda batches: summarise(batches, heavy), "digest binary, least long")
              .groupBy("digest").agg(F.sum("least").alias("least"))
              .orderBy(F.desc("least"), "digest").limit(heavy).select("digest"))
    frequent = pinned(_groups(rows.join(F.broadcast(likely), "digest")))
    rest = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    judged = (rows.join(F.broadcast(frequent), "digest")
              .unionByName(rest.join(_groups(rest), "digest")))
    return judged.select("doc_id", "digest", "keep_id", "group_size",
                         (F.col("row_no") == F.col("keep_row")).alias("kept"))


def drop_copies(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    return kept_rows(docs, mark_copies(docs, heavy).select("doc_id", "digest", "kept"), text_digest(docs["text"]), once=True)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: which row each text keeps and how many rows share it."""
    return (mark_copies(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept",
                    F.lower(F.hex("digest")).alias("text_sha256")))
