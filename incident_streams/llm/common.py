"""Helpers shared by the corpus jobs: table access, lineage cuts, exact global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.runtime import checkpoint_root

# White space as the corpus jobs see it: space and the ASCII controls tab to carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
# Up to this many ids (8 bytes each) are broadcast.
BROADCAST_IDS = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and values that depend on how rows were dealt stay fixed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write rows of several MB each to a new folder, in row groups of their own.

    Spark reads thousands of rows of a row group at once, so a task that reads
    them back would otherwise hold all rows of a file.
    """
    df.write.option("parquet.block.row.count.limit", 1).parquet(path)


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 0 in the given order, without gathering them in one task.

    Rows are range-partitioned and sorted; the rows before a partition come
    from a table of one row per partition, which is broadcast.  ``order`` should
    end in a unique column, so that no run of equal keys stays in one range.
    """
    ranged = pinned(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (ranged.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_row", "_before"))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``; a null id there removes null ids.

    Up to a few million ids are broadcast, so texts stay where they are read;
    more are joined by a shuffle.
    """
    lost = pinned(ids.select(F.col("doc_id").alias("lost_id")).distinct())
    lost = F.broadcast(lost) if lost.count() <= BROADCAST_IDS else lost
    return docs.join(lost, docs["doc_id"].eqNullSafe(lost["lost_id"]), "left_anti")


def text_key(text: Column) -> Column:
    """SHA-256 of a text as it stands; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def kept_rows(docs: DataFrame, marks: DataFrame, digest: Column, once: bool = False) -> DataFrame:
    """The documents whose own row is marked as kept, with all their columns.

    ``marks`` has doc_id, digest and kept for every row, and ``digest`` computes
    the digest of a document: it tells rows apart that share an id, null
    included.  With ``once``, one row stays of those that share both.
    """
    marks = pinned(marks)
    ids = marks.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    left = without_ids(docs, ids.filter("not kept"))
    repeated = pinned(ids.filter("kept and n > 1").select(F.col("doc_id").alias("repeated_id")))
    if repeated.isEmpty():
        return left
    same = docs["doc_id"].eqNullSafe(repeated["repeated_id"])
    stays = marks.filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    apart = (left.join(repeated, same, "left_semi")
             .join(stays, docs["doc_id"].eqNullSafe(stays["kept_id"]) & (digest == stays["kept_digest"]), "left_semi"))
    if once:
        apart = apart.withColumn("_text_digest", digest).dropDuplicates(["doc_id", "_text_digest"]).drop("_text_digest")
    return left.join(repeated, same, "left_anti").unionByName(apart)
