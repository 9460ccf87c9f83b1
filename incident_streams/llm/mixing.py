"""Mixing sources to target weights by systematic sampling.

Every source gets a target size in words.  A document's expected number of
copies is its source's target over the source's size; those expectations are
prefix-summed within the source, one random offset is added, and a copy is
taken at each integer boundary that the sum crosses.  Documents are ordered by
size first, so the words taken come within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.llm.common import WORD, pinned, read_table, with_position

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
# Expected copies are counted in units of 2^-24, so prefix sums are exact integers.
UNIT_BITS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Per source its size, the place of its first row in source order, and its target size.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` of all words.  No target exceeds ``most`` times its source; what
    exceeds it is shared again by weight, which ends at one common level times
    the weight, or the cap where that is less.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    upto = by_name.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    by_fill = Window.orderBy("fill", "source_no")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("first_at", F.coalesce(F.sum("n").over(upto), F.lit(0)))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(most)))
               .withColumn("fill", F.col("most") / F.col("weight")))
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(whole) * F.lit(float(share))
    return (sources.withColumn("level", (wanted - full) / open_weight)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "first_at",
                    F.least("most", F.col("weight") * F.greatest("level", F.lit(0.0))).alias("target")))


def draw_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Null text has size 0.  Documents without words are drawn like others of their
    source and add nothing.  Repeated rows are drawn one by one.  The offset
    comes from the seed and the source's name, so reruns agree.
    """
    sizes = pinned(docs.select("doc_id", "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    placed = with_position(sizes, [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")], "at")
    targets = source_targets(placed, weights, share, most)
    unit = 1 << UNIT_BITS
    ratio = F.coalesce(F.round(F.try_divide("target", "source_size") * unit), F.lit(0)).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(unit))
    place = F.col("at") - F.col("first_at")
    upto = F.shiftright((place + 1) * F.col("ratio") + F.col("offset"), UNIT_BITS)
    before = F.shiftright(place * F.col("ratio") + F.col("offset"), UNIT_BITS)
    named = targets.withColumnRenamed("source", "_source")
    return (placed.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source")))
            .withColumns({"ratio": ratio, "offset": offset}).withColumn("copies", upto - before)
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as it is drawn, with all its columns.

    Rows that share an id all take the largest number drawn for it.
    """
    drawn = (draw_copies(docs, **settings).groupBy(F.col("doc_id").alias("drawn_id"))
             .agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0"))
    each = F.explode(F.sequence(F.lit(1), drawn["copies"])).alias("_copy_no")
    return (docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]))
            .select(*[docs[c] for c in docs.columns], each).drop("_copy_no"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return (draw_copies(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
