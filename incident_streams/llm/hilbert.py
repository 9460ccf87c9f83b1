"""Sharding along a Hilbert curve over document metadata.

Language, source and size are quantised into equally filled levels and give
each document a cell; cells are ordered along a Hilbert curve, and the ordered
documents are cut into runs of equal length.  Neighbours on the curve agree in
most dimensions, so a filter on any of them can skip shards by their minimum
and maximum.  Copies of a text take the metadata of one of them and stay
together, except where a run ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_streams.llm.common import pinned, read_table, with_position
from incident_streams.runtime import ship_package

SHARDS = 24
BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of cells along the Hilbert curve; ``cells`` has a row per dimension."""
    axes = [c.astype(np.int64).copy() for c in cells]
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for axis in axes:
            flip = (axis & step) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
        step >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    step = 1 << (bits - 1)
    while step > 1:
        turn ^= np.where((axes[-1] & step) != 0, step - 1, 0)
        step >>= 1
    place = np.zeros_like(turn)
    for bit in reversed(range(bits)):
        for axis in axes:
            place = (place << 1) | (((axis ^ turn) >> bit) & 1)
    return place


def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([a.to_numpy(), b.to_numpy(), c.to_numpy()]), BITS))


def _cuts(names: DataFrame, name: str, total: int) -> list[str]:
    """The names at which equal shares of all rows end, in the order of whole names."""
    wanted = [i * total >> BITS for i in range(1, 1 << BITS)]
    found = with_position(names.select(name, "doc_id", "text_crc32"), [F.col(name), F.col("doc_id"), F.col("text_crc32")], "at")
    return [row[0] for row in found.filter(F.col("at").isin(wanted)).select(name).distinct().collect() if row[0] is not None]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each document and its slot there: doc_id, size, text_crc32, shard, slot.

    Shards differ by at most one row, and slots run from 0 without gaps.  Null
    metadata sorts first, null text counts as empty, and repeated rows are
    separate documents.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    light = pinned(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"),
                               F.struct("lang", "source").alias("meta")))
    shared = pinned(light.groupBy("text_crc32", "size").agg(F.min("meta").alias("shared"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"))
    same_meta = (light.join(shared, ["text_crc32", "size"], "left")
                 .withColumn("meta", F.coalesce("shared", "meta")).drop("shared"))
    total = light.count()
    cuts = F.array(*[F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)])
    names = same_meta.select("meta.lang", "meta.source", "doc_id", "text_crc32")
    levels = {"lang": _cuts(names, "lang", total), "source": _cuts(names, "source", total),
              "size": light.agg(F.percentile_approx("size", cuts, 10000)).first()[0]}

    def level(value: Column, name: str) -> Column:
        bounds = sorted(set(levels[name] or []))  # fewer values than levels are spread over all levels
        above = sum([F.coalesce(value > F.lit(b), F.lit(False)).cast("int") for b in bounds], F.lit(0))
        return F.floor(above * (1 << BITS) / (len(bounds) + 1))

    curve = F.pandas_udf(_curve, T.LongType())
    placed = with_position(
        same_meta.withColumn("curve", curve(level(F.col("meta.lang"), "lang"), level(F.col("meta.source"), "source"),
                                            level(F.col("size"), "size"))).drop("meta"),
        [F.col("curve"), F.col("size"), F.col("text_crc32"), F.col("doc_id")], "at")
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("at") - start)
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into shards of equal row counts along the metadata curve."""
    return (shard_documents(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
