"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_streams.llm.common import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: columns node and root.

    ``links`` has long columns a and b.  Rounds of large-star and small-star
    steps hang neighbours onto their smallest one until every component is a
    star; the rounds grow with the logarithm of the largest component.  Links
    stay in the cluster: the driver sees one count and one checksum a round.
    """
    edges = pinned(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.filter("a > b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("root"))
        small = (down.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(lowest.select("a", F.col("root").alias("b"))))
        edges = pinned(small.filter("a > b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
