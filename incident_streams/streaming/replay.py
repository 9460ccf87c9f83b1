"""Topic dumps delivered to streams in offset order, a portion at a time.

A dump holds a topic's records in any order of rows and files.  A stream should
meet them as it met them live: no record before one with a smaller offset in
its partition.  So each partition is cut into portions by offset, and a job
runs once per portion, resumed from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_streams.streaming.common import is_folder

PORTIONS = 8


def portion_of(dump: DataFrame, partition: Sequence[str], portions: int = PORTIONS) -> DataFrame:
    """The dump with ``portion``: 1 for the smallest offsets of each partition, up to ``portions``."""
    ends = dump.groupBy(*partition).agg(F.min("record_offset").alias("_low"), F.max("record_offset").alias("_high"))
    at: Column = F.expr(f"cast(1 + ({int(portions)} * (record_offset - _low)) div (_high - _low + 1) as int)")
    return dump.join(F.broadcast(ends), list(partition)).withColumn("portion", at).drop("_low", "_high")


def deliver(dump: DataFrame, folder: str, partition: Sequence[str] = ("topic_partition",), portions: int = PORTIONS) -> Iterator[int]:
    """Add the dump's portions to ``folder`` one after the other, yielding after each.

    Repeated copies of a record are delivered once.  Portions that the folder
    holds already are passed over, so an interrupted replay goes on.
    """
    cut = portion_of(dump, partition, portions)
    for portion in range(1, portions + 1):
        path = f"{folder}/portion={portion}"
        if not is_folder(dump.sparkSession, path):
            here = cut.where(F.col("portion") == portion).drop("portion")
            here.dropDuplicates([*partition, "record_offset"]).write.parquet(path)
        yield portion
