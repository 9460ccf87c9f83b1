"""Session folds with the caller's own start value, adder and merger.

A fold that no built-in aggregate covers, such as one that depends on the order
of records, is computed per stretch of a session (its records within a time
bucket) and the stretches' values are merged in order.  So a long session is
spread over as many tasks as it has buckets, and no record is joined back to
its session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_streams.operators.sessions import DEFAULT_BUCKET_MS, chain_fragments

Step = Callable[[Column, Column], Column]


def fold_sessions(records: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, order: Sequence[str], value: Column, *,
                  start: Column, adder: Step, merger: Step, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per session: ``keys, start_ms, end_ms, n_events, folded``.

    ``adder(so_far, value)`` takes in the next record's ``value`` (of a type
    that can be ordered), in order of time and ``order``; ``merger(left, right)``
    joins the values of two neighbouring stretches.  Both return the type of
    ``start``.  The result doesn't depend on ``bucket_ms`` if merging the values
    of two stretches equals folding them as one.
    """
    known = F.col(time_col).isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    window = F.session_window(F.timestamp_millis(F.col(time_col)), f"{gap_ms} milliseconds")
    stretches = (records.where(known).groupBy(*keys, F.floor(F.col(time_col) / bucket_ms).alias("_bucket"), window.alias("_sw"))
                 .agg(F.min(time_col).alias("frag_start"), F.max(time_col).alias("frag_end"), F.count("*").alias("n"),
                      F.array_sort(F.collect_list(F.struct(F.col(time_col).alias("_t"), *order, value.alias("_value")))).alias("_rows"))
                 .withColumn("_folded", F.aggregate("_rows", start, lambda so_far, row: adder(so_far, row["_value"])))
                 .drop("_rows", "_sw"))
    in_order = F.array_sort(F.collect_list(F.struct("frag_start", "_folded")), lambda a, b: F.when(a["frag_start"] < b["frag_start"], -1).otherwise(1))
    sessions = chain_fragments(stretches, keys, gap_ms).groupBy(*keys, "_sid").agg(
        F.min("frag_start").alias("start_ms"), F.max("frag_end").alias("end_ms"), F.sum("n").alias("n_events"), in_order["_folded"].alias("_parts"))
    merged = F.aggregate(F.slice("_parts", F.lit(2), F.size("_parts")), F.element_at("_parts", 1), merger)
    return sessions.select(*keys, "start_ms", "end_ms", "n_events", merged.alias("folded"))
