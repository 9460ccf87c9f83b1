"""Folding new sessions into stored ones.

Stored sessions and new sessions of a key are intervals; intervals whose
distance is at most the gap chain into one merged session.  Each key has at
most a few intervals per gap of time covered, so the chaining window stays
small even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Number the chained groups of intervals (``_group``) per key.

    ``intervals`` has ``start_ms`` and ``end_ms``; an interval opens a new
    group when it starts more than the gap after every earlier interval ended.
    """
    w = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    prev_end = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (prev_end.isNull() | (F.col("start_ms") - prev_end > F.lit(gap_ms))).cast("long")
    return (intervals.withColumn("_opens", opens)
            .withColumn("_group", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_opens"))


def merge_sessions(stored: DataFrame, fresh: DataFrame, keys: Sequence[str], gap_ms: int, *,
                   flags: Sequence[str] = (), entry_order: str = "_prio") -> DataFrame:
    """Unite stored sessions with sessions of new records.

    Both inputs have ``keys, start_ms, end_ms, n_events`` and, where sessions
    carry a map, ``state``.  Chained sessions merge: bounds widen, counts add,
    and maps unite.  Of entries under the same key the one that is largest by
    ``entry_order`` stays: by default that of ``fresh``, with ``_mv`` the largest
    value.  Stored sessions that absorb nothing come out unchanged (a null map
    stays null).  ``flags`` are boolean columns that hold where one part has them.
    """
    maps = ["state"] if "state" in stored.columns else []
    cols = [*keys, "start_ms", "end_ms", "n_events", *maps, *flags]
    both = (stored.select(*cols, F.lit(0).alias("_prio"))
            .unionByName(fresh.select(*cols, F.lit(1).alias("_prio"))))
    grouped = merge_intervals(both, keys, gap_ms)
    sessions = grouped.groupBy(*keys, "_group").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("n_events").alias("n_events"), *[F.max(f).alias(f) for f in flags],
        *[F.max(F.col(m).isNotNull()).alias("_has_state") for m in maps])
    if not maps:
        return sessions.drop("_group")
    entries = (grouped.select(*keys, "_group", "_prio", F.explode("state").alias("_mk", "_mv"))
               .groupBy(*keys, "_group", "_mk").agg(F.max_by("_mv", entry_order).alias("_mv")))
    united = entries.groupBy(*keys, "_group").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_mk", "_mv")))).alias("state"))
    empty = F.create_map().cast(stored.schema["state"].dataType)
    return (sessions.join(united, [*keys, "_group"], "left")
            .select(*keys, "start_ms", "end_ms", "n_events",
                    F.when(F.col("_has_state"), F.coalesce("state", empty)).alias("state"), *flags))
