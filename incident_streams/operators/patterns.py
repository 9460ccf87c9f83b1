"""Session type maps: each session folded into ``{event time: incident type}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def session_maps(labelled: DataFrame, keys: Sequence[str], entry_time: str, value: Column,
                 order: Sequence[str]) -> DataFrame:
    """Fold labelled records into one map per session.

    ``labelled`` carries the session labels of :func:`sessions.session_labels`.
    The map goes from ``entry_time`` (as decimal text) to ``value``; where
    records of a session share an entry time, the one last in ``order`` wins.
    Equal entry times are first reduced to one entry each (a shuffle on key,
    session and entry time), so a session reaches its final task with one
    entry per distinct time rather than one per record.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    entries = (labelled.withColumn("_v", value)
               .groupBy(*keys, "session_start_ms", entry_time)
               .agg(F.max_by("_v", ordering).alias("_v"),
                    F.first("session_end_ms").alias("session_end_ms"),
                    F.first("session_events").alias("session_events")))
    folded = entries.groupBy(*keys, "session_start_ms").agg(
        F.first("session_end_ms").alias("end_ms"),
        F.first("session_events").alias("n_events"),
        F.array_sort(F.collect_list(F.struct(F.col(entry_time).alias("t"), F.col("_v").alias("v"))))
        .alias("_entries"))
    state = F.map_from_entries(F.transform("_entries", lambda e: F.struct(
        e["t"].cast("string").alias("key"), e["v"].alias("value"))))
    return folded.select(*keys, F.col("session_start_ms").alias("start_ms"), "end_ms", "n_events",
                         state.alias("state"))
