"""Session streams built on Spark's native session windows (append mode).

A session is emitted once, when stream time reaches its last record plus the
grace.  Spark closes a session window when the watermark passes the last
record plus the gap, so the watermark delay is ``grace - gap``.  Records that
arrive after their session was emitted or expired are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_sessions(records: DataFrame, keys: Sequence[str], ts_col: str, gap_ms: int,
                   grace_ms: int, identity: Sequence[str]) -> DataFrame:
    """Closed sessions ``keys, start_ms, end_ms, n_events`` of a record stream.

    ``ts_col`` is a millisecond TIMESTAMP; ``identity`` names the columns that
    identify a record; repeated copies are dropped ahead of the sessions, by
    identities kept for good, so the sessions' state holds plain counts.
    """
    if grace_ms < gap_ms:
        raise ValueError("grace must be at least the gap")
    delay = f"{grace_ms - gap_ms} milliseconds"
    ms = F.unix_millis(F.col(ts_col))
    keyed = records.withWatermark(ts_col, delay).dropDuplicates(list(identity))
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return (keyed.groupBy(*keys, F.session_window(ts_col, f"{gap_ms} milliseconds"))
            .agg(F.min(ms).alias("start_ms"), F.max(ms).alias("end_ms"),
                 F.count(F.lit(1)).alias("n_events"))
            .drop("session_window"))
