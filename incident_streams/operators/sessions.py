"""Gap-based sessions per key, built to survive hot keys.

A session of a key is a maximal run of its records, sorted by time, in which
consecutive times are at most ``gap_ms`` apart (the gap is inclusive: records
exactly ``gap_ms`` apart share a session, one millisecond more splits them).
``start_ms`` and ``end_ms`` are the first and last record time.

The work runs in two levels so that no task holds all records of one key:

1. Records are grouped by key, a coarse time bucket and Spark's
   ``session_window``.  The partial aggregate combines records of equal key and
   time before the shuffle, and each task then merges at most one bucket of
   one key, so a flapping key is spread over as many tasks as it has buckets.
   The result is one *fragment* per session and bucket.
2. Fragments are chained per key: a fragment opens a new session when it
   starts more than the gap after the previous fragment ended.  A key has at
   most one fragment per session and bucket, so this step grows with the time
   span covered, not with the number of records.

Per-record session labels join each record back to its fragment on
``(key, bucket)`` plus a range test; a fragment table row holds at most
``bucket_ms / gap_ms + 1`` candidates for that test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_streams.functions.json import fence

DEFAULT_BUCKET_MS = 60_000


def _keyed(records: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    cond = F.col(time_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return records.where(cond)


def _bucket(time_col: str, bucket_ms: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("long")


def session_fragments(records: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, *,
                      sums: Sequence[str] = (), bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Level one: sessions of each key within each time bucket.

    Returns ``keys, _bucket, frag_start, frag_end, n`` and the per-fragment sum
    of every column in ``sums``.
    """
    if gap_ms < 0 or bucket_ms <= 0:
        raise ValueError("gap_ms must be >= 0 and bucket_ms > 0")
    t = F.col(time_col)
    window = F.session_window(F.timestamp_millis(t), f"{gap_ms} milliseconds")
    grouped = _keyed(records, keys, time_col).groupBy(
        *keys, _bucket(time_col, bucket_ms).alias("_bucket"), window.alias("_sw"))
    return grouped.agg(F.min(t).alias("frag_start"), F.max(t).alias("frag_end"),
                       F.count(F.lit(1)).alias("n"),
                       *[F.sum(c).alias(c) for c in sums]).drop("_sw")


def chain_fragments(frags: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Level two: number the sessions of each key (``_sid``) across buckets."""
    w = Window.partitionBy(*keys).orderBy("frag_start")
    prev_end = F.lag("frag_end").over(w)
    opens = (prev_end.isNull() | (F.col("frag_start") - prev_end > F.lit(gap_ms))).cast("long")
    return (frags.withColumn("_opens", opens)
            .withColumn("_sid", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_opens"))


def sessions(records: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, *,
             sums: Sequence[str] = (), bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per session: ``keys, start_ms, end_ms, n_events`` and summed ``sums``.

    Records with a null key or time are skipped, as a keyed aggregation skips them.
    """
    frags = chain_fragments(
        session_fragments(records, keys, time_col, gap_ms, sums=sums, bucket_ms=bucket_ms),
        keys, gap_ms)
    return (frags.groupBy(*keys, "_sid")
            .agg(F.min("frag_start").alias("start_ms"), F.max("frag_end").alias("end_ms"),
                 F.sum("n").alias("n_events"), *[F.sum(c).alias(c) for c in sums])
            .drop("_sid"))


def session_labels(records: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, *,
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each record with ``session_start_ms, session_end_ms, session_events`` of its session."""
    # Both branches below read the same records.  The generator fence keeps
    # the filters that each branch implies from being pushed into the input,
    # so both branches plan the same scan and deduplication and Spark runs
    # them once (exchange reuse).
    keyed = fence(_keyed(records, keys, time_col))
    frags = chain_fragments(session_fragments(keyed, keys, time_col, gap_ms, bucket_ms=bucket_ms),
                            keys, gap_ms)
    ws = Window.partitionBy(*keys, "_sid")
    mapping = frags.select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], F.col("_bucket").alias("_m_bucket"),
        "frag_start", "frag_end",
        F.min("frag_start").over(ws).alias("session_start_ms"),
        F.max("frag_end").over(ws).alias("session_end_ms"),
        F.sum("n").over(ws).alias("session_events"))
    tagged = keyed.withColumn("_bucket", _bucket(time_col, bucket_ms))
    cond = (tagged["_bucket"] == mapping["_m_bucket"]) \
        & (tagged[time_col] >= mapping["frag_start"]) & (tagged[time_col] <= mapping["frag_end"])
    for k in keys:
        cond = cond & (tagged[k] == mapping[f"_m_{k}"])
    joined = tagged.join(mapping, cond, "inner")
    return joined.drop("_bucket", "_m_bucket", "frag_start", "frag_end",
                       *[f"_m_{k}" for k in keys])


def largest_time(df: DataFrame, time_col: str) -> Column:
    """The largest time in ``df`` as a scalar subquery (the stream clock of a replay)."""
    return df.select(F.max(time_col)).scalar()


def closed(sessions_df: DataFrame, as_of: Column, grace_ms: int) -> DataFrame:
    """Sessions that are final: ``end_ms + grace <= as_of``."""
    return sessions_df.where(F.col("end_ms") + F.lit(grace_ms) <= as_of)


def still_open(sessions_df: DataFrame, as_of: Column, grace_ms: int) -> DataFrame:
    """Sessions that a stream would still hold open: ``end_ms + grace > as_of``."""
    return sessions_df.where(F.col("end_ms") + F.lit(grace_ms) > as_of)


def singletons(sessions_df: DataFrame) -> DataFrame:
    """Sessions of exactly one record."""
    return sessions_df.where(F.col("n_events") == 1)
