"""The session jobs applied to a generic event table (user activity).

Each row of ``events`` is one event of ``user_id`` at ``ts`` (read as UTC,
cut to milliseconds).  Rows with a null user or time are skipped; every other
row counts, repeated rows included.  Sessions have an inclusive 4 h gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.operators import sessions as S
from incident_streams.operators.changelog import held_versions
from incident_streams.operators.patterns import session_maps
from incident_streams.sources.topics import read_table, utc_epoch_ms

GAP_MS = 4 * 3600 * 1000
KEY = ["incidence_id"]
# Event-type codes of the incident model: click 0, error 1, purchase 2, signup 3, view 4.
EVENT_TYPE_CODES = {"click": 0, "error": 1, "purchase": 2, "signup": 3, "view": 4}


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``incidence_id`` (the user), ``time_ms``, ``event_id`` and the type code of each counted row."""
    ev = read_table(spark, tables_dir, "events").select("event_id", "ts", "user_id", "event_type")
    code = F.lit(None).cast("int")
    for name, value in EVENT_TYPE_CODES.items():
        code = F.when(F.col("event_type") == name, F.lit(value)).otherwise(code)
    return (ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select(F.col("user_id").alias("incidence_id"), utc_epoch_ms("ts").alias("time_ms"),
                    "event_id", code.alias("type_code")))


def session_counts_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Rows in every session of each user, open or closed."""
    return S.sessions(user_events(spark, tables_dir), KEY, "time_ms", gap_ms)


def missing_followup_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                            grace_ms: int = GAP_MS) -> DataFrame:
    """Closed sessions of a user holding exactly one event (no follow-up within the gap)."""
    rows = user_events(spark, tables_dir)
    sess = S.sessions(rows, KEY, "time_ms", gap_ms)
    return S.singletons(S.closed(sess, S.largest_time(rows, "time_ms"), grace_ms))


def incident_timeouts_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                             grace_ms: int = 24 * 3600 * 1000 - GAP_MS) -> DataFrame:
    """Closed sessions of any size with the default grace of 24 h minus the gap."""
    rows = user_events(spark, tables_dir)
    return S.closed(S.sessions(rows, KEY, "time_ms", gap_ms), S.largest_time(rows, "time_ms"), grace_ms)


def session_patterns_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Each user session folded into a map from time (decimal text) to event-type code.

    At an equal time the row last in (time, event_id) order gives the value;
    an unknown or null event type gives a null value.
    """
    lab = S.session_labels(user_events(spark, tables_dir), KEY, "time_ms", gap_ms)
    return session_maps(lab, KEY, "time_ms", F.col("type_code"), ["time_ms", "event_id"])


def debounced_versions_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                              limit_ms: int = GAP_MS) -> DataFrame:
    """User session versions that survive a hold of ``limit_ms`` unchanged (upserts only).

    Rows replay in (time, event_id) order; a version is published when a row
    at least ``limit_ms`` after its end is replayed before any row joins its
    session, or at the end of the input.
    """
    lab = S.session_labels(user_events(spark, tables_dir), KEY, "time_ms", gap_ms)
    rows = held_versions(lab, KEY, "time_ms", ["event_id"], gap_ms, limit_ms)
    return rows.where(F.col("op") == "upsert").select(*KEY, "start_ms", "end_ms", "n_events")


_USER_SESSIONS_SQL = """
WITH ev AS (
  SELECT user_id AS incidence_id, event_id, epoch_us(ts) // 1000 AS time_ms,
         CASE event_type WHEN 'click' THEN 0 WHEN 'error' THEN 1 WHEN 'purchase' THEN 2
                         WHEN 'signup' THEN 3 WHEN 'view' THEN 4 END AS type_code
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY incidence_id ORDER BY time_ms)
                      <= 14400000 THEN 0 ELSE 1 END AS opens
  FROM ev),
tagged AS (
  SELECT *, sum(opens) OVER (PARTITION BY incidence_id ORDER BY time_ms
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked),
sess AS (
  SELECT incidence_id, sid, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_events
  FROM tagged GROUP BY incidence_id, sid)"""

# Reference results of the jobs above, as DuckDB SQL over the event table.
SESSION_COUNTS_EVENTS_SQL = _USER_SESSIONS_SQL + """
SELECT incidence_id, start_ms, end_ms, n_events FROM sess"""

MISSING_FOLLOWUP_EVENTS_SQL = SESSION_COUNTS_EVENTS_SQL + \
    " WHERE n_events = 1 AND end_ms + 14400000 <= (SELECT max(time_ms) FROM ev)"

INCIDENT_TIMEOUTS_EVENTS_SQL = SESSION_COUNTS_EVENTS_SQL + \
    " WHERE end_ms + 72000000 <= (SELECT max(time_ms) FROM ev)"

SESSION_PATTERNS_EVENTS_SQL = _USER_SESSIONS_SQL + """,
entries AS (
  SELECT incidence_id, sid, time_ms, arg_max(type_code, event_id) AS type_code
  FROM tagged GROUP BY incidence_id, sid, time_ms),
maps AS (
  SELECT incidence_id, sid, map_from_entries(list((CAST(time_ms AS VARCHAR), type_code))) AS state
  FROM entries GROUP BY incidence_id, sid)
SELECT s.incidence_id, s.start_ms, s.end_ms, s.n_events, m.state
FROM sess s JOIN maps m USING (incidence_id, sid)"""
