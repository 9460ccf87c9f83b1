"""Session jobs over the typed incident-event topic.

Records are identified by partition and offset (a repeated copy counts once,
a retry under a new offset counts).  The key is ``incidence_id`` and, unless a
job says otherwise, the time is the record time in epoch milliseconds.
Sessions have an inclusive 5 s gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.operators import sessions as S
from incident_streams.operators.patterns import session_maps
from incident_streams.plans.common import incident_clock, incident_events, incident_times
from incident_streams.runtime import checkpoint_root, scratch_path
from incident_streams.sources.sinks import published, write_session_summary
from incident_streams.sources.topics import epoch_ms

GAP_MS = 5_000
# The default grace of session stores: 24 h minus the gap; final results wait for it.
DEFAULT_GRACE_MS = 24 * 3600 * 1000 - GAP_MS
KEY = ["incidence_id"]


def session_counts(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Records in every session of each incident, open or closed."""
    return S.sessions(incident_times(spark, tables_dir), KEY, "time_ms", gap_ms)


def singleton_sessions(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions holding exactly one record (two records at one time make two)."""
    return S.singletons(session_counts(spark, tables_dir, gap_ms=gap_ms))


def closed_sessions(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                    grace_ms: int = GAP_MS) -> DataFrame:
    """Sessions that are final: the clock (largest record time) has reached end + grace."""
    recs = incident_times(spark, tables_dir)
    return S.closed(S.sessions(recs, KEY, "time_ms", gap_ms), incident_clock(spark, tables_dir), grace_ms)


def incident_timeouts(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                      grace_ms: int = DEFAULT_GRACE_MS, output: str | None = None) -> DataFrame:
    """Every closed session with its record count, written to the timeouts sink."""
    return published(closed_sessions(spark, tables_dir, gap_ms=gap_ms, grace_ms=grace_ms), "incident-timeouts", output)


def open_sessions(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                  grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Sessions a stream still holds open when the input ends (end + grace > clock)."""
    recs = incident_times(spark, tables_dir)
    return S.still_open(S.sessions(recs, KEY, "time_ms", gap_ms), incident_clock(spark, tables_dir), grace_ms)


def sessionize_events(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Each record labelled with the first and last time and the size of its session."""
    lab = S.session_labels(incident_times(spark, tables_dir), KEY, "time_ms", gap_ms)
    return lab.select("topic_partition", "record_offset", "incidence_id", "time_ms",
                      "session_start_ms", "session_end_ms", "session_events")


def _typed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = incident_events(spark, tables_dir,
                         columns=["record_ts", "incidence_id", "event_time_ms", "incidence_type"])
    return ev.select("topic_partition", "record_offset", "incidence_id",
                     epoch_ms("record_ts").alias("time_ms"), "event_time_ms",
                     F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"))


def _patterns(recs: DataFrame, gap_ms: int) -> DataFrame:
    lab = S.session_labels(recs, KEY, "time_ms", gap_ms)
    return session_maps(lab, KEY, "event_time_ms", F.col("incidence_type"),
                        ["time_ms", "topic_partition", "record_offset"])


def session_patterns(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Each session folded into a map from payload time (decimal text) to incident type.

    A missing type counts as 0.  Where records of a session share a payload
    time, the one last in (record time, partition, offset) order wins, so the
    map can hold fewer entries than the session has records.
    """
    return _patterns(_typed_times(spark, tables_dir), gap_ms)


def session_summary(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                    grace_ms: int = DEFAULT_GRACE_MS, output: str | None = None) -> DataFrame:
    """Closed sessions with both their record count and their type map, written to two sinks.

    One read of the events feeds both: ``counts`` under ``output`` takes
    ``incidence_id, start_ms, end_ms, n_events`` and ``patterns`` takes
    ``incidence_id, start_ms, end_ms, state``.  The clock is the latest end of
    a session, which is the largest record time.
    """
    checkpoint_root(spark)
    every = _patterns(_typed_times(spark, tables_dir).where(F.col("incidence_id").isNotNull()), gap_ms).checkpoint()
    closed = S.closed(every, every.select(F.max("end_ms")).scalar(), grace_ms)
    path = output or scratch_path(spark, "session-summary")
    return write_session_summary(closed, f"{path}/counts", f"{path}/patterns")


def payload_time_sessions(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                          skew_ms: int = 1_000) -> DataFrame:
    """Sessions on the payload's own creation time, with the records whose two
    clocks (record time and payload time) differ by more than ``skew_ms``."""
    ev = incident_events(spark, tables_dir, columns=["record_ts", "incidence_id", "event_time_ms"])
    recs = ev.select("incidence_id", F.col("event_time_ms").alias("time_ms"),
                     (F.abs(epoch_ms("record_ts") - F.col("event_time_ms")) > skew_ms)
                     .cast("long").alias("n_skewed"))
    return S.sessions(recs, KEY, "time_ms", gap_ms, sums=["n_skewed"])


def incident_session_summary(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Per incident: sessions, records, sessions without follow-up, first and last time."""
    sess = session_counts(spark, tables_dir, gap_ms=gap_ms)
    return sess.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n_events").alias("n_events"),
        F.sum((F.col("n_events") == 1).cast("long")).alias("n_singletons"),
        F.min("start_ms").alias("first_ms"), F.max("end_ms").alias("last_ms"))


def _sessions_sql(time_expr: str, gap_ms: int, extra_cols: str = "") -> str:
    """Reference SQL: distinct incident events, sessions numbered with lag and a running sum."""
    return f"""
WITH rec AS (
  SELECT DISTINCT topic_partition, record_offset, incidence_id, event_id, {time_expr} AS time_ms,
         epoch_ms(record_ts) AS ts_ms, event_time_ms, coalesce(incidence_type, 0) AS incidence_type
  FROM incident_events WHERE incidence_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY incidence_id ORDER BY time_ms)
                      <= {gap_ms} THEN 0 ELSE 1 END AS opens
  FROM rec),
tagged AS (
  SELECT *, sum(opens) OVER (PARTITION BY incidence_id ORDER BY time_ms
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked),
sess AS (
  SELECT incidence_id, sid, min(time_ms) AS start_ms, max(time_ms) AS end_ms,
         count(*) AS n_events{extra_cols}
  FROM tagged GROUP BY incidence_id, sid)"""


# Reference results of the jobs above, as DuckDB SQL over the input tables.
SESSION_COUNTS_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """
SELECT incidence_id, start_ms, end_ms, n_events FROM sess"""

SINGLETON_SESSIONS_SQL = SESSION_COUNTS_SQL + " WHERE n_events = 1"

CLOSED_SESSIONS_SQL = SESSION_COUNTS_SQL + " WHERE end_ms + 5000 <= (SELECT max(time_ms) FROM rec)"

INCIDENT_TIMEOUTS_SQL = SESSION_COUNTS_SQL + \
    " WHERE end_ms + 86395000 <= (SELECT max(time_ms) FROM rec)"

OPEN_SESSIONS_SQL = SESSION_COUNTS_SQL + " WHERE end_ms + 86395000 > (SELECT max(time_ms) FROM rec)"

SESSIONIZE_EVENTS_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """
SELECT t.topic_partition, t.record_offset, t.incidence_id, t.time_ms, s.start_ms, s.end_ms, s.n_events
FROM tagged t JOIN sess s USING (incidence_id, sid)"""

PAYLOAD_TIME_SESSIONS_SQL = _sessions_sql(
    "event_time_ms", GAP_MS, ", sum(CASE WHEN abs(ts_ms - time_ms) > 1000 THEN 1 ELSE 0 END)::BIGINT AS n_skewed") + """
SELECT incidence_id, start_ms, end_ms, n_events, n_skewed FROM sess"""

INCIDENT_SESSION_SUMMARY_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """
SELECT incidence_id, count(*) AS n_sessions, sum(n_events)::BIGINT AS n_events,
       sum(CASE WHEN n_events = 1 THEN 1 ELSE 0 END)::BIGINT AS n_singletons,
       min(start_ms) AS first_ms, max(end_ms) AS last_ms
FROM sess GROUP BY incidence_id"""

_PATTERNS_TAIL = """,
entries AS (
  SELECT incidence_id, sid, event_time_ms,
         arg_max(incidence_type, (time_ms, topic_partition, record_offset)) AS incidence_type
  FROM tagged GROUP BY incidence_id, sid, event_time_ms),
maps AS (
  SELECT incidence_id, sid, map_from_entries(list((CAST(event_time_ms AS VARCHAR), incidence_type))) AS state
  FROM entries GROUP BY incidence_id, sid)
SELECT s.incidence_id, s.start_ms, s.end_ms, s.n_events, m.state
FROM sess s JOIN maps m USING (incidence_id, sid)"""

SESSION_PATTERNS_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + _PATTERNS_TAIL

SESSION_SUMMARY_SQL = SESSION_PATTERNS_SQL + \
    " WHERE s.end_ms + 86395000 <= (SELECT max(time_ms) FROM rec)"


def session_aggregate(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS,
                      aggregates: dict | None = None) -> DataFrame:
    """Caller-supplied aggregate columns over each incident's sessions.

    ``aggregates`` maps output names to aggregate Columns over the distinct
    incident events (columns ``time_ms``, ``event_time_ms``, ``incidence_type``,
    ``event_id``, ``topic_partition``, ``record_offset``).  By default: the
    record count, distinct event ids, and the first and last incident type in
    replay order.  Built-in aggregates are combined partially before the
    shuffle on (incident, session).
    """
    order = F.struct("time_ms", "topic_partition", "record_offset")
    aggs = aggregates or {
        "n_events": F.count(F.lit(1)),
        "n_event_ids": F.count_distinct("event_id"),
        "first_type": F.min_by("incidence_type", order),
        "last_type": F.max_by("incidence_type", order),
    }
    ev = incident_events(spark, tables_dir,
                         columns=["record_ts", "incidence_id", "event_id", "event_time_ms", "incidence_type"])
    recs = ev.select("incidence_id", "topic_partition", "record_offset", "event_id", "event_time_ms",
                     epoch_ms("record_ts").alias("time_ms"),
                     F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"))
    lab = S.session_labels(recs, KEY, "time_ms", gap_ms)
    return lab.groupBy(*KEY, F.col("session_start_ms").alias("start_ms"),
                       F.col("session_end_ms").alias("end_ms")).agg(
        *[col.alias(name) for name, col in aggs.items()])


SESSION_AGGREGATE_SQL = _sessions_sql("epoch_ms(record_ts)", GAP_MS) + """
SELECT t.incidence_id, s.start_ms, s.end_ms, count(*) AS n_events, count(DISTINCT t.event_id) AS n_event_ids,
       arg_min(t.incidence_type, (t.time_ms, t.topic_partition, t.record_offset)) AS first_type,
       arg_max(t.incidence_type, (t.time_ms, t.topic_partition, t.record_offset)) AS last_type
FROM tagged t JOIN sess s USING (incidence_id, sid)
GROUP BY t.incidence_id, s.start_ms, s.end_ms"""
