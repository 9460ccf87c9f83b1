"""Jobs over the incident-report topic (bean JSON keyed by incident)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_streams.operators import sessions as S
from incident_streams.operators.changelog import held_versions
from incident_streams.plans.common import keyed_clock, keyed_records
from incident_streams.sources.sinks import published

FOLLOWUP_GAP_MS = 10_000
FOLLOWUP_HOLD_MS = 10_000


def followup_alerts(spark: SparkSession, tables_dir: str, *, gap_ms: int = FOLLOWUP_GAP_MS,
                    hold_ms: int = FOLLOWUP_HOLD_MS) -> DataFrame:
    """Reports that got no follow-up within the gap.

    Sessions are built per record key (the decoded message key; the payload
    is not parsed, so a broken payload still counts).  A session of one record
    whose hold has passed (``end_ms + hold <= stream time``) is an alert.
    Records replay in time order, so no alert is ever retracted.
    """
    recs = keyed_records(spark, tables_dir, "report_records")
    sess = S.sessions(recs, ["session_key"], "time_ms", gap_ms)
    alerts = S.singletons(S.closed(sess, keyed_clock(spark, tables_dir, "report_records"), hold_ms))
    return alerts.select("session_key", "start_ms", "end_ms", "n_events")


def missing_followup(spark: SparkSession, tables_dir: str, *, output: str | None = None, **times: int) -> DataFrame:
    """The alerts of :func:`followup_alerts`, written to an alert table."""
    return published(followup_alerts(spark, tables_dir, **times), "followup-alerts", output)


# Reference result of missing_followup, by numbering sessions with lag and a running sum.
MISSING_FOLLOWUP_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, topic_partition, record_offset, decode(record_key) AS session_key,
         epoch_ms(record_ts) AS time_ms
  FROM report_records WHERE record_key IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY session_key ORDER BY time_ms)
                      <= 10000 THEN 0 ELSE 1 END AS opens
  FROM rec),
tagged AS (
  SELECT *, sum(opens) OVER (PARTITION BY session_key ORDER BY time_ms
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked),
sess AS (
  SELECT session_key, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_events
  FROM tagged GROUP BY session_key, sid)
SELECT * FROM sess
WHERE n_events = 1 AND end_ms + 10000 <= (SELECT max(time_ms) FROM rec)
"""


def debounced_sessions(spark: SparkSession, tables_dir: str, *, gap_ms: int = FOLLOWUP_GAP_MS,
                       hold_ms: int = FOLLOWUP_HOLD_MS) -> DataFrame:
    """Session versions of report keys published after ``hold_ms`` of unchanged stream time.

    Records replay in (time, partition, offset) order.  A version is published
    once a record at least ``hold_ms`` after its end is replayed before any
    record joins its session (or at the end of the input); a published
    version that a record later joins is deleted at that point.
    """
    recs = keyed_records(spark, tables_dir, "report_records")
    lab = S.session_labels(recs, ["session_key"], "time_ms", gap_ms)
    return held_versions(lab, ["session_key"], "time_ms", ["topic_partition", "record_offset"],
                         gap_ms, hold_ms)
