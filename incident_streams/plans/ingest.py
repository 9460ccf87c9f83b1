"""Ingest jobs: topic scans, payload parsing, quarantine and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incident_streams.operators import sessions as S
from incident_streams.plans.common import (
    INCIDENT_EVENT_SCHEMA, incident_events, judged_report_records, keyed_clock, parsed_tree_records,
    topic_records,
)
from incident_streams.sources.avro_messages import decode_messages
from incident_streams.sources.reports import quarantined, render_line, reports_as_events
from incident_streams.sources.sinks import published
from incident_streams.sources.topics import (
    ENVELOPE_SCHEMA, distinct_records, epoch_ms, read_table, utf8_text,
)
from incident_streams.sources.trees import trees_as_events

TEXT_TOPICS = ("report_records", "tree_records", "line_records")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report, tree and line topics as one envelope table, once per record.

    The envelope schema is declared, not inferred; nothing is parsed or filtered.
    """
    frames = [read_table(spark, tables_dir, name, ENVELOPE_SCHEMA) for name in TEXT_TOPICS]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return distinct_records(union).select(
        "topic", "topic_partition", "record_offset", epoch_ms("record_ts").alias("ts_ms"),
        "record_key", "record_value")


def json_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident reports as typed events; rejected payloads are kept and flagged."""
    return reports_as_events(judged_report_records(spark, tables_dir))


def json_event_quarantine(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Rejected report payloads with the reason, written to a quarantine table."""
    return published(quarantined(judged_report_records(spark, tables_dir)), "report-quarantine", output)


def bad_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads per topic and reason across both JSON topics, with the
    number of distinct keys among them."""
    reports = judged_report_records(spark, tables_dir) \
        .where(F.col("rejected")).select("topic", "record_key", "reason")
    trees = parsed_tree_records(spark, tables_dir) \
        .where(~F.col("parsed")).select("topic", "record_key", "reason")
    return (reports.unionByName(trees)
            .groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(utf8_text("record_key")).alias("n_keys")))


def json_tree_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schemaless JSON events with incident id, event id and payload time extracted."""
    return trees_as_events(parsed_tree_records(spark, tables_dir))


def key_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose message key is not the decimal text of their payload's incident id.

    The session jobs group by the message key, so such records land in
    another incident's sessions.
    """
    reports = (judged_report_records(spark, tables_dir)
               .where(~F.col("rejected") & F.col("record_key").isNotNull())
               .select("topic", "topic_partition", "record_offset",
                       utf8_text("record_key").alias("record_key"),
                       F.col("incidence_id").cast("long").alias("payload_id")))
    trees = (parsed_tree_records(spark, tables_dir)
             .where(F.col("incidence_id").isNotNull() & F.col("record_key").isNotNull())
             .select("topic", "topic_partition", "record_offset",
                     utf8_text("record_key").alias("record_key"),
                     F.col("incidence_id").alias("payload_id")))
    both = reports.unionByName(trees)
    return both.where(F.col("record_key") != F.col("payload_id").cast("string"))


def render_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted report as a readable log line."""
    judged = judged_report_records(spark, tables_dir).where(~F.col("rejected"))
    return judged.select("topic_partition", "record_offset", render_line(judged).alias("line"))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report records with a key (an empty key is kept), as a keyed aggregation sees them."""
    recs = topic_records(spark, tables_dir, "report_records", ["record_key", "record_ts"])
    return recs.where(F.col("record_key").isNotNull()).select(
        "topic_partition", "record_offset", utf8_text("record_key").alias("record_key"),
        epoch_ms("record_ts").alias("ts_ms"))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report records per message key over all time (null keys skipped).

    The partial aggregate combines each key before the shuffle, so a hot key
    sends one row per task.
    """
    keyed = drop_null_keys(spark, tables_dir)
    return keyed.groupBy("record_key").agg(F.count(F.lit(1)).alias("n"))


def avro_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incident events as canonical events; an absent type takes the schema default 0."""
    ev = incident_events(spark, tables_dir)
    return ev.select("topic_partition", "record_offset", "incidence_id", "event_id",
                     F.col("event_time_ms").alias("time_ms"),
                     F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"),
                     epoch_ms("record_ts").alias("ts_ms"))


def avro_message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic's Avro messages as typed events; unreadable ones are kept and flagged.

    Messages are decoded where they are read, so deduplication shuffles numbers only.
    """
    messages = read_table(spark, tables_dir, "event_messages", ENVELOPE_SCHEMA)
    return distinct_records(decode_messages(messages.select(
        "topic_partition", "record_offset", epoch_ms("record_ts").alias("ts_ms"), "record_value")))


def rekey_by_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event keyed by the incident id from its payload, for the keyed session jobs."""
    ev = incident_events(spark, tables_dir)
    return ev.where(F.col("incidence_id").isNotNull()).select(
        "topic_partition", "record_offset", F.col("incidence_id").alias("incident_key"),
        epoch_ms("record_ts").alias("ts_ms"), "event_id", F.col("event_time_ms").alias("time_ms"),
        F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"))


def tap(df: DataFrame, metrics: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while counting rows and rows without a type.

    The counts are gathered by ``observe`` during the job's own pass; read
    them from the ``Observation`` (the caller's or a new one) after an action.  For a stream the
    same metrics arrive per batch in the query progress.
    """
    obs = metrics or Observation("event_tap")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("incidence_type").isNull()).alias("rows_without_type"))
    return observed, obs


def tap_stream(df: DataFrame, name: str = "event_tap") -> DataFrame:
    """The streaming form of :func:`tap`: each micro-batch's progress carries
    ``rows`` and ``rows_without_type`` under ``observedMetrics[name]``."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("incidence_type").isNull()).alias("rows_without_type"))


def event_tap(spark: SparkSession, tables_dir: str, *, metrics: Observation | None = None) -> DataFrame:
    """Typed events passed through the monitoring tap, every row unchanged.

    The caller's ``metrics`` hold the row count and the count of rows without a
    type once an action has read all rows.
    """
    observed, _ = tap(read_table(spark, tables_dir, "incident_events", INCIDENT_EVENT_SCHEMA), metrics)
    return observed


def missing_followup_final(spark: SparkSession, tables_dir: str, *, gap_ms: int = 10_000,
                           grace_ms: int = 24 * 3600 * 1000 - 10_000, output: str | None = None) -> DataFrame:
    """Final alerts from the schemaless topic: closed single-record sessions of the record key.

    Payloads are parsed into JSON trees at the source, but a null or broken
    payload still counts in its key's session.  An alert is final: it waits
    for the grace (24 h minus the gap by default) and is never retracted.
    Alerts are written to ``output``.
    """
    trees = trees_as_events(parsed_tree_records(spark, tables_dir))
    recs = trees.where(F.col("record_key").isNotNull()).select(
        F.col("record_key").alias("session_key"), F.col("ts_ms").alias("time_ms"))
    sess = S.sessions(recs, ["session_key"], "time_ms", gap_ms)
    alerts = S.singletons(S.closed(sess, keyed_clock(spark, tables_dir, "tree_records"), grace_ms))
    return published(alerts.select("session_key", "start_ms", "end_ms", "n_events"), "final-alerts", output)



# Reference SQL for the jobs above, using DuckDB's own JSON functions.
JUDGED_REPORTS_CTE = """
WITH rec AS (SELECT DISTINCT * FROM report_records),
j AS (SELECT *, decode(record_value) AS s FROM rec),
o AS (SELECT *, (s IS NOT NULL AND json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT') AS is_obj FROM j),
q AS (SELECT *, CASE WHEN is_obj THEN s END AS sj FROM o),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(sj, '$.timestamp') END AS ts_type,
    CASE WHEN is_obj THEN list_filter(json_keys(sj), lambda x: x NOT IN ('incidenceId', 'eventId', 'timestamp')) END AS extra,
    CASE WHEN is_obj AND json_type(sj, '$.timestamp') = 'OBJECT'
         THEN list_filter(json_keys(sj, '$.timestamp'), lambda x: x NOT IN ('hour', 'minute', 'second', 'nano')) END AS extra_ts
  FROM q),
checked AS (
  SELECT *, list_bool_or([
      (json_type(sj, p) IS NOT NULL AND NOT coalesce(json_type(sj, p) IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(sj, p) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
      FOR p IN (CASE WHEN ts_type = 'OBJECT'
                     THEN ['$.incidenceId', '$.eventId', '$.timestamp.hour', '$.timestamp.minute',
                           '$.timestamp.second', '$.timestamp.nano']
                     ELSE ['$.incidenceId', '$.eventId'] END)]) AS bad_int
  FROM typed),
judged AS (
  SELECT *, CASE
      WHEN record_value IS NULL THEN 'null'
      WHEN octet_length(record_value) = 0 THEN 'empty'
      WHEN NOT is_obj THEN 'malformed'
      WHEN len(extra) > 0 OR coalesce(len(extra_ts), 0) > 0 THEN 'unknown_field'
      WHEN bad_int OR (ts_type IS NOT NULL AND ts_type NOT IN ('NULL', 'OBJECT')) THEN 'wrong_type'
    END AS reason
  FROM checked),
fields AS (
  SELECT *, reason IS NOT NULL AS rejected,
    CASE WHEN reason IS NULL THEN coalesce(CAST(json_extract(sj, '$.incidenceId') AS INTEGER), 0) END AS incidence_id,
    CASE WHEN reason IS NULL THEN coalesce(CAST(json_extract(sj, '$.eventId') AS INTEGER), 0) END AS event_id,
    CASE WHEN reason IS NULL AND ts_type = 'OBJECT' THEN coalesce(CAST(json_extract(sj, '$.timestamp.hour') AS INTEGER), 0) END AS hour,
    CASE WHEN reason IS NULL AND ts_type = 'OBJECT' THEN coalesce(CAST(json_extract(sj, '$.timestamp.minute') AS INTEGER), 0) END AS minute,
    CASE WHEN reason IS NULL AND ts_type = 'OBJECT' THEN coalesce(CAST(json_extract(sj, '$.timestamp.second') AS INTEGER), 0) END AS second,
    CASE WHEN reason IS NULL AND ts_type = 'OBJECT' THEN coalesce(CAST(json_extract(sj, '$.timestamp.nano') AS INTEGER), 0) END AS nano
  FROM judged)"""

JSON_EVENT_INGEST_SQL = JUDGED_REPORTS_CTE + """
SELECT topic_partition, record_offset, decode(record_key) AS record_key, epoch_ms(record_ts) AS ts_ms,
       rejected, incidence_id, event_id, hour, minute, second, nano
FROM fields"""

JSON_EVENT_QUARANTINE_SQL = JUDGED_REPORTS_CTE + """
SELECT topic_partition, record_offset, decode(record_key) AS record_key, s AS record_value, reason
FROM fields WHERE rejected"""

RENDER_EVENTS_SQL = JUDGED_REPORTS_CTE + """
SELECT topic_partition, record_offset,
  'Event{incidenceId=' || incidence_id || ', eventId=' || event_id || ', timestamp=' ||
  CASE WHEN hour IS NULL THEN 'null'
       WHEN second = 0 AND nano = 0 THEN printf('%02d:%02d', hour, minute)
       WHEN nano = 0 THEN printf('%02d:%02d:%02d', hour, minute, second)
       WHEN nano % 1000000 = 0 THEN printf('%02d:%02d:%02d.%03d', hour, minute, second, nano // 1000000)
       WHEN nano % 1000 = 0 THEN printf('%02d:%02d:%02d.%06d', hour, minute, second, nano // 1000)
       ELSE printf('%02d:%02d:%02d.%09d', hour, minute, second, nano) END || '}' AS line
FROM fields WHERE NOT rejected"""

_PARSED_TREES = """
WITH trec AS (SELECT DISTINCT * FROM tree_records),
tj AS (SELECT *, decode(record_value) AS s FROM trec),
tp AS (SELECT *, (s IS NOT NULL AND octet_length(record_value) > 0 AND json_valid(s)) AS parsed,
              CASE WHEN record_value IS NULL THEN 'null' WHEN octet_length(record_value) = 0 THEN 'empty'
                   WHEN NOT json_valid(s) THEN 'malformed' END AS reason FROM tj),
tq AS (SELECT *, CASE WHEN parsed THEN s END AS sj FROM tp),
tf AS (
  SELECT *, [CASE WHEN parsed AND json_type(sj) = 'OBJECT' THEN
      CASE json_type(sj, p)
        WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(sj, p) AS BIGINT)
        WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(sj, p) AS BIGINT)
        WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(sj, p) AS DOUBLE) = floor(CAST(json_extract(sj, p) AS DOUBLE))
                                 AND abs(CAST(json_extract(sj, p) AS DOUBLE)) < 9.2e18
                                THEN CAST(CAST(json_extract(sj, p) AS DOUBLE) AS BIGINT) END
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(sj, p), '[+-]?[0-9]+')
                                 THEN TRY_CAST(ltrim(json_extract_string(sj, p), '+') AS BIGINT) END
      END END FOR p IN ['$.incidenceId', '$.eventId', '$.time']] AS ids
  FROM tq)"""

JSON_TREE_INGEST_SQL = _PARSED_TREES + """
SELECT topic_partition, record_offset, decode(record_key) AS record_key, epoch_ms(record_ts) AS ts_ms,
       parsed, ids[1] AS incidence_id, ids[2] AS event_id, ids[3] AS time_ms
FROM tf"""

BAD_PAYLOAD_REPORT_SQL = JUDGED_REPORTS_CTE + "," + _PARSED_TREES.replace("WITH", "", 1) + """,
bad AS (SELECT topic, record_key, reason FROM fields WHERE rejected
        UNION ALL SELECT topic, record_key, reason FROM tf WHERE NOT parsed)
SELECT topic, reason, count(*) AS n_records, count(DISTINCT decode(record_key)) AS n_keys
FROM bad GROUP BY topic, reason"""

KEY_MISMATCH_REPORT_SQL = JUDGED_REPORTS_CTE + "," + _PARSED_TREES.replace("WITH", "", 1) + """,
flagged AS (
  SELECT topic, topic_partition, record_offset, decode(record_key) AS record_key,
         CAST(incidence_id AS BIGINT) AS payload_id
  FROM fields WHERE NOT rejected AND record_key IS NOT NULL
  UNION ALL
  SELECT topic, topic_partition, record_offset, decode(record_key), ids[1]
  FROM tf WHERE ids[1] IS NOT NULL AND record_key IS NOT NULL)
SELECT * FROM flagged WHERE record_key <> CAST(payload_id AS VARCHAR)"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, topic_partition, record_offset, epoch_ms(record_ts) AS ts_ms, record_key, record_value
FROM (SELECT * FROM report_records UNION ALL SELECT * FROM tree_records UNION ALL SELECT * FROM line_records)"""

DROP_NULL_KEYS_SQL = """
SELECT DISTINCT topic_partition, record_offset, decode(record_key) AS record_key, epoch_ms(record_ts) AS ts_ms
FROM report_records WHERE record_key IS NOT NULL"""

COUNT_BY_KEY_SQL = """
SELECT record_key, count(*) AS n FROM (""" + DROP_NULL_KEYS_SQL + """) GROUP BY record_key"""

AVRO_EVENT_INGEST_SQL = """
SELECT DISTINCT topic_partition, record_offset, incidence_id, event_id, event_time_ms AS time_ms,
       coalesce(incidence_type, 0) AS incidence_type, epoch_ms(record_ts) AS ts_ms
FROM incident_events"""

REKEY_BY_INCIDENT_SQL = """
SELECT DISTINCT topic_partition, record_offset, incidence_id AS incident_key, epoch_ms(record_ts) AS ts_ms,
       event_id, event_time_ms AS time_ms, coalesce(incidence_type, 0) AS incidence_type
FROM incident_events WHERE incidence_id IS NOT NULL"""

EVENT_TAP_SQL = "SELECT * FROM incident_events"

MISSING_FOLLOWUP_FINAL_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, topic_partition, record_offset, decode(record_key) AS session_key,
         epoch_ms(record_ts) AS time_ms
  FROM tree_records WHERE record_key IS NOT NULL),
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
WHERE n_events = 1 AND end_ms + 86390000 <= (SELECT max(time_ms) FROM rec)"""
