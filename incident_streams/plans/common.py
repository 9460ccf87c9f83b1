"""Readers shared by the jobs: deduplicated records of each input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_streams.sources.reports import TIME_FIELDS, judge_reports
from incident_streams.sources.topics import (
    ENVELOPE_SCHEMA, distinct_records, epoch_ms, read_table, utf8_text,
)
from incident_streams.sources.trees import parse_trees

INCIDENT_EVENT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("incidence_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time_ms", T.LongType()),
    T.StructField("incidence_type", T.IntegerType()),
])

SESSION_STORE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("incidence_id", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("n_events", T.LongType()),
    T.StructField("state", T.MapType(T.StringType(), T.IntegerType())),
])


def topic_records(spark: SparkSession, tables_dir: str, name: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Distinct records of a topic dump with the declared envelope schema.

    ``columns`` (the identity is always kept) are selected before the
    deduplication, so its shuffle carries only what the job reads.
    """
    raw = read_table(spark, tables_dir, name, ENVELOPE_SCHEMA)
    if columns is not None:
        ident = ["topic", "topic_partition", "record_offset"]
        raw = raw.select(*ident, *[c for c in columns if c not in ident])
    return distinct_records(raw)


def keyed_records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``session_key`` (UTF-8 text of the record key) and ``time_ms`` (record
    time) of each distinct record with a non-null key."""
    raw = read_table(spark, tables_dir, name, ENVELOPE_SCHEMA).where(F.col("record_key").isNotNull()).select(
        "topic", "topic_partition", "record_offset", "record_key", "record_ts")
    return distinct_records(raw).select(
        "topic_partition", "record_offset", utf8_text("record_key").alias("session_key"),
        epoch_ms("record_ts").alias("time_ms"))


def keyed_clock(spark: SparkSession, tables_dir: str, name: str) -> Column:
    """The largest record time of the records with a key, read from one column.

    Copies share their time, so no deduplication is needed for the maximum.
    """
    raw = read_table(spark, tables_dir, name, ENVELOPE_SCHEMA)
    return raw.where(F.col("record_key").isNotNull()).select(F.max(epoch_ms("record_ts"))).scalar()


def incident_clock(spark: SparkSession, tables_dir: str) -> Column:
    """The largest record time of the incident events, read from one column."""
    raw = read_table(spark, tables_dir, "incident_events", INCIDENT_EVENT_SCHEMA)
    return raw.where(F.col("incidence_id").isNotNull()).select(F.max(epoch_ms("record_ts"))).scalar()


def incident_events(spark: SparkSession, tables_dir: str, *, columns: list[str] | None = None) -> DataFrame:
    """Distinct typed incident events (one per partition and offset)."""
    raw = read_table(spark, tables_dir, "incident_events", INCIDENT_EVENT_SCHEMA)
    if columns is not None:
        keep = ["topic_partition", "record_offset"] + [c for c in columns
                                                       if c not in ("topic_partition", "record_offset")]
        raw = raw.select(*keep)
    return distinct_records(raw, ["topic_partition", "record_offset"])


def incident_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incident events keyed by incident with the record time in ms."""
    ev = incident_events(spark, tables_dir, columns=["record_ts", "incidence_id"])
    return ev.where(F.col("incidence_id").isNotNull()).select(
        "topic_partition", "record_offset", "incidence_id", epoch_ms("record_ts").alias("time_ms"))


def judged_report_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report records with the strict reader's verdict and typed fields.

    Payloads are judged where they are read, before deduplication: copies are
    identical and get identical verdicts, and the deduplication shuffle then
    carries a few small columns per record instead of the payload.  Only a
    rejected payload's text (for quarantine) travels with its row.
    """
    judged = judge_reports(read_table(spark, tables_dir, "report_records", ENVELOPE_SCHEMA))
    return distinct_records(judged.select(
        "topic", "topic_partition", "record_offset", "record_ts", "record_key", "rejected", "reason",
        "incidence_id", "event_id", *TIME_FIELDS,
        F.when(F.col("rejected"), F.col("record_value")).alias("record_value")))


def parsed_tree_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct schemaless-JSON records with the extracted ids, parsed before deduplication."""
    parsed = parse_trees(read_table(spark, tables_dir, "tree_records", ENVELOPE_SCHEMA))
    return distinct_records(parsed.select(
        "topic", "topic_partition", "record_offset", "record_ts", "record_key", "parsed", "reason",
        "incidence_id", "event_id", "time_ms"))
