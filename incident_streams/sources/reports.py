"""Strict reading of bean-JSON incident reports.

A report payload must be one UTF-8 JSON object whose only fields are
``incidenceId`` and ``eventId`` (JSON integers in the 32-bit range) and
``timestamp`` (null, or an object whose only fields are the integers ``hour``,
``minute``, ``second`` and ``nano``).  Field order and white space do not
matter; a missing integer is 0 and a missing or null timestamp is null.

Anything else rejects the whole payload, with the first reason that applies:
``null`` (no value), ``empty`` (zero bytes), ``malformed`` (not one JSON
object), ``unknown_field`` (a field not named above, at either level) or
``wrong_type`` (any other breach).  A rejected record is kept and flagged, so
it still counts in the keyed session jobs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_streams.functions import json as J
from incident_streams.sources.topics import epoch_ms, utf8_text

EVENT_FIELDS = ("incidenceId", "eventId", "timestamp")
INT_FIELDS = ("incidenceId", "eventId")
TIME_FIELDS = ("hour", "minute", "second", "nano")
# The type of a payload whose fields all have their usual types; an object's fields are in order of name.
PLAIN_TYPE = (r"^OBJECT<(eventId: BIGINT, )?incidenceId: BIGINT"
              r"(, timestamp: (VOID|OBJECT<hour: BIGINT, minute: BIGINT, nano: BIGINT, second: BIGINT>))?>$")
PLAIN_VALUES = "struct<incidenceId: int, eventId: int, timestamp: struct<hour: int, minute: int, second: int, nano: int>>"


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def judge_reports(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the typed fields of accepted payloads.

    ``records`` has a binary ``record_value``.  Adds ``rejected``, ``reason``,
    ``incidence_id``, ``event_id``, ``hour``, ``minute``, ``second``, ``nano``.
    """
    raw = F.col("record_value")
    text = raw.cast("string")
    J.allow_repeated_fields(records.sparkSession)
    df = records.withColumn("_v", F.when(F.is_valid_utf8(text), J.parse(text)))
    # one look at the type and one at the values settle most payloads; a number beyond
    # the 32-bit range leaves its field empty, and the others are judged field by field
    df = df.withColumn("_type", J.kind(F.col("_v")))
    df = df.withColumn("_p", F.when(F.regexp_like("_type", F.lit(PLAIN_TYPE)), F.try_variant_get("_v", "$", PLAIN_VALUES)))
    p = F.col("_p")
    whole = [p["incidenceId"].isNotNull(), p["eventId"].isNotNull() | ~F.contains("_type", F.lit("eventId")),
             *[p["timestamp"][n].isNotNull() | ~F.contains("_type", F.lit("hour")) for n in TIME_FIELDS]]
    df = df.withColumn("_plain", F.coalesce(reduce(and_, whole), F.lit(False)))
    plain = F.col("_plain")
    df = df.withColumn("_f", F.when(~plain, J.fields(F.col("_v"))))
    f = F.col("_f")
    ts = f["timestamp"]
    df = df.withColumn("_tf", J.fields(ts))
    tf = F.col("_tf")
    ts_present = F.coalesce(F.array_contains(F.map_keys(f), "timestamp"), F.lit(False))
    ts_is_obj = J.is_object(ts)
    ts_ok = ~ts_present | F.coalesce(F.is_variant_null(ts), F.lit(False)) | ts_is_obj

    def bad_int(field_map: Column, name: str) -> Column:
        present = F.coalesce(F.array_contains(F.map_keys(field_map), name), F.lit(False))
        return present & ~J.is_int32(field_map[name])

    reason = (F.when(plain, F.lit(None))
              .when(raw.isNull(), F.lit("null"))
              .when(F.length(raw) == 0, F.lit("empty"))
              .when(~J.is_object(F.col("_v")), F.lit("malformed"))
              .when(J.unknown_fields(f, EVENT_FIELDS)
                    | (ts_is_obj & J.unknown_fields(tf, TIME_FIELDS)), F.lit("unknown_field"))
              .when(_any([bad_int(f, n) for n in INT_FIELDS]) | ~ts_ok
                    | (ts_is_obj & _any([bad_int(tf, n) for n in TIME_FIELDS])), F.lit("wrong_type")))
    df = df.withColumn("reason", reason).withColumn("rejected", F.col("reason").isNotNull())
    ok = ~F.col("rejected")

    def int_of(field_map: Column, name: str) -> Column:
        return F.coalesce(F.try_variant_get(field_map[name], "$", "int"), F.lit(0))

    out = df.select(
        *records.columns, "rejected", "reason",
        F.when(plain, p["incidenceId"]).when(ok, int_of(f, "incidenceId")).alias("incidence_id"),
        F.when(plain, F.coalesce(p["eventId"], F.lit(0))).when(ok, int_of(f, "eventId")).alias("event_id"),
        *[F.when(plain, p["timestamp"][n]).when(ok & ts_is_obj, int_of(tf, n)).alias(n) for n in TIME_FIELDS])
    return J.fence(out)


def ingest_reports(records: DataFrame) -> DataFrame:
    """Typed events of a report topic, one row per record, rejected ones flagged."""
    return reports_as_events(judge_reports(records))


def reports_as_events(judged: DataFrame) -> DataFrame:
    """The typed-event columns of judged report records."""
    return judged.select("topic_partition", "record_offset",
                         utf8_text("record_key").alias("record_key"),
                         epoch_ms("record_ts").alias("ts_ms"), "rejected", "incidence_id", "event_id",
                         *TIME_FIELDS)


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected report payloads with their reason, for a quarantine table."""
    return quarantined(judge_reports(records))


def quarantined(judged: DataFrame) -> DataFrame:
    """The quarantine rows of judged report records."""
    judged = judged.where(F.col("rejected"))
    return judged.select("topic_partition", "record_offset",
                         utf8_text("record_key").alias("record_key"),
                         utf8_text("record_value").alias("record_value"), "reason")


def time_of_day_text(hour: Column, minute: Column, second: Column, nano: Column) -> Column:
    """``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS`` with 3, 6 or 9 fraction digits:
    the shortest form that shows the time exactly."""
    def two(c: Column) -> Column:
        return F.format_string("%02d", c)

    base = F.concat(two(hour), F.lit(":"), two(minute))
    with_sec = F.concat(base, F.lit(":"), two(second))
    nano9 = F.format_string("%09d", nano)
    return (F.when((second == 0) & (nano == 0), base)
            .when(nano == 0, with_sec)
            .when(nano % 1_000_000 == 0, F.concat(with_sec, F.lit("."), F.substring(nano9, 1, 3)))
            .when(nano % 1_000 == 0, F.concat(with_sec, F.lit("."), F.substring(nano9, 1, 6)))
            .otherwise(F.concat(with_sec, F.lit("."), nano9)))


def render_line(df: DataFrame) -> Column:
    """``Event{incidenceId=I, eventId=E, timestamp=T}`` of an accepted report."""
    t = F.when(F.col("hour").isNull(), F.lit("null")).otherwise(
        time_of_day_text(F.col("hour"), F.col("minute"), F.col("second"), F.col("nano")))
    return F.format_string("Event{incidenceId=%d, eventId=%d, timestamp=%s}",
                           F.col("incidence_id"), F.col("event_id"), t)
