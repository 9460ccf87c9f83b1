"""Schemaless JSON events, carried as VARIANT trees.

Any JSON value is accepted; from an object the incident id, event id and
payload time are read as bigint when they hold an integral number (``123.0``
gives 123) or a string of a base-10 integer, and are null otherwise.  A
payload is rejected only when it is null (``null``), zero bytes (``empty``) or
not one JSON value (``malformed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_streams.functions import json as J
from incident_streams.sources.topics import epoch_ms, utf8_text


def parse_trees(records: DataFrame) -> DataFrame:
    """Add ``tree`` (VARIANT), ``parsed``, ``reason`` and the three extracted ids."""
    raw = F.col("record_value")
    text = raw.cast("string")
    J.allow_repeated_fields(records.sparkSession)
    df = records.withColumn("tree", F.when(F.is_valid_utf8(text), J.parse(text)))
    fields = J.fields(F.col("tree"))
    reason = (F.when(raw.isNull(), F.lit("null")).when(F.length(raw) == 0, F.lit("empty"))
              .when(F.col("tree").isNull(), F.lit("malformed")))
    return J.fence(df.withColumn("reason", reason)
                   .withColumn("parsed", F.col("reason").isNull())
                   .withColumn("_f", fields)
                   .withColumn("incidence_id", J.integral_long(F.col("_f")["incidenceId"]))
                   .withColumn("event_id", J.integral_long(F.col("_f")["eventId"]))
                   .withColumn("time_ms", J.integral_long(F.col("_f")["time"]))
                   .drop("_f"))


def ingest_trees(records: DataFrame) -> DataFrame:
    """One row per record: key text, record time, whether it parsed and the extracted ids."""
    return trees_as_events(parse_trees(records))


def trees_as_events(parsed: DataFrame) -> DataFrame:
    """The output columns of parsed tree records."""
    return parsed.select(
        "topic_partition", "record_offset", utf8_text("record_key").alias("record_key"),
        epoch_ms("record_ts").alias("ts_ms"), "parsed", "incidence_id", "event_id", "time_ms")
