"""Topic dumps: the Kafka-style envelope and record identity.

A topic dump is a table of ``topic, topic_partition, record_offset, record_ts,
record_key, record_value`` rows.  A record is identified by its topic,
partition and offset; a re-read segment can repeat a record with the same
identity, so jobs collapse such copies before counting.  A producer retry gets
a new offset and stays a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])

RECORD_ID = ["topic", "topic_partition", "record_offset"]

# The columns of a Kafka source, renamed to the envelope.
_KAFKA_TO_ENVELOPE = {
    "topic": "topic", "partition": "topic_partition", "offset": "record_offset",
    "timestamp": "record_ts", "key": "record_key", "value": "record_value",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the declared schema is used."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, source: str, *, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read a topic into the envelope schema, from the earliest record on.

    ``fmt="parquet"`` reads a dump with the declared envelope schema (no
    inference).  ``fmt="kafka"`` reads the topic named by ``source`` from a
    broker given in ``options`` (``kafka.bootstrap.servers``), starting at the
    earliest offsets; it needs the Kafka connector on the classpath.
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest"))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select([F.col(k).alias(v) for k, v in _KAFKA_TO_ENVELOPE.items()])
    reader = spark.read.schema(ENVELOPE_SCHEMA).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source)


def distinct_records(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Collapse repeated copies of a record (same topic, partition and offset).

    Copies of a record are identical in every column, so the distinct rows of
    ``df`` are its distinct records.  Project the columns a job needs first:
    the deduplication is then a hash aggregate on exactly those columns,
    combined partially before the shuffle, and filters on them reach the scan.
    ``identity`` must be among the columns.
    """
    missing = [c for c in (identity or RECORD_ID) if c in df.columns]
    if not missing:
        raise ValueError("the record identity columns must be selected")
    return df.distinct()


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (sub-millisecond digits cut)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def utc_epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ column read as UTC.

    Independent of the session time zone; sub-millisecond digits are cut.
    """
    c = F.col(col) if isinstance(col, str) else col
    minutes = (F.unix_date(c.cast("date")).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000 + F.floor(F.extract(F.lit("SECONDS"), c) * 1000).cast("long")


def envelope(df: DataFrame) -> DataFrame:
    """The envelope columns with the record time as epoch milliseconds."""
    return df.select("topic", "topic_partition", "record_offset",
                     epoch_ms("record_ts").alias("ts_ms"), "record_key", "record_value")
