"""Stream sources, run helpers and sinks shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from incident_streams.runtime import scratch_path


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = scratch_path(spark, name)
        return cls(checkpoint=f"{base}/checkpoint", sink=f"{base}/sink")


def table_stream(spark: SparkSession, folder: str, name: str | None, schema: T.StructType, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` of ``folder``, oldest file first, with a declared schema.

    The table is one file or a folder of part files.  Without a name, every
    Parquet file in ``folder`` is read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name and is_folder(spark, f"{folder}/{name}.parquet"):
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet" if name else "*.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(where)


def kafka_stream(spark: SparkSession, topic: str, servers: str, *,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as an envelope stream, from the earliest offsets on a first run.

    Needs the Kafka connector.  ``maxOffsetsPerTrigger`` bounds each
    micro-batch, which also bounds the rows a hot key brings to one task.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_offset"), F.col("timestamp").alias("record_ts"),
                      F.col("key").alias("record_key"), F.col("value").alias("record_value"))


def event_time(record_ts: Column) -> Column:
    """The record time cut to milliseconds, as the TIMESTAMP that drives watermarks."""
    return F.timestamp_millis(F.unix_millis(record_ts))


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (several micro-batches if bounded), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def file_sink(df: DataFrame, paths: StreamPaths, *, mode: str = "append",
              fmt: str = "parquet") -> DataStreamWriter:
    """An exactly-once file sink: the sink's own log records each committed batch."""
    return (df.writeStream.format(fmt).outputMode(mode)
            .option("path", paths.sink).option("checkpointLocation", paths.checkpoint))


def batch_overwrite_sink(df: DataFrame, paths: StreamPaths, *, mode: str = "update") -> DataStreamWriter:
    """A sink that writes each micro-batch to its own ``batch_id=<n>`` folder.

    A batch that is replayed after a failure overwrites its own folder, so
    no row is written twice.
    """
    sink = paths.sink

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (df.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", paths.checkpoint))


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`batch_overwrite_sink`, with their ``batch_id``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])) \
        .parquet(sink)
