"""Session streams that keep their sessions in a table, brought up to date by each micro-batch.

A micro-batch's records become sessions, which are merged with the stored ones
that records may still reach.  Every topic partition has its own clock, the
largest record time read from it: a record is late only where it is more than
the grace behind its own partition, and a session stays in the table until the
slowest partition has passed it.  So a partition that runs days behind loses
nothing.  The last offset read per partition tells repeated copies apart.

All outputs of a micro-batch become visible together, by its commit, which is
written last; a micro-batch that is repeated after a stop replaces what it had
written.  Under the stream's folder lie

* ``sessions``: the sessions that later records may reach;
* ``closed``: each session once, when stream time reaches its end plus the grace;
* ``changes``: upserts of new and changed sessions, and deletes of the windows
  that they replace; ``counts`` and ``patterns`` have the same changes with only
  the sessions' counts or maps;
* ``late``: records left out as late;
* ``commits``: the partitions' clocks after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_streams.operators import sessions as S
from incident_streams.operators.changelog import apply_changelog
from incident_streams.operators.merge import merge_sessions
from incident_streams.operators.patterns import session_maps
from incident_streams.streaming.common import StreamPaths, is_folder, run_to_end

COMMIT_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()), T.StructField("last_offset", T.LongType()),
    T.StructField("clock_ms", T.LongType()), T.StructField("batch_id", T.LongType())])
# A map entry: its value behind what decides between entries of equal time.  Entries of stored sessions come first.
ENTRY = "struct<fresh: boolean, time_ms: bigint, topic_partition: int, record_offset: bigint, value: int>"


@dataclass(frozen=True)
class SessionTable:
    """A session stream's rules and folder.

    ``outputs`` names what is published besides the sessions themselves.
    """

    path: str
    key: T.StructField
    gap_ms: int
    grace_ms: int
    with_maps: bool = False
    outputs: Sequence[str] = ("closed",)

    @property
    def window(self) -> list[str]:
        return [self.key.name, "start_ms", "end_ms"]

    def schema(self, *more: T.StructField) -> T.StructType:
        fields = [self.key, *[T.StructField(c, T.LongType()) for c in ("start_ms", "end_ms", "n_events")]]
        if self.with_maps:
            fields.append(T.StructField("state", T.MapType(T.StringType(), T._parse_datatype_string(ENTRY))))
        return T.StructType([*fields, *more])


# What the outputs that hold changes say of a session.
CHANGES = {"changes": ("n_events", "state"), "counts": ("n_events",), "patterns": ("state",)}
FLAGS = [T.StructField("fresh", T.BooleanType()), T.StructField("final", T.BooleanType())]


def last_commit(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The latest micro-batch whose outputs are visible."""
    if not is_folder(spark, f"{path}/commits"):
        return None
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits")
    return commits.where(F.lit(True) if before is None else F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]


def read_committed(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of one output, with their ``batch_id``, as far as they are committed."""
    last = last_commit(spark, path)
    fields = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if last is None:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(f"{path}/{name}").where(F.col("batch_id") <= last)


def _fresh_sessions(records: DataFrame, table: SessionTable) -> DataFrame:
    keys = [table.key.name]
    if not table.with_maps:
        return S.sessions(records, keys, "time_ms", table.gap_ms)
    entry = F.struct(F.lit(True).alias("fresh"), "time_ms", "topic_partition", "record_offset", F.col("entry_value").alias("value"))
    return session_maps(S.session_labels(records, keys, "time_ms", table.gap_ms), keys, "entry_time", entry,
                        ["time_ms", "topic_partition", "record_offset"])


def _values(table: SessionTable, output: str) -> list[T.StructField]:
    return [f for f in table.schema().fields if f.name in CHANGES[output]]


def _changes(stored: DataFrame | None, merged: DataFrame, table: SessionTable, output: str) -> DataFrame:
    """Upserts of the merged sessions that are new or changed, and deletes of the stored windows that are gone."""
    values = _values(table, output)
    upserts = merged.where("fresh").select(F.lit("upsert").alias("op"), *table.window, *[f.name for f in values])
    if stored is None:
        return upserts
    gone = stored.join(merged, table.window, "left_anti").select(
        F.lit("delete").alias("op"), *table.window, *[F.lit(None).cast(f.dataType).alias(f.name) for f in values])
    return upserts.unionByName(gone)


def stored_entries(sessions: DataFrame) -> DataFrame:
    """Sessions with plain maps as a stream's ``initial`` ones: entries of new records replace theirs."""
    return sessions.withColumn("state", F.transform_values("state", lambda _, value: F.struct(
        F.lit(False), F.lit(None), F.lit(None), F.lit(None), value).cast(ENTRY)))


def update_sessions(batch: DataFrame, batch_id: int, table: SessionTable, initial: DataFrame | None = None,
                    wrote: Callable[[str, int], None] | None = None) -> None:
    """Bring the table up to date with a micro-batch and commit it.

    ``batch`` has the key, ``topic_partition``, ``record_offset``, ``time_ms``
    and, with maps, ``entry_time`` and ``entry_value``.  ``initial`` are the
    sessions that a stream starts from; a stream that has committed goes on
    from its own.  ``wrote`` is called after each output with changes, before
    readers see it.
    """
    spark, path = batch.sparkSession, table.path
    before = last_commit(spark, path, batch_id)
    clocks = (spark.createDataFrame([], COMMIT_SCHEMA) if before is None else
              spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits").where(F.col("batch_id") == before)).drop("batch_id")
    read = batch.groupBy("topic_partition").agg(F.max("record_offset").alias("last_offset"), F.max("time_ms").alias("clock_ms"))
    now = (clocks.unionByName(read).groupBy("topic_partition")
           .agg(F.max("last_offset").alias("last_offset"), F.max("clock_ms").alias("clock_ms"))).collect()  # a row per partition
    times = [row["clock_ms"] for row in now if row["clock_ms"] is not None]
    fastest, slowest = max(times, default=None), min(times, default=None)

    had = F.broadcast(clocks.select("topic_partition", F.col("last_offset").alias("_last"), F.col("clock_ms").alias("_clock")))
    new = (batch.join(had, "topic_partition", "left").where("_last is null or record_offset > _last")
           .dropDuplicates(["topic_partition", "record_offset"]))
    late = F.coalesce(F.col("time_ms") + table.grace_ms < F.col("_clock"), F.lit(False))
    fresh = _fresh_sessions(new.where(~late).drop("_last", "_clock"), table).withColumns({"fresh": F.lit(True), "final": F.lit(False)})
    if before is not None:
        stored = spark.read.schema(table.schema(FLAGS[1])).parquet(f"{path}/sessions/batch_id={before}").withColumn("fresh", F.lit(False))
    elif initial is not None:
        stored = initial.withColumns({"fresh": F.lit(True), "final": F.lit(False)})
    else:
        stored = spark.createDataFrame([], table.schema(*FLAGS))
    merged = merge_sessions(stored, fresh, [table.key.name], table.gap_ms, flags=["fresh", "final"], entry_order="_mv" if table.with_maps else "_prio")
    merged = merged.persist()
    try:
        ends = F.col("end_ms") + table.grace_ms
        closes = ~F.col("final") & (ends <= F.lit(fastest))
        if "closed" in table.outputs:
            merged.where(closes).select(table.schema().names).write.mode("overwrite").parquet(f"{path}/closed/batch_id={batch_id}")
        for output in table.outputs:
            if output in CHANGES:
                _changes(stored if before is not None else None, merged, table, output).write.mode("overwrite").parquet(f"{path}/{output}/batch_id={batch_id}")
                if wrote:
                    wrote(output, batch_id)
        if "late" in table.outputs:
            new.where(late).withColumn("clock_ms", F.col("_clock")).drop("_last", "_clock").write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")
        within_reach = F.lit(True) if slowest is None else ends + table.gap_ms >= F.lit(slowest)
        (merged.withColumn("final", F.col("final") | F.coalesce(closes, F.lit(False))).where(within_reach).drop("fresh")
         .write.mode("overwrite").parquet(f"{path}/sessions/batch_id={batch_id}"))
    finally:
        merged.unpersist()
    commit = spark.createDataFrame([tuple(row) for row in now] or [(None, None, None)], T.StructType(COMMIT_SCHEMA.fields[:3]))
    commit.coalesce(1).write.mode("overwrite").parquet(f"{path}/commits/batch_id={batch_id}")


def run_session_table(records: DataFrame, table: SessionTable, paths: StreamPaths, initial: DataFrame | None = None,
                      wrote: Callable[[str, int], None] | None = None) -> None:
    """Bring the table up to date with all records that a stream has now."""
    run_to_end(records.writeStream.foreachBatch(lambda batch, batch_id: update_sessions(batch, batch_id, table, initial, wrote))
               .option("checkpointLocation", paths.checkpoint))


def closed_sessions(spark: SparkSession, table: SessionTable) -> DataFrame:
    """The sessions that the stream has closed."""
    return read_committed(spark, table.path, "closed", table.schema()).drop("batch_id")


def current_sessions(spark: SparkSession, table: SessionTable, output: str = "changes") -> DataFrame:
    """All sessions as an output with changes leaves them."""
    values = _values(table, output)
    fields = [T.StructField("op", T.StringType()), *table.schema().fields[:3], *values]
    rows = read_committed(spark, table.path, output, T.StructType(fields)).withColumnRenamed("batch_id", "seq")
    current = apply_changelog(None, rows, table.window, [f.name for f in values])
    if any(f.name == "state" for f in values):
        current = current.withColumn("state", F.transform_values("state", lambda _, entry: entry["value"]))
    return current
