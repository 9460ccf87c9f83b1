"""Jobs over the session store left by a previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.operators import sessions as S
from incident_streams.operators.merge import merge_sessions
from incident_streams.operators.patterns import session_maps
from incident_streams.plans.common import SESSION_STORE_SCHEMA, incident_events
from incident_streams.plans.incidents import GAP_MS
from incident_streams.runtime import checkpoint_root, scratch_path
from incident_streams.sources.topics import read_table
from incident_streams.streaming.common import is_folder

WINDOW = ["incidence_id", "start_ms", "end_ms"]


def compact_store(store: DataFrame) -> DataFrame:
    """The current sessions of a session-store changelog.

    For each window (incident, start, end) the row with the largest offset
    decides: a delete (null count) removes the window, an upsert keeps it.
    """
    latest = store.groupBy(*WINDOW).agg(
        F.max_by(F.struct("n_events", "state"), "record_offset").alias("_last"))
    return latest.where(F.col("_last.n_events").isNotNull()).select(
        *WINDOW, "_last.n_events", "_last.state")


def session_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored session changelog into the current table of sessions."""
    return compact_store(read_table(spark, tables_dir, "session_store", SESSION_STORE_SCHEMA))


def session_merge(spark: SparkSession, tables_dir: str, *, gap_ms: int = GAP_MS, output: str | None = None) -> DataFrame:
    """Fold new typed events into the stored sessions, write the changes back and return the sessions as then stored.

    New events are sessionized on their payload time (with type maps, the
    last record in (time, partition, offset) order winning a shared time),
    then chained with the stored sessions: bridged sessions unite, counts
    add, and a new entry replaces a stored one under the same time.  Changes
    go to the folder ``output``, which continues the store's changelog; where it
    has changes of earlier runs, this run builds on them.
    """
    path = output or scratch_path(spark, "session-store")
    first = read_table(spark, tables_dir, "session_store", SESSION_STORE_SCHEMA)
    store = first.unionByName(spark.read.schema(SESSION_STORE_SCHEMA).parquet(path)) if is_folder(spark, path) else first
    ev = incident_events(spark, tables_dir, columns=["incidence_id", "event_time_ms", "incidence_type"])
    recs = ev.select("incidence_id", "topic_partition", "record_offset",
                     F.col("event_time_ms").alias("time_ms"),
                     F.coalesce("incidence_type", F.lit(0)).alias("incidence_type"))
    lab = S.session_labels(recs, ["incidence_id"], "time_ms", gap_ms)
    fresh = session_maps(lab, ["incidence_id"], "time_ms", F.col("incidence_type"),
                         ["time_ms", "topic_partition", "record_offset"])
    write_back(store, merge_sessions(compact_store(store), fresh, ["incidence_id"], gap_ms), path)
    return compact_store(first.unionByName(spark.read.schema(SESSION_STORE_SCHEMA).parquet(path)))


def merge_changes(store: DataFrame, merged: DataFrame) -> DataFrame:
    """What turns a session-store changelog's sessions into the merged ones.

    A delete for each stored window that a merged session replaces, and an
    upsert for each new or changed one, under offsets above the store's.  An
    incident's rows stay in its partition; new incidents are spread over all.
    """
    before = compact_store(store)
    gone = before.join(merged, WINDOW, "left_anti").select(
        *WINDOW, F.lit(None).cast("long").alias("n_events"), F.lit(None).cast("map<string,int>").alias("state"))
    same = before.select(*WINDOW, F.col("n_events").alias("_n"), F.map_entries("state").alias("_state"))
    changed = (merged.join(same, WINDOW, "left")
               .where(~(F.col("n_events").eqNullSafe(F.col("_n"))
                        & F.array_sort(F.map_entries("state")).eqNullSafe(F.array_sort("_state"))))
               .select(*WINDOW, "n_events", "state"))
    last = store.agg(F.coalesce(F.max("record_offset"), F.lit(-1)).alias("last")).scalar()
    homes = store.groupBy("incidence_id").agg(F.min("topic_partition").alias("_home"))
    partitions = store.agg(F.coalesce(F.max("topic_partition"), F.lit(0)) + 1).scalar()
    return gone.unionByName(changed).join(homes, "incidence_id", "left").select(
        F.coalesce("_home", F.pmod(F.hash("incidence_id"), partitions)).cast("int").alias("topic_partition"), (last + 1 + F.monotonically_increasing_id()).alias("record_offset"),
        F.timestamp_millis("end_ms").alias("record_ts"), *WINDOW, "n_events", "state")


def write_back(store: DataFrame, merged: DataFrame, path: str) -> None:
    """Append the changes that merging made to the store's changelog, a folder of Parquet files."""
    checkpoint_root(store.sparkSession)
    merge_changes(store, merged).checkpoint().write.mode("append").parquet(path)


# Reference SQL for the jobs above.
SESSION_STORE_COMPACTION_SQL = """
WITH latest AS (
  SELECT incidence_id, start_ms, end_ms,
         arg_max({'n': n_events, 's': state}, record_offset) AS last
  FROM session_store GROUP BY incidence_id, start_ms, end_ms)
SELECT incidence_id, start_ms, end_ms, last.n AS n_events, last.s AS state
FROM latest WHERE last.n IS NOT NULL"""

SESSION_MERGE_SQL = """
WITH st AS (""" + SESSION_STORE_COMPACTION_SQL + """),
ev AS (SELECT DISTINCT topic_partition, record_offset, incidence_id, event_time_ms AS t,
              coalesce(incidence_type, 0) AS ty FROM incident_events),
items AS (
  SELECT incidence_id, start_ms AS s, end_ms AS e, n_events AS n, 0 AS prio,
         NULL::BIGINT AS t, NULL::INTEGER AS ty, NULL::INTEGER AS tp, NULL::BIGINT AS off, state FROM st
  UNION ALL
  SELECT incidence_id, t, t, 1, 1, t, ty, topic_partition, record_offset, NULL FROM ev),
marked AS (
  SELECT *, CASE WHEN s - max(e) OVER (PARTITION BY incidence_id ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 5000
                 THEN 0 ELSE 1 END AS opens FROM items),
tagged AS (
  SELECT *, sum(opens) OVER (PARTITION BY incidence_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked),
sess AS (SELECT incidence_id, g, min(s) AS start_ms, max(e) AS end_ms, sum(n)::BIGINT AS n_events
         FROM tagged GROUP BY incidence_id, g),
stored_entries AS (
  SELECT incidence_id, g, ent.key AS k, ent.value AS v, 0 AS prio, 0 AS tp, 0::BIGINT AS off
  FROM (SELECT incidence_id, g, unnest(map_entries(state)) AS ent FROM tagged WHERE prio = 0)),
new_entries AS (
  SELECT incidence_id, g, CAST(t AS VARCHAR) AS k, ty AS v, 1 AS prio, tp, off FROM tagged WHERE prio = 1),
best AS (
  SELECT incidence_id, g, k, arg_max(v, (prio, tp, off)) AS v
  FROM (SELECT * FROM stored_entries UNION ALL SELECT * FROM new_entries) GROUP BY incidence_id, g, k),
maps AS (SELECT incidence_id, g, map_from_entries(list((k, v))) AS state FROM best GROUP BY incidence_id, g)
SELECT s.incidence_id, s.start_ms, s.end_ms, s.n_events, m.state
FROM sess s LEFT JOIN maps m USING (incidence_id, g)"""
