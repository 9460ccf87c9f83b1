"""Changelogs: running counts and session versions as upsert and delete rows.

A changelog publishes a table as it changes.  Replayed in time order, each
record either opens a session or extends the latest session of its key; an
extension that moves the session's end deletes the window it replaces and
upserts the new one.  ``seq`` numbers the rows of each key in emission order,
so applying them in ``seq`` order rebuilds the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_streams.operators.scan import keyed_scan
from incident_streams.runtime import ship_package

# How many records of a session share a task when its map is built version by version.
MAP_BLOCK_RECORDS = 256
# About how many map entries a task brings up at a time.
MAP_ENTRIES = 500_000


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each row with ``n``: its 1-based position among the rows of its key in ``order``."""
    scanned = keyed_scan(df, keys, order)
    return scanned.withColumnRenamed("_rank", "n")


def session_versions(labelled: DataFrame, keys: Sequence[str], time_col: str,
                     order: Sequence[str]) -> DataFrame:
    """One row per record with the session version it creates and its changelog positions.

    ``labelled`` carries ``session_start_ms`` (from ``sessions.session_labels``).
    Adds ``version_end_ms`` (the record time: in time order it is the session's
    end so far), ``version_n`` (records of the session so far), ``replaced_end_ms``
    (the end of the window this record deletes, null when the bounds stay) and
    ``upsert_seq`` (the upsert's position among the key's changelog rows; the
    delete, if any, comes just before it).
    """
    scanned = keyed_scan(labelled, keys, [time_col, *order],
                         lags=[time_col, "session_start_ms"], runs=[time_col, "session_start_ms"])
    continues = F.col("_lag_session_start_ms") == F.col("session_start_ms")
    moves = continues & (F.col(f"_lag_{time_col}") != F.col(time_col))
    return (scanned
            .withColumn("version_end_ms", F.col(time_col))
            .withColumn("version_n", F.col("_run_session_start_ms"))
            .withColumn("replaced_end_ms", F.when(moves, F.col(f"_lag_{time_col}")))
            .withColumn("upsert_seq", F.col("_rank") + F.col(f"_changes_{time_col}")
                        - F.col("_changes_session_start_ms"))
            .drop(*[c for c in scanned.columns if c.startswith("_")]))


def version_rows(versions: DataFrame, keys: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """Expand versions into changelog rows: an optional delete, then the upsert.

    ``payload`` columns travel with the upsert and are null on the delete.
    """
    upsert = F.struct(F.col("upsert_seq").alias("seq"), F.lit("upsert").alias("op"),
                      F.col("session_start_ms").alias("start_ms"),
                      F.col("version_end_ms").alias("end_ms"),
                      F.col("version_n").alias("n_events"), F.lit(True).alias("_with_payload"))
    delete = F.struct((F.col("upsert_seq") - 1).alias("seq"), F.lit("delete").alias("op"),
                      F.col("session_start_ms").alias("start_ms"),
                      F.col("replaced_end_ms").alias("end_ms"),
                      F.lit(None).cast("long").alias("n_events"), F.lit(False).alias("_with_payload"))
    rows = F.when(F.col("replaced_end_ms").isNull(), F.array(upsert)).otherwise(F.array(delete, upsert))
    return versions.select(*keys, *payload, F.explode(rows).alias("_r")).select(
        *keys, "_r.seq", "_r.op", "_r.start_ms", "_r.end_ms", "_r.n_events",
        *[F.when(F.col("_r._with_payload"), F.col(n)).alias(n) for n in payload])


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several spans, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _block_maps(batch: pa.RecordBatch, entry_time: str, value: str) -> Iterator[pa.RecordBatch]:
    """The versions of some blocks with their maps, about ``MAP_ENTRIES`` entries at a time."""
    versions, starts = batch.column("_versions"), batch.column("_start")
    blocks = np.arange(batch.num_rows)
    # the entries of each block in order of time; those of its start are there before its first version
    block = np.repeat(blocks, pc.list_value_length(versions).to_numpy())
    before = np.repeat(blocks, pc.fill_null(pc.list_value_length(starts), 0).to_numpy())
    versions, starts = versions.flatten(), starts.flatten()
    columns, start = (dict(zip([f.name for f in rows.type], rows.flatten())) for rows in (versions, starts))
    pairs = ("t", entry_time), ("i", "version_n"), ("v", value)
    times, places, values = (pa.concat_arrays([start[a], columns[b]]) for a, b in pairs)
    at = np.concatenate([np.full(len(before), -1), np.arange(len(block))])
    owner = np.concatenate([before, block])
    order = np.lexsort((places.to_numpy(), times.to_numpy(), owner))
    times, values, at = times.take(pa.array(order)), values.take(pa.array(order)), at[order]
    names, times = times.cast(pa.string()), times.to_numpy()
    sizes = np.bincount(owner, minlength=len(blocks))
    first = np.cumsum(sizes) - sizes

    ends = np.cumsum(sizes[block])
    low = 0
    while low < len(block):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[block[low]] + MAP_ENTRIES, "right")))
        some = block[low:high]
        entry, version = _spans(first[some], sizes[some]), np.repeat(np.arange(low, high), sizes[some])
        there = at[entry] <= version
        entry, version = entry[there], version[there]
        latest = np.append((np.diff(times[entry]) != 0) | (np.diff(version) != 0), True)
        entry, version = pa.array(entry[latest]), version[latest]
        offsets = pa.array(np.searchsorted(version, np.arange(low, high + 1)).astype(np.int32))
        state = pa.MapArray.from_arrays(offsets, names.take(entry), values.take(entry))
        yield pa.RecordBatch.from_arrays([*[c.slice(low, high - low) for c in columns.values()], state], names=[*columns, "state"])
        low = high


def running_maps(versions: DataFrame, keys: Sequence[str], entry_time: str, value: str,
                 order: Sequence[str], *, block_records: int = MAP_BLOCK_RECORDS) -> DataFrame:
    """Add ``state``: the session's map ``{entry time: value}`` as it stands after each record.

    The map of a version holds every record of the session so far; where two
    share an entry time, a whole number, the later one in ``order`` wins.  Sessions are cut into
    blocks of ``block_records`` records, which are worked on apart from each other: a version's map
    is the map at the start of its block with the block's own entries so far.
    Only sessions of several blocks have such a start.  The output is as large as
    the published versions themselves; a task holds a small part of it at a time.
    """
    ship_package(versions.sparkSession)
    session = [*keys, "session_start_ms"]
    block = [*session, "_block"]
    columns = [*order, *[c for c in versions.columns if c not in order]]
    schema = T.StructType([*versions.select(*columns).schema.fields,
                           T.StructField("state", T.MapType(T.StringType(), versions.schema[value].dataType))])
    entry = F.struct(F.col(entry_time).alias("t"), F.col("version_n").alias("i"), F.col(value).alias("v"))
    cut = versions.withColumns({"_block": F.floor((F.col("version_n") - 1) / block_records),
                                "_last_block": F.floor((F.col("session_events") - 1) / block_records)})

    # what each block adds to the maps of all later ones
    added = cut.where("_block < _last_block").groupBy(*block, "_last_block").agg(F.collect_list(entry).alias("_added"))
    later = F.explode(F.sequence(F.col("_block") + 1, "_last_block")).alias("_block")
    starts = added.select(*session, later, "_added").groupBy(*block).agg(F.flatten(F.collect_list("_added")).alias("_start"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _block_maps(batch, entry_time, value)

    whole = cut.groupBy(*block).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_versions"))
    return (whole.join(starts, block, "left").select("_versions", "_start")
            .mapInArrow(expand, schema).select(*versions.columns, "state"))


def apply_changelog(table: DataFrame | None, changes: DataFrame, window: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """Merge changelog rows into a table keyed by ``window``.

    Per window the row with the largest ``seq`` decides: an upsert sets the
    values, a delete removes the window.  Rows of ``table`` count as upserts
    older than every change, so applying batches one after another, or a batch
    twice, gives the same table as applying everything at once.
    """
    change_rows = changes.select(*window, "seq", "op", *values)
    if table is not None:
        base = table.select(*window, F.lit(None).cast("long").alias("seq"), F.lit("upsert").alias("op"),
                            *values)
        change_rows = base.unionByName(change_rows)
    upserts = F.col("op") == "upsert"
    # one number orders the rows, an upsert after a delete of equal seq: of plain numbers Spark keeps the latest in a hash table
    order = F.coalesce(F.col("seq") * 2 + upserts.cast("long"), F.lit(-(2 ** 63)))
    latest = change_rows.groupBy(*window).agg(F.max_by(upserts, order).alias("_stays"), *[F.max_by(v, order).alias(v) for v in values])
    return latest.where("_stays").drop("_stays")


def _next_times(thresholds: DataFrame, times: DataFrame) -> DataFrame:
    """For each threshold ``x``, the smallest record time ``>= x`` (``next_ms``).

    One ordered scan over the distinct record times and the thresholds,
    descending, carries the smallest time seen so far; the range partitioning
    of the scan keeps it balanced.
    """
    # records carry -time; thresholds carry a value below every -time, so the
    # running maximum over earlier rows is minus the smallest time seen so far
    marks = (times.select(F.lit(0).alias("_all"), (-F.col("time_ms")).alias("_neg"), F.lit(0).alias("_kind"),
                          F.lit(None).cast("long").alias("_tid"), (-F.col("time_ms")).alias("_negv"))
             .unionByName(thresholds.select(F.lit(0).alias("_all"), (-F.col("x")).alias("_neg"),
                                            F.lit(1).alias("_kind"), F.col("_tid"),
                                            F.lit(-(2 ** 62)).cast("long").alias("_negv"))))
    scanned = keyed_scan(marks, ["_all"], ["_neg", "_kind", "_tid"], maxes=["_negv"])
    return scanned.where(F.col("_kind") == 1).select(
        "_tid", (-F.col("_prevmax__negv")).alias("next_ms"))


def held_versions(labelled: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str],
                  gap_ms: int, hold_ms: int) -> DataFrame:
    """Session versions published after a hold of ``hold_ms`` of stream time.

    Replaying records in (time, ``order``) order, a version is published when
    a record with time ``>= end + hold`` is replayed before any record that
    joins its session, or at the end when ``end + hold`` is at most the
    largest time.  A published version that a record later joins gets a
    delete when that record is replayed.

    Returns ``keys, seq, op, start_ms, end_ms, n_events`` with ``seq``
    numbering each key's rows in publication order.
    """
    scanned = keyed_scan(labelled.select(*keys, time_col, *order, "session_start_ms", "session_events"),
                         keys, [time_col, *order], lags=[time_col, "session_start_ms"],
                         runs=["session_start_ms"]).withColumnRenamed("_run_session_start_ms", "version_n")
    t = F.col(time_col)
    joiner = F.struct(*[F.col(c) for c in order])
    # a record continuing the session replaces the version of the record before it
    replaced = scanned.where(F.col("_lag_session_start_ms") == F.col("session_start_ms")).select(
        *keys, F.col("session_start_ms").alias("start_ms"), F.col(f"_lag_{time_col}").alias("end_ms"),
        (F.col("version_n") - 1).alias("n_events"), t.alias("j_time"), joiner.alias("j_order"))
    # the last record of a session leaves a version nothing replaces
    final = scanned.where(F.col("version_n") == F.col("session_events")).select(
        *keys, F.col("session_start_ms").alias("start_ms"), t.alias("end_ms"),
        F.col("version_n").alias("n_events"))

    # every record passed through the checkpointed scan; read them from there
    records = scanned.select(time_col, *order)
    first_at = records.groupBy(time_col).agg(F.min(joiner).alias("first_order"))
    cand = (replaced.withColumn("x", F.col("end_ms") + F.lit(hold_ms))
            .where(F.col("x") <= F.col("j_time")))
    cand = cand.join(first_at.withColumnRenamed(time_col, "j_time"), "j_time", "left")
    if hold_ms < gap_ms:
        cand = cand.withColumn("_tid", F.xxhash64(*keys, "start_ms", "end_ms", "n_events"))
        nxt = _next_times(cand.select("x", "_tid"),
                          records.select(time_col).distinct().withColumnRenamed(time_col, "time_ms"))
        cand = cand.join(nxt, "_tid", "left")
        earlier_time = F.col("next_ms") < F.col("j_time")
        at_j = F.col("next_ms") == F.col("j_time")
    else:
        earlier_time = F.lit(False)
        at_j = F.col("x") == F.col("j_time")
    published_replaced = cand.where(earlier_time | (at_j & (F.col("first_order") < F.col("j_order"))))

    as_of = records.select(F.max(time_col)).scalar()
    published_final = final.where(F.col("end_ms") + F.lit(hold_ms) <= as_of)
    upserts = (published_replaced.select(*keys, "start_ms", "end_ms", "n_events")
               .unionByName(published_final)
               .select(*keys, F.lit("upsert").alias("op"), "start_ms", "end_ms", "n_events",
                       (F.col("end_ms") + F.lit(hold_ms)).alias("_at"), F.lit(0).alias("_kind")))
    deletes = published_replaced.select(*keys, F.lit("delete").alias("op"), "start_ms", "end_ms",
                                        F.lit(None).cast("long").alias("n_events"),
                                        F.col("j_time").alias("_at"), F.lit(1).alias("_kind"))
    rows = upserts.unionByName(deletes)
    counted = running_count(rows, keys, ["_at", "_kind", "start_ms", "end_ms"])
    return counted.select(*keys, F.col("n").alias("seq"), "op", "start_ms", "end_ms", "n_events")
