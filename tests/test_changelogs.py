"""Changelog jobs against a literal record-by-record replay in Python."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incident_streams.operators import changelog
from incident_streams.operators.changelog import running_maps, session_versions
from incident_streams.operators.sessions import session_labels


def incident_records(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "incident_events.parquet")).to_pylist()
    seen = {}
    for r in t:
        seen[(r["topic_partition"], r["record_offset"])] = r
    out = []
    for (p, o), r in seen.items():
        if r["incidence_id"] is None:
            continue
        ts = int(r["record_ts"].timestamp() * 1000 + 0.5) if r["record_ts"].tzinfo else None
        out.append((ts, p, o, r["incidence_id"], r["event_time_ms"], r["incidence_type"] or 0))
    return sorted(out)


def replay(records, gap):
    """Replay in order; a record merges every session whose window, widened by the gap, holds it."""
    sessions, seqs, rows = {}, Counter(), []
    for ts, _, _, key, evt, typ in records:
        mine = sessions.setdefault(key, [])
        joined = [s for s in mine if s["start"] - gap <= ts <= s["end"] + gap]
        new = {"start": min([ts] + [s["start"] for s in joined]),
               "end": max([ts] + [s["end"] for s in joined]),
               "n": 1 + sum(s["n"] for s in joined), "state": {}}
        for s in sorted(joined, key=lambda s: s["start"]):
            new["state"].update(s["state"])
        new["state"][str(evt)] = typ
        for s in sorted(joined, key=lambda s: s["start"]):
            mine.remove(s)
            if (s["start"], s["end"]) != (new["start"], new["end"]):
                seqs[key] += 1
                rows.append((key, seqs[key], "delete", s["start"], s["end"], None, None))
        mine.append(new)
        seqs[key] += 1
        rows.append((key, seqs[key], "upsert", new["start"], new["end"], new["n"],
                     tuple(sorted(new["state"].items()))))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


@pytest.mark.parametrize("block", [1, 7, 256])
def test_long_sessions_build_their_maps_in_several_tasks(spark, block):
    """One session of 700 records beside short ones; some records share an entry time."""
    rows = [(1, i // 2, i, i * 37 % 500, i % 9) for i in range(700)] + [(2, 5, 0, 3, 4), (3, 5, 1, 3, 5), (3, 6, 2, 3, 6)]
    records = spark.createDataFrame(rows, "id long, time_ms long, place long, entry long, value int")
    versions = session_versions(session_labels(records, ["id"], "time_ms", 5), ["id"], "time_ms", ["place"])
    got = running_maps(versions, ["id"], "entry", "value", ["time_ms", "place"], block_records=block)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # few rows would share a task
    try:
        got = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, maps = {}, {}
    for key, _, place, entry, value in rows:
        maps[key] = maps.get(key, {}) | {str(entry): value}
        want[key, place] = maps[key]
    assert {(r.id, r.place): r.state for r in got} == want and len(got) == len(rows)
    if block == 7:
        assert len({r.task for r in got if r.id == 1}) > 1


def test_maps_of_a_block_are_built_a_part_at_a_time(monkeypatch):
    monkeypatch.setattr(changelog, "MAP_ENTRIES", 100)
    versions = [{"entry": 1000 + i // 2, "version_n": 31 + i, "value": i} for i in range(60)]
    start = [{"t": 900 + i, "i": i + 1, "v": -i} for i in range(30)]
    parts = list(changelog._block_maps(pa.RecordBatch.from_pylist([{"_versions": versions, "_start": start}]), "entry", "value"))
    assert max(sum(map(len, part.column("state").to_pylist())) for part in parts) <= 100
    want = {str(900 + i): -i for i in range(30)}
    for version, state in zip(versions, [dict(m) for part in parts for m in part.column("state").to_pylist()], strict=True):
        want[str(version["entry"])] = version["value"]
        assert state == want


def test_counts_are_applied_in_a_hash_table(spark):
    """The last row of a window decides, and finding it takes no sort."""
    table = spark.createDataFrame([("a", 1, 7), ("b", 1, 8), ("c", 1, 9)], "k string, start_ms long, n_events long")
    rows = [("a", 1, 1, "upsert", 2), ("a", 1, 2, "delete", None), ("a", 1, 3, "upsert", 3), ("b", 1, 4, "delete", None),
            ("d", 1, 5, "delete", None), ("d", 1, 5, "upsert", 4), ("e", 1, 6, "upsert", None)]
    changes = spark.createDataFrame(rows, "k string, start_ms long, seq long, op string, n_events long")
    applied = changelog.apply_changelog(table, changes, ["k", "start_ms"], ["n_events"])
    assert sorted(map(tuple, applied.collect())) == [("a", 1, 3), ("c", 1, 9), ("d", 1, 4), ("e", 1, None)]
    assert "SortAggregate" not in applied._jdf.queryExecution().executedPlan().toString()
