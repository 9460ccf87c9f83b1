"""Held (debounced) session versions against a literal replay in Python."""

import heapq
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from incident_streams.plans import reports, shared_events


def report_records(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "report_records.parquet"),
                      columns=["topic", "topic_partition", "record_offset", "record_ts", "record_key"]).to_pylist()
    seen = {}
    for r in t:
        if r["record_key"] is not None:
            seen[(r["topic"], r["topic_partition"], r["record_offset"])] = r
    out = []
    for r in seen.values():
        ms = int(r["record_ts"].timestamp() * 1000 + 0.5)
        out.append((ms, (r["topic_partition"], r["record_offset"]), r["record_key"].decode("utf-8", "replace")))
    return sorted(out)


def replay_held(records, gap, hold):
    """Replay in order; publish a version when a record at or after its due time comes first."""
    current, published, pending, seqs, rows = {}, {}, [], Counter(), []

    def emit(key, op, s, e, n):
        seqs[key] += 1
        rows.append((key, seqs[key], op, s, e, n))

    version = {}
    for t, _, key in records:
        sess = current.get(key)
        joins = sess is not None and t - sess[1] <= gap
        while pending and pending[0][0] <= t:
            due, k, vid = heapq.heappop(pending)
            if version.get(k) != vid or (k == key and joins):
                continue  # replaced first
            s, e, n = current[k]
            emit(k, "upsert", s, e, n)
            published[k] = (s, e)
            version[k] = None
        if joins:
            if published.get(key):
                emit(key, "delete", *published[key], None)
                published[key] = None
            sess = (sess[0], t, sess[2] + 1)
        else:
            sess = (t, t, 1)
            published[key] = None
        current[key] = sess
        vid = (key, sess)
        version[key] = vid
        heapq.heappush(pending, (t + hold, key, vid))
    end = records[-1][0]
    for due, k, vid in sorted(pending):
        if version.get(k) == vid and due <= end:
            s, e, n = current[k]
            emit(k, "upsert", s, e, n)
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


@pytest.mark.parametrize("hold", [10000, 4000])
def test_debounced_sessions_replay(spark, folder, hold):
    want = Counter(replay_held(report_records(folder), 10000, hold))
    got = Counter(tuple(r) for r in reports.debounced_sessions(spark, folder, hold_ms=hold).collect())
    assert got == want


def user_rows(tables_dir):
    import datetime as dt
    t = pq.read_table(os.path.join(tables_dir, "events.parquet"),
                      columns=["event_id", "ts", "user_id"]).to_pylist()
    out = []
    for r in t:
        if r["user_id"] is not None and r["ts"] is not None:
            ms = (r["ts"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            out.append((ms, r["event_id"], r["user_id"]))
    return sorted(out)


@pytest.mark.parametrize("limit", [3600000, 14400000])
def test_debounced_versions_events_replay(spark, folder, limit):
    want = Counter((k, s, e, n) for k, _, op, s, e, n in replay_held(user_rows(folder), 14400000, limit)
                   if op == "upsert")
    got = Counter(tuple(r) for r in
                  shared_events.debounced_versions_events(spark, folder, limit_ms=limit).collect())
    assert got == want
