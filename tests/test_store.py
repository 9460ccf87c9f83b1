"""Session store compaction and merging new events into stored sessions."""

import os

import pytest

from incident_streams.plans import store
from tests.util import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_compaction(spark, folder):
    assert_same(store.session_store_compaction(spark, folder), duck(folder),
                store.SESSION_STORE_COMPACTION_SQL)


def test_merge(spark, folder):
    assert_same(store.session_merge(spark, folder), duck(folder), store.SESSION_MERGE_SQL)


def test_a_second_run_builds_on_the_first(spark, tmp_path):
    """Events in two runs give the sessions of one run; the store itself is not touched."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = spark.read.parquet(f"{base}/incident_events.parquet")
    for run, part in enumerate(("record_offset % 2 = 0", "record_offset % 2 = 1")):
        spark.read.parquet(f"{base}/session_store.parquet").write.parquet(f"{tmp_path}/{run}/session_store.parquet")
        events.where(part).write.parquet(f"{tmp_path}/{run}/incident_events.parquet")
        got = store.session_merge(spark, f"{tmp_path}/{run}", output=f"{tmp_path}/changes")
    window = ["incidence_id", "start_ms", "end_ms", "n_events"]
    want = store.session_merge(spark, base)
    assert sorted(map(tuple, got.select(window).collect())) == sorted(map(tuple, want.select(window).collect()))
    rows = spark.read.parquet(f"{base}/session_store.parquet").unionByName(spark.read.parquet(f"{tmp_path}/changes"))
    assert rows.groupBy(window[:3]).agg({"topic_partition": "min"}).count() == rows.select(*window[:3], "topic_partition").distinct().count()


def test_merge_hand_cases(spark):
    from incident_streams.operators.merge import merge_sessions
    schema = "incidence_id long, start_ms long, end_ms long, n_events long, state map<string,int>"
    stored = spark.createDataFrame([(1, 0, 1000, 2, {"0": 1, "1000": 2}),
                                    (1, 20000, 20000, 1, {"20000": 3}),
                                    (2, 0, 0, 1, {"0": 4})], schema)
    fresh = spark.createDataFrame([(1, 6000, 14000, 2, {"6000": 0, "14000": 1}),
                                   (1, 1000, 1000, 1, {"1000": 9}),
                                   (3, 5, 5, 1, {"5": 0})], schema)
    got = {(r.incidence_id, r.start_ms): (r.end_ms, r.n_events, dict(r.state))
           for r in merge_sessions(stored, fresh, ["incidence_id"], 5000).collect()}
    assert got == {
        # 6000 is exactly one gap after 1000, so the first stored session absorbs
        # both new sessions; 20000 is 6000 after 14000 and stays apart
        (1, 0): (14000, 5, {"0": 1, "1000": 9, "6000": 0, "14000": 1}),
        (1, 20000): (20000, 1, {"20000": 3}),
        (2, 0): (0, 1, {"0": 4}),
        (3, 5): (5, 1, {"5": 0}),
    }
