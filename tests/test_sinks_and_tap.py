"""The monitoring tap's metrics and the result writers."""

import os

import pyarrow.parquet as pq
import pytest

from incident_streams.plans import incidents, ingest
from incident_streams.plans.common import INCIDENT_EVENT_SCHEMA
from incident_streams.sources.topics import read_table
from tests.util import norm_rows


def test_tap_counts_in_the_same_pass(spark, odd):
    df = read_table(spark, odd, "incident_events", INCIDENT_EVENT_SCHEMA)
    observed, obs = ingest.tap(df)
    rows = observed.collect()
    t = pq.read_table(os.path.join(odd, "incident_events.parquet")).to_pylist()
    assert len(rows) == len(t)
    assert obs.get == {"rows": len(t), "rows_without_type": sum(r["incidence_type"] is None for r in t)}


def test_session_summary_two_sinks(spark, sf001, tmp_path):
    summary = incidents.session_summary(spark, sf001, output=str(tmp_path))
    counts, patterns = str(tmp_path / "counts"), str(tmp_path / "patterns")
    c = spark.read.parquet(counts)
    p = spark.read.parquet(patterns)
    assert c.count() == p.count() == summary.count()
    assert norm_rows(c.select("incidence_id", "start_ms", "end_ms").collect()) == \
        norm_rows(p.select("incidence_id", "start_ms", "end_ms").collect())


def test_tap_on_a_stream_sums_to_the_totals(spark, odd, tmp_path):
    from incident_streams.streaming.common import StreamPaths, file_sink, run_to_end, table_stream
    src = table_stream(spark, odd, "incident_events", INCIDENT_EVENT_SCHEMA)
    query = run_to_end(file_sink(ingest.tap_stream(src), StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"))))
    per_batch = [p["observedMetrics"]["event_tap"] for p in query.recentProgress
                 if "event_tap" in p.get("observedMetrics", {})]
    t = pq.read_table(os.path.join(odd, "incident_events.parquet")).to_pylist()
    assert sum(m["rows"] for m in per_batch) == len(t)
    assert sum(m["rows_without_type"] for m in per_batch) == sum(r["incidence_type"] is None for r in t)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(t)
