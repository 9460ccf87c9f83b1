"""Folds along sessions, matches of patterns, candidate gaps and changes since a position."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from incident_streams.plans import incidents, insights, reports
from tests.util import assert_same, norm_rows


@pytest.mark.parametrize("bucket_ms", [1000, 60_000, 10**9])
def test_transitions(spark, sf001, duck001, bucket_ms):
    assert assert_same(insights.session_fold(spark, sf001, bucket_ms=bucket_ms), duck001, insights.SESSION_FOLD_SQL)


def matches(rows, types, gap_ms=5000):
    """Every session read record by record."""
    out, sessions = Counter(), defaultdict(list)
    for k, t, tp, off, kind in sorted(rows):
        if not sessions[k] or t - sessions[k][-1][-1][0] > gap_ms:
            sessions[k].append([])
        sessions[k][-1].append((t, kind))
    for k, found in sessions.items():
        for session in found:
            met, n = [], 0
            for t, kind in session:
                if kind == types[len(met)]:
                    met.append(t)
                if len(met) == len(types):
                    n += 1
                    out[(k, session[0][0], n, met[0], met[-1])] += 1
                    met = []
    return out


@pytest.mark.parametrize("types, bucket_ms", [((0, 1, 2), 60_000), ((0, 1, 2), 700), ((1,), 2000), ((2, 2, 0), 2000)])
def test_pattern_matches(spark, sf001, types, bucket_ms):
    rows = {(r.incidence_id, int(r.ms), r.topic_partition, r.record_offset, r.incidence_type or 0) for r in spark.read.parquet(f"{sf001}/incident_events.parquet")
            .withColumn("ms", F.unix_millis(F.col("record_ts").cast("timestamp"))).collect()}
    want = matches(rows, types)
    assert want and norm_rows(insights.pattern_matches(spark, sf001, types=types, bucket_ms=bucket_ms).collect()) == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_candidate_gaps(spark, tables, request):
    folder, con = request.getfixturevalue(tables), request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    got = insights.gap_alert_counts(spark, folder)
    assert_same(got, con, insights.GAP_ALERT_COUNTS_SQL)
    assert got.where("gap_ms = 10000").first().n_alerts == reports.missing_followup(spark, folder).count()


def test_changes_since_a_position(spark, sf001, duck001):
    assert assert_same(insights.session_state_changes(spark, sf001), duck001, insights.SESSION_STATE_CHANGES_SQL)
    everything = insights.session_state_changes(spark, sf001, since={}).where("change = 'opened'")
    assert everything.count() == incidents.session_counts(spark, sf001).count()
