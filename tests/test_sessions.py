"""Sessions: hand-worked cases, reference SQL and split invariance."""

import pytest

from incident_streams.operators import sessions as S
from incident_streams.plans import reports
from tests.util import assert_same

# seq, key, time: lone event, follow-up, exactly one gap apart, gap plus 1 ms,
# a bridge that arrives last, two records in the same millisecond, a null key
# and a record that only moves the clock.
CASES = [(1, 1, 100000), (2, 2, 100000), (3, 2, 104000), (4, 3, 100000), (5, 3, 110000),
         (6, 4, 100000), (7, 4, 110001), (8, 5, 100000), (9, 5, 118000), (10, 5, 109000),
         (11, 6, 100000), (12, 6, 100000), (13, None, 100000), (14, 7, 200000)]
EXPECTED = {(1, 100000, 100000, 1), (2, 100000, 104000, 2), (3, 100000, 110000, 2),
            (4, 100000, 100000, 1), (4, 110001, 110001, 1), (5, 100000, 118000, 3),
            (6, 100000, 100000, 2), (7, 200000, 200000, 1)}


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASES, "seq long, incidence_id long, time_ms long")


@pytest.mark.parametrize("bucket_ms", [1, 1000, 7000, 60000])
def test_sessions_hand_cases(cases, bucket_ms):
    got = S.sessions(cases, ["incidence_id"], "time_ms", 10000, bucket_ms=bucket_ms)
    assert {tuple(r) for r in got.collect()} == EXPECTED


def test_labels_and_closed(cases):
    lab = S.session_labels(cases, ["incidence_id"], "time_ms", 10000, bucket_ms=1000)
    got = {r.seq: (r.session_start_ms, r.session_end_ms, r.session_events) for r in lab.collect()}
    assert 13 not in got
    assert got[10] == (100000, 118000, 3) and got[12] == (100000, 100000, 2)
    closed = S.closed(S.sessions(cases, ["incidence_id"], "time_ms", 10000),
                      S.largest_time(cases, "time_ms"), 10000)
    assert {r.incidence_id for r in closed.collect()} == {1, 2, 3, 4, 5, 6}


def test_missing_followup_matches_sql(spark, sf001, duck001):
    n = assert_same(reports.missing_followup(spark, sf001), duck001, reports.MISSING_FOLLOWUP_SQL)
    assert n > 0


def test_missing_followup_odd_rows(spark, odd, duck_odd):
    assert_same(reports.missing_followup(spark, odd), duck_odd, reports.MISSING_FOLLOWUP_SQL)
