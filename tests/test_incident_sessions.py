"""Session jobs over the typed incident events and the shared event table."""

import pytest

from incident_streams.plans import incidents, shared_events
from tests.util import assert_same

CASES = [
    (incidents.session_counts, incidents.SESSION_COUNTS_SQL),
    (incidents.singleton_sessions, incidents.SINGLETON_SESSIONS_SQL),
    (incidents.closed_sessions, incidents.CLOSED_SESSIONS_SQL),
    (incidents.incident_timeouts, incidents.INCIDENT_TIMEOUTS_SQL),
    (incidents.open_sessions, incidents.OPEN_SESSIONS_SQL),
    (incidents.sessionize_events, incidents.SESSIONIZE_EVENTS_SQL),
    (incidents.payload_time_sessions, incidents.PAYLOAD_TIME_SESSIONS_SQL),
    (incidents.incident_session_summary, incidents.INCIDENT_SESSION_SUMMARY_SQL),
    (incidents.session_patterns, incidents.SESSION_PATTERNS_SQL),
    (incidents.session_summary, incidents.SESSION_SUMMARY_SQL),
    (shared_events.session_counts_events, shared_events.SESSION_COUNTS_EVENTS_SQL),
    (shared_events.missing_followup_events, shared_events.MISSING_FOLLOWUP_EVENTS_SQL),
    (shared_events.incident_timeouts_events, shared_events.INCIDENT_TIMEOUTS_EVENTS_SQL),
    (shared_events.session_patterns_events, shared_events.SESSION_PATTERNS_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert assert_same(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_open_and_timeouts_partition_all_sessions(spark, sf001):
    total = incidents.session_counts(spark, sf001).count()
    assert incidents.open_sessions(spark, sf001).count() + incidents.incident_timeouts(spark, sf001).count() == total


def test_counts_sum_to_distinct_records(spark, sf001):
    from pyspark.sql import functions as F
    from incident_streams.plans.common import incident_times
    n = incidents.session_counts(spark, sf001).agg(F.sum("n_events")).first()[0]
    assert n == incident_times(spark, sf001).count()


def test_session_aggregate(spark, sf001, duck001):
    assert assert_same(incidents.session_aggregate(spark, sf001), duck001, incidents.SESSION_AGGREGATE_SQL) > 0


def test_session_aggregate_custom(spark, sf001):
    from pyspark.sql import functions as F
    got = incidents.session_aggregate(spark, sf001, aggregates={"n": F.count(F.lit(1))})
    counts = incidents.session_counts(spark, sf001)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in counts.collect()}
