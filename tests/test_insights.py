import pytest

from incident_streams.plans import incidents, insights, reports
from tests.util import assert_same, spark_rows


@pytest.mark.parametrize("sql, job", [(insights.ALERT_OUTCOMES_SQL, insights.alert_outcomes),
                                      (insights.RETRY_HIDDEN_ALERTS_SQL, insights.retry_hidden_alerts)])
def test_alert_jobs(spark, sf001, odd, duck001, duck_odd, sql, job):
    assert assert_same(job(spark, sf001), duck001, sql) > 0
    assert_same(job(spark, odd), duck_odd, sql)


def test_every_alert_has_an_outcome(spark, sf001):
    alerts = {(r.session_key, r.start_ms) for r in reports.missing_followup(spark, sf001).collect()}
    outcomes = insights.alert_outcomes(spark, sf001).collect()
    assert {(r.session_key, r.alert_ms) for r in outcomes} == alerts and len(outcomes) == len(alerts)
    assert all(r.delay_ms is None or r.delay_ms > 10_000 for r in outcomes)
    hidden = insights.retry_hidden_alerts(spark, sf001).collect()
    assert not {(r.session_key, r.alert_ms) for r in hidden} & alerts


def test_patterns_cover_all_sessions(spark, sf001):
    found = {}
    for s in incidents.session_patterns(spark, sf001).collect():
        pattern = ",".join(str(v) for _, v in sorted((int(k), v) for k, v in s.state.items()))
        found.setdefault(pattern, []).append(s)
    want = [(p, len(ss), len({s.incidence_id for s in ss}), min(s.start_ms for s in ss), max(s.end_ms for s in ss)) for p, ss in found.items()]
    assert sorted(spark_rows(insights.pattern_frequencies(spark, sf001)).elements()) == sorted(want)
