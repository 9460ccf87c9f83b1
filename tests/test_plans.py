"""Plan shapes: batch session jobs run inside the JVM, push filters to the
scan, and shuffle a bounded number of times."""

import pytest

from incident_streams.plans import incidents, reports


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.followup_alerts, incidents.session_counts,
                                 incidents.closed_sessions, incidents.session_patterns])
def test_no_python_and_few_shuffles(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # deduplication, (key, time bucket) and key, plus at most two for the type map
    assert plan.count("Exchange hashpartitioning") <= 5


def test_flagship_pushes_the_key_filter_to_the_scan(spark, sf001):
    plan = reports.followup_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(record_ts), IsNotNull(record_key)]" in plan \
        or "IsNotNull(record_key)" in plan.split("Scan parquet")[1]
