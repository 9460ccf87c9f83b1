"""Properties of sessions on generated rows: a brute-force check, count
conservation, the gap between sessions, and merging the sessions of any
split of the input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incident_streams.operators import sessions as S
from incident_streams.operators.merge import merge_sessions

GAP = 50
rows_strategy = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 400)), min_size=1, max_size=60)


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.sampled_from([1, 7, 50, 1000]))
def test_sessions_match_brute_force(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k long, t long")
    got = sorted(tuple(r) for r in S.sessions(df, ["k"], "t", GAP, bucket_ms=bucket).collect())
    assert got == brute_sessions(rows, GAP)
    assert sum(r[3] for r in got) == len(rows)
    for a, b in zip(got, got[1:]):
        if a[0] == b[0]:
            assert b[1] - a[2] > GAP


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 60))
def test_merging_split_sessions(spark, rows, cut):
    schema = "k long, start_ms long, end_ms long, n_events long, state map<string,int>"

    def as_sessions(part):
        return spark.createDataFrame([(k, s, e, n, {}) for k, s, e, n in brute_sessions(part, GAP)], schema)

    first, second = rows[:cut], rows[cut:]
    merged = merge_sessions(as_sessions(first) if first else spark.createDataFrame([], schema),
                            as_sessions(second) if second else spark.createDataFrame([], schema), ["k"], GAP)
    got = sorted((r.k, r.start_ms, r.end_ms, r.n_events) for r in merged.collect())
    assert got == brute_sessions(rows, GAP)
