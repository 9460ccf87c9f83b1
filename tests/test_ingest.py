"""Ingest jobs against reference SQL written with DuckDB's JSON functions."""

import pytest

from incident_streams.plans import ingest
from tests.util import assert_same

CASES = [
    (ingest.topic_scan, ingest.TOPIC_SCAN_SQL),
    (ingest.json_event_ingest, ingest.JSON_EVENT_INGEST_SQL),
    (ingest.json_event_quarantine, ingest.JSON_EVENT_QUARANTINE_SQL),
    (ingest.bad_payload_report, ingest.BAD_PAYLOAD_REPORT_SQL),
    (ingest.json_tree_ingest, ingest.JSON_TREE_INGEST_SQL),
    (ingest.key_mismatch_report, ingest.KEY_MISMATCH_REPORT_SQL),
    (ingest.render_events, ingest.RENDER_EVENTS_SQL),
    (ingest.drop_null_keys, ingest.DROP_NULL_KEYS_SQL),
    (ingest.count_by_key, ingest.COUNT_BY_KEY_SQL),
    (ingest.avro_event_ingest, ingest.AVRO_EVENT_INGEST_SQL),
    (ingest.rekey_by_incident, ingest.REKEY_BY_INCIDENT_SQL),
    (ingest.event_tap, ingest.EVENT_TAP_SQL),
    (ingest.missing_followup_final, ingest.MISSING_FOLLOWUP_FINAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert assert_same(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
