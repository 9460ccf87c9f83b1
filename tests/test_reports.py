"""Report payloads, made up for these tests: those of the usual types and those at their edges."""

import pytest

from incident_streams.sources.reports import judge_reports

TIME = '{"nano":4,"hour":1,"minute":2,"second":3}'


@pytest.mark.parametrize("payload, reason, values", [
    ('{"incidenceId":7,"eventId":8,"timestamp":%s}' % TIME, None, (7, 8, 1, 2, 3, 4)),
    ('{"incidenceId":7,"timestamp":null}', None, (7, 0, None, None, None, None)),
    ('{"eventId":8,"timestamp":{"hour":1}}', None, (0, 8, 1, 0, 0, 0)),
    ('{"incidenceId":2147483648,"eventId":8}', "wrong_type", (None,) * 6),
    ('{"incidenceId":7,"eventId":2147483648}', "wrong_type", (None,) * 6),
    ('{"incidenceId":7,"timestamp":{"nano":2147483648,"hour":1,"minute":2,"second":3}}', "wrong_type", (None,) * 6),
    ('{"incidenceId":7,"eventId: BIGINT, incidenceId":8}', "unknown_field", (None,) * 6)])
def test_payloads(spark, payload, reason, values):
    row = judge_reports(spark.createDataFrame([(bytearray(payload.encode()),)], "record_value binary")).first()
    assert (row["reason"], row["rejected"]) == (reason, reason is not None)
    assert tuple(row[n] for n in ("incidence_id", "event_id", "hour", "minute", "second", "nano")) == values
