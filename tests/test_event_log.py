"""The mixed event log; all lines are made up for the test."""

from __future__ import annotations

import tempfile

from churnlens.sources.event_log import QUARANTINE, split_events, typed_records


def test_the_type_alone_decides(spark):
    lines = ['{"event_type":"prediction_request","logged_at":"2024-01-01T00:00:00.000001Z","request_id":"r1","endpoint":"/x","summary":"a\\nb \\u00e9"}',
             '{"event_type":"feedback_received","logged_at":"2024-01-01T00:00:00Z","request_id":"r2","notes":""}',
             '{"metric_type":"request_timing","logged_at":"2024-01-01T00:00:00Z","churn_probability":0.5,"status_code":200}',
             '{"metric_type":"request_timing","status_code":"many"}', '{"event_type":"request_timing"}', "", "[]", "not json",
             '{"metric_type":"request_timing","logged_at":"2024-01-01T0', '{"event_type":"prediction_request"}']
    tables = split_events(spark.createDataFrame([(x,) for x in lines], "value string"), tempfile.mkdtemp(prefix="events-") + "/out")
    predictions = {r.request_id: r for r in tables["prediction_log"].collect()}
    assert set(predictions) == {"r1", None}
    assert predictions["r1"].summary == "a\nb é" and predictions["r1"].logged_at.microsecond == 1
    assert [r.notes for r in tables["feedback_log"].collect()] == [""]
    assert [r.status_code for r in tables["request_log"].collect()] == [200]
    apart = {r.line: r.reason for r in tables[QUARANTINE].collect()}
    assert set(apart) == {*lines[3:9]} and apart['{"event_type":"request_timing"}'] == "other type" and apart[lines[8]] == "broken"
    found = typed_records(tables).collect()
    assert len(found) == 4 and all(r.churn_probability is None for r in found) and all(r.endpoint is None for r in found)
