"""The per-day feed source: saved bodies, unwrapping and the HTTP retry policy."""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error

import pytest

from complaintlake.sources import feed, feed_source


def _hit(cid: str, day: str) -> dict:
    # Made-up feed hit for the test.
    return {"_id": cid, "_source": {"complaint_id": cid, "date_received": day, "product": "Mortgage", "timely": "Yes"}}


def test_saved_bodies_become_normalized_lines(spark, tmp_path):
    folder = str(tmp_path)
    feed_source.save_body(folder, dt.date(2024, 3, 1), [_hit("1", "2024-03-01"), _hit("2", "2024-03-01")])
    feed_source.save_body(folder, dt.date(2024, 3, 2), [])
    feed_source.save_body(folder, dt.date(2024, 3, 3), [_hit("3", "2024-03-03")])
    bodies = feed_source.read_feed(spark, dt.date(2024, 3, 1), dt.date(2024, 3, 3), "files", folder, max_concurrent_requests=2)
    assert bodies.rdd.getNumPartitions() == 2
    lines = feed_source.unwrap_bodies(bodies, 2024030401, dt.date(2024, 3, 4))
    records = feed.normalize_records(lines).orderBy("complaint_id").collect()
    assert [(r["complaint_id"], r["fetch_day"], r["timely_response"]) for r in records] == [
        ("1", dt.date(2024, 3, 1), "Yes"),
        ("2", dt.date(2024, 3, 1), "Yes"),
        ("3", dt.date(2024, 3, 3), "Yes"),
    ]
    assert lines.select("line_id").distinct().count() == 3


@pytest.mark.parametrize("body", ["", "{not json", '{"hits": []}'])
def test_bad_bodies_fail_the_run(spark, tmp_path, body):
    with open(os.path.join(tmp_path, "2024-03-01.json"), "w", encoding="utf-8") as handle:
        handle.write(body)
    bodies = feed_source.read_feed(spark, dt.date(2024, 3, 1), dt.date(2024, 3, 1), "files", str(tmp_path))
    with pytest.raises(Exception):
        feed_source.unwrap_bodies(bodies, 1, dt.date(2024, 3, 2)).collect()


def test_missing_day_fails_the_read(spark, tmp_path):
    bodies = feed_source.read_feed(spark, dt.date(2024, 3, 1), dt.date(2024, 3, 1), "files", str(tmp_path))
    with pytest.raises(Exception):
        bodies.collect()


class _Response:
    def __init__(self, body: str):
        self.body = body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def read(self):
        return self.body.encode("utf-8")


def _opener(outcomes):
    calls = []

    def open_(request, timeout):
        calls.append((request, timeout))
        outcome = outcomes[len(calls) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return _Response(outcome)

    return open_, calls


def test_http_retries_statuses_and_connection_errors():
    status = urllib.error.HTTPError("u", 503, "busy", {}, None)
    opener, calls = _opener([status, urllib.error.URLError("down"), status, json.dumps([_hit("1", "2024-03-01")])])
    waits = []
    body = feed_source.fetch_http("https://feed.example/api", dt.date(2024, 3, 1), opener, waits.append)
    assert json.loads(body)[0]["_id"] == "1"
    assert waits == [0, 10, 4]
    assert "date_received_min=2024-03-01" in calls[0][0] and "date_received_max=2024-03-01" in calls[0][0]
    assert calls[0][1] == 120


def test_http_gives_up_after_the_retry_budget():
    opener, _ = _opener([urllib.error.URLError("down")] * 4)
    waits = []
    with pytest.raises(urllib.error.URLError):
        feed_source.fetch_http("https://feed.example/api", dt.date(2024, 3, 1), opener, waits.append)
    assert waits == [10, 20, 30]
    forbidden = urllib.error.HTTPError("u", 403, "no", {}, None)
    opener, calls = _opener([forbidden])
    with pytest.raises(urllib.error.HTTPError):
        feed_source.fetch_http("https://feed.example/api", dt.date(2024, 3, 1), opener, waits.append)
    assert len(calls) == 1


def test_only_whole_json_payloads_are_hits(spark):
    # Payloads made up for the test.
    hit = '{"_source": {"complaint_id": "1"}}'
    payloads = [(200, hit), (200, hit + " trailing"), (200, hit + hit), (200, hit + "} x"), (200, '{"_source": {"complaint_id": "1", "complaint_id": "2"}}'), (503, hit), (200, "[]"), (200, None)]
    rows = [(i, 1, dt.date(2026, 6, 1), dt.date(2026, 6, 1), dt.datetime(2026, 6, 1), status, text) for i, (status, text) in enumerate(payloads)]
    lines = spark.createDataFrame(rows, "line_id long, run_id long, run_day date, fetch_day date, fetched_at timestamp, http_status int, payload string")
    reasons = {r.line_id: r.reason for r in feed.quarantine(lines).collect()}
    assert reasons == {1: "malformed", 2: "malformed", 3: "malformed", 5: "http_status", 6: "no_source", 7: "empty"}
    records = {r.line_id: r.complaint_id for r in feed.normalize_records(lines).collect()}
    assert records == {0: "1", 4: "2", 5: "1"}
