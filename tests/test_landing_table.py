"""The landing table's commits: stops, empty runs, undone runs, backfilled days, and the table of current complaints. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from complaintlake.operators import feed_history as H
from complaintlake.plans.backfill import backfill
from complaintlake.session import new_workspace
from complaintlake.sources import current, feed, feed_source, landing, tables

DAY = dt.date(2024, 3, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def stored(spark, *rows):
    full = []
    for cid, n, response in rows:
        row = {c: "" for c in landing.LANDING_TEXT_COLUMNS} | {"complaint_id": cid, "date_received": day(n).isoformat(), "company_response_to_consumer": response}
        full.append(tuple(row.values()) + (day(n), dt.datetime(2024, 3, 1)))
    return spark.createDataFrame(full, tables.LANDING_SCHEMA)


def lines(spark, *hits):
    """Feed lines of (run number, id, day, response); run n is made on day n. An id of None is a failed line."""
    rows = []
    for i, (run, cid, n, response) in enumerate(hits):
        hit = json.dumps({"_source": {"complaint_id": cid, "date_received": day(n).isoformat(), "company_response": response}})
        rows.append((i, run, day(run), day(n), dt.datetime(2024, 3, 1) + dt.timedelta(days=run), 503 if cid is None else 200, hit))
    return spark.createDataFrame(rows, tables.FEED_HITS_SCHEMA)


def content(spark, location):
    return sorted((r.complaint_id, (r.fetch_day - DAY).days, r.company_response_to_consumer) for r in landing.landing_frame(spark, location).collect())


@pytest.fixture
def table(spark):
    location = new_workspace(spark, "landing-test")
    landing.copy_into_landing(spark, location, stored(spark, ("1", 0, "old"), ("2", 5, "old"), ("3", 9, "old")))
    return location


def test_backfill_replaces_all_days_or_none(spark, table):
    def bodies(*texts):
        return spark.createDataFrame([(day(4 + i), dt.datetime(2024, 4, 1), text, 2) for i, text in enumerate(texts)], feed_source.BODY_SCHEMA)

    hit = json.dumps([{"_source": {"complaint_id": "7", "date_received": "2024-03-05"}}])
    failed = backfill(spark, table, bodies(hit, None), 1)
    assert [tuple(r) for r in failed.collect()] == [(day(4), None, 0, 0), (day(5), None, 1, 1)]
    with pytest.raises(Exception):
        backfill(spark, table, bodies(hit, "[] and more"), 1)
    assert len(content(spark, table)) == 3
    done = backfill(spark, table, bodies(hit, "[]"), 1)
    assert [tuple(r) for r in done.collect()] == [(day(4), 2, 0, 1), (day(5), 2, 1, 0)]
    assert content(spark, table) == [("1", 0, "old"), ("3", 9, "old"), ("7", 4, "")]


def test_overdue_from_the_sixteenth_day(spark):
    rows = stored(spark, *[(str(i), 0, "In progress") for i in range(3)]).withColumn("date_sent_to_company", F.expr("array('2024-03-01T12:00', '2024-03-02', '2024-02-30')[int(complaint_id)]"))
    got = H.overdue_responses(rows, dt.date(2024, 3, 17)).first()
    assert tuple(got) == ("", 3, 1, 1, DAY)


def test_values_keep_their_text(spark):
    # Made-up payloads: number text, key order and what looks like JSON inside a string.
    payload = '{"_source": {"complaint_id": 12.50, "zip_code": -1e3, "tags": {"b": 1, "a": ["x  y", 2]}, "issue": "12.50, \\"zip_code\\": 7", "state": 0.00}}'
    row = feed.normalize_records(spark.createDataFrame([(1, 1, DAY, DAY, dt.datetime(2024, 3, 1), 200, payload)], tables.FEED_HITS_SCHEMA)).first()
    assert (row.complaint_id, row.zip_code, row.tags, row.issue, row.state) == ("12.50", "-1e3", '{"b":1,"a":["x  y",2]}', '12.50, "zip_code": 7', "")


def test_payloads_that_only_start_as_json(spark):
    hit = '{"_source":{"complaint_id":"1"}}'
    bad = [hit + ',"x":1', hit + '},"line":{"_source":{}}', hit + "],[" + hit, hit + ',"0"] ' + hit, hit + "," + hit]
    rows = [(i, 1, DAY, DAY, dt.datetime(2024, 3, 1), 200, text) for i, text in enumerate([hit, f" {hit}\n", *bad])]
    reasons = {r.line_id: r.reason for r in feed.quarantine(spark.createDataFrame(rows, tables.FEED_HITS_SCHEMA)).collect()}
    assert reasons == {i: "malformed" for i in range(2, 7)}
