"""The feed normalization and the landing table's incremental load against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from compare import data_dir, multiset_diff
from complaintlake.plans import feed_jobs
from complaintlake.session import new_workspace
from complaintlake.sources import feed, landing, tables

FOLDERS = ("sf0.01", "odd")


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(None if pd.isna(v) else v for v in r) for r in df[list(cols)].itertuples(index=False)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_matches_python_json(spark, folder):
    lines = tables.feed_hits(spark, data_dir(folder))
    got = feed.normalize_records(lines).toPandas()
    want = brute.normalize(lines.toPandas())
    cols = ["line_id"] + list(brute.LANDING_TEXT_COLUMNS)
    only_spark, only_python = multiset_diff(_rows(got, cols), _rows(want, cols))
    assert not only_spark and not only_python


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons_match_python_json(spark, folder):
    lines = tables.feed_hits(spark, data_dir(folder))
    got = {r["line_id"]: r["reason"] for r in feed.quarantine(lines).collect()}
    pdf = lines.toPandas()
    want = {
        lid: reason
        for lid, reason in ((l, brute.reason(s, p)) for l, s, p in zip(pdf.line_id, pdf.http_status, pdf.payload))
        if reason is not None
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_matches_run_by_run_rules(spark, folder):
    folder_path = data_dir(folder)
    got = feed_jobs.complaint_feed_replay_job(spark, folder_path).toPandas()
    want = brute.replay(tables.complaint_raw(spark, folder_path).toPandas(), tables.feed_hits(spark, folder_path).toPandas())
    cols = list(landing.LANDING_COLUMNS)
    only_spark, only_python = multiset_diff(_rows(got, cols), _rows(want, cols))
    assert len(got) == len(want)
    assert not only_spark and not only_python


def test_initial_load_matches_run_by_run_rules(spark):
    folder_path = data_dir("sf0.01")
    got = feed_jobs.complaint_initial_load_job(spark, folder_path).toPandas()
    empty = pd.DataFrame(columns=list(landing.LANDING_COLUMNS))
    want = brute.replay(empty, tables.feed_hits(spark, folder_path).toPandas())
    cols = list(landing.LANDING_COLUMNS)
    only_spark, only_python = multiset_diff(_rows(got, cols), _rows(want, cols))
    assert not only_spark and not only_python


def _hit(cid, day, response, **extra):
    source = {"complaint_id": cid, "date_received": day, "company_response": response, "product": "Mortgage"}
    source.update(extra)
    return json.dumps({"_source": source})


def _stored_row(cid, day, response, loaded):
    row = {c: "" for c in landing.LANDING_TEXT_COLUMNS}
    row.update(complaint_id=cid, date_received=day, product="Mortgage", company_response_to_consumer=response)
    return {**row, "fetch_day": dt.date.fromisoformat(day[:10]), "loaded_at": loaded}


def test_window_replacement_cases_and_rerun(spark):
    """Stored days outside the window stay, window days are replaced or emptied, reruns change nothing."""
    loaded = dt.datetime(2024, 3, 11, 6, 0)
    stored = spark.createDataFrame(
        pd.DataFrame(
            [
                _stored_row("1", "2024-03-02", "In progress", loaded),
                _stored_row("2", "2024-03-03", "In progress", loaded),
                _stored_row("3", "2024-03-05", "Closed", loaded),
                _stored_row("4", "2024-03-10", "Closed", loaded),
            ]
        ),
        tables.LANDING_SCHEMA,
    )
    fetched = dt.datetime(2024, 3, 12, 6, 0)
    feed_rows = [
        (1, 2024031201, dt.date(2024, 3, 12), dt.date(2024, 3, 2), fetched, 200, _hit("1", "2024-03-02", "Closed")),
        (2, 2024031201, dt.date(2024, 3, 12), dt.date(2024, 3, 3), fetched, 200, _hit("2", "2024-03-03", "Closed")),
        (3, 2024031201, dt.date(2024, 3, 12), dt.date(2024, 3, 10), fetched, 200, _hit("4", "2024-03-10", "Closed")),
        (4, 2024031201, dt.date(2024, 3, 12), dt.date(2024, 3, 8), fetched, 200, _hit(5, "2024-03-08", "Closed")),
        (5, 2024031201, dt.date(2024, 3, 12), dt.date(2024, 3, 12), fetched, 200, _hit("6", "2024-03-12T12:00:00", "Closed")),
        # A later run that failed midway: one bad line rejects the whole run.
        (6, 2024031301, dt.date(2024, 3, 13), dt.date(2024, 3, 12), fetched, 503, "<html>Service Unavailable</html>"),
        (7, 2024031301, dt.date(2024, 3, 13), dt.date(2024, 3, 13), fetched, 200, _hit("7", "2024-03-13", "Closed")),
    ]
    lines = spark.createDataFrame(feed_rows, tables.FEED_HITS_SCHEMA)
    table = new_workspace(spark, "landing-test")
    landing.copy_into_landing(spark, table, stored)
    windows = landing.apply_feed(spark, table, lines)
    assert [(w.run_id, w.status, w.load_start, w.load_end) for w in windows] == [
        (2024031201, "applied", dt.date(2024, 3, 3), dt.date(2024, 3, 12)),
        (2024031301, "rejected", None, None),
    ]
    after = sorted(
        (r["complaint_id"], r["company_response_to_consumer"]) for r in landing.landing_frame(spark, table).collect()
    )
    assert after == [("1", "In progress"), ("2", "Closed"), ("4", "Closed"), ("5", "Closed"), ("6", "Closed")]
    assert landing.apply_feed(spark, table, lines) == []
    again = sorted((r["complaint_id"], r["company_response_to_consumer"]) for r in landing.landing_frame(spark, table).collect())
    assert again == after


def test_load_window_ignores_unparsable_dates(spark):
    rows = pd.DataFrame(
        [_stored_row("1", "2024-03-02", "", dt.datetime(2024, 3, 3)), _stored_row("2", "2024-03-09", "", dt.datetime(2024, 3, 10))]
    )
    rows.loc[len(rows)] = {**_stored_row("3", "2024-03-01", "", dt.datetime(2024, 3, 3)), "date_received": "2099-02-30"}
    rows.loc[len(rows)] = {**_stored_row("4", "2024-03-01", "", dt.datetime(2024, 3, 3)), "date_received": "12/31/2099"}
    window = landing.load_window(spark.createDataFrame(rows, tables.LANDING_SCHEMA), dt.date(2024, 3, 12)).first()
    assert (window["load_start"], window["load_end"]) == (dt.date(2024, 3, 2), dt.date(2024, 3, 12))
    empty = spark.createDataFrame([], tables.LANDING_SCHEMA)
    assert landing.load_window(empty, dt.date(2024, 3, 12)).first()["load_start"] == dt.date(2020, 1, 1)


def test_landing_value_rules(spark):
    # Made-up hit with every kind of field value the feed may send.
    payload = json.dumps(
        {"_source": {"complaint_id": 42, "timely": False, "tags": [], "zip_code": "0", "state": None,
                     "company": {}, "product": 0, "sub_product": ["Older American", "Servicemember"],
                     "issue": True, "sub_issue": " Late fee ", "unknown_field": "dropped"}}
    )
    lines = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 200, payload)],
        tables.FEED_HITS_SCHEMA,
    )
    row = feed.normalize_records(lines).first()
    assert row["complaint_id"] == "42"
    assert row["timely_response"] == "" and row["tags"] == "" and row["state"] == "" and row["company"] == ""
    assert row["zip_code"] == "0" and row["product"] == "" and row["issue"] == "true"
    assert row["sub_product"] == '["Older American","Servicemember"]'
    assert row["sub_issue"] == " Late fee "
    assert row["date_received"] == "" and "unknown_field" not in row.asDict()
    assert feed.normalize_records(lines).where(F.col("line_id") == 1).count() == 1
