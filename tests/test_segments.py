"""Reports on what stands out, compared with recounts in plain Python on rows made up for the test and on the stored complaints."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from complaintlake.operators import feed_history, forecast, segments
from complaintlake.plans import feed_jobs, insight_jobs, model_jobs
from complaintlake.plans.mart_jobs import enriched, staged


@pytest.mark.parametrize(
    "text, amount",
    [
        ("They took $1,234.50 and then $12", 1234.5),
        ("$12.5", 12.0),
        ("$1234,567", 1234.0),
        ("$12,34.50 or $ 99", 12.0),
        ("$1,234.567", 1234.56),
        ("no amount, 500 dollars", None),
        ("", None),
        (None, None),
    ],
)
def test_largest_amount(spark, text, amount):
    assert spark.createDataFrame([(text,)], "text string").select(segments.largest_amount("text")).first()[0] == amount


def brute_drivers(rows):
    """Ranked segments of rows (values of the five attributes, year), with exact fractions."""
    names = segments.SEGMENT_ATTRIBUTES
    picks = [(i,) for i in range(5)] + list(itertools.combinations(range(5), 2))
    growth = Fraction(sum(y == 2024 for _, y in rows), sum(y == 2023 for _, y in rows))
    out = []
    while len(out) < 10:
        counts = collections.defaultdict(lambda: [0, 0])
        for values, year in rows:
            for pick in picks:
                counts[pick, tuple(values[i] for i in pick)][year - 2023] += 1

        def order(item):
            (pick, values), (before, after) = item
            return growth * before - after, len(pick), [x for i, v in zip(pick, values, strict=True) for x in (names[i], (v is not None, v or ""))]

        if not counts:
            break
        (pick, values), (before, after) = min(counts.items(), key=order)
        excess = after - growth * before
        if excess <= 0:
            break
        second = (names[pick[1]], values[1]) if len(pick) == 2 else (None, None)
        out.append((len(out) + 1, names[pick[0]], values[0], *second, before, after, pytest.approx(float(excess))))
        rows = [(v, y) for v, y in rows if tuple(v[i] for i in pick) != values]
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rise_drivers_equal_a_recount(spark, folder):
    path = data_dir(folder)
    rows = staged(spark, path).select(*segments.SEGMENT_ATTRIBUTES, F.year("date_received")).collect()
    expected = brute_drivers([(tuple(r[:5]), r[5]) for r in rows if r[5] in (2023, 2024)])
    assert [tuple(r) for r in insight_jobs.complaint_rise_drivers_job(spark, path).orderBy("rank").collect()] == expected


def test_no_drivers_without_an_earlier_year(spark):
    columns = ", ".join(f"{name} string" for name in segments.SEGMENT_ATTRIBUTES)
    only_new = spark.createDataFrame([("a", "b", "c", "d", "e", dt.date(2024, 1, 1))], f"{columns}, date_received date")
    assert segments.rise_drivers(only_new).count() == 0


def test_issue_with_equal_shares_is_no_signature(spark):
    rows = [("a", "loan", "fees")] * 10 + [("a", "loan", "delay")] * 20 + [("b", "loan", "fees")] * 15 + [("b", "loan", "delay")] * 30
    table = spark.createDataFrame(rows, "company string, product string, issue string")
    assert segments.company_signature_issues(table).count() == 0
    more = segments.company_signature_issues(table.union(spark.createDataFrame([("a", "loan", "fees")], table.schema))).collect()
    assert {(r.company, r.issue, r.complaint_count) for r in more} == {("a", "fees", 11), ("b", "delay", 30)}


def test_larger_tables_match_reference_sql(spark):
    path = data_dir("sf0.01")
    assert_same_rows(insight_jobs.company_signature_issues_job(spark, path), insight_jobs.COMPANY_SIGNATURE_ISSUES_SQL, path)
    assert_same_rows(insight_jobs.money_at_stake_job(spark, path), insight_jobs.MONEY_AT_STAKE_SQL, path)
    assert_same_rows(feed_jobs.recent_days_nowcast_job(spark, path), feed_jobs.RECENT_DAYS_NOWCAST_SQL, path)


def test_nowcast_by_hand(spark):
    """Made-up arrivals: 1 June had 2 complaints on the day and 1 a day later, so 2 June may still grow by half."""
    day = lambda n: dt.date(2026, 6, n)
    seen = [("1", 1, day(1), day(1)), ("2", 1, day(1), day(1)), ("3", 2, day(2), day(1)), ("4", 2, day(2), day(2)), ("1", 2, day(2), day(1))]
    records = spark.createDataFrame(seen, "complaint_id string, run_id long, run_day date, fetch_day date")
    assert sorted(map(tuple, feed_history.nowcast(records, day(1)).collect())) == [(day(1), 3, 3.0), (day(2), 1, 1.5)]
    assert feed_history.nowcast(records.limit(0), day(1)).count() == 0


def test_backtest_beats_the_naive_forecast_and_sees_no_later_rows(spark):
    rows = enriched(spark, data_dir("sf0.01")).select("product_category", "date_received").cache()
    tested = {(r.product_category, r.month): r for r in model_jobs.forecast_backtest_job(spark, data_dir("sf0.01")).collect()}
    assert len(tested) == 195
    assert sum(r.actual for r in tested.values()) == rows.where("date_received >= '2023-01-01' and date_received < '2026-04-01'").count()
    assert sum(abs(r.forecast - r.actual) for r in tested.values()) <= sum(abs(r.naive - r.actual) for r in tested.values())
    start = dt.date(2025, 4, 1)
    for r in forecast.forecast_backtest(rows.where(F.col("date_received") < F.lit(start))).where(F.col("month") < F.lit(dt.date(2025, 7, 1))).collect():
        before = tested[r.product_category, r.month]
        assert (r.forecast, r.naive) == (before.forecast, before.naive)
