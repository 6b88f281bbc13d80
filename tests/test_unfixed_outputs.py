"""Queries whose output is approximate or open, checked against exact recounts and properties."""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from complaintlake.plans import feed_jobs, insight_jobs, model_jobs, quality_jobs
from complaintlake.session import new_workspace
from complaintlake.sources import tables


def test_lag_quantiles_within_one_percent_of_exact_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r["product_category"]: r for r in insight_jobs.response_lag_quantiles_job(spark, folder).collect()}
    lags = insight_jobs.response_lags(spark, folder).toPandas()
    assert set(got) == set(lags["product_category"])
    for category, group in lags.groupby("product_category"):
        values = sorted(group["lag"])
        n = len(values)
        row = got[category]
        assert row["n"] == n and row["max_lag"] == values[-1]
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[column]]
            assert ranks, column
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_company_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["year"], r["month"]): r for r in insight_jobs.approx_distinct_companies_by_month_job(spark, folder).collect()}
    star = insight_jobs.star(spark, folder).where(F.col("year").isNotNull() & F.col("company_name").isNotNull())
    exact = star.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("company_name").alias("d"))
    for r in exact.collect():
        row = got[(r["year"], r["month"])]
        assert row["complaint_count"] == r["n"]
        assert abs(row["companies"] - r["d"]) <= 0.05 * r["d"]
    assert len(got) == exact.count()


def test_forecast_covers_the_next_quarter(spark):
    folder = data_dir("sf0.01")
    rows = model_jobs.complaint_volume_forecast_job(spark, folder).collect()
    categories = {r[0] for r in insight_jobs.star(spark, folder).where(F.col("year").isNotNull() & F.col("product_category").isNotNull()).select("product_category").distinct().collect()}
    assert {(r["year"], r["month"]) for r in rows} == {(2026, 7), (2026, 8), (2026, 9)}
    assert {r["product_category"] for r in rows} == categories
    assert all(0 <= r["lower"] <= r["forecast"] <= r["upper"] for r in rows)


def test_daily_refresh_equals_checks_over_the_replayed_table(spark):
    folder = data_dir("sf0.001")
    results = feed_jobs.daily_refresh_job(spark, folder)
    replayed = feed_jobs.complaint_feed_replay_job(spark, folder)
    # Lay the replayed table next to the lookup so the reference SQL can read both.
    scratch = new_workspace(spark, "daily-check")
    replayed.write.parquet(f"{scratch}/complaint_raw.parquet")
    tables.state_regions(spark, folder).write.parquet(f"{scratch}/state_regions.parquet")
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    assert_same_rows(results, quality_jobs.MART_QUALITY_SUITE_SQL, local)


def test_dashboard_bundle_panels_equal_the_single_reports(spark):
    from complaintlake.operators import reports as R
    from complaintlake.plans import report_jobs

    folder = data_dir("odd")
    rows = insight_jobs.star(spark, folder)
    bundle = report_jobs.dashboard_bundle(rows).collect()
    selected = R.filter_star(
        rows,
        report_jobs.SELECTED_CATEGORIES,
        report_jobs.SELECTED_YEARS,
        report_jobs.SELECTED_STATES,
        report_jobs.dashboard_options(rows),
    )
    panel = {}
    for r in bundle:
        panel.setdefault(r["panel"], []).append(r)
    kpi = R.kpi_summary(selected).first()
    assert panel["kpi_total"][0]["complaint_count"] == kpi["total_complaints"]
    assert panel["kpi_timely"][0]["value"] == kpi["pct_timely"]
    top = [(r["product"], r["complaint_count"]) for r in R.top_products(selected).collect()]
    assert [(r["label"], r["complaint_count"]) for r in sorted(panel["top_products"], key=lambda r: r["position"])] == top
    months = sum(r["complaint_count"] for r in panel["monthly_volume"])
    assert months == kpi["total_complaints"]
    options = report_jobs.dashboard_options(rows)
    assert [r["label"] for r in sorted(panel["options_state_abbrev"], key=lambda r: r["position"])] == options["state_abbrev"]
