"""Physical plans: pruned and pushed-down scans, broadcast lookups, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from compare import data_dir
from complaintlake.plans import mart_jobs, report_jobs
from complaintlake.plans.mart import build_mart
from complaintlake.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_scan_reads_only_needed_columns(spark):
    plan = plan_text(report_jobs.top_products_job(spark, data_dir("sf0.001")))
    raw_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "complaint_id" in line]
    assert raw_scans
    assert all("consumer_complaint_narrative" not in line for line in raw_scans)
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark):
    from complaintlake.operators.reports import filter_star

    rows = mart_jobs.star(spark, data_dir("sf0.001"))
    plan = plan_text(filter_star(rows, ("Cards",), (2023,), ("CA",)))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in plan or "EqualTo(state,CA)" in plan


def test_fact_uses_broadcast_lookups_and_no_python(spark):
    folder = data_dir("sf0.001")
    mart = build_mart(spark, tables.complaint_raw(spark, folder), tables.state_regions(spark, folder), mart_jobs.AS_OF)
    plan = plan_text(mart.fact)
    tree = plan.split("\n\n")[0]
    # Four key lookups, plus the state-name lookup inside the geography dimension.
    assert tree.count("BroadcastHashJoin LeftOuter") == 5
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_staging_stays_in_whole_stage_codegen(spark):
    plan = plan_text(mart_jobs.stage_complaints_job(spark, data_dir("sf0.001")))
    # A leading "*" marks operators compiled by whole-stage code generation.
    assert "* Project" in plan and "* Filter" in plan
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
