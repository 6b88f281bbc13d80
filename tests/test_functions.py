"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlake.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "k,n,expected",
    [(23, 80, 28.8), (123_496, 1_000_000, 12.3), (0, 0, None), (1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5), (5, 5, 100.0)],
)
def test_percentages_round_half_up_from_the_exact_fraction(spark, k, n, expected):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    assert df.select(C.pct_half_up("k", "n").alias("p")).first()["p"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("123", 123),
        (" 42 ", 42),
        ("\t7\n", 7),
        ("+5", 5),
        ("-3", -3),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        ("", None),
        ("12.0", None),
        ("x101", None),
        ("1e3", None),
        (None, None),
    ],
)
def test_complaint_ids(spark, text, expected):
    assert one(spark, C.parse_complaint_id("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-05T12:00:00-05:00", dt.date(2024, 3, 5)),
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2023-02-30", None),
        ("03/05/2024", None),
        ("2024", None),
        ("", None),
        (None, None),
        ("2024-3-5", None),
    ],
)
def test_received_dates(spark, text, expected):
    assert one(spark, C.parse_day("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected", [("Yes", True), ("YES", True), ("yes", True), (" yes", False), ("No", False), ("N/A", False), ("", False), (None, False)]
)
def test_yes_flags(spark, text, expected):
    assert one(spark, C.yes_flag("v"), text) is expected


@pytest.mark.parametrize("text,expected", [("text", True), (" ", True), ("", False), (None, False)])
def test_narrative_presence(spark, text, expected):
    assert one(spark, C.has_text("v"), text) is expected


@pytest.mark.parametrize(
    "product,expected",
    [
        ("Mortgage", "Lending"),
        ("Student loan debt", "Lending"),
        ("Credit card or prepaid card", "Cards"),
        ("Checking or savings account", "Banking"),
        ("Bank account or service", "Banking"),
        ("Money transfer, virtual currency, or money service", "Banking"),
        ("Debt collection", "Debt"),
        ("DEBT COLLECTION", "Debt"),
        (" Credit reporting", "Debt"),
        ("Credit repair services", "Debt"),
        ("Payday loan, title loan, or personal loan", "Lending"),
        ("Vehicle loan or lease", "Lending"),
        ("Virtual currency", "Other"),
        ("", "Other"),
        (None, "Other"),
    ],
)
def test_product_categories(spark, product, expected):
    assert one(spark, C.product_category("v"), product) == expected


def test_period_labels_test_covid_first(spark):
    df = spark.createDataFrame(
        [(True, True), (False, True), (None, None), (False, False)], "c boolean, r boolean"
    )
    labels = [r["p"] for r in df.select(C.period_label("c", "r").alias("p")).collect()]
    assert labels == [C.COVID_LABEL, C.RATE_HIKE_LABEL, C.OTHER_PERIOD_LABEL, C.OTHER_PERIOD_LABEL]
    assert "–" in C.COVID_LABEL and "–" in C.RATE_HIKE_LABEL


def test_week_start_is_the_iso_monday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 3, 10),), (dt.date(2024, 3, 11),)], "d date")
    assert [r["w"] for r in df.select(C.week_start("d").alias("w")).collect()] == [
        dt.date(2020, 12, 28),
        dt.date(2024, 3, 4),
        dt.date(2024, 3, 11),
    ]


def test_month_label_keeps_null_groups_null(spark):
    df = spark.createDataFrame([(2024, 3), (None, None)], "y int, m int")
    assert [r["p"] for r in df.select(C.month_label("y", "m").alias("p")).collect()] == ["2024-03", None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 1),)], "d date")
    assert df.select(C.date_key("d").alias("k")).first()["k"] == 20200301
    assert df.select(F.lit(1)).count() == 1


def test_quarantined_and_staged_rows_account_for_every_landing_row(spark):
    from compare import data_dir
    from complaintlake.plans import mart_jobs
    from complaintlake.sources import tables

    folder = data_dir("odd")
    raw = tables.complaint_raw(spark, folder).count()
    staged = mart_jobs.stage_complaints_job(spark, folder).count()
    rejected = mart_jobs.invalid_complaint_rows_job(spark, folder)
    assert staged + rejected.count() == raw
    assert {r[0] for r in rejected.select("reason").distinct().collect()} <= {"empty", "not_integer"}
