"""Dashboard jobs: headline figures, the five charts, filter options and selections.

Every job reads the landing table and the state lookup, derives the star and
aggregates it. ``dashboard_bundle`` serves a whole dashboard for one
selection from one cached, filtered star.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlake.operators import reports as R
from complaintlake.plans.mart import read_mart, refresh_mart
from complaintlake.plans.mart_jobs import AS_OF, MART_WITH, star
from complaintlake.session import new_workspace, written
from complaintlake.sources import tables

# The selection of the filtered headline figures: categories, years and states.
SELECTED_CATEGORIES: tuple[str, ...] = ("Cards", "Lending")
SELECTED_YEARS: tuple[int, ...] = (2022, 2023)
SELECTED_STATES: tuple[str, ...] = ("CA", "TX")
# Year of the filtered top-products chart.
TOP_PRODUCTS_YEAR = 2024


def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_summary(star(spark, data_dir))


def top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_category(star(spark, data_dir))


def monthly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_volume(star(spark, data_dir))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(star(spark, data_dir))


def volume_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.volume_by_state(star(spark, data_dir))


def response_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_breakdown(star(spark, data_dir))


def period_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.period_comparison(star(spark, data_dir))


def category_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_options(star(spark, data_dir))


def year_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.year_options(star(spark, data_dir))


def state_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_options(star(spark, data_dir))


def dashboard_options(rows: DataFrame) -> dict[str, list]:
    """The three option lists of the dashboard's filters, from one aggregation.

    Each list holds one entry per category, year or state code, so the sets
    built on every task and merged stay small whatever the number of rows.
    """
    sets = rows.agg(
        F.array_sort(F.collect_set("product_category")).alias("product_category"),
        F.array_sort(F.collect_set("year")).alias("year"),
        F.array_sort(F.collect_set("state_abbrev")).alias("state_abbrev"),
    ).first()
    return {name: list(sets[name]) for name in ("product_category", "year", "state_abbrev")}


def filtered_kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = star(spark, data_dir)
    selected = R.filter_star(rows, SELECTED_CATEGORIES, SELECTED_YEARS, SELECTED_STATES, dashboard_options(rows))
    return R.kpi_summary(selected)


def filtered_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products for all categories (the full list, so no condition), one year and no states."""
    rows = star(spark, data_dir)
    options = dashboard_options(rows)
    selected = R.filter_star(rows, options["product_category"], (TOP_PRODUCTS_YEAR,), (), options)
    return R.top_products(selected)


def dashboard_bundle(
    rows: DataFrame,
    categories=SELECTED_CATEGORIES,
    years=SELECTED_YEARS,
    states=SELECTED_STATES,
) -> DataFrame:
    """Options, headline figures and the five charts of one selection, in long form.

    The filtered star is persisted once and every panel aggregates it. Each
    output row is one panel entry: ``panel`` names the chart, ``position`` its
    order, ``label`` the category, product, month, state, response or period,
    ``complaint_count`` its rows and ``value`` a percentage where the panel has one.
    """
    options = dashboard_options(rows)
    selected = R.filter_star(rows, categories, years, states, options).persist(StorageLevel.MEMORY_AND_DISK)

    def panel(name: str, df: DataFrame, label, count, value=None, order=None) -> DataFrame:
        # Panels hold aggregated rows only, so numbering them in one window is cheap.
        order = order if order is not None else [F.col("complaint_count").desc_nulls_last(), label.asc_nulls_last()]
        return df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            label.cast("string").alias("label"),
            count.cast("long").alias("complaint_count"),
            (value if value is not None else F.lit(None)).cast("double").alias("value"),
        )

    kpi = R.kpi_summary(selected)
    by_cnt = [F.col("cnt").desc(), F.col("product_category").asc_nulls_last()]
    by_month = [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()]
    panels = [
        panel("kpi_total", kpi, F.lit("total_complaints"), F.col("total_complaints"), order=[F.lit(1)]),
        panel("kpi_disputed", kpi, F.lit("pct_disputed"), F.col("total_complaints"), F.col("pct_disputed"), [F.lit(1)]),
        panel("kpi_timely", kpi, F.lit("pct_timely"), F.col("total_complaints"), F.col("pct_timely"), [F.lit(1)]),
        panel("top_category", R.top_category(selected), F.col("product_category"), F.col("cnt"), order=by_cnt),
        panel("monthly_volume", R.monthly_volume(selected), F.col("period"), F.col("complaint_count"), order=by_month),
        panel("top_products", R.top_products(selected), F.col("product"), F.col("complaint_count")),
        panel("volume_by_state", R.volume_by_state(selected), F.col("state_abbrev"), F.col("complaint_count")),
        panel(
            "response_breakdown",
            R.response_breakdown(selected),
            F.col("company_response"),
            F.col("complaint_count"),
            F.col("timely_rate"),
        ),
        panel("period_comparison", R.period_comparison(selected), F.col("period"), F.col("complaint_count")),
    ]
    spark = rows.sparkSession
    for name, values in options.items():
        opts = spark.createDataFrame([(str(v),) for v in values], "label string")
        panels.append(panel(f"options_{name}", opts, F.col("label"), F.lit(None), order=[F.col("label")]))
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_bundle(star(spark, data_dir))


def dashboard_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All figures of the dashboard for any selection and total, from the stored mart, written as a table."""
    location = new_workspace(spark, "mart")
    refresh_mart(spark, tables.complaint_raw(spark, data_dir), tables.state_regions(spark, data_dir), AS_OF, location)
    return written(R.dashboard_cube(read_mart(spark, location).star()), "dashboard-cube")


# ---------------------------------------------------------------------------
# Reference SQL over the star of the mart (see ``mart_jobs.MART_WITH``).
# ---------------------------------------------------------------------------

KPI_SUMMARY_SQL = MART_WITH + """
SELECT count(*) AS total_complaints,
       CASE WHEN count(*) > 0 THEN CAST((2000 * count(*) FILTER (WHERE consumer_disputed) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END AS pct_disputed,
       CASE WHEN count(*) > 0 THEN CAST((2000 * count(*) FILTER (WHERE timely_response) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END AS pct_timely
FROM star"""

TOP_CATEGORY_SQL = MART_WITH + """
SELECT product_category, count(*) AS cnt FROM star GROUP BY product_category
ORDER BY cnt DESC, product_category ASC NULLS LAST LIMIT 1"""

MONTHLY_VOLUME_SQL = MART_WITH + """
SELECT year, month, count(*) AS complaint_count,
       CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period
FROM star GROUP BY year, month"""

TOP_PRODUCTS_SQL = MART_WITH + """
SELECT product, count(*) AS complaint_count FROM star GROUP BY product
ORDER BY complaint_count DESC, product ASC NULLS LAST LIMIT 10"""

VOLUME_BY_STATE_SQL = MART_WITH + """
SELECT state_abbrev, state_name, count(*) AS complaint_count FROM star GROUP BY state_abbrev, state_name"""

RESPONSE_BREAKDOWN_SQL = MART_WITH + """
SELECT company_response, count(*) AS complaint_count,
       CAST((2000 * count(*) FILTER (WHERE timely_response) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS timely_rate
FROM star WHERE company_response IS NOT NULL GROUP BY company_response
ORDER BY complaint_count DESC, company_response ASC LIMIT 10"""

PERIOD_COMPARISON_SQL = MART_WITH + """
SELECT CASE WHEN is_covid_period THEN 'COVID Period (Mar 2020 – Jun 2021)'
            WHEN is_rate_hike_period THEN 'Rate Hike Period (Mar 2022 – Jul 2023)'
            ELSE 'Other Period' END AS period,
       count(*) AS complaint_count
FROM star GROUP BY 1"""

CATEGORY_OPTIONS_SQL = MART_WITH + """
SELECT DISTINCT product_category FROM dim_product WHERE product_category IS NOT NULL"""

YEAR_OPTIONS_SQL = MART_WITH + "SELECT DISTINCT year FROM star WHERE year IS NOT NULL"

STATE_OPTIONS_SQL = MART_WITH + "SELECT DISTINCT state_abbrev FROM dim_geography"

FILTERED_KPI_SUMMARY_SQL = MART_WITH + """,
opt_cat AS (SELECT list(DISTINCT product_category) AS v FROM dim_product WHERE product_category IS NOT NULL),
opt_year AS (SELECT list(DISTINCT year) AS v FROM star WHERE year IS NOT NULL),
opt_state AS (SELECT list(DISTINCT state_abbrev) AS v FROM dim_geography),
sel AS (
  SELECT * FROM star
  WHERE ((SELECT list_sort(list_distinct(v)) FROM opt_cat) = ['Cards', 'Lending'] OR product_category IN ('Cards', 'Lending'))
    AND ((SELECT list_sort(list_distinct(v)) FROM opt_year) = [2022, 2023] OR year IN (2022, 2023))
    AND ((SELECT list_sort(list_distinct(v)) FROM opt_state) = ['CA', 'TX'] OR state_abbrev IN ('CA', 'TX'))
)
SELECT count(*) AS total_complaints,
       CASE WHEN count(*) > 0 THEN CAST((2000 * count(*) FILTER (WHERE consumer_disputed) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END AS pct_disputed,
       CASE WHEN count(*) > 0 THEN CAST((2000 * count(*) FILTER (WHERE timely_response) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END AS pct_timely
FROM sel"""

FILTERED_TOP_PRODUCTS_SQL = MART_WITH + """
SELECT product, count(*) AS complaint_count FROM star WHERE year = 2024 GROUP BY product
ORDER BY complaint_count DESC, product ASC NULLS LAST LIMIT 10"""

DASHBOARD_CUBE_SQL = MART_WITH + """
SELECT product_category, year, state_abbrev, grouping(product_category) = 1 AS all_categories, grouping(year) = 1 AS all_years,
       grouping(state_abbrev) = 1 AS all_states, count(*) AS complaints, count(*) FILTER (WHERE consumer_disputed) AS disputed,
       count(*) FILTER (WHERE timely_response) AS timely, count(DISTINCT company_name) AS companies
FROM star GROUP BY CUBE (product_category, year, state_abbrev)"""
