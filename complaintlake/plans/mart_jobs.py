"""Jobs that stage the landing table and build the complaint mart.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected. The ``*_SQL`` constants state the
same results in plain SQL over the input tables (as DuckDB runs it) and serve
as reference answers in tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from complaintlake.functions import columns as C
from complaintlake.operators import dimensions as D
from complaintlake.operators.fact import report_star
from complaintlake.operators.staging import enrich_product_category, invalid_complaint_rows, stage_complaints
from complaintlake.plans.mart import build_mart, refresh_mart
from complaintlake.session import new_workspace
from complaintlake.sources import tables

# Calendar end of the mart built by these jobs.
AS_OF = dt.date(2026, 6, 30)


def staged(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return stage_complaints(tables.complaint_raw(spark, data_dir), keep)


def enriched(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return enrich_product_category(staged(spark, data_dir, keep))


def star(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Attribute star of the complaints, as every report reads it."""
    return report_star(enriched(spark, data_dir), tables.state_regions(spark, data_dir), as_of)


def stage_complaints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned complaints: integer ids, parsed dates, boolean flags."""
    return staged(spark, data_dir)


def invalid_complaint_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows whose id is not an integer, written to a quarantine table and returned."""
    rejected = invalid_complaint_rows(tables.complaint_raw(spark, data_dir))
    path = f"{new_workspace(spark, 'quarantine')}/invalid_complaint_rows"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrich_product_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged complaints with their product category."""
    return enriched(spark, data_dir)


def product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.product_dimension(enriched(spark, data_dir))


def company_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.company_dimension(staged(spark, data_dir))


def geography_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.geography_dimension(staged(spark, data_dir), tables.state_regions(spark, data_dir))


def issue_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.issue_dimension(staged(spark, data_dir))


def complaint_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = build_mart(spark, tables.complaint_raw(spark, data_dir), tables.state_regions(spark, data_dir), AS_OF)
    return mart.fact


def complaint_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = build_mart(spark, tables.complaint_raw(spark, data_dir), tables.state_regions(spark, data_dir), AS_OF)
    return mart.star()


def mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the whole mart; returns the fact table as written."""
    mart = refresh_mart(
        spark,
        tables.complaint_raw(spark, data_dir),
        tables.state_regions(spark, data_dir),
        AS_OF,
        new_workspace(spark, "mart"),
    )
    return mart.fact


# ---------------------------------------------------------------------------
# Reference SQL. The common table expressions restate staging, enrichment,
# the five dimensions, the fact and the star for an as-of day of 2026-06-30.
# ---------------------------------------------------------------------------

_LENDING = " OR ".join(f"contains(lower(product), '{s}')" for s in C.CATEGORY_RULES[0][1])
_CARDS = " OR ".join(f"contains(lower(product), '{s}')" for s in C.CATEGORY_RULES[1][1])
_BANKING = " OR ".join(f"contains(lower(product), '{s}')" for s in C.CATEGORY_RULES[2][1])
_DEBT = " OR ".join(f"contains(lower(product), '{s}')" for s in C.CATEGORY_RULES[3][1])

STAGED_CTE = r"""
stg_all AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(complaint_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS complaint_id,
    CASE WHEN regexp_full_match(left(date_received, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(left(date_received, 10) AS DATE) END AS date_received,
    product, sub_product, issue, sub_issue, consumer_complaint_narrative, company_public_response,
    company, state, zip_code, submitted_via,
    company_response_to_consumer AS company_response,
    coalesce(lower(timely_response) = 'yes', false) AS timely_response,
    coalesce(lower(consumer_disputed) = 'yes', false) AS consumer_disputed,
    coalesce(consumer_complaint_narrative <> '', false) AS has_narrative,
    complaint_id AS raw_complaint_id, date_received AS raw_date_received, tags AS raw_tags,
    date_sent_to_company AS raw_date_sent_to_company, fetch_day AS raw_fetch_day, loaded_at AS raw_loaded_at,
    consumer_consent_provided AS raw_consent, timely_response AS raw_timely, consumer_disputed AS raw_disputed
  FROM complaint_raw
),
stg AS (
  SELECT complaint_id, date_received, product, sub_product, issue, sub_issue, consumer_complaint_narrative,
         company_public_response, company, state, zip_code, submitted_via, company_response,
         timely_response, consumer_disputed, has_narrative
  FROM stg_all WHERE complaint_id IS NOT NULL
)"""

# Product category of the ``product`` column, by the ordered substring rules.
CATEGORY_SQL = f"""CASE WHEN {_LENDING} THEN 'Lending'
         WHEN {_CARDS} THEN 'Cards'
         WHEN {_BANKING} THEN 'Banking'
         WHEN {_DEBT} THEN 'Debt'
         ELSE 'Other' END"""

ENRICHED_CTE = f"""
enr AS (
  SELECT *, {CATEGORY_SQL} AS product_category
  FROM stg
)"""

DIMENSION_CTES = """
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         d BETWEEN DATE '2020-03-01' AND DATE '2021-06-30' AS is_covid_period,
         d BETWEEN DATE '2022-03-01' AND DATE '2023-07-31' AS is_rate_hike_period
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(DATE '2020-01-01', DATE '2026-06-30', INTERVAL 1 DAY))
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product, sub_product) AS INTEGER) AS product_key,
         product, sub_product, product_category
  FROM (SELECT DISTINCT product, coalesce(sub_product, 'Unknown') AS sub_product, product_category
        FROM enr WHERE product IS NOT NULL)
),
dim_company AS (
  SELECT CAST(row_number() OVER (ORDER BY company_name) AS INTEGER) AS company_key, company_name
  FROM (SELECT DISTINCT company AS company_name FROM stg WHERE company IS NOT NULL)
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY s.state_abbrev) AS INTEGER) AS state_key, s.state_abbrev,
         coalesce(r.state_name, s.state_abbrev) AS state_name, coalesce(r.region, 'Other') AS region
  FROM (SELECT DISTINCT state AS state_abbrev FROM stg WHERE state IS NOT NULL) s
  LEFT JOIN state_regions r ON r.state_abbrev = s.state_abbrev
),
dim_issue AS (
  SELECT CAST(row_number() OVER (ORDER BY issue, sub_issue) AS INTEGER) AS issue_key, issue, sub_issue
  FROM (SELECT DISTINCT issue, coalesce(sub_issue, 'Unknown') AS sub_issue FROM stg WHERE issue IS NOT NULL)
)"""

FACT_CTE = """
fct AS (
  SELECT e.complaint_id, d.date_key, p.product_key, c.company_key, g.state_key, i.issue_key,
         e.submitted_via, e.timely_response, e.consumer_disputed, e.has_narrative, e.company_response
  FROM enr e
  LEFT JOIN dim_date d ON d.full_date = e.date_received
  LEFT JOIN dim_product p ON p.product = e.product AND p.sub_product = coalesce(e.sub_product, 'Unknown')
  LEFT JOIN dim_company c ON c.company_name = e.company
  LEFT JOIN dim_geography g ON g.state_abbrev = e.state
  LEFT JOIN dim_issue i ON i.issue = e.issue AND i.sub_issue = coalesce(e.sub_issue, 'Unknown')
)"""

STAR_CTE = """
star AS (
  SELECT f.*, d.full_date, d.year, d.month, d.is_covid_period, d.is_rate_hike_period,
         p.product, p.sub_product, p.product_category, c.company_name,
         g.state_abbrev, g.state_name, g.region
  FROM fct f
  LEFT JOIN dim_date d ON d.date_key = f.date_key
  LEFT JOIN dim_product p ON p.product_key = f.product_key
  LEFT JOIN dim_company c ON c.company_key = f.company_key
  LEFT JOIN dim_geography g ON g.state_key = f.state_key
)"""

# Staging, enrichment, dimensions, fact and star, as one WITH clause.
MART_WITH = "WITH " + ",".join([STAGED_CTE, ENRICHED_CTE, DIMENSION_CTES, FACT_CTE, STAR_CTE]) + "\n"

STAGE_COMPLAINTS_SQL = MART_WITH + "SELECT * FROM stg"
INVALID_COMPLAINT_ROWS_SQL = r"""
SELECT complaint_id, fetch_day, loaded_at,
       CASE WHEN coalesce(trim(regexp_replace(complaint_id, '\s', ' ', 'g')), '') = '' THEN 'empty'
            ELSE 'not_integer' END AS reason
FROM complaint_raw
WHERE TRY_CAST(NULLIF(regexp_extract(complaint_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL
"""
ENRICH_PRODUCT_CATEGORY_SQL = MART_WITH + "SELECT * FROM enr"
PRODUCT_DIMENSION_SQL = MART_WITH + "SELECT * FROM dim_product"
COMPANY_DIMENSION_SQL = MART_WITH + "SELECT * FROM dim_company"
GEOGRAPHY_DIMENSION_SQL = MART_WITH + "SELECT * FROM dim_geography"
ISSUE_DIMENSION_SQL = MART_WITH + "SELECT * FROM dim_issue"
COMPLAINT_FACT_SQL = MART_WITH + "SELECT * FROM fct"
COMPLAINT_STAR_SQL = MART_WITH + "SELECT * FROM star"
MART_REFRESH_SQL = COMPLAINT_FACT_SQL
