"""Jobs that check the mart and audit the landing table.

``mart_quality_suite_job`` rebuilds and writes the mart, runs the 36
declared checks over the written tables, records the results and the build
status as tables and returns the results. The violation jobs list the
offending rows or values of the same checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlake.operators import audit as A
from complaintlake.operators import quality as Q
from complaintlake.plans.mart import Mart, build_mart, refresh_mart
from complaintlake.plans.mart_jobs import AS_OF, MART_WITH
from complaintlake.session import new_workspace
from complaintlake.sources import tables


def check_tables(mart: Mart, state_regions: DataFrame) -> dict[str, DataFrame]:
    checked = mart.tables()
    checked["state_regions"] = state_regions
    return checked


def record_checks(spark: SparkSession, results: DataFrame, location: str) -> DataFrame:
    """Writes check results and the build status (``failed`` when an error check fails)."""
    path = f"{location.rstrip('/')}/check_results"
    results.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    status = "failed" if Q.build_failed(written) else "passed"
    spark.createDataFrame([(status,)], "build_status string").write.mode("overwrite").parquet(
        f"{location.rstrip('/')}/build_status"
    )
    return written


def checked_refresh(spark: SparkSession, raw: DataFrame, state_regions: DataFrame, location: str) -> DataFrame:
    """Rebuilds the mart, then runs and records the checks over the written tables."""
    mart = refresh_mart(spark, raw, state_regions, AS_OF, location)
    results = Q.run_checks(check_tables(mart, state_regions))
    return record_checks(spark, results, mart.location)


def mart_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_refresh(
        spark,
        tables.complaint_raw(spark, data_dir),
        tables.state_regions(spark, data_dir),
        new_workspace(spark, "mart"),
    )


def _mart_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    regions = tables.state_regions(spark, data_dir)
    mart = build_mart(spark, tables.complaint_raw(spark, data_dir), regions, AS_OF)
    return check_tables(mart, regions)


def not_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.not_null_violations(_mart_tables(spark, data_dir))


def duplicate_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_violations(_mart_tables(spark, data_dir))


def accepted_value_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.accepted_value_violations(_mart_tables(spark, data_dir))


def orphan_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_key_violations(_mart_tables(spark, data_dir))


def raw_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.raw_duplicate_report(tables.complaint_raw(spark, data_dir))


def raw_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.raw_load_audit(tables.complaint_raw(spark, data_dir))


def latest_stored_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_stored_version(tables.complaint_raw(spark, data_dir))


def build_status(spark: SparkSession, location: str) -> str:
    return spark.read.parquet(f"{location.rstrip('/')}/build_status").first()[0]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The check queries are spelled out from the suite.
# ---------------------------------------------------------------------------

_CTE_OF = {"stg_complaints": "stg", "int_complaints_enriched": "enr", "fct_complaints": "fct"}


def _failures_sql(check: Q.Check) -> str:
    table = _CTE_OF.get(check.model, check.model)
    col = check.column
    if check.rule == "not_null":
        return f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
    if check.rule == "unique":
        return f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
    if check.rule == "accepted_values":
        if check.values_from:
            accepted = f"SELECT {check.values_from[1]} FROM {check.values_from[0]}"
        else:
            accepted = "VALUES " + ", ".join(f"('{v}')" for v in check.values)
        return f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({accepted}))"
    parent, field = check.parent
    return f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL))"


def _suite_sql() -> str:
    rows = [
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.rule}' AS rule, "
        f"'{c.severity}' AS severity, CAST({_failures_sql(c)} AS BIGINT) AS failures"
        for c in Q.complaint_suite()
    ]
    return (
        MART_WITH
        + ",\nres AS (\n"
        + "\nUNION ALL\n".join(rows)
        + "\n)\nSELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status FROM res"
    )


def _not_null_sql() -> str:
    parts = []
    for c in Q.complaint_suite():
        if c.rule != "not_null":
            continue
        table = _CTE_OF.get(c.model, c.model)
        cid = "complaint_id" if c.model in _CTE_OF else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, {cid} AS complaint_id FROM {table} WHERE {c.column} IS NULL"
        )
    return MART_WITH + "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for c in Q.complaint_suite():
        if c.rule != "unique":
            continue
        table = _CTE_OF.get(c.model, c.model)
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS BIGINT) AS value, "
            f"count(*) AS occurrences FROM {table} WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1"
        )
    return MART_WITH + "\nUNION ALL\n".join(parts)


def _accepted_sql() -> str:
    parts = []
    for c in Q.complaint_suite():
        if c.rule != "accepted_values":
            continue
        table = _CTE_OF.get(c.model, c.model)
        if c.values_from:
            accepted = f"SELECT {c.values_from[1]} FROM {c.values_from[0]}"
        else:
            accepted = "VALUES " + ", ".join(f"('{v}')" for v in c.values)
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS rows FROM {table} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({accepted}) GROUP BY {c.column}"
        )
    return MART_WITH + "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = []
    for c in Q.complaint_suite():
        if c.rule != "relationships":
            continue
        parent, field = c.parent
        parts.append(
            f"SELECT '{c.column}' AS column_name, CAST({c.column} AS BIGINT) AS key_value, count(*) AS fact_rows "
            f"FROM fct WHERE {c.column} IS NOT NULL AND {c.column} NOT IN (SELECT {field} FROM {parent}) GROUP BY {c.column}"
        )
    return MART_WITH + "\nUNION ALL\n".join(parts)


MART_QUALITY_SUITE_SQL = _suite_sql()
NOT_NULL_VIOLATIONS_SQL = _not_null_sql()
DUPLICATE_KEY_VIOLATIONS_SQL = _duplicates_sql()
ACCEPTED_VALUE_VIOLATIONS_SQL = _accepted_sql()
ORPHAN_KEY_VIOLATIONS_SQL = _orphans_sql()

_ALL_COLUMNS = (
    "complaint_id, date_received, product, sub_product, issue, sub_issue, consumer_complaint_narrative, "
    "company_public_response, company, state, zip_code, tags, consumer_consent_provided, submitted_via, "
    "date_sent_to_company, company_response_to_consumer, timely_response, consumer_disputed, fetch_day, loaded_at"
)

RAW_DUPLICATE_REPORT_SQL = f"""
WITH v AS (SELECT {_ALL_COLUMNS}, count(*) AS mult FROM complaint_raw GROUP BY ALL)
SELECT complaint_id, CAST(sum(mult) AS BIGINT) AS rows, count(*) AS versions,
       CAST(sum(mult) - count(*) AS BIGINT) AS exact_repeats, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM v GROUP BY complaint_id HAVING sum(mult) > 1"""

RAW_LOAD_AUDIT_SQL = MART_WITH + f""",
v AS (SELECT {_ALL_COLUMNS}, count(*) AS mult FROM complaint_raw GROUP BY ALL),
p AS (SELECT *,
        TRY_CAST(NULLIF(regexp_extract(complaint_id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS pid,
        CASE WHEN regexp_full_match(left(date_received, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN TRY_CAST(left(date_received, 10) AS DATE) END AS pday
      FROM v)
SELECT fetch_day, CAST(sum(mult) AS BIGINT) AS rows, count(DISTINCT complaint_id) AS distinct_ids,
       CAST(sum(mult) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(mult) FILTER (WHERE pid IS NULL), 0) AS BIGINT) AS bad_ids,
       CAST(coalesce(sum(mult) FILTER (WHERE pday IS NULL), 0) AS BIGINT) AS bad_dates,
       CAST(coalesce(sum(mult) FILTER (WHERE pday IS NOT NULL AND pday <> fetch_day), 0) AS BIGINT) AS off_day,
       max(loaded_at) AS last_loaded_at
FROM p GROUP BY fetch_day"""

LATEST_STORED_VERSION_CTES = MART_WITH + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY complaint_id
    ORDER BY raw_loaded_at DESC, raw_fetch_day DESC,
             raw_complaint_id DESC NULLS LAST, raw_date_received DESC NULLS LAST, product DESC NULLS LAST,
             sub_product DESC NULLS LAST, issue DESC NULLS LAST, sub_issue DESC NULLS LAST,
             consumer_complaint_narrative DESC NULLS LAST, company_public_response DESC NULLS LAST,
             company DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, raw_tags DESC NULLS LAST,
             raw_consent DESC NULLS LAST, submitted_via DESC NULLS LAST, raw_date_sent_to_company DESC NULLS LAST,
             company_response DESC NULLS LAST, raw_timely DESC NULLS LAST, raw_disputed DESC NULLS LAST) AS rn
  FROM stg_all
  WHERE complaint_id IS NOT NULL
)"""

LATEST_STORED_VERSION_SQL = LATEST_STORED_VERSION_CTES + """
SELECT complaint_id, date_received, product, sub_product, issue, sub_issue, consumer_complaint_narrative,
       company_public_response, company, state, zip_code, submitted_via, company_response, timely_response,
       consumer_disputed, has_narrative, raw_loaded_at AS loaded_at
FROM ranked WHERE rn = 1"""
