"""Readers for the input tables, with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reading with a declared schema skips inference and lets Catalyst push
filters and column pruning down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 18 text columns of the landing table, in stored order.
LANDING_TEXT_COLUMNS: tuple[str, ...] = (
    "complaint_id",
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "consumer_complaint_narrative",
    "company_public_response",
    "company",
    "state",
    "zip_code",
    "tags",
    "consumer_consent_provided",
    "submitted_via",
    "date_sent_to_company",
    "company_response_to_consumer",
    "timely_response",
    "consumer_disputed",
)

LANDING_SCHEMA = (
    ", ".join(f"{c} string" for c in LANDING_TEXT_COLUMNS) + ", fetch_day date, loaded_at timestamp_ntz"
)
FEED_HITS_SCHEMA = (
    "line_id bigint, run_id bigint, run_day date, fetch_day date, fetched_at timestamp_ntz, "
    "http_status int, payload string"
)
FETCHED_HTML_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, content_type string, html string"
)
STATE_REGIONS_SCHEMA = "state_abbrev string, state_name string, region string, population bigint"

SCHEMAS: dict[str, str] = {
    "complaint_raw": LANDING_SCHEMA,
    "feed_hits": FEED_HITS_SCHEMA,
    "fetched_html": FETCHED_HTML_SCHEMA,
    "state_regions": STATE_REGIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def complaint_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_raw")


def feed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_hits")


def fetched_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_html")


def state_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_regions")
