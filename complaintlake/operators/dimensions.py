"""Dimension builders of the complaint star schema.

Each dimension is the distinct set of observed members (a partial aggregate
on every map task, then one small shuffle) numbered with dense surrogate keys
in code-point order. In a full rebuild keys shift when an earlier-sorting member
appears, so dimensions and fact are then rebuilt together. An update passes the
``known`` dimension instead: its members keep their keys and only the new ones
are returned, numbered after the highest key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.keys import dense_keys


def calendar_days(start: dt.date, as_of: dt.date) -> int:
    return max((as_of - start).days + 1, 0)


def date_dimension(spark: SparkSession, as_of: dt.date, start: dt.date = C.CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` through ``as_of``, with calendar parts and period flags.

    The week is the ISO week; the year is the calendar year. Built from
    ``spark.range``, so it never counts backwards when ``as_of`` precedes
    ``start`` (the result is then empty).
    """
    n = calendar_days(start, as_of)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, n, 1, max(1, min(8, n // 2000 + 1)))
        .select(day.alias("full_date"))
        .select(
            C.date_key("full_date").cast("int").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.weekofyear("full_date").alias("week_of_year"),
            F.col("full_date").between(F.lit(C.COVID_START), F.lit(C.COVID_END)).alias("is_covid_period"),
            F.col("full_date")
            .between(F.lit(C.RATE_HIKE_START), F.lit(C.RATE_HIKE_END))
            .alias("is_rate_hike_period"),
        )
    )


def number_members(members: DataFrame, order_by: list[str], key: str, known: DataFrame | None) -> DataFrame:
    """Keys for distinct members: 1..n, or for those not yet ``known`` the numbers after its highest key."""
    if known is None:
        return dense_keys(members, order_by, key)
    highest = known.agg(F.max(key)).first()[0] or 0
    new = members.join(known.select(*order_by), order_by, "left_anti").select(*members.columns)
    return dense_keys(new, order_by, key).withColumn(key, F.col(key) + highest)


def product_dimension(enriched: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct (product, sub-product, category) for non-NULL products; NULL sub-products read Unknown."""
    members = (
        enriched.where(F.col("product").isNotNull())
        .select(
            "product",
            F.coalesce("sub_product", F.lit(C.UNKNOWN)).alias("sub_product"),
            "product_category",
        )
        .distinct()
    )
    return number_members(members, ["product", "sub_product"], "product_key", known)


def company_dimension(staged: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL company names exactly as stored."""
    members = staged.where(F.col("company").isNotNull()).select(F.col("company").alias("company_name")).distinct()
    return number_members(members, ["company_name"], "company_key", known)


def state_members(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("state").isNotNull()).select(F.col("state").alias("state_abbrev")).distinct()


def name_states(codes: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Names each code from the lookup; a code it lacks is named by itself, region Other.

    The lookup has one row per state or territory (a fixed, small table), so it
    is broadcast.
    """
    lookup = state_regions.select("state_abbrev", "state_name", "region")
    return codes.join(F.broadcast(lookup), "state_abbrev", "left").select(
        *[c for c in codes.columns if c != "state_abbrev"],
        "state_abbrev",
        F.coalesce("state_name", "state_abbrev").alias("state_name"),
        F.coalesce("region", F.lit("Other")).alias("region"),
    )


def geography_dimension(staged: DataFrame, state_regions: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Observed state codes, named and given a region from the lookup."""
    keyed = number_members(state_members(staged), ["state_abbrev"], "state_key", known)
    return name_states(keyed, state_regions).select("state_key", "state_abbrev", "state_name", "region")


def issue_dimension(staged: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct (issue, sub-issue) for non-NULL issues; NULL sub-issues read Unknown."""
    members = (
        staged.where(F.col("issue").isNotNull())
        .select("issue", F.coalesce("sub_issue", F.lit(C.UNKNOWN)).alias("sub_issue"))
        .distinct()
    )
    return number_members(members, ["issue", "sub_issue"], "issue_key", known)
