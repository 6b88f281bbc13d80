"""The complaint fact table and the denormalized star the reports read.

The fact is a map-only job over the staged rows: the date key is computed
from the date (the calendar is dense, so no join is needed) and the other
four keys come from broadcast hash joins with size-checked dimensions. The
fact is never shuffled, so a company holding a third of all rows costs no
more than any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.dimensions import name_states
from complaintlake.operators.keys import DEFAULT_BROADCAST_ROWS, lookup

FACT_COLUMNS: tuple[str, ...] = (
    "complaint_id",
    "date_key",
    "product_key",
    "company_key",
    "state_key",
    "issue_key",
    "submitted_via",
    "timely_response",
    "consumer_disputed",
    "has_narrative",
    "company_response",
)

STAR_ATTRIBUTES: tuple[str, ...] = (
    "full_date",
    "year",
    "month",
    "is_covid_period",
    "is_rate_hike_period",
    "product",
    "sub_product",
    "product_category",
    "company_name",
    "state_abbrev",
    "state_name",
    "region",
)


@dataclass(frozen=True)
class Dimensions:
    """The five dimension tables of one mart build."""

    date: DataFrame
    product: DataFrame
    company: DataFrame
    geography: DataFrame
    issue: DataFrame


def calendar_day(day: str, as_of: dt.date, start: dt.date = C.CALENDAR_START):
    """The date when it lies inside the calendar, else NULL."""
    return F.when(F.col(day).between(F.lit(start), F.lit(as_of)), F.col(day))


def complaint_fact(
    enriched: DataFrame,
    dims: Dimensions,
    as_of: dt.date,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One fact row per enriched row (duplicate ids kept), values swapped for keys; ``keep`` names further columns.

    A NULL value or a value missing from its dimension gives a NULL key, so
    the row count always equals the staged count.
    """
    rows = enriched.select(
        "complaint_id",
        C.date_key(calendar_day("date_received", as_of)).cast("int").alias("date_key"),
        F.col("product").alias("_product"),
        F.coalesce("sub_product", F.lit(C.UNKNOWN)).alias("_sub_product"),
        F.col("company").alias("_company"),
        F.col("state").alias("_state"),
        F.col("issue").alias("_issue"),
        F.coalesce("sub_issue", F.lit(C.UNKNOWN)).alias("_sub_issue"),
        "submitted_via",
        "timely_response",
        "consumer_disputed",
        "has_narrative",
        "company_response",
        *keep,
    )
    product = dims.product.select(
        F.col("product_key"), F.col("product").alias("_dp"), F.col("sub_product").alias("_dsp")
    )
    rows = lookup(
        rows,
        product,
        (F.col("_product") == F.col("_dp")) & (F.col("_sub_product") == F.col("_dsp")),
        max_broadcast_rows=max_broadcast_rows,
        keys=[("_product", "_dp"), ("_sub_product", "_dsp")],
    )
    company = dims.company.select("company_key", F.col("company_name").alias("_dc"))
    rows = lookup(
        rows, company, F.col("_company") == F.col("_dc"), max_broadcast_rows=max_broadcast_rows, keys=[("_company", "_dc")]
    )
    geography = dims.geography.select("state_key", F.col("state_abbrev").alias("_ds"))
    rows = lookup(
        rows, geography, F.col("_state") == F.col("_ds"), max_broadcast_rows=max_broadcast_rows, keys=[("_state", "_ds")]
    )
    issue = dims.issue.select("issue_key", F.col("issue").alias("_di"), F.col("sub_issue").alias("_dsi"))
    rows = lookup(
        rows,
        issue,
        (F.col("_issue") == F.col("_di")) & (F.col("_sub_issue") == F.col("_dsi")),
        max_broadcast_rows=max_broadcast_rows,
        keys=[("_issue", "_di"), ("_sub_issue", "_dsi")],
    )
    return rows.select(*FACT_COLUMNS, *keep)


def complaint_star(
    fact: DataFrame, dims: Dimensions, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Fact rows with date, product, company and state attributes joined by key.

    The issue dimension is not joined. A NULL key gives NULL attributes.
    """
    date = dims.date.select(
        F.col("date_key").alias("_k_date"), "full_date", "year", "month", "is_covid_period", "is_rate_hike_period"
    )
    star = lookup(fact, date, F.col("date_key") == F.col("_k_date"), max_broadcast_rows=max_broadcast_rows, keys=[("date_key", "_k_date")])
    product = dims.product.select(F.col("product_key").alias("_k_product"), "product", "sub_product", "product_category")
    star = lookup(star, product, F.col("product_key") == F.col("_k_product"), max_broadcast_rows=max_broadcast_rows, keys=[("product_key", "_k_product")])
    company = dims.company.select(F.col("company_key").alias("_k_company"), "company_name")
    star = lookup(star, company, F.col("company_key") == F.col("_k_company"), max_broadcast_rows=max_broadcast_rows, keys=[("company_key", "_k_company")])
    geography = dims.geography.select(F.col("state_key").alias("_k_state"), "state_abbrev", "state_name", "region")
    star = lookup(star, geography, F.col("state_key") == F.col("_k_state"), max_broadcast_rows=max_broadcast_rows, keys=[("state_key", "_k_state")])
    return star.select(*FACT_COLUMNS, *STAR_ATTRIBUTES)


def report_star(enriched: DataFrame, state_regions: DataFrame, as_of: dt.date) -> DataFrame:
    """The star's attribute columns, derived straight from enriched complaints.

    Every dimension is the distinct set of the very values it is joined on,
    so looking a row up by surrogate key returns exactly the row's own
    (normalized) values: product and sub-product (NULL sub-products read
    Unknown) when the product is present, the company name, the state code
    with its lookup name and region. Reports therefore skip surrogate keys
    and dimension joins; the only join left is the broadcast of the fixed
    state lookup. Key columns are not part of this star.
    """
    day = calendar_day("date_received", as_of)
    has_product = F.col("product").isNotNull()
    rows = enriched.select(
        "complaint_id",
        "submitted_via",
        "timely_response",
        "consumer_disputed",
        "has_narrative",
        "company_response",
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.when(day.isNotNull(), day.between(F.lit(C.COVID_START), F.lit(C.COVID_END))).alias("is_covid_period"),
        F.when(day.isNotNull(), day.between(F.lit(C.RATE_HIKE_START), F.lit(C.RATE_HIKE_END))).alias(
            "is_rate_hike_period"
        ),
        F.when(has_product, F.col("product")).alias("product"),
        F.when(has_product, F.coalesce("sub_product", F.lit(C.UNKNOWN))).alias("sub_product"),
        F.when(has_product, F.col("product_category")).alias("product_category"),
        F.col("company").alias("company_name"),
        F.col("state").alias("state_abbrev"),
    )
    named = name_states(rows, state_regions)
    return named.select(
        *[c for c in rows.columns if c != "state_abbrev"],
        "state_abbrev",
        F.when(F.col("state_abbrev").isNotNull(), F.col("state_name")).alias("state_name"),
        F.when(F.col("state_abbrev").isNotNull(), F.col("region")).alias("region"),
    )
