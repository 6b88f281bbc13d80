"""Dashboard reports over the complaint star, and the selection filter.

Each report is one aggregation: partial aggregates on every map task, one
small shuffle of groups, and for top-k reports a ``TakeOrderedAndProject``
that keeps only k rows per task. Only aggregated rows ever reach the caller.
Ties in top-k reports break by the group value, ascending, NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions import columns as C


def kpi_summary(star: DataFrame) -> DataFrame:
    """One row: total rows and the percentages disputed and answered on time.

    Unknown flags count as false and stay in the denominator; with no rows the
    result is (0, NULL, NULL).
    """
    totals = star.agg(
        F.count(F.lit(1)).alias("n"),
        C.count_true("consumer_disputed").alias("disputed"),
        C.count_true("timely_response").alias("timely"),
    )
    return totals.select(
        F.col("n").alias("total_complaints"),
        C.pct_half_up("disputed", "n").alias("pct_disputed"),
        C.pct_half_up("timely", "n").alias("pct_timely"),
    )


def top_groups(star: DataFrame, column: str, k: int, count_name: str = "complaint_count") -> DataFrame:
    """The k most frequent values of a column (NULL is a group), ties by value."""
    return (
        star.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
        .limit(k)
    )


def top_category(star: DataFrame) -> DataFrame:
    """The product category with the most rows; no row for empty input."""
    return top_groups(star, "product_category", 1, "cnt")


def monthly_volume(star: DataFrame) -> DataFrame:
    """Rows per calendar month present, labelled yyyy-MM; NULL months form one group."""
    return (
        star.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .select("year", "month", "complaint_count", C.month_label("year", "month").alias("period"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def top_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most rows, merged across sub-products."""
    return top_groups(star, "product", k)


def volume_by_state(star: DataFrame) -> DataFrame:
    """Rows per state code and name, largest first."""
    return (
        star.groupBy("state_abbrev", "state_name")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), F.col("state_abbrev").asc_nulls_last())
    )


def response_breakdown(star: DataFrame, k: int = 10) -> DataFrame:
    """Top k non-NULL company responses with the percentage answered on time."""
    return (
        star.where(F.col("company_response").isNotNull())
        .groupBy("company_response")
        .agg(F.count(F.lit(1)).alias("complaint_count"), C.count_true("timely_response").alias("_timely"))
        .select("company_response", "complaint_count", C.pct_half_up("_timely", "complaint_count").alias("timely_rate"))
        .orderBy(F.col("complaint_count").desc(), F.col("company_response").asc())
        .limit(k)
    )


def period_comparison(star: DataFrame) -> DataFrame:
    """Rows per economic period, largest first; rows without a date are Other."""
    return (
        star.groupBy(C.period_label("is_covid_period", "is_rate_hike_period").alias("period"))
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), F.col("period").asc())
    )


def category_options(products: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL product categories (of the product dimension or the star)."""
    return products.where(F.col("product_category").isNotNull()).select("product_category").distinct().orderBy(
        "product_category"
    )


def year_options(star: DataFrame) -> DataFrame:
    """Sorted distinct years that have at least one complaint."""
    return star.where(F.col("year").isNotNull()).select("year").distinct().orderBy("year")


def state_options(states: DataFrame) -> DataFrame:
    """Sorted distinct state codes, '' and codes outside the lookup included."""
    return states.where(F.col("state_abbrev").isNotNull()).select("state_abbrev").distinct().orderBy("state_abbrev")


def filter_star(
    star: DataFrame,
    categories: Sequence[str] = (),
    years: Sequence[int] = (),
    states: Sequence[str] = (),
    options: dict[str, Sequence] | None = None,
) -> DataFrame:
    """Applies a dashboard selection: one IN-list per non-empty list, ANDed.

    A list equal to its full option list (``options`` keyed by
    ``product_category``, ``year`` and ``state_abbrev``) adds no condition, so
    rows with a NULL attribute survive it; a partial list excludes them.
    Matching is exact.
    """
    options = options or {}
    for column, chosen in (("product_category", categories), ("year", years), ("state_abbrev", states)):
        chosen = list(chosen)
        if not chosen:
            continue
        if column in options and set(chosen) == set(options[column]):
            continue
        star = star.where(F.col(column).isin(chosen))
    return star


CUBE_ATTRIBUTES = {"product_category": "all_categories", "year": "all_years", "state_abbrev": "all_states"}


def dashboard_cube(star: DataFrame) -> DataFrame:
    """Figures for every category, year and state and for all their totals, eight groupings in one pass.

    A flag such as ``all_years`` tells a total from a group whose value is missing.
    Rows are first counted per company, so distinct companies need no second pass over
    them and only counts are expanded to the eight groupings. Without complaints there is no row.
    """
    attributes = list(CUBE_ATTRIBUTES)
    counts = [F.count(F.lit(1)).alias("complaints"), C.count_true("consumer_disputed").alias("disputed"), C.count_true("timely_response").alias("timely")]
    per_company = star.groupBy(*attributes, "company_name").agg(*counts)
    kept = [[*some, "company_name"] for n in range(len(attributes) + 1) for some in combinations(attributes, n)]
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in CUBE_ATTRIBUTES.items()]
    sums = [F.sum(c).alias(c) for c in ("complaints", "disputed", "timely")]
    expanded = per_company.groupingSets(kept, *attributes, "company_name").agg(*flags, *sums)
    # A company is one row in each group now; those without a name don't count as one.
    return expanded.groupBy(*attributes, *CUBE_ATTRIBUTES.values()).agg(*sums, F.count("company_name").alias("companies"))
