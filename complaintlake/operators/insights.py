"""Analytical reports over complaints: company league tables, trends, rates and alerts.

Every report first aggregates complaint rows to small groups (company-month,
category-state-week and the like) with partial aggregation before the
shuffle; windows and lookups then run on those aggregates, never on raw
rows, so a company or state holding a third of the data does not create a
hot task. Zero-filled calendars are generated per group with ``sequence``
and ``explode`` rather than a cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions import columns as C

RELIEF_RESPONSES: tuple[str, ...] = (
    "Closed with monetary relief",
    "Closed with non-monetary relief",
    "Closed with relief",
)
# Tags of consumer groups the tag report breaks out.
TAG_GROUPS: tuple[str, ...] = ("Older American", "Servicemember")


def _rows() -> F.Column:
    return F.count(F.lit(1))


def top_companies(star: DataFrame, k: int = 25) -> DataFrame:
    """The k companies with the most rows, with timely and disputed percentages."""
    return (
        star.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            _rows().alias("complaint_count"),
            C.count_true("timely_response").alias("_timely"),
            C.count_true("consumer_disputed").alias("_disputed"),
        )
        .orderBy(F.col("complaint_count").desc(), F.col("company_name").asc())
        .limit(k)
        .select(
            "company_name",
            "complaint_count",
            C.pct_half_up("_timely", "complaint_count").alias("pct_timely"),
            C.pct_half_up("_disputed", "complaint_count").alias("pct_disputed"),
        )
    )


def company_scorecard(star: DataFrame) -> DataFrame:
    """Per company: volume, timely, disputed, relief and narrative shares, open complaints."""
    relief = F.col("company_response").isin(list(RELIEF_RESPONSES))
    agg = (
        star.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            _rows().alias("complaints"),
            C.count_true("timely_response").alias("_timely"),
            C.count_true("consumer_disputed").alias("_disputed"),
            C.count_true(relief).alias("_relief"),
            C.count_true("has_narrative").alias("_narrative"),
            C.count_true(F.col("company_response") == "In progress").alias("in_progress"),
        )
    )
    return agg.select(
        "company_name",
        "complaints",
        C.pct_half_up("_timely", "complaints").alias("timely_pct"),
        C.pct_half_up("_disputed", "complaints").alias("disputed_pct"),
        C.pct_half_up("_relief", "complaints").alias("relief_pct"),
        C.pct_half_up("_narrative", "complaints").alias("narrative_pct"),
        "in_progress",
    )


def company_month_spikes(
    star: DataFrame, min_count: int = 20, factor: float = 3.0, trailing_months: int = 6
) -> DataFrame:
    """Company-months far above the company's own mean of the preceding months.

    Absent months count 0, so the trailing mean is the sum over a range frame
    of month indexes divided by the frame length.
    """
    monthly = (
        star.where(F.col("company_name").isNotNull() & F.col("year").isNotNull())
        .groupBy("company_name", "year", "month")
        .agg(_rows().alias("complaint_count"))
        .withColumn("_m", C.month_index("year", "month"))
    )
    frame = Window.partitionBy("company_name").orderBy("_m").rangeBetween(-trailing_months, -1)
    trailing = F.coalesce(F.sum("complaint_count").over(frame), F.lit(0)) / F.lit(float(trailing_months))
    return (
        monthly.withColumn("trailing_avg", trailing)
        .where((F.col("complaint_count") >= min_count) & (F.col("complaint_count") >= F.lit(factor) * F.col("trailing_avg")))
        .select("company_name", "year", "month", "complaint_count", "trailing_avg")
    )


def company_trend_slope(
    star: DataFrame, first_month: dt.date = dt.date(2025, 7, 1), months: int = 12, min_rows: int = 24
) -> DataFrame:
    """Least-squares slope of a company's monthly counts over a window of months.

    With x = 1..months and absent months counting 0, the slope is
    sum((x - mean_x) * count) / sum((x - mean_x)^2); only months with rows
    contribute to the numerator, so no zero rows are materialized.
    """
    last_day = F.add_months(F.lit(first_month), months)
    rows = star.where(
        F.col("company_name").isNotNull()
        & (F.col("full_date") >= F.lit(first_month))
        & (F.col("full_date") < last_day)
    )
    x = F.months_between(F.trunc("full_date", "month"), F.lit(first_month)).cast("int") + F.lit(1)
    # w = 2 * (x - mean_x) keeps the weights integral, and slope = 2 * sum(w * count) / sum(w^2).
    weight = F.lit(2) * x - F.lit(months + 1)
    sum_w2 = float(sum((2 * i - (months + 1)) ** 2 for i in range(1, months + 1)))
    agg = rows.groupBy("company_name").agg(_rows().alias("complaints"), F.sum(weight).alias("_num"))
    slope = F.col("_num") * F.lit(2.0) / F.lit(sum_w2)
    return (
        agg.where(F.col("complaints") >= min_rows)
        .select("company_name", "complaints", slope.alias("slope"))
        .withColumn(
            "trend",
            F.when(F.col("slope") < 0, "improving").when(F.col("slope") > 0, "declining").otherwise("flat"),
        )
    )


def category_monthly_trend(star: DataFrame) -> DataFrame:
    """Monthly rows per category with the previous calendar month's count and the change."""
    monthly = (
        star.where(F.col("year").isNotNull())
        .groupBy("product_category", "year", "month")
        .agg(_rows().alias("complaint_count"))
        .withColumn("_m", C.month_index("year", "month"))
    )
    prev = Window.partitionBy("product_category").orderBy("_m").rangeBetween(-1, -1)
    return monthly.select(
        "product_category",
        "year",
        "month",
        "complaint_count",
        F.coalesce(F.sum("complaint_count").over(prev), F.lit(0)).cast("long").alias("prev_count"),
    ).withColumn("change", F.col("complaint_count") - F.col("prev_count"))


def yoy_category_growth(star: DataFrame) -> DataFrame:
    """Yearly rows per category, growth over the prior year and share of the year."""
    yearly = (
        star.where(F.col("year").isNotNull()).groupBy("product_category", "year").agg(_rows().alias("complaint_count"))
    )
    prior = Window.partitionBy("product_category").orderBy("year").rangeBetween(-1, -1)
    year_total = Window.partitionBy("year")
    out = yearly.select(
        "product_category",
        "year",
        "complaint_count",
        F.coalesce(F.sum("complaint_count").over(prior), F.lit(0)).cast("long").alias("prior_count"),
        F.sum("complaint_count").over(year_total).alias("_year_total"),
    )
    return out.select(
        "product_category",
        "year",
        "complaint_count",
        "prior_count",
        F.when(
            F.col("prior_count") != 0,
            (F.col("complaint_count") - F.col("prior_count")).cast("double") * F.lit(100.0) / F.col("prior_count"),
        ).alias("growth_pct"),
        (F.col("complaint_count").cast("double") * F.lit(100.0) / F.col("_year_total")).alias("share_pct"),
    )


def _lookup_states(star: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Star rows whose state code is in the lookup, with its population (broadcast: fixed table)."""
    populations = state_regions.select(F.col("state_abbrev").alias("_code"), "population")
    return star.join(F.broadcast(populations), F.col("state_abbrev") == F.col("_code"), "inner").drop("_code")


def complaints_per_100k(star: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Rows per lookup state and year, with population and the rate per 100,000 residents."""
    counts = (
        star.where(F.col("year").isNotNull())
        .groupBy("state_abbrev", "year")
        .agg(_rows().alias("complaint_count"))
    )
    return _lookup_states(counts, state_regions).select(
        "state_abbrev",
        "year",
        "complaint_count",
        "population",
        (F.col("complaint_count").cast("double") * F.lit(100000.0) / F.col("population")).alias("rate_per_100k"),
    )


def region_summary(star: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Rows per region with the lookup population and the rate per 100,000."""
    counts = star.where(F.col("region").isNotNull()).groupBy("region").agg(_rows().alias("complaint_count"))
    population = state_regions.groupBy(F.col("region").alias("_region")).agg(F.sum("population").alias("population"))
    joined = counts.join(F.broadcast(population), F.col("region") == F.col("_region"), "left")
    return joined.select(
        "region",
        "complaint_count",
        "population",
        F.when(
            F.col("population") > 0,
            F.col("complaint_count").cast("double") * F.lit(100000.0) / F.col("population"),
        ).alias("rate_per_100k"),
    )


def _category_state_rates(rows: DataFrame, state_regions: DataFrame, count_name: str) -> DataFrame:
    counts = rows.groupBy("product_category", "state_abbrev").agg(_rows().alias(count_name))
    return _lookup_states(counts, state_regions)


def _national_rate(per_state: DataFrame, state_regions: DataFrame, count_name: str) -> DataFrame:
    """Per category: rows over all lookup states per 100,000 of the whole lookup population.

    The population total is one number of the fixed lookup table, fetched once.
    """
    total_population = state_regions.agg(F.sum("population")).first()[0] or 0
    national = per_state.groupBy("product_category").agg(F.sum(count_name).alias("_national_rows"))
    rate = F.col("_national_rows").cast("double") * F.lit(100000.0) / F.lit(float(total_population))
    return national.select(
        F.col("product_category").alias("_category"),
        (F.when(F.lit(total_population) > 0, rate)).alias("national_rate"),
    )


def states_above_national_average(star: DataFrame, state_regions: DataFrame, year: int = 2025) -> DataFrame:
    """Per category, the lookup states whose rate per resident beats the national rate."""
    rows = star.where((F.col("year") == year) & F.col("product_category").isNotNull())
    per_state = _category_state_rates(rows, state_regions, "complaint_count")
    national = _national_rate(per_state, state_regions, "complaint_count")
    rated = per_state.withColumn(
        "state_rate", F.col("complaint_count").cast("double") * F.lit(100000.0) / F.col("population")
    ).join(F.broadcast(national), F.col("product_category") == F.col("_category"))
    return rated.where(F.col("state_rate") > F.col("national_rate")).select(
        "product_category",
        "state_abbrev",
        "complaint_count",
        "state_rate",
        "national_rate",
        (F.col("state_rate") / F.col("national_rate")).alias("ratio"),
    )


def weekly_state_category_heatmap(star: DataFrame) -> DataFrame:
    """Rows per ISO week (Monday start), state and category; NULLs are groups."""
    return (
        star.where(F.col("full_date").isNotNull())
        .groupBy(C.week_start("full_date").alias("week_start"), "state_abbrev", "product_category")
        .agg(_rows().alias("complaint_count"))
    )


def _quarter_start(year: int, quarter: int) -> dt.date:
    return dt.date(year, 3 * (quarter - 1) + 1, 1)


def targeting_signal(
    star: DataFrame,
    state_regions: DataFrame,
    year: int = 2026,
    quarter: int = 1,
    states: Sequence[str] = ("CA", "TX", "FL", "GA", "NY"),
) -> DataFrame:
    """High-intent category-state markets above the national rate and rising over the previous quarter."""
    start = _quarter_start(year, quarter)
    prev_start = _quarter_start(year - (quarter == 1), 4 if quarter == 1 else quarter - 1)
    end = F.add_months(F.lit(start), 3)
    in_q = (F.col("full_date") >= F.lit(start)) & (F.col("full_date") < end)
    in_prev = (F.col("full_date") >= F.lit(prev_start)) & (F.col("full_date") < F.lit(start))
    rows = star.where(F.col("product_category").isNotNull() & (in_q | in_prev))
    counts = rows.groupBy("product_category", "state_abbrev").agg(
        C.count_true(in_q).alias("q_count"), C.count_true(in_prev).alias("prev_count")
    )
    per_state = _lookup_states(counts, state_regions)
    national = _national_rate(per_state, state_regions, "q_count")
    rated = per_state.withColumn(
        "state_rate", F.col("q_count").cast("double") * F.lit(100000.0) / F.col("population")
    ).join(F.broadcast(national), F.col("product_category") == F.col("_category"))
    return rated.where(
        F.col("state_abbrev").isin(list(states))
        & (F.col("state_rate") > F.col("national_rate"))
        & (F.col("q_count") > F.col("prev_count"))
    ).select("product_category", "state_abbrev", "q_count", "prev_count", "state_rate", "national_rate")


def threshold_alerts(
    star: DataFrame,
    first_week: dt.date = dt.date(2026, 1, 5),
    last_week: dt.date = dt.date(2026, 6, 29),
    min_count: int = 5,
    factor: float = 2.0,
    trailing_weeks: int = 8,
) -> DataFrame:
    """Category-state weeks whose count reaches a threshold and a multiple of the trailing mean.

    Absent weeks count 0: the trailing mean is a range-frame sum over week
    numbers divided by the number of weeks.
    """
    weekly = (
        star.where(F.col("full_date").isNotNull() & F.col("product_category").isNotNull() & F.col("state_abbrev").isNotNull())
        .groupBy("product_category", "state_abbrev", C.week_start("full_date").alias("week_start"))
        .agg(_rows().alias("complaint_count"))
        .withColumn("_w", F.floor(F.unix_date("week_start") / F.lit(7)))
    )
    frame = Window.partitionBy("product_category", "state_abbrev").orderBy("_w").rangeBetween(-trailing_weeks, -1)
    trailing = F.coalesce(F.sum("complaint_count").over(frame), F.lit(0)) / F.lit(float(trailing_weeks))
    return (
        weekly.withColumn("trailing_avg", trailing)
        .where(
            F.col("week_start").between(F.lit(first_week), F.lit(last_week))
            & (F.col("complaint_count") >= min_count)
            & (F.col("complaint_count") >= F.lit(factor) * F.col("trailing_avg"))
        )
        .select("product_category", "state_abbrev", "week_start", "complaint_count", "trailing_avg")
    )


def _days(start: F.Column, end: F.Column) -> F.Column:
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def rolling_28_day_volume(
    star: DataFrame, as_of: dt.date, start: dt.date = C.CALENDAR_START, days: int = 28
) -> DataFrame:
    """Per category (NULL included) and calendar day: the day's rows and the rows of the last 28 days."""
    dated = star.where(F.col("full_date").isNotNull())
    daily = dated.groupBy("product_category", F.col("full_date").alias("day")).agg(_rows().alias("day_count"))
    categories = daily.select("product_category").distinct()
    calendar = categories.select("product_category", _days(F.lit(start), F.lit(as_of)).alias("day"))
    filled = calendar.join(
        daily.withColumnRenamed("product_category", "_category").withColumnRenamed("day", "_day"),
        F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")),
        "left",
    ).select("product_category", "day", F.coalesce("day_count", F.lit(0)).cast("long").alias("day_count"))
    frame = Window.partitionBy("product_category").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return filled.withColumn("rolling_28", F.sum("day_count").over(frame).cast("long"))


def monthly_volume_gapless(star: DataFrame, as_of: dt.date, start: dt.date = C.CALENDAR_START) -> DataFrame:
    """Rows per month for every calendar month, zero-filled; rows without a date are not counted."""
    counts = (
        star.where(F.col("year").isNotNull())
        .groupBy(F.col("year").alias("_y"), F.col("month").alias("_mo"))
        .agg(_rows().alias("_n"))
    )
    spark = star.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("_first")
    ).select(F.year("_first").alias("year"), F.month("_first").alias("month"))
    joined = months.join(counts, (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_mo")), "left")
    return joined.select(
        "year",
        "month",
        F.coalesce("_n", F.lit(0)).cast("long").alias("complaint_count"),
        C.month_label("year", "month").alias("period"),
    ).orderBy("year", "month")


def date_range_volume(star: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows and timely rows per day of an inclusive range, every day present."""
    counts = (
        star.where(F.col("full_date").between(F.lit(first), F.lit(last)))
        .groupBy(F.col("full_date").alias("_day"))
        .agg(_rows().alias("_n"), C.count_true("timely_response").alias("_t"))
    )
    days = star.sparkSession.range(1).select(_days(F.lit(first), F.lit(last)).alias("day"))
    return (
        days.join(counts, F.col("day") == F.col("_day"), "left")
        .select(
            "day",
            F.coalesce("_n", F.lit(0)).cast("long").alias("complaint_count"),
            F.coalesce("_t", F.lit(0)).cast("long").alias("timely_count"),
        )
        .orderBy("day")
    )


def period_category_comparison(star: DataFrame) -> DataFrame:
    """Rows per economic period and category, with the category's share of the period."""
    counts = star.groupBy(
        C.period_label("is_covid_period", "is_rate_hike_period").alias("period"), "product_category"
    ).agg(_rows().alias("complaint_count"))
    total = F.sum("complaint_count").over(Window.partitionBy("period"))
    return counts.select(
        "period",
        "product_category",
        "complaint_count",
        C.pct_half_up(F.col("complaint_count"), total).alias("share_pct"),
    )


def approx_distinct_companies_by_month(star: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows per month and a HyperLogLog++ estimate of distinct companies (mergeable across tasks)."""
    return (
        star.where(F.col("year").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("year", "month")
        .agg(
            _rows().alias("complaint_count"),
            F.approx_count_distinct("company_name", relative_sd).cast("double").alias("companies"),
        )
    )


def submission_channel_mix(star: DataFrame) -> DataFrame:
    """Rows per year and channel, with the channel's share of the year."""
    counts = (
        star.where(F.col("year").isNotNull()).groupBy("year", "submitted_via").agg(_rows().alias("complaint_count"))
    )
    total = F.sum("complaint_count").over(Window.partitionBy("year"))
    return counts.select(
        "year", "submitted_via", "complaint_count", C.pct_half_up(F.col("complaint_count"), total).alias("share_pct")
    )


def _top_per_group(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col("complaint_count").desc(), F.col(item).asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def product_issue_top3(staged: DataFrame, k: int = 3) -> DataFrame:
    """Per product, the k most frequent issues (ties by issue), ranked 1..k."""
    counts = (
        staged.where(F.col("product").isNotNull() & F.col("issue").isNotNull())
        .groupBy("product", "issue")
        .agg(_rows().alias("complaint_count"))
    )
    return _top_per_group(counts, "product", "issue", k).select("product", "rank", "issue", "complaint_count")


def zip3_hotspots(staged: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k three-digit ZIP areas with the most rows, ranked 1..k."""
    counts = (
        staged.where(F.col("state").isNotNull() & F.col("zip_code").rlike("^[0-9]{3}"))
        .groupBy("state", F.substring("zip_code", 1, 3).alias("zip3"))
        .agg(_rows().alias("complaint_count"))
    )
    return _top_per_group(counts, "state", "zip3", k).select("state", "rank", "zip3", "complaint_count")


def tag_group_breakdown(enriched_with_tags: DataFrame, tags_column: str = "raw_tags") -> DataFrame:
    """Rows per consumer tag group and category, with timely and disputed percentages.

    Tags are split at commas and trimmed; a row counts once per tag it holds.
    """
    parts = F.transform(F.split(F.col(tags_column), ","), lambda p: F.trim(p))
    held = F.array_distinct(F.filter(parts, lambda p: p.isin(list(TAG_GROUPS))))
    tagged = enriched_with_tags.select(
        F.explode(held).alias("tag"), "product_category", "timely_response", "consumer_disputed"
    )
    agg = tagged.groupBy("tag", "product_category").agg(
        _rows().alias("complaint_count"),
        C.count_true("timely_response").alias("_timely"),
        C.count_true("consumer_disputed").alias("_disputed"),
    )
    return agg.select(
        "tag",
        "product_category",
        "complaint_count",
        C.pct_half_up("_timely", "complaint_count").alias("pct_timely"),
        C.pct_half_up("_disputed", "complaint_count").alias("pct_disputed"),
    )


def response_lag_quantiles(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count and maximum, and approximate p50, p90 and p99 of lag days.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; with
    accuracy a its rank error is at most n / a.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag").alias("max_lag"))
        .select(
            "product_category",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
            F.col("max_lag").cast("int").alias("max_lag"),
        )
    )


def response_time_by_company(staged: DataFrame) -> DataFrame:
    """Days from receipt to forwarding per company: exact median and 90th percentile, both values that occur.

    ``staged`` keeps the landing column ``date_sent_to_company``. Rows are counted per
    company and number of days first; ranks come from running totals of these counts,
    so a company's own rows never meet in one task.
    """
    days = F.datediff(C.parse_day("raw_date_sent_to_company"), "date_received")
    counts = staged.where(F.col("company").isNotNull()).groupBy("company", days.alias("days")).agg(_rows().alias("n")).where(F.col("days").isNotNull())
    company = Window.partitionBy("company")
    placed = counts.withColumn("up_to", F.sum("n").over(company.orderBy("days"))).withColumn("complaints", F.sum("n").over(company))
    return placed.groupBy("company", "complaints").agg(
        F.min(F.when(F.col("up_to") * 2 >= F.col("complaints"), F.col("days"))).alias("median_days"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("complaints") * 9, F.col("days"))).alias("p90_days"),
    )


def signal_backtest(star: DataFrame, state_regions: DataFrame, first: dt.date = dt.date(2020, 4, 1), last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """How often markets flagged in a quarter stayed above the national rate in the next one, compared with all markets.

    A market is a category in a state. It is above when its complaints per resident
    exceed those of its category in all states, compared as exact fractions. It is
    flagged when it is above with more complaints than in the quarter before. One row for every quarter
    from ``first`` to ``last`` (their first days); ``lift`` divides the flagged markets' share by that of all.
    """
    spark = star.sparkSession
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    lookup = state_regions.select("state_abbrev", "population")
    residents = state_regions.agg(F.sum("population")).first()[0] or 0
    quarter = (F.year("full_date") * 4 + F.quarter("full_date")).alias("quarter")
    counts = (
        star.where(F.col("full_date").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_category", "state_abbrev", quarter)
        .agg(_rows().alias("n"))
        .join(F.broadcast(lookup), "state_abbrev")
        .withColumn("national", F.sum("n").over(Window.partitionBy("product_category", "quarter")))
        .withColumn("above", exact("n") * F.lit(residents) > exact("national") * F.col("population"))
    )
    history = Window.partitionBy("product_category", "state_abbrev").orderBy("quarter")
    near = lambda column, step: F.when(F.lag("quarter", step).over(history) == F.col("quarter") - step, F.lag(column, step).over(history))
    judged = counts.select(
        "quarter",
        (F.col("above") & (F.col("n") > F.coalesce(near("n", 1), F.lit(0)))).alias("flagged"),
        F.coalesce(near("above", -1), F.lit(False)).alias("held"),
    )
    totals = judged.groupBy("quarter").agg(
        _rows().alias("markets"),
        F.count_if("held").alias("markets_held"),
        F.count_if("flagged").alias("flagged"),
        F.count_if(F.col("flagged") & F.col("held")).alias("flagged_held"),
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 3 months"))).alias("quarter_start"))
    numbered = days.withColumn("quarter", F.year("quarter_start") * 4 + F.quarter("quarter_start"))
    every = numbered.join(totals, "quarter", "left").fillna(0)
    lift = (F.col("flagged_held") / F.col("flagged")) / (F.col("markets_held") / F.col("markets"))
    columns = ["quarter_start", "markets", "markets_held", "flagged", "flagged_held"]
    return every.select(*columns, F.when((F.col("flagged") > 0) & (F.col("markets_held") > 0), lift).alias("lift"))
