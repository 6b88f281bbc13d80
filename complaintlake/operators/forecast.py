"""Forecast of monthly complaint counts per product category.

Each category's monthly history is zero-filled (months are generated per
category with ``sequence`` and ``explode``), a least-squares line is fitted
over the whole history with the built-in ``regr_slope`` and
``regr_intercept`` aggregates, and the next months are extrapolated. The
residual spread gives an approximate 80% band. Everything is an aggregation
over (category, month) counts, so it scales with the number of categories
and months, not with complaints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions import columns as C

# Two-sided 80% normal quantile for the forecast band.
BAND_Z = 1.2816


def monthly_history(star: DataFrame, last_month: dt.date) -> DataFrame:
    """Rows per non-NULL category and month, from the earliest month of any to the last one (0 when none)."""
    dated = star.where(F.col("year").isNotNull() & F.col("product_category").isNotNull())
    counts = dated.groupBy("product_category", C.month_index("year", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    last = last_month.year * 12 + last_month.month - 1
    counts = counts.where(F.col("m") <= last)
    first = counts.agg(F.min("m")).first()[0] or last
    grid = counts.select("product_category").distinct().select(
        "product_category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m")
    )
    return grid.join(counts, ["product_category", "m"], "left").select(
        "product_category", "m", F.coalesce("_n", F.lit(0)).cast("double").alias("y")
    )


def complaint_volume_forecast(star: DataFrame, as_of: dt.date, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months per category: trend forecast with an 80% band.

    The fit uses every complete month up to the as-of month; forecasts are
    never negative.
    """
    last = as_of.replace(day=1)
    history = monthly_history(star, last)
    fit = history.groupBy("product_category").agg(
        F.regr_slope("y", "m").alias("slope"), F.regr_intercept("y", "m").alias("intercept")
    )
    residual = history.join(fit, "product_category").select(
        "product_category", (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("m"))).alias("r")
    )
    spread = residual.groupBy("product_category").agg(F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"))
    last_index = last.year * 12 + last.month - 1
    ahead = fit.join(spread, "product_category").select(
        "*", F.explode(F.sequence(F.lit(last_index + 1), F.lit(last_index + horizon))).alias("m")
    )
    point = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("m"))
    return ahead.select(
        "product_category",
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        point.alias("forecast"),
        F.greatest(F.lit(0.0), point - F.lit(BAND_Z) * F.col("rmse")).alias("lower"),
        (point + F.lit(BAND_Z) * F.col("rmse")).alias("upper"),
        F.col("slope").alias("monthly_trend"),
    )


def forecast_backtest(enriched: DataFrame, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Forecasts of past quarters from what came before them, beside the actual counts and a naive forecast.

    The forecast of a month is the average month of the quarter before; the naive one repeats that quarter's last
    month. ``first`` and ``last`` are first days of quarters. One row for every category and month.
    """
    counts = enriched.where(F.col("date_received").isNotNull()).groupBy("product_category", F.trunc("date_received", "month").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    # A month's count is its own actual number and part of what the next quarter's months are forecast from.
    ahead = F.add_months(F.trunc("of", "quarter"), 3)
    months = F.concat(F.array("of"), F.transform(F.array(*map(F.lit, range(3))), lambda i: F.add_months(ahead, i)))
    parts = counts.select("product_category", "n", F.posexplode(months).alias("step", "month"), (F.month("of") % 3 == 0).alias("closes"))
    summed = parts.groupBy("product_category", "month").agg(
        F.sum(F.when(F.col("step") == 0, F.col("n"))).alias("actual"),
        F.sum(F.when((F.col("step") > 0) & F.col("closes"), F.col("n"))).alias("naive"),
        (F.sum(F.when(F.col("step") > 0, F.col("n"))) / 3).alias("forecast"),
    )
    calendar = F.sequence(F.lit(first), F.add_months(F.lit(last), 2), F.expr("interval 1 month"))
    grid = enriched.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, C.CATEGORIES))).alias("product_category"), calendar.alias("months"))
    return grid.select("product_category", F.explode("months").alias("month")).join(summed, ["product_category", "month"], "left").fillna(0)
