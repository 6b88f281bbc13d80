"""Column expressions shared by the complaint jobs.

Everything here is a built-in Spark expression, so the jobs that use it stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complaint id is an optionally signed run of ASCII digits, with surrounding
# white space allowed; it must also fit a long (checked by try_cast).
ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# The first ten characters of a feed date must look like yyyy-MM-dd.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Product category rules, tried in order; the first whose substring occurs in
# the lower-cased product wins, and anything else (NULL and '' included) is Other.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Lending", ("mortgage", "loan", "payday", "student", "vehicle")),
    ("Cards", ("credit card", "prepaid")),
    ("Banking", ("checking", "saving", "money transfer", "bank")),
    ("Debt", ("debt", "credit reporting", "credit repair")),
)
OTHER_CATEGORY = "Other"
CATEGORIES: tuple[str, ...] = tuple(label for label, _ in CATEGORY_RULES) + (OTHER_CATEGORY,)

# Economic periods of the calendar, both bounds inclusive, and the report labels
# (the dash is U+2013).
COVID_START, COVID_END = dt.date(2020, 3, 1), dt.date(2021, 6, 30)
RATE_HIKE_START, RATE_HIKE_END = dt.date(2022, 3, 1), dt.date(2023, 7, 31)
COVID_LABEL = "COVID Period (Mar 2020 – Jun 2021)"
RATE_HIKE_LABEL = "Rate Hike Period (Mar 2022 – Jul 2023)"
OTHER_PERIOD_LABEL = "Other Period"

# First day of the complaint calendar.
CALENDAR_START = dt.date(2020, 1, 1)
# Value that stands in for a missing sub-product or sub-issue in dimensions.
UNKNOWN = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_complaint_id(c: str | Column) -> Column:
    """The id as a long, or NULL when it is not a (trimmed) signed integer."""
    digits = F.regexp_extract(col(c), ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_day(c: str | Column) -> Column:
    """Date of the first 10 characters when they form a real yyyy-MM-dd day."""
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def yes_flag(c: str | Column) -> Column:
    """True only for 'yes' in any case, untrimmed; NULL and everything else is false."""
    return F.coalesce(F.lower(col(c)) == F.lit("yes"), F.lit(False))


def has_text(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''; white space counts as text."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def product_category(product: str | Column) -> Column:
    """Category of a product by the ordered, case-insensitive substring rules."""
    lowered = F.lower(col(product))
    expr = None
    for label, needles in CATEGORY_RULES:
        cond = None
        for needle in needles:
            hit = F.coalesce(lowered.contains(needle), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_CATEGORY)


def pct_half_up(k: str | Column, n: str | Column) -> Column:
    """100 * k / n rounded half up to one decimal from the exact fraction.

    Integer arithmetic avoids both float error (23 of 80 must give 28.8) and
    double rounding of decimals; the result is NULL when n is 0.
    """
    k, n = col(k).cast("long"), col(n).cast("long")
    tenths = F.call_function("div", k * F.lit(2000) + n, n * F.lit(2))
    return F.when(n > 0, tenths / F.lit(10.0))


def count_true(c: str | Column) -> Column:
    """Number of rows where the boolean column is true."""
    return F.count_if(F.coalesce(col(c), F.lit(False)))


def period_label(is_covid: str | Column, is_rate_hike: str | Column) -> Column:
    """Economic period label; COVID is tested first and NULL flags fall to Other."""
    return (
        F.when(F.coalesce(col(is_covid), F.lit(False)), COVID_LABEL)
        .when(F.coalesce(col(is_rate_hike), F.lit(False)), RATE_HIKE_LABEL)
        .otherwise(OTHER_PERIOD_LABEL)
    )


def month_label(year: str | Column, month: str | Column) -> Column:
    """yyyy-MM label of a year and month, NULL when either is NULL."""
    return F.concat(col(year).cast("string"), F.lit("-"), F.lpad(col(month).cast("string"), 2, "0"))


def week_start(day: str | Column) -> Column:
    """Monday starting the ISO week of a date."""
    return F.date_trunc("week", col(day)).cast("date")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return col(year) * F.lit(12) + col(month) - F.lit(1)


def date_key(day: str | Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col(day)
    return F.year(d) * F.lit(10000) + F.month(d) * F.lit(100) + F.dayofmonth(d)
