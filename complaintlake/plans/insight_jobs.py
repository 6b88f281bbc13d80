"""Analytical jobs: company league tables, trends, rates per resident and alerts.

Each job reads the landing table (and the state lookup where rates need
populations), derives staged rows or the star and runs one report from
``operators.insights``. The ``*_SQL`` constants restate the results in SQL
for DuckDB; approximate reports have none and are tested against exact
brute-force answers instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators import insights as I
from complaintlake.operators import segments
from complaintlake.operators.audit import latest_stored_version
from complaintlake.plans.mart_jobs import AS_OF, CATEGORY_SQL, MART_WITH, enriched, staged, star
from complaintlake.plans.quality_jobs import LATEST_STORED_VERSION_CTES
from complaintlake.sources import tables

# Date range of the daily volume report.
RANGE_FIRST, RANGE_LAST = dt.date(2023, 1, 1), dt.date(2023, 3, 31)


def top_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_companies(star(spark, data_dir))


def company_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.company_scorecard(star(spark, data_dir))


def company_month_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.company_month_spikes(star(spark, data_dir))


def response_time_by_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.response_time_by_company(staged(spark, data_dir, keep=("date_sent_to_company",)))


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.signal_backtest(star(spark, data_dir), tables.state_regions(spark, data_dir))


def company_signature_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each company's customers complain about more than the market does."""
    return segments.company_signature_issues(staged(spark, data_dir))


def complaint_rise_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten segments that drove the rise of complaints in 2024."""
    return segments.rise_drivers(staged(spark, data_dir))


def money_at_stake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money consumers name in their narratives, per product category and state."""
    return segments.money_at_stake(latest_stored_version(tables.complaint_raw(spark, data_dir)))


def company_trend_slope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.company_trend_slope(star(spark, data_dir))


def category_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.category_monthly_trend(star(spark, data_dir))


def yoy_category_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.yoy_category_growth(star(spark, data_dir))


def complaints_per_100k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.complaints_per_100k(star(spark, data_dir), tables.state_regions(spark, data_dir))


def region_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.region_summary(star(spark, data_dir), tables.state_regions(spark, data_dir))


def states_above_national_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.states_above_national_average(star(spark, data_dir), tables.state_regions(spark, data_dir))


def weekly_state_category_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.weekly_state_category_heatmap(star(spark, data_dir))


def targeting_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.targeting_signal(star(spark, data_dir), tables.state_regions(spark, data_dir))


def threshold_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.threshold_alerts(star(spark, data_dir))


def rolling_28_day_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rolling_28_day_volume(star(spark, data_dir), AS_OF)


def monthly_volume_gapless_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.monthly_volume_gapless(star(spark, data_dir), AS_OF)


def date_range_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.date_range_volume(star(spark, data_dir), RANGE_FIRST, RANGE_LAST)


def period_category_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.period_category_comparison(star(spark, data_dir))


def approx_distinct_companies_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.approx_distinct_companies_by_month(star(spark, data_dir))


def submission_channel_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.submission_channel_mix(star(spark, data_dir))


def product_issue_top3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.product_issue_top3(staged(spark, data_dir))


def zip3_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.zip3_hotspots(staged(spark, data_dir))


def tag_group_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.tag_group_breakdown(enriched(spark, data_dir, keep=("tags",)))


def response_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with both dates parsed: days from receipt to forwarding, and the category."""
    rows = enriched(spark, data_dir, keep=("date_sent_to_company",))
    sent = C.parse_day("raw_date_sent_to_company")
    return rows.where(F.col("date_received").isNotNull() & sent.isNotNull()).select(
        "product_category", F.datediff(sent, F.col("date_received")).alias("lag")
    )


def response_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.response_lag_quantiles(response_lags(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the mart's common table expressions.
# ---------------------------------------------------------------------------


def _pct(k: str, n: str) -> str:
    return f"CASE WHEN ({n}) > 0 THEN CAST((2000 * ({k}) + ({n})) // (2 * ({n})) AS DOUBLE) / 10 END"


_TIMELY = "count(*) FILTER (WHERE timely_response)"
_DISPUTED = "count(*) FILTER (WHERE consumer_disputed)"

TOP_COMPANIES_SQL = MART_WITH + f"""
SELECT company_name, count(*) AS complaint_count, {_pct(_TIMELY, 'count(*)')} AS pct_timely,
       {_pct(_DISPUTED, 'count(*)')} AS pct_disputed
FROM star WHERE company_name IS NOT NULL GROUP BY company_name
ORDER BY complaint_count DESC, company_name LIMIT 25"""

COMPANY_SCORECARD_SQL = MART_WITH + f"""
SELECT company_name, count(*) AS complaints,
       {_pct(_TIMELY, 'count(*)')} AS timely_pct,
       {_pct(_DISPUTED, 'count(*)')} AS disputed_pct,
       {_pct("count(*) FILTER (WHERE company_response IN ('Closed with monetary relief', 'Closed with non-monetary relief', 'Closed with relief'))", 'count(*)')} AS relief_pct,
       {_pct("count(*) FILTER (WHERE has_narrative)", 'count(*)')} AS narrative_pct,
       count(*) FILTER (WHERE company_response = 'In progress') AS in_progress
FROM star WHERE company_name IS NOT NULL GROUP BY company_name"""

COMPANY_MONTH_SPIKES_SQL = MART_WITH + """,
m AS (SELECT company_name, year, month, count(*) AS complaint_count, year * 12 + month - 1 AS mi
      FROM star WHERE company_name IS NOT NULL AND year IS NOT NULL GROUP BY company_name, year, month),
t AS (SELECT *, CAST(coalesce(sum(complaint_count) OVER (PARTITION BY company_name ORDER BY mi
                 RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) / 6 AS trailing_avg FROM m)
SELECT company_name, year, month, complaint_count, trailing_avg FROM t
WHERE complaint_count >= 20 AND complaint_count >= 3 * trailing_avg"""

COMPANY_TREND_SLOPE_SQL = MART_WITH + """,
r AS (SELECT company_name, 2 * (CAST(date_diff('month', DATE '2025-07-01', full_date) AS BIGINT) + 1) - 13 AS w
      FROM star WHERE company_name IS NOT NULL AND full_date >= DATE '2025-07-01' AND full_date < DATE '2026-07-01'),
s AS (SELECT company_name, count(*) AS complaints, CAST(sum(w) AS DOUBLE) * 2 / 572 AS slope
      FROM r GROUP BY company_name HAVING count(*) >= 24)
SELECT company_name, complaints, slope,
       CASE WHEN slope < 0 THEN 'improving' WHEN slope > 0 THEN 'declining' ELSE 'flat' END AS trend
FROM s"""

CATEGORY_MONTHLY_TREND_SQL = MART_WITH + """,
m AS (SELECT product_category, year, month, count(*) AS complaint_count, year * 12 + month - 1 AS mi
      FROM star WHERE year IS NOT NULL GROUP BY product_category, year, month),
p AS (SELECT *, CAST(coalesce(sum(complaint_count) OVER (PARTITION BY product_category ORDER BY mi
                 RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prev_count FROM m)
SELECT product_category, year, month, complaint_count, prev_count, complaint_count - prev_count AS change FROM p"""

YOY_CATEGORY_GROWTH_SQL = MART_WITH + """,
y AS (SELECT product_category, year, count(*) AS complaint_count FROM star WHERE year IS NOT NULL
      GROUP BY product_category, year),
p AS (SELECT *, CAST(coalesce(sum(complaint_count) OVER (PARTITION BY product_category ORDER BY year
                 RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_count,
             sum(complaint_count) OVER (PARTITION BY year) AS year_total FROM y)
SELECT product_category, year, complaint_count, prior_count,
       CASE WHEN prior_count <> 0 THEN CAST(complaint_count - prior_count AS DOUBLE) * 100 / prior_count END AS growth_pct,
       CAST(complaint_count AS DOUBLE) * 100 / year_total AS share_pct
FROM p"""

COMPLAINTS_PER_100K_SQL = MART_WITH + """
SELECT s.state_abbrev, s.year, count(*) AS complaint_count, r.population,
       CAST(count(*) AS DOUBLE) * 100000 / r.population AS rate_per_100k
FROM star s JOIN state_regions r ON r.state_abbrev = s.state_abbrev
WHERE s.year IS NOT NULL GROUP BY s.state_abbrev, s.year, r.population"""

REGION_SUMMARY_SQL = MART_WITH + """,
c AS (SELECT region, count(*) AS complaint_count FROM star WHERE region IS NOT NULL GROUP BY region),
p AS (SELECT region, sum(population) AS population FROM state_regions GROUP BY region)
SELECT c.region, c.complaint_count, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population > 0 THEN CAST(c.complaint_count AS DOUBLE) * 100000 / p.population END AS rate_per_100k
FROM c LEFT JOIN p ON p.region = c.region"""

STATES_ABOVE_NATIONAL_AVERAGE_SQL = MART_WITH + """,
cs AS (SELECT s.product_category, s.state_abbrev, count(*) AS complaint_count, r.population
       FROM star s JOIN state_regions r ON r.state_abbrev = s.state_abbrev
       WHERE s.year = 2025 AND s.product_category IS NOT NULL
       GROUP BY s.product_category, s.state_abbrev, r.population),
n AS (SELECT product_category,
             CAST(sum(complaint_count) AS DOUBLE) * 100000 / (SELECT sum(population) FROM state_regions) AS national_rate
      FROM cs GROUP BY product_category),
j AS (SELECT cs.product_category, cs.state_abbrev, cs.complaint_count,
             CAST(cs.complaint_count AS DOUBLE) * 100000 / cs.population AS state_rate, n.national_rate
      FROM cs JOIN n ON n.product_category = cs.product_category)
SELECT product_category, state_abbrev, complaint_count, state_rate, national_rate, state_rate / national_rate AS ratio
FROM j WHERE state_rate > national_rate"""

WEEKLY_STATE_CATEGORY_HEATMAP_SQL = MART_WITH + """
SELECT CAST(date_trunc('week', full_date) AS DATE) AS week_start, state_abbrev, product_category,
       count(*) AS complaint_count
FROM star WHERE full_date IS NOT NULL GROUP BY 1, 2, 3"""

TARGETING_SIGNAL_SQL = MART_WITH + """,
cs AS (SELECT s.product_category, s.state_abbrev, r.population,
              count(*) FILTER (WHERE s.full_date >= DATE '2026-01-01' AND s.full_date < DATE '2026-04-01') AS q_count,
              count(*) FILTER (WHERE s.full_date >= DATE '2025-10-01' AND s.full_date < DATE '2026-01-01') AS prev_count
       FROM star s JOIN state_regions r ON r.state_abbrev = s.state_abbrev
       WHERE s.product_category IS NOT NULL AND s.full_date >= DATE '2025-10-01' AND s.full_date < DATE '2026-04-01'
       GROUP BY s.product_category, s.state_abbrev, r.population),
n AS (SELECT product_category,
             CAST(sum(q_count) AS DOUBLE) * 100000 / (SELECT sum(population) FROM state_regions) AS national_rate
      FROM cs GROUP BY product_category),
j AS (SELECT cs.*, CAST(cs.q_count AS DOUBLE) * 100000 / cs.population AS state_rate, n.national_rate
      FROM cs JOIN n ON n.product_category = cs.product_category)
SELECT product_category, state_abbrev, q_count, prev_count, state_rate, national_rate FROM j
WHERE state_abbrev IN ('CA', 'TX', 'FL', 'GA', 'NY') AND state_rate > national_rate AND q_count > prev_count"""

THRESHOLD_ALERTS_SQL = MART_WITH + """,
w AS (SELECT product_category, state_abbrev, CAST(date_trunc('week', full_date) AS DATE) AS week_start, count(*) AS complaint_count
      FROM star WHERE full_date IS NOT NULL AND product_category IS NOT NULL AND state_abbrev IS NOT NULL
      GROUP BY 1, 2, 3),
t AS (SELECT *, CAST(coalesce(sum(complaint_count) OVER (PARTITION BY product_category, state_abbrev
                 ORDER BY date_diff('day', DATE '1970-01-05', week_start) // 7
                 RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) / 8 AS trailing_avg FROM w)
SELECT product_category, state_abbrev, week_start, complaint_count, trailing_avg FROM t
WHERE week_start BETWEEN DATE '2026-01-05' AND DATE '2026-06-29'
  AND complaint_count >= 5 AND complaint_count >= 2 * trailing_avg"""

ROLLING_28_DAY_VOLUME_SQL = MART_WITH + """,
cats AS (SELECT DISTINCT product_category FROM star WHERE full_date IS NOT NULL),
days AS (SELECT CAST(generate_series AS DATE) AS day
         FROM generate_series(DATE '2020-01-01', DATE '2026-06-30', INTERVAL 1 DAY)),
daily AS (SELECT product_category, full_date AS day, count(*) AS c FROM star WHERE full_date IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT cats.product_category, days.day, coalesce(daily.c, 0) AS day_count
         FROM cats CROSS JOIN days
         LEFT JOIN daily ON daily.product_category IS NOT DISTINCT FROM cats.product_category AND daily.day = days.day)
SELECT product_category, day, CAST(day_count AS BIGINT) AS day_count,
       CAST(sum(day_count) OVER (PARTITION BY product_category ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28
FROM grid"""

MONTHLY_VOLUME_GAPLESS_SQL = MART_WITH + """,
months AS (SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
           FROM (SELECT generate_series AS m FROM generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))),
c AS (SELECT year, month, count(*) AS n FROM star WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT months.year, months.month, CAST(coalesce(c.n, 0) AS BIGINT) AS complaint_count,
       CAST(months.year AS VARCHAR) || '-' || lpad(CAST(months.month AS VARCHAR), 2, '0') AS period
FROM months LEFT JOIN c ON c.year = months.year AND c.month = months.month"""

DATE_RANGE_VOLUME_SQL = MART_WITH + """,
days AS (SELECT CAST(generate_series AS DATE) AS day
         FROM generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)),
c AS (SELECT full_date AS day, count(*) AS n, count(*) FILTER (WHERE timely_response) AS t
      FROM star WHERE full_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY 1)
SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS complaint_count, CAST(coalesce(c.t, 0) AS BIGINT) AS timely_count
FROM days LEFT JOIN c ON c.day = days.day"""

PERIOD_CATEGORY_COMPARISON_SQL = MART_WITH + f""",
p AS (SELECT CASE WHEN is_covid_period THEN 'COVID Period (Mar 2020 – Jun 2021)'
                  WHEN is_rate_hike_period THEN 'Rate Hike Period (Mar 2022 – Jul 2023)'
                  ELSE 'Other Period' END AS period, product_category, count(*) AS complaint_count
      FROM star GROUP BY 1, 2)
SELECT period, product_category, complaint_count,
       {_pct('complaint_count', 'sum(complaint_count) OVER (PARTITION BY period)')} AS share_pct
FROM p"""

SUBMISSION_CHANNEL_MIX_SQL = MART_WITH + f""",
c AS (SELECT year, submitted_via, count(*) AS complaint_count FROM star WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, submitted_via, complaint_count,
       {_pct('complaint_count', 'sum(complaint_count) OVER (PARTITION BY year)')} AS share_pct
FROM c"""

PRODUCT_ISSUE_TOP3_SQL = MART_WITH + """,
c AS (SELECT product, issue, count(*) AS complaint_count FROM stg
      WHERE product IS NOT NULL AND issue IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY complaint_count DESC, issue) AS INTEGER) AS rank FROM c)
SELECT product, rank, issue, complaint_count FROM r WHERE rank <= 3"""

ZIP3_HOTSPOTS_SQL = MART_WITH + """,
c AS (SELECT state, left(zip_code, 3) AS zip3, count(*) AS complaint_count FROM stg
      WHERE state IS NOT NULL AND regexp_matches(zip_code, '^[0-9]{3}') GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY complaint_count DESC, zip3) AS INTEGER) AS rank FROM c)
SELECT state, rank, zip3, complaint_count FROM r WHERE rank <= 5"""

TAG_GROUP_BREAKDOWN_SQL = MART_WITH + f""",
t AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(raw_tags, ','), lambda x: trim(x)),
                                               lambda x: x IN ('Older American', 'Servicemember')))) AS tag,
             {CATEGORY_SQL} AS product_category,
             timely_response, consumer_disputed
      FROM stg_all WHERE complaint_id IS NOT NULL)
SELECT tag, product_category, count(*) AS complaint_count,
       {_pct(_TIMELY, 'count(*)')} AS pct_timely, {_pct(_DISPUTED, 'count(*)')} AS pct_disputed
FROM t GROUP BY tag, product_category"""

RESPONSE_TIME_BY_COMPANY_SQL = """
WITH parsed AS (
  SELECT company, CASE WHEN regexp_full_match(left(date_received, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(left(date_received, 10) AS DATE) END AS received,
         CASE WHEN regexp_full_match(left(date_sent_to_company, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(left(date_sent_to_company, 10) AS DATE) END AS sent
  FROM complaint_raw WHERE TRY_CAST(NULLIF(regexp_extract(complaint_id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) IS NOT NULL AND company IS NOT NULL
),
ranked AS (
  SELECT company, CAST(sent - received AS INTEGER) AS days, row_number() OVER (PARTITION BY company ORDER BY sent - received) AS place,
         count(*) OVER (PARTITION BY company) AS n
  FROM parsed WHERE received IS NOT NULL AND sent IS NOT NULL
)
SELECT company, n AS complaints, max(days) FILTER (WHERE place = (n + 1) // 2) AS median_days, max(days) FILTER (WHERE place = (9 * n + 9) // 10) AS p90_days
FROM ranked GROUP BY company, n"""

SIGNAL_BACKTEST_SQL = MART_WITH + """,
quarters AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-04-01', INTERVAL 3 MONTH)) AS DATE) AS q),
market AS (SELECT product_category, s.state_abbrev, population FROM (SELECT DISTINCT product_category FROM star WHERE product_category IS NOT NULL), state_regions s),
n AS (
  SELECT q, m.product_category, m.state_abbrev, any_value(population) AS population, count(f.complaint_id) AS n
  FROM quarters CROSS JOIN market m
  LEFT JOIN star f ON f.product_category = m.product_category AND f.state_abbrev = m.state_abbrev AND date_trunc('quarter', f.full_date) = q
  GROUP BY ALL
),
rated AS (
  SELECT *, CAST(n AS HUGEINT) * (SELECT sum(population) FROM state_regions) > CAST(sum(n) OVER (PARTITION BY q, product_category) AS HUGEINT) * population AS above,
  FROM n
),
judged AS (
  SELECT q, n, above AND n > lag(n) OVER w AS flagged, coalesce(lead(above) OVER w, false) AS held
  FROM rated WINDOW w AS (PARTITION BY product_category, state_abbrev ORDER BY q)
),
totals AS (
  SELECT q, count(*) FILTER (WHERE n > 0) AS markets, count(*) FILTER (WHERE n > 0 AND held) AS markets_held,
         count(*) FILTER (WHERE flagged) AS flagged, count(*) FILTER (WHERE flagged AND held) AS flagged_held
  FROM judged GROUP BY q
)
SELECT q AS quarter_start, coalesce(markets, 0) AS markets, coalesce(markets_held, 0) AS markets_held, coalesce(flagged, 0) AS flagged, coalesce(flagged_held, 0) AS flagged_held,
       CASE WHEN flagged > 0 AND markets_held > 0 THEN (flagged_held / flagged) / (markets_held / markets) END AS lift
FROM quarters LEFT JOIN totals USING (q) WHERE q BETWEEN DATE '2020-04-01' AND DATE '2026-01-01'"""


COMPANY_SIGNATURE_ISSUES_SQL = MART_WITH + """,
known AS (SELECT company, product, issue FROM stg WHERE company IS NOT NULL AND product IS NOT NULL AND issue IS NOT NULL),
n AS (SELECT company, product, issue, count(*) AS n FROM known GROUP BY ALL),
shares AS (
  SELECT *, sum(n) OVER (PARTITION BY company, product) AS c, sum(n) OVER (PARTITION BY product, issue) AS i, sum(n) OVER (PARTITION BY product) AS p FROM n
)
SELECT company, product, issue, n AS complaint_count, n / c AS company_share, i / p AS market_share, (n / c) / (i / p) AS lift
FROM shares WHERE n >= 10 AND n * p > c * i"""

MONEY_AT_STAKE_SQL = LATEST_STORED_VERSION_CTES + r""",
told AS (
  SELECT """ + CATEGORY_SQL + r""" AS product_category, state,
         list_max(list_transform(regexp_extract_all(consumer_complaint_narrative, '\$(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{2})?'), lambda x: CAST(translate(x, '$,', '') AS DOUBLE))) AS amount
  FROM ranked WHERE rn = 1 AND has_narrative
)
SELECT product_category, state, count(*) AS narratives, count(amount) AS with_amount,
       list_sort(list(amount) FILTER (WHERE amount IS NOT NULL))[(count(amount) + 1) // 2] AS median_amount,
       list_sort(list(amount) FILTER (WHERE amount IS NOT NULL))[(9 * count(amount) + 9) // 10] AS p90_amount
FROM told GROUP BY ALL HAVING count(amount) > 0"""
