"""Jobs of the daily load: feed validation, the landing table's window replacement and run history.

``complaint_feed_replay_job`` is the daily load applied to every June run:
it copies the stored landing table into a fresh one (partitioned
by ``fetch_day``), applies the runs in ascending id and returns the table.
``daily_refresh_job`` continues with the mart rebuild and the data checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators import feed_history as H
from complaintlake.plans.mart import update_mart
from complaintlake.plans.mart_jobs import AS_OF
from complaintlake.plans.quality_jobs import checked_refresh
from complaintlake.session import new_workspace, written
from complaintlake.sources import current, feed, landing, tables

# Day the next-load window is computed for, and the first day of the June runs.
NEXT_LOAD_AS_OF = dt.date(2026, 6, 1)
FEED_MONTH_START = dt.date(2026, 6, 1)
# The run previewed by the store diff.
PREVIEW_RUN_ID = 2026060101
# The run that the rollback takes back.
BAD_RUN_ID = 2026061401


def replayed_landing(spark: SparkSession, stored: DataFrame | None, lines: DataFrame) -> str:
    """The folder of a new landing table that holds ``stored`` with every run of ``lines`` applied."""
    location = new_workspace(spark, "landing")
    if stored is not None:
        landing.copy_into_landing(spark, location, stored)
    landing.apply_feed(spark, location, lines)
    return location


def feed_normalize_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.normalize_records(tables.feed_hits(spark, data_dir))


def feed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not usable hits, written to their own table and returned."""
    path = f"{new_workspace(spark, 'quarantine')}/feed_quarantine"
    feed.quarantine(tables.feed_hits(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_run_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_audit(tables.feed_hits(spark, data_dir))


def next_load_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_window(tables.complaint_raw(spark, data_dir), NEXT_LOAD_AS_OF)


def complaint_feed_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_frame(spark, replayed_landing(spark, tables.complaint_raw(spark, data_dir), tables.feed_hits(spark, data_dir)))


def complaint_initial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_frame(spark, replayed_landing(spark, None, tables.feed_hits(spark, data_dir)))


def landing_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed landing table after one of its runs turned out to be bad and was undone."""
    lines = tables.feed_hits(spark, data_dir)
    location = replayed_landing(spark, tables.complaint_raw(spark, data_dir), lines)
    landing.undo_run(spark, location, BAD_RUN_ID, lines)
    return landing.landing_frame(spark, location)


def feed_store_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one run would change in the stored table, per complaint id in its window."""
    stored = tables.complaint_raw(spark, data_dir)
    lines = tables.feed_hits(spark, data_dir).where(F.col("run_id") == PREVIEW_RUN_ID)
    run_day = lines.agg(F.min("run_day")).first()[0]
    window = landing.load_window(stored, run_day).first()
    in_window = F.col("fetch_day").between(F.lit(window["load_start"]), F.lit(window["load_end"]))
    old_rows = stored.where(in_window)
    new_rows = feed.normalize_records(lines).where(in_window)
    return H.store_diff(old_rows, new_rows)


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.late_arrivals(feed.valid_run_records(tables.feed_hits(spark, data_dir)), FEED_MONTH_START)


def recent_days_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many complaints each recent day will have once late ones have arrived."""
    return H.nowcast(feed.valid_run_records(tables.feed_hits(spark, data_dir)), FEED_MONTH_START)


def complaint_revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.revision_history(feed.valid_run_records(tables.feed_hits(spark, data_dir)))


def withdrawn_complaints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the valid runs returned that the replayed landing table no longer holds.

    The final table is the replay plan's DataFrame (untouched stored days plus
    the chosen lines); nothing needs to be written to find the missing ids.
    """
    stored, lines = tables.complaint_raw(spark, data_dir), tables.feed_hits(spark, data_dir)
    _, touched, records = landing.plan_feed(landing.day_stats(stored), written(feed.read_lines(lines), "feed-records"))
    return H.withdrawn(records, landing.replay(stored, records, touched))


def load_run_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed run: whether the daily load applies it and the day window it replaces.

    These are the rows the loader records in its ledger when it applies the
    runs to the stored table; planning them needs only per-day summaries.
    """
    stored, lines = tables.complaint_raw(spark, data_dir), tables.feed_hits(spark, data_dir)
    windows, _, _ = landing.plan_feed(landing.day_stats(stored), written(feed.read_lines(lines), "feed-records"))
    return spark.createDataFrame(
        [(w.run_id, w.run_day, w.status, w.load_start, w.load_end) for w in windows], landing.LEDGER_SCHEMA
    )


def feed_repeated_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.repeated_hits(feed.normalize_records(tables.feed_hits(spark, data_dir), extra=("payload",)))


def feed_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types of the feed, also those that the loader drops or blanks."""
    known = [feed.feed_field(c) for c in tables.LANDING_TEXT_COLUMNS]
    return H.schema_drift(feed.parsed_lines(tables.feed_hits(spark, data_dir)), known)


CURRENT_COLUMNS: tuple[str, ...] = (
    ("complaint_id",)
    + tuple(c for c in tables.LANDING_TEXT_COLUMNS if c != "complaint_id")
    + ("fetch_day", "updated_at")
)


def current_complaints(spark: SparkSession, data_dir: str) -> str:
    """The folder of a table of current complaints that starts as the stored rows and then takes in the valid feed lines."""
    location = new_workspace(spark, "current")
    stored, records = tables.complaint_raw(spark, data_dir), tables.feed_hits(spark, data_dir)
    current.merge_versions(spark, location, H.stored_candidates(stored))
    current.merge_versions(spark, location, H.feed_candidates(feed.valid_run_records(records)))
    return location


def complaint_current_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per complaint, the latest version winning."""
    return current.current_frame(spark, current_complaints(spark, data_dir)).select(*CURRENT_COLUMNS)


def overdue_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with unanswered complaints, and how many of these are past their time."""
    return H.overdue_responses(current.current_frame(spark, current_complaints(spark, data_dir)), AS_OF)


def mart_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the mart has followed the landing table through the feed runs, keys kept."""
    regions = tables.state_regions(spark, data_dir)
    store, mart = new_workspace(spark, "landing"), new_workspace(spark, "mart")
    landing.copy_into_landing(spark, store, tables.complaint_raw(spark, data_dir))
    update_mart(spark, store, regions, AS_OF, mart)
    landing.apply_feed(spark, store, tables.feed_hits(spark, data_dir))
    return update_mart(spark, store, regions, AS_OF, mart).fact


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the June runs, quarantines bad lines, rebuilds the mart and runs the checks."""
    lines = tables.feed_hits(spark, data_dir)
    location = replayed_landing(spark, tables.complaint_raw(spark, data_dir), lines)
    workspace = new_workspace(spark, "daily")
    feed.quarantine(lines).write.mode("overwrite").parquet(f"{workspace}/feed_quarantine")
    return checked_refresh(spark, landing.landing_frame(spark, location), tables.state_regions(spark, data_dir), workspace)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions) for the feed jobs that SQL can state.
# ---------------------------------------------------------------------------


def _field_sql(field: str) -> str:
    path = f"'$._source.{field}'"
    kind = f"json_type(payload, {path})"
    text = f"CAST(json_extract(payload, {path}) AS VARCHAR)"
    return (
        f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN '' "
        f"WHEN {kind} = 'VARCHAR' THEN json_extract_string(payload, {path}) "
        f"WHEN {kind} = 'BOOLEAN' THEN CASE WHEN json_extract_string(payload, {path}) = 'true' THEN 'true' ELSE '' END "
        f"WHEN {kind} IN ('ARRAY', 'OBJECT') THEN CASE WHEN {text} IN ('[]', '{{}}') THEN '' ELSE {text} END "
        f"WHEN TRY_CAST(json_extract_string(payload, {path}) AS DOUBLE) = 0 THEN '' "
        f"ELSE {text} END"
    )


_TEXT_COLUMNS = ", ".join(tables.LANDING_TEXT_COLUMNS)
_TRIMMED = r"regexp_replace(complaint_id, '^\s+|\s+$', '', 'g')"
_PARSED_DAY = (
    "CASE WHEN regexp_full_match(left(date_received, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(left(date_received, 10) AS DATE) END"
)

FEED_WITH = (
    r"""WITH checked AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_status'
                 WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
                 WHEN NOT json_valid(payload) THEN 'malformed'
                 WHEN json_type(payload) <> 'OBJECT' OR coalesce(json_type(payload, '$._source'), '') <> 'OBJECT'
                 THEN 'no_source' END AS reason
  FROM feed_hits
),
recs AS (
  SELECT line_id, run_id, run_day, fetch_day, fetched_at, payload, """
    + ", ".join(f"{_field_sql(feed.feed_field(c))} AS {c}" for c in tables.LANDING_TEXT_COLUMNS)
    + """
  FROM checked WHERE reason IS NULL
),
run_checks AS (SELECT run_id, count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM checked GROUP BY run_id),
valid_recs AS (SELECT recs.* FROM recs JOIN run_checks USING (run_id) WHERE bad = 0)
"""
)

FEED_NORMALIZE_RECORDS_SQL = FEED_WITH + f"SELECT line_id, run_id, fetch_day, {_TEXT_COLUMNS} FROM recs"

FEED_QUARANTINE_SQL = FEED_WITH + "SELECT line_id, run_id, fetch_day, http_status, reason FROM checked WHERE reason IS NOT NULL"

FEED_RUN_AUDIT_SQL = FEED_WITH + """
SELECT c.run_id, min(c.run_day) AS run_day, count(*) AS lines,
       count(*) FILTER (WHERE c.reason IS NOT NULL) AS bad_lines, count(*) FILTER (WHERE c.reason IS NULL) AS hits,
       count(DISTINCT r.complaint_id) AS distinct_ids, min(c.fetch_day) AS first_fetch_day,
       max(c.fetch_day) AS last_fetch_day, min(c.fetched_at) AS started_at, max(c.fetched_at) AS ended_at,
       CASE WHEN count(*) FILTER (WHERE c.reason IS NOT NULL) = 0 THEN 'applied' ELSE 'rejected' END AS status
FROM checked c LEFT JOIN recs r ON r.line_id = c.line_id
GROUP BY c.run_id"""

NEXT_LOAD_WINDOW_SQL = f"""
SELECT CAST(coalesce(max({_PARSED_DAY}) - 7, DATE '2020-01-01') AS DATE) AS load_start, DATE '2026-06-01' AS load_end
FROM complaint_raw"""

FEED_REPEATED_HITS_SQL = FEED_WITH + f"""
SELECT run_id, {_TRIMMED} AS complaint_id, count(*) AS lines, min(payload) = max(payload) AS identical
FROM recs GROUP BY 1, 2 HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = FEED_WITH + f""",
ids AS (SELECT {_TRIMMED} AS cid, run_id, run_day, fetch_day FROM valid_recs),
f AS (SELECT cid, min(run_id) AS first_run FROM ids GROUP BY cid),
g AS (SELECT f.cid, min(ids.run_day) AS first_run_day, min(ids.fetch_day) AS first_fetch_day
      FROM f JOIN ids ON ids.cid = f.cid AND ids.run_id = f.first_run GROUP BY f.cid)
SELECT CAST(date_diff('day', first_fetch_day, first_run_day) AS INTEGER) AS lag_days, count(*) AS complaints
FROM g WHERE first_fetch_day >= DATE '2026-06-01' GROUP BY 1"""

RECENT_DAYS_NOWCAST_SQL = FEED_WITH + f""",
ids AS (SELECT {_TRIMMED} AS cid, run_id, run_day, fetch_day FROM valid_recs),
runs AS (SELECT cid, min(run_id) AS run_id FROM ids GROUP BY cid),
seen AS (SELECT cid, min(fetch_day) AS day, min(run_day) - min(fetch_day) AS lag FROM ids JOIN runs USING (cid, run_id) GROUP BY cid),
latest AS (SELECT max(run_day) AS t FROM ids),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-06-01', t, INTERVAL 1 DAY)) AS DATE) AS day, t FROM latest),
growth AS (
  SELECT k, CASE WHEN count(*) FILTER (WHERE lag <= k - 1) > 0 THEN count(*) FILTER (WHERE lag <= k) / count(*) FILTER (WHERE lag <= k - 1) ELSE 1 END AS g
  FROM (SELECT t - day AS k, t FROM days WHERE t > day) LEFT JOIN seen ON seen.day BETWEEN DATE '2026-06-01' AND t - CAST(k AS INTEGER) GROUP BY k
)
SELECT day, (SELECT count(*) FROM seen WHERE seen.day = days.day) AS complaints,
       (SELECT count(*) FROM seen WHERE seen.day = days.day) * coalesce((SELECT product(g) FROM growth WHERE k > t - days.day), 1) AS expected
FROM days"""

COMPLAINT_REVISION_HISTORY_SQL = FEED_WITH + f""",
pr AS (SELECT {_TRIMMED} AS cid, run_id, arg_max(company_response_to_consumer, line_id) AS resp
       FROM valid_recs GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(run_id) OVER w IS NULL OR NOT (lag(resp) OVER w IS NOT DISTINCT FROM resp)
                     THEN 1 ELSE 0 END AS chg
      FROM pr WINDOW w AS (PARTITION BY cid ORDER BY run_id)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY cid ORDER BY run_id) AS seg FROM s)
SELECT cid AS complaint_id, any_value(resp) AS company_response, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(*) AS runs
FROM g GROUP BY cid, seg"""

FEED_STORE_DIFF_SQL = FEED_WITH + f""",
win AS (SELECT CAST(coalesce(max({_PARSED_DAY}) - 7, DATE '2020-01-01') AS DATE) AS s,
               (SELECT min(run_day) FROM feed_hits WHERE run_id = 2026060101) AS e
        FROM complaint_raw),
t AS (SELECT {_TEXT_COLUMNS}, fetch_day, 1 AS o, 0 AS n FROM complaint_raw, win WHERE fetch_day BETWEEN win.s AND win.e
      UNION ALL
      SELECT {_TEXT_COLUMNS}, fetch_day, 0, 1 FROM recs, win
      WHERE run_id = 2026060101 AND fetch_day BETWEEN win.s AND win.e),
v AS (SELECT complaint_id, sum(o) AS so, sum(n) AS sn FROM t GROUP BY {_TEXT_COLUMNS}, fetch_day),
d AS (SELECT complaint_id, CAST(sum(so) AS BIGINT) AS old_rows, CAST(sum(sn) AS BIGINT) AS new_rows,
             max(CASE WHEN so <> sn THEN 1 ELSE 0 END) AS differs FROM v GROUP BY complaint_id)
SELECT complaint_id, old_rows, new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
            WHEN differs = 0 THEN 'unchanged' ELSE 'changed' END AS change
FROM d"""

_RANK_COLUMNS = ", ".join(f"{c} DESC NULLS LAST" for c in tables.LANDING_TEXT_COLUMNS)
_CURRENT_OUT = ", ".join(c for c in tables.LANDING_TEXT_COLUMNS if c != "complaint_id")

COMPLAINT_CURRENT_UPSERT_SQL = FEED_WITH + f""",
cand AS (
  SELECT {_TRIMMED} AS cid, loaded_at AS t, 0 AS src, CAST(NULL AS BIGINT) AS lid, {_TEXT_COLUMNS}, fetch_day
  FROM complaint_raw
  UNION ALL
  SELECT {_TRIMMED}, fetched_at, 1, line_id, {_TEXT_COLUMNS}, fetch_day FROM valid_recs
),
keyed AS (SELECT *, TRY_CAST(cid AS BIGINT) AS k FROM cand WHERE regexp_full_match(cid, '[0-9]+')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY t DESC, src DESC, lid DESC NULLS LAST, {_RANK_COLUMNS}) AS rn
           FROM keyed WHERE k IS NOT NULL)
SELECT k AS complaint_id, {_CURRENT_OUT}, fetch_day, t AS updated_at FROM ranked WHERE rn = 1"""

OVERDUE_RESPONSES_SQL = f"""
WITH current AS ({COMPLAINT_CURRENT_UPSERT_SQL}),
open AS (
  SELECT company, CASE WHEN regexp_full_match(left(date_sent_to_company, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN TRY_CAST(left(date_sent_to_company, 10) AS DATE) END AS sent
  FROM current WHERE company_response_to_consumer = 'In progress'
)
SELECT company, count(*) AS open_complaints, count(*) FILTER (WHERE sent < DATE '2026-06-15') AS overdue,
       count(*) FILTER (WHERE sent IS NULL) AS undated, min(sent) AS oldest_sent
FROM open GROUP BY company"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH recs AS (
  SELECT run_id, json_extract(payload, '$._source') AS source FROM feed_hits
  WHERE json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END, '$._source') = 'OBJECT'
),
fields AS (SELECT DISTINCT unnest(json_keys(source)) AS field FROM recs UNION SELECT unnest({[feed.feed_field(c) for c in tables.LANDING_TEXT_COLUMNS]})),
kinds AS (SELECT field, run_id, json_type(source, '$."' || field || '"') AS kind FROM recs, fields)
SELECT field, CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
                   ELSE 'number' END AS json_type,
       count(*) AS lines, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       field IN {tuple(feed.feed_field(c) for c in tables.LANDING_TEXT_COLUMNS)} AS landed
FROM kinds GROUP BY ALL"""
