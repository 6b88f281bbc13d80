"""Fetching past days again and replacing them in the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlake.session import written
from complaintlake.sources import landing, versions
from complaintlake.sources.feed_source import unwrap_bodies

BACKFILL_SCHEMA = "fetch_day date, attempts int, rows_before bigint, rows_after bigint"


def backfill(spark: SparkSession, location: str, bodies: DataFrame, run_id: int) -> DataFrame:
    """Replaces the days of ``bodies`` (``feed_source.read_feed`` with ``keep_failures``) in the landing table at ``location``.

    All days are replaced in one commit, also those for which the feed has nothing any
    more. If one day's body is missing, nothing changes. Returns one row per day asked
    for: the requests it took (null if nothing changed) and its rows before and after.
    """
    bodies = written(bodies, "feed-bodies")  # asked for once
    fetched = bodies.selectExpr("fetch_day", "attempts", "body is null as failed").orderBy("fetch_day").collect()  # one row per day
    days = [r["fetch_day"] for r in fetched]
    failed = any(r["failed"] for r in fetched)
    stored = lambda: versions.latest_version(spark, location).content.get("days", {})
    before = stored()
    if not failed and days:
        landing.replace_days(spark, location, unwrap_bodies(bodies, run_id, max(days)), days)
    after = stored()
    rows = lambda content, day: content.get(day.isoformat(), {"rows": 0})["rows"]
    report = [(r["fetch_day"], None if failed else r["attempts"], rows(before, r["fetch_day"]), rows(after, r["fetch_day"])) for r in fetched]
    return spark.createDataFrame(report, BACKFILL_SCHEMA)

