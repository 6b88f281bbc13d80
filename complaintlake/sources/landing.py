"""The landing table and its incremental load from feed runs.

The landing table keeps the 18 complaint columns as text, partitioned by the
requested day (``fetch_day``), plus ``loaded_at``. A valid feed run replaces
a reload window of days: from ``lookback_days`` before the latest stored
``date_received`` (or the initial day when nothing parses) through the run's
day, so late, revised and withdrawn complaints are all reflected.

Applying runs is split into a control plane and a data plane. Planning reads
only per-day summaries (one row per stored day and one per run and day: the
latest parsed date), which grow with the calendar, not with the data, and
walks the runs in order to find every window and, for each touched day, the
run whose lines end up there. The data plane is then one Spark job that writes
the chosen lines to new folders, one for each day.

One manifest (see ``versions``) names the folder of every day, its summary and
the runs handled so far. So new and emptied days, summaries and the list of runs
change together or not at all, a load never rescans the table for its high-water
mark, and a rerun skips what was applied. Earlier manifests let a bad run be undone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.keys import fits_broadcast
from complaintlake.session import session_conf
from complaintlake.sources import feed, versions
from complaintlake.sources.tables import LANDING_SCHEMA, LANDING_TEXT_COLUMNS

LANDING_COLUMNS: tuple[str, ...] = LANDING_TEXT_COLUMNS + ("fetch_day", "loaded_at")
LOOKBACK_DAYS = 7
# Days are listed by one task each unless this setting bounds the tasks.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LEDGER_SCHEMA = "run_id bigint, run_day date, status string, load_start date, load_end date"


@dataclass(frozen=True)
class RunWindow:
    """The inclusive day window one run replaced (or why it did not)."""

    run_id: int
    run_day: dt.date
    status: str
    load_start: dt.date | None = None
    load_end: dt.date | None = None


def load_window(
    landing: DataFrame,
    as_of: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    initial: dt.date = C.CALENDAR_START,
) -> DataFrame:
    """One row: the inclusive window the next load must fetch.

    The start is the latest parsed ``date_received`` (text that is not a real
    yyyy-MM-dd day is ignored) minus ``lookback_days``, or ``initial`` when
    no row has such a date; the end is ``as_of``.
    """
    latest = landing.agg(F.max(C.parse_day("date_received")).alias("_latest"))
    return latest.select(
        F.coalesce(F.date_sub("_latest", lookback_days), F.lit(initial)).alias("load_start"),
        F.lit(as_of).alias("load_end"),
    )


def day_high_water(rows: DataFrame, by: Iterable[str] = ("fetch_day",)) -> DataFrame:
    """Latest parsed ``date_received`` per group (NULL when none parses)."""
    return rows.groupBy(*by).agg(F.max(C.parse_day("date_received")).alias("max_date"))


def plan_runs(
    stored_days: dict[dt.date, dt.date | None],
    runs: list[tuple[int, dt.date, bool]],
    run_days: dict[int, dict[dt.date, dt.date | None]],
    lookback_days: int = LOOKBACK_DAYS,
    initial: dt.date = C.CALENDAR_START,
) -> tuple[list[RunWindow], dict[dt.date, int | None], dict[dt.date, dt.date | None]]:
    """Walks the runs in ascending id over per-day summaries.

    ``stored_days`` maps each stored day to its latest parsed date,
    ``runs`` lists (run id, run day, valid) and ``run_days`` maps a valid
    run to its lines' days and latest dates. Returns each run's window;
    for every day a window touched, the run whose lines the day ends with
    (None when it ends empty; untouched days keep their stored rows); and
    the per-day summaries of the table after all runs.
    """
    current: dict[dt.date, tuple[int | None, dt.date | None]] = {d: (None, m) for d, m in stored_days.items()}
    touched: dict[dt.date, int | None] = {}
    windows: list[RunWindow] = []
    for run_id, run_day, valid in sorted(runs):
        if not valid:
            windows.append(RunWindow(run_id, run_day, "rejected"))
            continue
        dates = [m for _, m in current.values() if m is not None]
        start = max(dates) - dt.timedelta(days=lookback_days) if dates else initial
        end = run_day
        for day in [d for d in current if start <= d <= end]:
            del current[day]
            touched[day] = None
        for day, latest in run_days.get(run_id, {}).items():
            if start <= day <= end:
                current[day] = (run_id, latest)
                touched[day] = run_id
        windows.append(RunWindow(run_id, run_day, "applied", start, end))
    return windows, touched, {day: latest for day, (_, latest) in current.items()}


def _landing_rows(records: DataFrame) -> DataFrame:
    return records.select(*LANDING_TEXT_COLUMNS, "fetch_day", F.col("fetched_at").alias("loaded_at"))


def replacement_rows(records: DataFrame, touched: dict[dt.date, int | None]) -> DataFrame:
    """The lines each touched day ends with, as landing rows."""
    spark = records.sparkSession
    chosen = spark.createDataFrame(
        [(day, run_id) for day, run_id in touched.items() if run_id is not None],
        "fetch_day date, run_id bigint",
    )
    side = F.broadcast(chosen) if fits_broadcast(chosen) else chosen
    return _landing_rows(records.join(side, ["run_id", "fetch_day"], "left_semi"))


def replay(stored: DataFrame, records: DataFrame, touched: dict[dt.date, int | None]) -> DataFrame:
    """The table after the planned runs, without writing: untouched stored days plus the chosen lines."""
    spark = stored.sparkSession
    days = spark.createDataFrame([(d,) for d in touched], "fetch_day date")
    side = F.broadcast(days) if fits_broadcast(days) else days
    kept = stored.select(*LANDING_COLUMNS).join(side, "fetch_day", "left_anti").select(*LANDING_COLUMNS)
    return kept.unionByName(replacement_rows(records, touched))


def day_stats(rows: DataFrame) -> dict[dt.date, dt.date | None]:
    """Latest parsed ``date_received`` per stored day (one entry per day, small)."""
    return {r["fetch_day"]: r["max_date"] for r in day_high_water(rows).collect()}


def stored_days(content: dict) -> dict[dt.date, dt.date | None]:
    """The latest parsed ``date_received`` of every day that a manifest names."""
    return {dt.date.fromisoformat(day): d["latest"] and dt.date.fromisoformat(d["latest"]) for day, d in content.get("days", {}).items()}


def write_days(spark: SparkSession, location: str, rows: DataFrame) -> dict[str, dict]:
    """Writes landing rows to new folders, one for each day, and returns the days' manifest entries.

    Adaptive execution splits a day that is too large for one task, so it gets
    several files. The summaries come from the columns just written. ``fetch_day`` must not be null.
    """
    load = f"load={uuid.uuid4().hex[:12]}"
    folder = f"{location.rstrip('/')}/days/{load}"
    gathered = rows.select(*LANDING_COLUMNS).hint("rebalance", "fetch_day")
    # Writing a day costs a file, however small it is, so tasks with few rows but many days are not merged.
    with session_conf(rows.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        gathered.write.partitionBy("fetch_day").parquet(folder)
    with session_conf(spark, LISTING_TASKS, "32"):
        made = spark.read.schema(LANDING_SCHEMA).parquet(folder)
    summary = made.groupBy("fetch_day").agg(F.max(C.parse_day("date_received")).alias("latest"), F.count(F.lit(1)).alias("rows"))
    return {
        r["fetch_day"].isoformat(): {"folder": f"{load}/fetch_day={r['fetch_day']}", "latest": r["latest"] and r["latest"].isoformat(), "rows": r["rows"]}
        for r in summary.collect()
    }


def plan_feed(
    days: dict[dt.date, dt.date | None],
    read: DataFrame,
    skip: Iterable[int] = (),
    announced: Iterable[tuple[int, dt.date]] = (),
    lookback_days: int = LOOKBACK_DAYS,
    initial: dt.date = C.CALENDAR_START,
) -> tuple[list[RunWindow], dict[dt.date, int | None], DataFrame]:
    """Plans the runs of parsed lines (``feed.read_lines``) against a table's per-day summaries.

    Runs in ``announced`` (id and day) that have no line at all count as valid:
    the feed had nothing for their window. Returns the windows, the touched days
    with the run each ends with, and the valid runs' records.
    """
    skip = set(skip)
    status = {r["run_id"]: (r["run_day"], r["valid"]) for r in feed.run_status(read).collect()}
    runs = {run_id: (run_day, True) for run_id, run_day in announced} | status
    runs = {run_id: run for run_id, run in runs.items() if run_id not in skip}
    # One id per run to apply: a short list, so a plain IN filter selects their records.
    records = read.where(F.col("run_id").isin([run_id for run_id, (_, valid) in runs.items() if valid]))
    run_days: dict[int, dict[dt.date, dt.date | None]] = {}
    for r in day_high_water(records, ("run_id", "fetch_day")).collect():
        run_days.setdefault(r["run_id"], {})[r["fetch_day"]] = r["max_date"]
    windows, touched, _ = plan_runs(days, [(run_id, *run) for run_id, run in runs.items()], run_days, lookback_days, initial)
    return windows, touched, records


def with_runs(spark: SparkSession, location: str, content: dict, read: DataFrame, **plan) -> tuple[dict, list[RunWindow]]:
    """What a manifest becomes once the runs that it doesn't list are applied; their days are written, not yet committed."""
    handled = [run[0] for run in content.get("runs", [])]
    windows, touched, records = plan_feed(stored_days(content), read, handled, **plan)
    days = {day: entry for day, entry in content.get("days", {}).items() if dt.date.fromisoformat(day) not in touched}
    if any(run is not None for run in touched.values()):
        days |= write_days(spark, location, replacement_rows(records, touched))
    text = lambda day: day and day.isoformat()
    runs = [[w.run_id, text(w.run_day), w.status, text(w.load_start), text(w.load_end)] for w in windows]
    return {"days": days, "runs": content.get("runs", []) + runs}, windows


def apply_feed(spark: SparkSession, location: str, lines: DataFrame, **plan) -> list[RunWindow]:
    """Applies every run of ``lines`` to the landing table at ``location``, in ascending run id, as one commit.

    Invalid runs (any line not a usable hit) change nothing. Runs that the table
    lists as handled are skipped, so rerunning with the same lines changes nothing.
    ``plan`` passes ``announced``, ``lookback_days`` or ``initial`` on to ``plan_feed``.
    """
    before = versions.latest_version(spark, location)
    read = feed.read_lines(lines).persist()
    try:
        content, windows = with_runs(spark, location, before.content, read, **plan)
        if windows:
            versions.commit(spark, location, before, content)
    finally:
        read.unpersist()
    return windows


def replace_days(spark: SparkSession, location: str, lines: DataFrame, days: Iterable[dt.date]) -> None:
    """Replaces all stored rows of ``days`` by the lines fetched for them, as one commit.

    Days without lines end up empty; lines of other days are ignored. Any line that
    is not a usable hit raises an error and leaves the table as it was.
    """
    before = versions.latest_version(spark, location)
    asked = {day.isoformat() for day in days}
    read = feed.read_lines(lines).persist()
    try:
        bad = read.where(F.col("reason").isNotNull()).select("line_id", "reason").first()
        if bad:
            raise ValueError(f"line {bad['line_id']} is not a usable hit: {bad['reason']}")
        fresh = write_days(spark, location, _landing_rows(read.where(F.col("fetch_day").cast("string").isin(sorted(asked)))))
        kept = {day: entry for day, entry in before.content.get("days", {}).items() if day not in asked}
        versions.commit(spark, location, before, {"days": kept | fresh, "runs": before.content.get("runs", [])})
    finally:
        read.unpersist()


def undo_run(spark: SparkSession, location: str, run_id: int, lines: DataFrame) -> bool:
    """Takes an applied run back and applies the later ones again without it, as one commit.

    The table's days go back to the manifest from before the run. ``lines`` must hold
    the lines of all runs since; windows are planned anew. The run is listed as undone, so
    reloading its lines doesn't apply it. Days that ``replace_days`` has replaced since go back
    too. Returns whether the table changed: a run that was never applied, or is undone already,
    changes nothing.
    """
    latest = versions.latest_version(spark, location)
    runs = latest.content.get("runs", [])
    if not any(run[0] == run_id and run[2] == "applied" for run in runs):
        return False
    undone = {run[0]: [run[0], run[1], "undone", None, None] for run in runs if run[0] == run_id or run[2] == "undone"}
    before = latest
    # Back to a state that none of the undone runs has touched.
    while any(run[0] == run_id or (run[0] in undone and run[2] == "applied") for run in before.content.get("runs", [])):
        before = versions.read_version(spark, location, before.number - 1)
    kept = [run for run in before.content.get("runs", []) if run[0] not in undone]
    read = feed.read_lines(lines).persist()
    try:
        content, _ = with_runs(spark, location, {"days": before.content.get("days", {}), "runs": kept + list(undone.values())}, read)
        versions.commit(spark, location, latest, content)
    finally:
        read.unpersist()
    return True


def copy_into_landing(spark: SparkSession, location: str, rows: DataFrame) -> None:
    """Fills the landing table with ``rows`` in place of all it held (an initial or migrated load)."""
    before = versions.latest_version(spark, location)
    versions.commit(spark, location, before, {"days": write_days(spark, location, rows), "runs": []})


def landing_frame(spark: SparkSession, location: str, content: dict | None = None, days: Iterable[str] | None = None) -> DataFrame:
    """The rows of the table as it stands, or of a given manifest, optionally of some of its days only."""
    content = versions.latest_version(spark, location).content if content is None else content
    entries = content.get("days", {})
    folders = [f"{location.rstrip('/')}/days/{entries[day]['folder']}" for day in (entries if days is None else days) if day in entries]
    if not folders:
        return spark.createDataFrame([], LANDING_SCHEMA)
    reader = spark.read.schema(LANDING_SCHEMA).option("basePath", f"{location.rstrip('/')}/days")
    with session_conf(spark, LISTING_TASKS, "32"):
        return reader.parquet(*folders).select(*LANDING_COLUMNS)
