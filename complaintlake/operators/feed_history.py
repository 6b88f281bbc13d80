"""Reports over the history of feed runs: late arrivals, revisions, withdrawals, repeats, diffs.

Every report first reduces lines to one row per complaint id and run (or per
id) with partial aggregation; windows then run over those per-id histories,
which hold at most one row per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.session import written
from complaintlake.sources.feed import trimmed_id
from complaintlake.sources.tables import LANDING_TEXT_COLUMNS


def _first_seen(records: DataFrame) -> DataFrame:
    """Per id its first run, that run's day, and the least fetch day of its lines in that run, as ``_first``."""
    return records.groupBy(trimmed_id().alias("cid")).agg(F.min(F.struct("run_id", "run_day", "fetch_day")).alias("_first"))


def late_arrivals(records: DataFrame, since: dt.date) -> DataFrame:
    """How many days after its requested day each new complaint first shows up.

    ``records`` are normalized lines of valid runs with ``run_day``. For each
    id, the day of its first run and the least fetch day of its lines in that run;
    ids whose first line asks for ``since`` or later are counted per lag. Two runs
    of one day are told apart by their ids.
    """
    return (
        _first_seen(records).where(F.col("_first.fetch_day") >= F.lit(since))
        .groupBy(F.datediff("_first.run_day", "_first.fetch_day").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def nowcast(records: DataFrame, since: dt.date) -> DataFrame:
    """Each day's complaints so far and how many to expect once late ones have arrived.

    ``records`` are those of :func:`late_arrivals`. ``growth`` of a lag says by how much days
    old enough to tell grew on that day after their own; a day's count is multiplied by the
    growth of every lag it hasn't reached yet. One row per day from ``since`` to the latest
    run day, none without a run. Only counts per day and lag are combined, at most one for each pair of days.
    """
    last = records.agg(F.max("run_day")).first()[0]
    spark, since_day = records.sparkSession, F.lit(since)
    if last is None or last < since:
        return spark.createDataFrame([], "day date, complaints long, expected double")
    lag = F.datediff("_first.run_day", "_first.fetch_day")
    first = _first_seen(records).where(F.col("_first.fetch_day") >= since_day)
    counts = written(first.groupBy(F.col("_first.fetch_day").alias("day"), lag.alias("lag")).agg(F.count(F.lit(1)).alias("n")), "arrival-counts")
    # A count tells about every later lag that its day is old enough for.
    age = F.datediff(F.lit(last), "day")
    told = counts.where(age >= F.greatest("lag", F.lit(1))).select("lag", "n", F.explode(F.sequence(F.greatest("lag", F.lit(1)), age)).alias("k"))
    growth = told.groupBy("k").agg(F.sum("n").alias("seen"), F.sum(F.when(F.col("lag") < F.col("k"), F.col("n"))).alias("before"))
    days = spark.range(1).select(F.explode(F.sequence(since_day, F.lit(last))).alias("day")).withColumn("k", F.datediff(F.lit(last), "day") + 1)
    seen = counts.groupBy("day").agg(F.sum("n").alias("complaints"))
    rows = days.join(growth, "k", "left").join(seen, "day", "left").withColumn("growth", F.when(F.col("before") > 0, F.col("seen") / F.col("before")).otherwise(1.0))
    to_come = F.collect_list("growth").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    complaints = F.coalesce("complaints", F.lit(0))
    return rows.select("day", complaints.alias("complaints"), (complaints * F.aggregate(to_come, F.lit(1.0), lambda product, growth: product * growth)).alias("expected"))


def revision_history(records: DataFrame) -> DataFrame:
    """Segments of consecutive runs in which a complaint's response stayed the same.

    Per id and run, the response is that of the run's highest line; runs are
    taken in ascending id among those containing the complaint.
    """
    per_run = records.groupBy(trimmed_id().alias("complaint_id"), "run_id").agg(
        F.max_by("company_response_to_consumer", "line_id").alias("company_response")
    )
    by_run = Window.partitionBy("complaint_id").orderBy("run_id")
    changed = ~F.coalesce(
        F.lag("company_response").over(by_run).eqNullSafe(F.col("company_response")), F.lit(False)
    ) | F.lag("run_id").over(by_run).isNull()
    segments = per_run.withColumn("_seg", F.sum(changed.cast("int")).over(by_run))
    return segments.groupBy("complaint_id", "_seg").agg(
        F.first("company_response").alias("company_response"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("runs"),
    ).select("complaint_id", "company_response", "first_run_id", "last_run_id", "runs")


def withdrawn(records: DataFrame, final_table: DataFrame) -> DataFrame:
    """Ids the valid runs returned that are absent from the final landing table."""
    seen = records.groupBy(trimmed_id().alias("complaint_id")).agg(
        F.max(F.struct("run_id", "fetch_day")).alias("_last")
    )
    stored = final_table.select(trimmed_id().alias("complaint_id"))
    return seen.join(stored, "complaint_id", "left_anti").select(
        "complaint_id", F.col("_last.run_id").alias("last_run_id"), F.col("_last.fetch_day").alias("last_fetch_day")
    )


def repeated_hits(usable_lines: DataFrame) -> DataFrame:
    """Per run and id returned more than once: the line count and whether the payloads are identical."""
    return (
        usable_lines.groupBy("run_id", trimmed_id().alias("complaint_id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min("payload").alias("_lo"), F.max("payload").alias("_hi"))
        .where(F.col("lines") > 1)
        .select("run_id", "complaint_id", "lines", (F.col("_lo") == F.col("_hi")).alias("identical"))
    )


def store_diff(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per complaint id text: stored and fresh row counts and whether the rows changed.

    Rows are compared as multisets over the 18 landing columns and
    ``fetch_day``; grouping treats NULLs as equal.
    """
    cols = list(LANDING_TEXT_COLUMNS) + ["fetch_day"]
    tagged = old_rows.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new_rows.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    versions = tagged.groupBy(*cols).agg(F.sum("_old").alias("_o"), F.sum("_new").alias("_n"))
    per_id = versions.groupBy("complaint_id").agg(
        F.sum("_o").alias("old_rows"),
        F.sum("_n").alias("new_rows"),
        F.max((F.col("_o") != F.col("_n")).cast("int")).alias("_differs"),
    )
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("_differs") == 0, "unchanged")
        .otherwise("changed")
    )
    return per_id.select("complaint_id", F.col("old_rows").cast("long"), F.col("new_rows").cast("long"), change.alias("change"))


def _candidates(rows: DataFrame, time: str, from_feed: int, line_id: Column) -> DataFrame:
    """Rows as versions of a complaint: its id as a number and all that decides which version is later. Other ids are skipped."""
    digits = trimmed_id()
    version = F.struct(
        F.col(time).alias("time"),
        F.lit(from_feed).alias("from_feed"),
        line_id.cast("long").alias("line_id"),
        *[F.col(c) for c in LANDING_TEXT_COLUMNS],
        "fetch_day",
    )
    numbered = rows.select(F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long")).alias("_id"), version.alias("_v"))
    return numbered.where(F.col("_id").isNotNull()).select(F.col("_id").alias("complaint_id"), "_v")


def stored_candidates(stored: DataFrame) -> DataFrame:
    """Landing rows as versions of a complaint."""
    return _candidates(stored, "loaded_at", 0, F.lit(None))


def feed_candidates(records: DataFrame) -> DataFrame:
    """Normalized lines of valid runs as versions of a complaint; at equal times they count as later than stored rows."""
    return _candidates(records, "fetched_at", 1, F.col("line_id"))


# What the table of current complaints keeps of a version: all that decides which one is later, and its columns.
CURRENT_SCHEMA = (
    "complaint_id bigint, updated_at timestamp_ntz, from_feed int, line_id bigint, source_complaint_id string, "
    + ", ".join(f"{c} string" for c in LANDING_TEXT_COLUMNS if c != "complaint_id")
    + ", fetch_day date"
)


def later_versions(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """The complaints that ``candidates`` add to the current ones or bring up to date, one row for each id.

    Candidates are reduced to one version per id first (partial aggregation), so a
    complaint that many runs repeat is compared once.
    """
    best = candidates.groupBy("complaint_id").agg(F.max("_v").alias("_new"))
    stored = current.select(
        "complaint_id",
        F.struct(
            F.col("updated_at").alias("time"),
            "from_feed",
            "line_id",
            F.col("source_complaint_id").alias("complaint_id"),
            *[F.col(c) for c in LANDING_TEXT_COLUMNS if c != "complaint_id"],
            "fetch_day",
        ).alias("_old"),
    )
    later = best.join(stored, "complaint_id", "left").where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    return later.select(
        "complaint_id",
        F.col("_new.time").alias("updated_at"),
        "_new.from_feed",
        "_new.line_id",
        F.col("_new.complaint_id").alias("source_complaint_id"),
        *[F.col(f"_new.{c}") for c in LANDING_TEXT_COLUMNS if c != "complaint_id"],
        "_new.fetch_day",
    )


# Days that a company has to answer a complaint after it was sent.
ANSWER_DAYS = 15


def overdue_responses(current: DataFrame, as_of: dt.date, answer_days: int = ANSWER_DAYS) -> DataFrame:
    """Per company with open complaints: how many are open, overdue on ``as_of`` or without a sent day, and the earliest sent day.

    A complaint is open while its response is exactly 'In progress'. It is overdue
    from the day after its last day for an answer; without a real sent day it never is.
    """
    sent = C.parse_day("date_sent_to_company")
    return (
        current.where(F.col("company_response_to_consumer") == "In progress")
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("open_complaints"),
            F.count_if(F.coalesce(F.datediff(F.lit(as_of), sent) > answer_days, F.lit(False))).alias("overdue"),
            F.count_if(sent.isNull()).alias("undated"),
            F.min(sent).alias("oldest_sent"),
        )
    )


def schema_drift(parsed: DataFrame, known: Sequence[str]) -> DataFrame:
    """Which fields the feed sends with which JSON type, in how many lines and since which run.

    ``parsed`` are lines as ``feed.parsed_lines`` gives them; those without a record don't count.
    ``known`` names the fields that the loader reads, which are listed in any case. Lines that lack
    a field count for it as 'absent', so each field's lines add up to all lines.
    """
    records = parsed.where(F.col("_source").isNotNull()).select("run_id", F.try_variant_get("_doc", "$._source", "map<string, variant>").alias("fields"))
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    lines = F.count(F.lit(1)).alias("lines")
    sent = written(records.select("run_id", F.explode("fields").alias("field", "value")).groupBy("field", json_type.alias("json_type"), "run_id").agg(lines), "feed-fields")
    by_type = sent.groupBy("field", "json_type").agg(F.sum("lines").alias("lines"), F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))

    # From here on rows are runs and fields, not lines. A field is absent in a run from as many lines as don't have it.
    runs = records.groupBy("run_id").agg(lines).select(F.collect_list(F.struct("run_id", "lines")).alias("runs")).scalar()
    fields = parsed.sparkSession.createDataFrame([(name,) for name in known], "field string").unionByName(sent.select("field")).distinct()
    in_run = sent.groupBy("field", "run_id").agg(F.sum("lines").alias("lines")).groupBy("field").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "lines"))).alias("sent"))
    lacking = F.transform("runs", lambda run: F.struct(run.run_id.alias("run_id"), (run.lines - F.coalesce(F.try_element_at("sent", run.run_id), F.lit(0))).alias("lines")))
    absent = fields.join(in_run, "field", "left").withColumn("runs", runs).select("field", F.explode(lacking).alias("run")).where("run.lines > 0")
    absent = absent.groupBy("field", F.lit("absent").alias("json_type")).agg(
        F.sum("run.lines").alias("lines"), F.min("run.run_id").alias("first_run_id"), F.max("run.run_id").alias("last_run_id")
    )
    return by_type.unionByName(absent).withColumn("landed", F.col("field").isin(list(known)))
