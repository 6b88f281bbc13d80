"""Audits of the landing table: repeated ids, the latest stored version, per-day load health.

Row-level duplicates are found by grouping on all stored columns, but the
heavy full-row grouping only sees rows that can be repeats: those whose id is
stored more than once, or whose day, id and row hash are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.staging import STAGED_COLUMNS, staged_projection
from complaintlake.sources.tables import LANDING_TEXT_COLUMNS

LANDING_COLUMNS: tuple[str, ...] = LANDING_TEXT_COLUMNS + ("fetch_day", "loaded_at")


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Per id text stored more than once: rows, distinct versions, exact repeats and load times."""
    repeated_ids = (
        raw.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("complaint_id")
    )
    repeated_rows = raw.join(repeated_ids, "complaint_id", "left_semi")
    versions = repeated_rows.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("_mult"))
    return (
        versions.groupBy("complaint_id")
        .agg(
            F.sum("_mult").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(
            "complaint_id",
            "rows",
            "versions",
            (F.col("rows") - F.col("versions")).alias("exact_repeats"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def distinct_row_counts(raw: DataFrame, by: str = "fetch_day") -> DataFrame:
    """Exact number of distinct rows (over all stored columns) per value of ``by``.

    Identical rows share ``by``, the id text and a 64-bit hash of the whole
    row, so only rows whose (``by``, id, hash) group holds more than one row
    can be repeats. Those few are grouped on their full contents; every other
    row counts as distinct without shuffling its columns.
    """
    fingerprint = F.xxhash64(*[F.col(c) for c in LANDING_COLUMNS])
    keyed = raw.select(by, "complaint_id", fingerprint.alias("_h"))
    groups = keyed.groupBy(by, "complaint_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
    singles = groups.where(F.col("_n") == 1).groupBy(by).agg(F.count(F.lit(1)).alias("_single"))
    shared = groups.where(F.col("_n") > 1).select(by, "complaint_id", "_h")
    candidates = raw.withColumn("_h", fingerprint).join(shared, [by, "complaint_id", "_h"], "left_semi")
    multi = (
        candidates.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("_m")).groupBy(by).agg(F.count(F.lit(1)).alias("_multi"))
    )
    return singles.join(multi, by, "full_outer").select(
        by, (F.coalesce("_single", F.lit(0)) + F.coalesce("_multi", F.lit(0))).alias("distinct_rows")
    )


def raw_load_audit(raw: DataFrame) -> DataFrame:
    """Per requested day: rows, distinct ids, exact repeats, unusable ids and dates, off-day rows, last load."""
    parsed = C.parse_day("date_received")
    per_day = raw.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("complaint_id").alias("distinct_ids"),
        F.count_if(C.parse_complaint_id("complaint_id").isNull()).alias("bad_ids"),
        F.count_if(parsed.isNull()).alias("bad_dates"),
        F.count_if(parsed.isNotNull() & (parsed != F.col("fetch_day"))).alias("off_day"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    distinct = distinct_row_counts(raw)
    return per_day.join(distinct, "fetch_day", "left").select(
        "fetch_day",
        "rows",
        "distinct_ids",
        (F.col("rows") - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        "bad_ids",
        "bad_dates",
        "off_day",
        "last_loaded_at",
    )


def latest_stored_version(raw: DataFrame) -> DataFrame:
    """One staged row per complaint id: the most recently loaded version.

    Ties go to the later fetch day, then to the row greatest by its 18 stored
    text columns in order (NULL lowest). ``max`` over a struct picks the
    winner with partial aggregation on every task, so a much-repeated id
    never gathers its rows in one place.
    """
    rows = staged_projection(raw, keep=LANDING_TEXT_COLUMNS + ("fetch_day", "loaded_at")).where(
        F.col("complaint_id").isNotNull()
    )
    order = ["raw_loaded_at", "raw_fetch_day"] + [f"raw_{c}" for c in LANDING_TEXT_COLUMNS]
    payload = [c for c in STAGED_COLUMNS if c != "complaint_id"]
    best = rows.groupBy("complaint_id").agg(F.max(F.struct(*order, *payload)).alias("_best"))
    return best.select(
        "complaint_id",
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_best.raw_loaded_at").alias("loaded_at"),
    )
