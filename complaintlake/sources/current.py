"""The lasting table of current complaints: one row per id, brought up to date in place.

Complaints lie in buckets by their id. A merge finds the complaints that are new
or newer, rewrites only the buckets they fall into and commits them together (see
``versions``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators.feed_history import CURRENT_SCHEMA, later_versions
from complaintlake.session import written
from complaintlake.sources import versions

# Buckets of a new table. At 100 TB some tens of thousands keep a bucket near one file.
BUCKETS = 16


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("complaint_id"), F.lit(buckets)).cast("int")


def current_frame(spark: SparkSession, location: str, buckets: list[str] | None = None) -> DataFrame:
    """The current complaints, optionally those of some buckets only."""
    folders = versions.latest_version(spark, location).content.get("folders", {})
    paths = [f"{location.rstrip('/')}/{folder}" for bucket, folder in folders.items() if buckets is None or bucket in buckets]
    return spark.read.schema(CURRENT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CURRENT_SCHEMA)


def merge_versions(spark: SparkSession, location: str, candidates: DataFrame, buckets: int = BUCKETS) -> int:
    """Merges complaint versions (``feed_history.current_candidates``) into the table at ``location``.

    Returns how many complaints were added or updated. Merging the same candidates
    again finds none and writes nothing. ``buckets`` counts only for a new table.
    """
    before = versions.latest_version(spark, location)
    buckets = before.content.get("buckets", buckets)
    changes = written(later_versions(current_frame(spark, location), candidates).withColumn("bucket", _bucket(buckets)), "complaint-changes")
    touched = {str(r["bucket"]): r["count"] for r in changes.groupBy("bucket").count().collect()}
    if not touched:
        return 0
    kept = current_frame(spark, location, list(touched)).join(changes.select("complaint_id"), "complaint_id", "left_anti")
    load = f"load={uuid.uuid4().hex[:12]}"
    merged = kept.withColumn("bucket", _bucket(buckets)).unionByName(changes)
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{location.rstrip('/')}/{load}")
    folders = before.content.get("folders", {}) | {bucket: f"{load}/bucket={bucket}" for bucket in touched}
    versions.commit(spark, location, before, {"buckets": buckets, "folders": folders})
    return sum(touched.values())
