"""Continuous form of the daily load: feed runs are applied as they are announced.

A run may arrive as any number of files. Once all of them are in its folder,
``announce_run`` adds one row that names the folder, and the stream reads these
rows. So a run is always applied whole, however its files are spread. Each
micro-batch hands its runs to the landing loader, which plans them in ascending
id (each run's window sees the runs before it) and commits them together. The
stream's checkpoint records which announcements were read; the landing table
lists the runs applied to it, so a batch replayed after a restart skips
runs it already committed and no run is lost or applied twice.
Revisions and withdrawals are reflected because every run replaces whole
days, unlike watermark deduplication, which would keep first versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from complaintlake.sources import landing
from complaintlake.sources.tables import FEED_HITS_SCHEMA

ANNOUNCEMENT_SCHEMA = "run_id bigint, run_day date, path string"


def announce_run(spark: SparkSession, announcements: str, run_id: int, run_day: dt.date, path: str | None) -> None:
    """Tells the stream that all Parquet files of a run are in ``path``; None for a run that got no line at all."""
    row = spark.createDataFrame([(run_id, run_day, path)], ANNOUNCEMENT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(announcements)


def apply_batch(location: str, batch: DataFrame) -> None:
    """Applies the runs announced in one micro-batch in ascending run id, in one commit."""
    spark = batch.sparkSession
    runs = batch.distinct().collect()  # one for each run of the batch
    paths = [r["path"] for r in runs if r["path"]]
    lines = spark.read.schema(FEED_HITS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FEED_HITS_SCHEMA)
    if runs:
        landing.apply_feed(spark, location, lines, announced=[(r["run_id"], r["run_day"]) for r in runs])


def start_feed_stream(
    spark: SparkSession,
    announcements: str,
    location: str,
    checkpoint: str,
    runs_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from a folder of announcements into the landing table at ``location``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps polling for new runs.
    """
    runs = (
        spark.readStream.schema(ANNOUNCEMENT_SCHEMA)
        .option("maxFilesPerTrigger", runs_per_batch)
        .parquet(announcements)
    )
    writer = runs.writeStream.foreachBatch(lambda batch, _batch_id: apply_batch(location, batch))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
