"""Queries beyond the reports: cluster volumes and the load ledger, against direct recounts."""

from __future__ import annotations

from pyspark.sql import functions as F

import brute
from compare import data_dir
from complaintlake.plans import feed_jobs, mart_jobs, name_jobs
from complaintlake.sources import tables


def test_cluster_volumes_add_up_to_the_named_complaints(spark):
    folder = data_dir("odd")
    volumes = name_jobs.company_cluster_volume_job(spark, folder)
    clusters = name_jobs.company_name_clusters_job(spark, folder)
    named = mart_jobs.star(spark, folder).where(F.col("company_name").isNotNull())
    assert volumes.agg(F.sum("complaint_count")).first()[0] == named.count()
    sizes = {r["cluster_id"]: r["cluster_size"] for r in clusters.select("cluster_id", "cluster_size").distinct().collect()}
    got = {r["cluster_id"]: r["cluster_size"] for r in volumes.collect()}
    assert got == {k: v for k, v in sizes.items() if k in got}
    assert volumes.where((F.col("pct_timely") < 0) | (F.col("pct_timely") > 100)).count() == 0


def test_load_ledger_matches_run_by_run_windows(spark):
    folder = data_dir("sf0.01")
    got = [
        (r["run_id"], r["status"], r["load_start"], r["load_end"])
        for r in feed_jobs.load_run_ledger_job(spark, folder).orderBy("run_id").collect()
    ]
    want: list = []
    brute.replay(tables.complaint_raw(spark, folder).toPandas(), tables.feed_hits(spark, folder).toPandas(), windows=want)
    assert got == want
