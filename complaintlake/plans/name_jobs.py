"""Jobs over company names: clusters of spelling variants and the volume of each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.clusters import company_name_clusters
from complaintlake.plans.mart_jobs import staged, star


def company_name_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = staged(spark, data_dir).where(F.col("company").isNotNull()).select(F.col("company").alias("company_name"))
    return company_name_clusters(names)


def company_cluster_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint volume, timely and disputed percentages per cluster of company-name variants.

    The star is first reduced to one row per company name (partial
    aggregation), so the join to the clusters and the second aggregation
    work on names, not complaints.
    """
    per_name = (
        star(spark, data_dir)
        .where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            C.count_true("timely_response").alias("_timely"),
            C.count_true("consumer_disputed").alias("_disputed"),
        )
    )
    clusters = company_name_clusters_job(spark, data_dir)
    per_cluster = per_name.join(clusters, "company_name").groupBy("cluster_id", "cluster_size").agg(
        F.sum("_n").alias("complaint_count"), F.sum("_timely").alias("_timely"), F.sum("_disputed").alias("_disputed")
    )
    return per_cluster.select(
        "cluster_id",
        "cluster_size",
        "complaint_count",
        C.pct_half_up("_timely", "complaint_count").alias("pct_timely"),
        C.pct_half_up("_disputed", "complaint_count").alias("pct_disputed"),
    )
