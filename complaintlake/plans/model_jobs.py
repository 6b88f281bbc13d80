"""Model-backed jobs: the narrative category classifier, the themes of narratives and the volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.audit import latest_stored_version
from complaintlake.operators.classifier import fit_category_model, predict_categories
from complaintlake.operators.forecast import complaint_volume_forecast, forecast_backtest
from complaintlake.operators.themes import narrative_themes
from complaintlake.plans.mart_jobs import AS_OF, enriched, staged, star
from complaintlake.sources import tables

# Complaints whose id is a multiple of this are held out of training.
HOLDOUT_MODULUS = 5


def narrative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored version of each complaint with a narrative, labelled by the product rule."""
    latest = latest_stored_version(tables.complaint_raw(spark, data_dir))
    return latest.where(F.col("has_narrative")).select(
        "complaint_id",
        F.col("consumer_complaint_narrative").alias("text"),
        C.product_category("product").alias("label_text"),
    )


def narrative_category_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on complaints outside the holdout and predicts the category of held-out ones."""
    rows = narrative_rows(spark, data_dir)
    held_out = F.col("complaint_id") % HOLDOUT_MODULUS == 0
    model = fit_category_model(rows.where(~held_out))
    scored = predict_categories(model, rows.where(held_out).select("complaint_id", "text"))
    return scored.select("complaint_id", "predicted_category")


def complaint_volume_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's monthly counts per category from the whole monthly history."""
    return complaint_volume_forecast(star(spark, data_dir), AS_OF)


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What forecasts of the quarters since 2023 would have been, with actual counts and a naive forecast."""
    return forecast_backtest(enriched(spark, data_dir))


def narrative_themes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What complaints are about beyond their issue labels, and how each theme grows or fades by month."""
    return narrative_themes(staged(spark, data_dir))
