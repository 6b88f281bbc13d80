"""The narrative classifier reaches the required held-out accuracy and reads only the narrative."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from complaintlake.functions import columns as C
from complaintlake.plans import model_jobs


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    predicted = model_jobs.narrative_category_classifier_job(spark, folder)
    truth = model_jobs.narrative_rows(spark, folder).where(F.col("complaint_id") % 5 == 0)
    joined = predicted.join(truth, "complaint_id")
    assert joined.count() == truth.count() == predicted.count()
    accuracy = joined.where(F.col("predicted_category") == F.col("label_text")).count() / joined.count()
    assert accuracy >= 0.85
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= set(C.CATEGORIES)


def test_predictions_ignore_everything_but_the_text(spark):
    from complaintlake.operators.classifier import fit_category_model, predict_categories

    # Made-up narratives for the test.
    train = spark.createDataFrame(
        [("my mortgage escrow payment was wrong", "Lending")] * 5
        + [("the debt collector keeps calling about a debt", "Debt")] * 5
        + [("my credit card was charged twice", "Cards")] * 5,
        "text string, label_text string",
    )
    model = fit_category_model(train)
    rows = spark.createDataFrame([(1, "collector calling about debt"), (2, "escrow on my mortgage")], "complaint_id long, text string")
    got = {r["complaint_id"]: r["predicted_category"] for r in predict_categories(model, rows).collect()}
    assert got == {1: "Debt", 2: "Lending"}
