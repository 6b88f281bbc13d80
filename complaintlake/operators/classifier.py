"""A product-category classifier that reads only the consumer's narrative.

A Spark ML pipeline (tokenizer, hashed term frequencies, inverse document
frequencies and multinomial naive Bayes) is fitted on training complaints
and predicts the five category labels for held-out ones. Every stage is
distributed: feature hashing needs no vocabulary pass, and naive Bayes
trains in one aggregation of per-class feature sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashed vocabulary size; the model holds NUM_FEATURES x classes weights.
NUM_FEATURES = 1 << 18


def category_pipeline(num_features: int = NUM_FEATURES, smoothing: float = 0.5) -> Pipeline:
    """Narrative text to product category: tokens, hashed TF-IDF, multinomial naive Bayes."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
        ]
    )


def fit_category_model(training: DataFrame) -> PipelineModel:
    """Fits on rows of (text, label_text)."""
    return category_pipeline().fit(training.select("text", "label_text"))


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_category`` (a label string) to rows holding ``text``."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("label_text", F.lit(None).cast("string")))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_text.transform(scored)
