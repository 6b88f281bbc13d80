"""Corpus jobs: each reads its tables from a data folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    language_id,
    line_dedup,
    lm_scoring,
    minhash_dedup,
    mixing,
    nearest,
    quality,
    substring_dedup,
    token_files,
)
from complaintlake.session import new_workspace


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once lines shared by five documents or more stay in one of them."""
    lines = line_dedup.remove_common_lines(documents(spark, data_dir))
    return lines.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and lists them as read back from the files."""
    folder = new_workspace(spark, "token-ids")
    shards = token_files.write_token_files(documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder, shards)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, sources weighed 5, 2, 1 in turn."""
    return mixing.mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = bpe.encode_and_decode(documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and which one stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is held out: its id's checksum falls into this fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three of four folds."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.where(~in_fold("doc_id", 4, 2)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", in_fold("doc_id", 4, 2)).select("doc_id", "held_out", "lang_pred", "score")


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under models learned from six of seven folds."""
    docs = documents(spark, data_dir)
    scored = lm_scoring.score_texts(docs, ~in_fold("doc_id", 7, 2))
    return scored.withColumn("held_out", in_fold("doc_id", 7, 2)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by two-word shingles with an overlap of 80%."""
    return minhash_dedup.near_duplicates(documents(spark, data_dir), words=2)


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once 50-byte strings of earlier documents are removed."""
    left = substring_dedup.remove_repeated_strings(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text rebuilt from that."""
    made = fill_in_middle.fill_in_middle(documents(spark, data_dir))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2(text, 256).alias(name) for name, text in (("output_sha256", F.col("output")), ("restored_sha256", restored))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probably every document is of good quality, learned from the labels of four of five folds."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
