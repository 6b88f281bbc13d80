"""The corpus pipeline: raw documents to token ids, in five stages.

Each stage gets what the one before it kept. ``run`` writes every stage's
documents as Parquet in the cluster's shared folder and reads them again, so a
stage that fails can be run anew from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.llm import bpe, language_id, line_dedup, minhash_dedup, mixing
from complaintlake.llm.jobs import documents, tokenizer_file
from complaintlake.llm.storage import stored
from complaintlake.operators.keys import fits_broadcast


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: those without a text or without a letter in it. Labels the unlabelled."""
    # Without labels no language can be learned; texts with a letter stay all the same.
    found = language_id.identify(docs, language_id.fit(docs))
    learned = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    new = {"lang": F.coalesce("row.lang", learned)}
    return found.where(language_id.has_letter(F.col("row.text"))).select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that five documents or more share out of all but one of them."""
    lines = line_dedup.remove_common_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return lines.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    kept = stored(minhash_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct(), "kept-documents")
    return docs.join(F.broadcast(kept) if fits_broadcast(kept) else kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the documents as token ids; the digest is that of the bytes the ids decode to."""
    coded = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns what the last one makes."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
