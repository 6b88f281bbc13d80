"""Exact duplicates: rows whose texts are the same bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Rows are grouped by a 128-bit content hash. Only groups of two rows or
    more read their texts again, and there rows are grouped by the text
    itself, so texts that merely share the hash stay apart. Of equal texts the
    row with the largest id stays. Copies collapse before each shuffle, and a
    text that makes up much of the table is one row of the groups, whose join
    adaptive execution can split.

    Returns ``id_col``, ``keep_id`` (id of the row that stays), ``group_size``
    (rows with this text), ``kept`` and ``text_sha256`` (lower-case hex).

    A null text counts as empty. A null id is below every other id. Rows that
    repeat an id and a text can't be told apart and share ``kept``. An empty
    table gives an empty result; other columns are not read.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), content.alias("content"))
    texts = texts.withColumn("content_key", F.unhex(F.md5("content")))
    keys = stored(texts.select("id", "content_key", F.sha2("content", 256).alias("digest")), "content-keys")

    repeated = keys.groupBy("content_key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("content_key")
    groups = (
        texts.join(repeated, "content_key", "left_semi")
        .groupBy("content_key", "content")
        .agg(F.max("id").alias("largest"), F.count(F.lit(1)).alias("rows"))
        .select("content_key", F.sha2("content", 256).alias("digest"), "largest", "rows")
    )
    in_group = F.col("rows").isNotNull()
    return keys.join(groups, ["content_key", "digest"], "left").select(
        F.col("id").alias(id_col),
        F.when(in_group, F.col("largest")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).alias("group_size"),
        (~in_group | F.col("id").eqNullSafe(F.col("largest"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
