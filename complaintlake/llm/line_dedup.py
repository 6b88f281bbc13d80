"""Line dedup: long lines that many documents share stay in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Parts that the documents of one line are dealt over, so that a line found
# everywhere is counted by many tasks.
PARTS_PER_LINE = 64


def line_key(line: Column) -> Column:
    """What must agree for two lines to count as the same: blanks at the ends and A-Z/a-z don't matter."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def dropped_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """The keep bitmaps of the documents that lose lines, compressed to runs.

    Returns ``id``, ``text_hash`` (which tells rows that share an id apart)
    and ``runs``: the runs of dropped lines in order, as ``first`` and
    ``last`` line number. Every line outside a run stays.

    Hashes of lines are range-partitioned and sorted by document (largest id
    first) and position, so one pass over each partition sees where a document
    first holds a line. A line's documents are dealt over ``PARTS_PER_LINE``
    neighbouring ranges and their counts added up. No text is shuffled.
    """
    numbered = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(_lines(F.col(text_col))).alias("line_no", "line")
    )
    keyed = numbered.select("id", "text_hash", "line_no", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    lines = stored(
        keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "text_hash", "line_no"), "line-hashes"
    )

    dealt = lines.select("h1", "h2", F.pmod(F.hash("id"), F.lit(PARTS_PER_LINE)).alias("part"), "id", "line_no")
    ordered = dealt.repartitionByRange("h1", "h2", "part").sortWithinPartitions("h1", "h2", "part", F.col("id").desc(), "line_no")
    previous = Window.partitionBy("h1", "h2", "part").orderBy(F.col("id").desc(), "line_no")
    first_in_doc = (F.row_number().over(previous) == 1) | ~F.lag("id").over(previous).eqNullSafe(F.col("id"))
    common = (
        ordered.withColumn("first_in_doc", first_in_doc)
        .where("first_in_doc")
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = lines.join(common, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    by_doc = dropped.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line_no")).alias("at"))
    starts = F.expr("filter(at, (n, i) -> i = 0 or at[i - 1] < n - 1)")
    ends = F.expr("filter(at, (n, i) -> i = size(at) - 1 or at[i + 1] > n + 1)")
    return by_doc.select("id", "text_hash", F.arrays_zip(starts.alias("first"), ends.alias("last")).alias("runs"))


def remove_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drops lines that many documents share from all but the largest id that holds them.

    Lines end at ``\\n``. A line of at least ``min_chars`` characters (see
    ``line_key``) found in at least ``min_docs`` documents loses every
    occurrence outside the document with the largest id. Returns ``row`` (the
    input row, whole), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and ``kept_text`` is then empty.
    Rows that share an id count as one document; rows without an id count as
    one document below all others. Repeated rows are all returned.
    """
    runs = dropped_lines(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(id_col).alias("doc_key"), F.xxhash64(text_col).alias("doc_hash"))
    same = F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("doc_hash") == F.col("text_hash"))
    joined = rows.join(runs.hint("shuffle_hash"), same, "left")
    text = F.col("row").getField(text_col)
    split = joined.select("row", "runs", F.when(F.col("runs").isNotNull(), _lines(text)).alias("lines"))
    kept = F.expr(
        """array_join(flatten(zip_with(
             concat(array(-1), runs.last), concat(runs.first, array(size(lines))),
             (before, next) -> slice(lines, before + 2, next - before - 1))), '\n')"""
    )
    dropped = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"] + 1)
    whole = F.coalesce(text, F.lit(""))
    return split.select(
        "row",
        F.when(F.col("runs").isNull(), whole).otherwise(kept).alias("kept_text"),
        (F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
