"""Mixing sources to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.storage import stored
from complaintlake.operators.keys import dense_keys

WORD = r"[^\x20\x09-\x0D]+"

# Each pass splits the bucket that holds a source's threshold into so many.
BUCKET_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn, by code point and null last. Together
    they get ``share`` of all sizes, by weight. A source gets at most
    ``max_repeats`` times its size; what is left over goes to the others by
    weight until none is above its limit. Each round is one aggregate over the
    sources; the rows stay in Spark.
    """
    named = dense_keys(sources.where("source is not null"), ["source"], "place")
    unnamed = sources.where("source is null").withColumn("place", F.lit(named.count() + 1))
    turns = F.array(*[F.lit(w) for w in weights])
    weighed = named.unionByName(unnamed).withColumn("weight", F.element_at(turns, (F.col("place") - 1) % len(weights) + 1))
    weighed = stored(weighed.withColumn("most", F.col("source_size") * max_repeats), "source-weights")

    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:
        above = F.col("most") <= F.lit(per_weight) * F.col("weight")
        now_full, taken, weight = weighed.agg(
            F.count_if(above), F.sum(F.when(above, F.col("most")).otherwise(0)), F.sum(F.when(~above, F.col("weight")).otherwise(0))
        ).first()
        if now_full == full or not weight:
            break
        full, per_weight = now_full, (budget - taken) / weight
    if not weight:
        target = F.col("most").cast("double")
    else:
        target = F.least(F.col("most").cast("double"), F.lit(per_weight) * F.col("weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def spot(id_col: Column, text: Column) -> Column:
    """A document's place between 0 and 2**HASH_BITS; it depends on id and text alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.xxhash64(text)), 64 - HASH_BITS)


def source_plan(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How often each source's documents go into a mix that gives every source its target size.

    ``sized`` holds ``source``, ``size`` and ``spot`` of every document. A source
    whose target is k times its size and a remainder takes every document k
    times (``full``), and those whose spot lies below ``threshold`` once more.
    The threshold comes from a histogram of sizes by source and hash bucket: the
    bucket that holds it is split again and again until it holds one document,
    so a source ends within half a document of its target, and nothing is
    sorted. Budgets are nested: a larger target keeps every document of a
    smaller one. Returns one row per source (``of``).
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("full", full.cast("long"))
    # rest: words to take once more; below: words under the bucket that holds the threshold.
    search = targets.select("source", (F.col("target") - F.col("full") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("below"))
    boundary = sized.select("source", "size", "spot")
    for bits in range(BUCKET_BITS, HASH_BITS + 1, BUCKET_BITS):
        bucket = F.shiftrightunsigned("spot", HASH_BITS - bits)
        histogram = boundary.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
        upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        summed = histogram.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "of")
        found = (
            search.join(summed, F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("below") + F.col("upto") > F.col("rest"))
            .groupBy("source", "rest", "below")
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"), "words", "docs")).alias("at"))
            .select("source", "rest", (F.col("below") + F.col("at.before")).alias("below"), F.col("at.bucket").alias("prefix"), "at.words", "at.docs")
        )
        found = stored(found, "thresholds")
        search = found.select("source", "rest", "below")
        if not found.where("docs > 1").head(1) or bits == HASH_BITS:
            break
        at = found.select(F.col("source").alias("of"), "prefix")
        boundary = boundary.join(at, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("prefix")), "left_semi")
    # The last bucket goes in whole if that ends nearer to the target.
    nearer = (F.col("rest") - F.col("below")) * 2 >= F.col("words")
    shift = HASH_BITS - bits
    limits = found.select("source", F.shiftleft(F.col("prefix") + F.when(nearer, 1).otherwise(0), shift).alias("threshold"))
    return targets.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "full", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def repeats() -> Column:
    """How often a document of a row with ``spot``, ``full`` and ``threshold`` is taken."""
    return F.col("full") + F.when(F.col("spot") < F.col("threshold"), 1).otherwise(0)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """The part each document has in a mix of sources (see ``source_targets`` and ``source_plan``).

    Returns ``id_col``, ``source_col``, ``size`` (words), ``source_size``,
    ``target``, ``repeats`` and ``taken`` (``size`` times ``repeats``), one row
    per input row. A null text has size 0, null is a source of its own, and
    rows that repeat both id and text share their fate.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), spot(F.col(id_col), F.col(text_col)).alias("spot")),
        "document-sizes",
    )
    plan = source_plan(sized, weights, share, max_repeats)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", repeats().alias("repeats"), (F.col("size") * repeats()).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it (not at all, once or more)."""
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), spot(F.col(id_col), F.col(text_col)).alias("spot"))
    plan = source_plan(stored(sized, "document-sizes"), **options)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(source_col).alias("source"), spot(F.col(id_col), F.col(text_col)).alias("spot"))
    times = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", F.explode(F.sequence(F.lit(0).cast("long"), repeats())).alias("copy"))
    return times.where("copy > 0").select("row.*")
