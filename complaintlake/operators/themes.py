"""Recurring themes in complaint narratives, found in the texts themselves.

A theme is a phrase that many narratives share and that no issue label holds. Themes
are chosen one after the other, each for the narratives that no earlier theme covers,
so they don't name the same complaints twice. Nothing is drawn at random: the same
narratives give the same themes, however the rows are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.session import written

PHRASE_WORDS = 3


def words(text: str | Column) -> Column:
    """A text's words in lower case, without numbers and blackened names (XX/XX/XXXX)."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1), lambda word: ~word.rlike("^x+$"))


def phrases(of: str | Column) -> Column:
    """The distinct runs of PHRASE_WORDS words in an array of words."""
    of = F.col(of) if isinstance(of, str) else of
    starts = F.when(F.size(of) >= PHRASE_WORDS, F.sequence(F.lit(1), F.size(of) - PHRASE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.concat_ws(" ", F.slice(of, i, PHRASE_WORDS))))


def narrative_themes(staged: DataFrame, themes: int = 12, least_share: float = 0.01) -> DataFrame:
    """The narratives' main themes and how many narratives have each, month by month.

    A phrase must occur in ``least_share`` of all narratives. The next theme is the one with the most
    narratives left, weighed by how rare its words are, so that everyday phrases don't win. Returns
    ``rank``, ``theme``, ``month`` (its first day), ``narratives``, ``share`` of the month's narratives
    and ``change`` of that share since the month before. Every month from the first to the last
    narrative is there. Narratives without a date count for the themes, not for a month.
    """
    told = written(
        staged.where("consumer_complaint_narrative != ''").select(F.trunc("date_received", "month").alias("month"), words("consumer_complaint_narrative").alias("words")),
        "narrative-words",
    )
    total = told.count()
    least = max(2, total * least_share)
    said = written(told.select("month", phrases("words").alias("phrases")), "narrative-phrases")
    labels = staged.select(F.explode(F.array("issue", "sub_issue")).alias("label")).distinct().select(F.explode(phrases(words("label"))).alias("phrase"))
    common = said.select(F.explode("phrases").alias("phrase")).groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    common = common.join(labels.distinct(), "phrase", "left_anti")
    rarity = told.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.log(total / F.count(F.lit(1))).alias("rarity"))
    parts = common.select("phrase", F.explode(F.split("phrase", " ")).alias("word")).join(rarity, "word")
    # At most a narrative's average number of phrases, divided by least_share.
    weights = written(parts.groupBy("phrase").agg(F.sum("rarity").alias("weight")), "phrase-weights")
    kept = weights.select(F.coalesce(F.collect_list("phrase"), F.array().cast("array<string>"))).scalar()
    rows = written(said.withColumn("common", kept).select("month", F.array_intersect("phrases", "common").alias("phrases")), "narrative-themes")

    chosen: list[str] = []
    for _ in range(themes):
        left = rows.where(~F.arrays_overlap("phrases", F.array(*map(F.lit, chosen)))) if chosen else rows
        counted = left.select(F.explode("phrases").alias("phrase")).groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        best = counted.join(weights, "phrase").orderBy(F.round(F.col("n") * F.col("weight"), 6).desc(), "phrase").first()
        if best is None:
            break
        chosen.append(best["phrase"])

    dated = rows.where("month is not null")
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("all"))
    found = dated.select("month", F.explode("phrases").alias("theme")).where(F.col("theme").isin(chosen)).groupBy("theme", "month").agg(F.count(F.lit(1)).alias("narratives"))
    ranked = rows.sparkSession.createDataFrame(list(enumerate(chosen, 1)), "rank int, theme string")
    span = months.select(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).scalar()
    every = ranked.withColumn("months", span).select("rank", "theme", F.explode("months").alias("month"))
    filled = every.join(found, ["theme", "month"], "left").join(months, "month", "left").fillna(0, ["narratives"])
    shares = filled.withColumn("share", F.coalesce(F.col("narratives") / F.col("all"), F.lit(0.0)))
    before = F.lag("share").over(Window.partitionBy("theme").orderBy("month"))
    return shares.select("rank", "theme", "month", "narratives", "share", (F.col("share") - before).alias("change"))
