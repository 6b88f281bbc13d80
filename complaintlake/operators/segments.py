"""Which groups of complaints stand out: issues typical of a company, segments that drive a rise, and money at stake.

Rows are counted per combination of attributes first; everything after that
works on the counts, so a company or product with a third of all rows costs
no more than others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.session import written

# Attributes that a segment can fix, in alphabetical order.
SEGMENT_ATTRIBUTES: tuple[str, ...] = ("company", "issue", "product", "state", "submitted_via")

# A dollar sign and digits, plain or in groups of three, then cents if there are two digits of them.
AMOUNT = r"\$(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{2})?"


def _exact(count: str | Column) -> Column:
    return C.col(count).cast("decimal(19,0)")


def company_signature_issues(staged: DataFrame, min_rows: int = 10) -> DataFrame:
    """Issues that make up more of a company's complaints about a product than of all companies' together.

    Rows without a company, product or issue don't count. ``lift`` divides the
    company's share by the market's; whether it is above 1 is decided on whole numbers.
    """
    known = staged.where(F.col("company").isNotNull() & F.col("product").isNotNull() & F.col("issue").isNotNull())
    counts = written(known.groupBy("company", "product", "issue").agg(F.count(F.lit(1)).alias("complaint_count")), "issue-counts")
    of_company = counts.groupBy("company", "product").agg(F.sum("complaint_count").alias("company_rows"))
    of_issue = counts.groupBy("product", "issue").agg(F.sum("complaint_count").alias("issue_rows"))
    of_product = counts.groupBy("product").agg(F.sum("complaint_count").alias("product_rows"))
    rows = counts.where(F.col("complaint_count") >= min_rows).join(of_company, ["company", "product"]).join(of_issue, ["product", "issue"]).join(of_product, "product")
    above = _exact("complaint_count") * _exact("product_rows") > _exact("company_rows") * _exact("issue_rows")
    shares = rows.where(above).select(
        "company", "product", "issue", "complaint_count", (F.col("complaint_count") / F.col("company_rows")).alias("company_share"), (F.col("issue_rows") / F.col("product_rows")).alias("market_share")
    )
    return shares.withColumn("lift", F.col("company_share") / F.col("market_share"))


def rise_drivers(staged: DataFrame, year: int = 2024, most: int = 10) -> DataFrame:
    """The segments whose complaints outgrew the market most from the year before ``year``, none counted twice.

    A segment fixes the value of one or two attributes; NULL is a value. Its excess is
    its rows of ``year`` less what it would have at the market's growth. The segment with
    the greatest excess is ranked, its rows are set aside, and the rest is searched again.
    Ties go to a single attribute, then to the least names and values. Each search aggregates
    the counts anew and hands one row to the driver.
    """
    before, after = f"rows_{year - 1}", f"rows_{year}"
    received = F.year("date_received")
    cells = staged.where(received.isin(year - 1, year)).groupBy(*SEGMENT_ATTRIBUTES).agg(F.count_if(received == year - 1).alias(before), F.count_if(received == year).alias(after))
    left = cells = written(cells, "segment-cells")
    totals = cells.agg(F.sum(before), F.sum(after)).first()
    ranked = []
    names = ["attribute_1", "value_1", "attribute_2", "value_2"]
    single = [(a, None) for a in SEGMENT_ATTRIBUTES]
    segments = F.array(
        *[
            F.struct(*[c.cast("string").alias(n) for c, n in zip((F.lit(a), F.col(a), F.lit(b), F.col(b) if b else F.lit(None)), names, strict=True)])
            for a, b in [*single, *combinations(SEGMENT_ATTRIBUTES, 2)]
        ]
    )
    while totals[0] and len(ranked) < most:
        sums = left.select(F.explode(segments).alias("s"), before, after).groupBy("s").agg(F.sum(before).alias(before), F.sum(after).alias(after))
        # The excess times all rows of the year before is a whole number.
        scored = sums.select("s.*", before, after, (_exact(after) * F.lit(totals[0]) - _exact(before) * F.lit(totals[1])).alias("score"))
        order = [F.col("score").desc(), F.col("attribute_2").isNotNull(), *[F.col(n).asc_nulls_first() for n in names]]
        best = scored.where("score > 0").orderBy(*order).limit(1).collect()
        if not best:
            break
        top = best[0]
        ranked.append((len(ranked) + 1, *top[:6], float(top.score) / totals[0]))
        inside = F.col(top.attribute_1).eqNullSafe(F.lit(top.value_1))
        if top.attribute_2:
            inside &= F.col(top.attribute_2).eqNullSafe(F.lit(top.value_2))
        left = left.where(~inside)
    columns = f"rank int, attribute_1 string, value_1 string, attribute_2 string, value_2 string, {before} long, {after} long, excess double"
    return staged.sparkSession.createDataFrame(ranked, columns)


def largest_amount(text: str | Column) -> Column:
    """The greatest dollar amount that a text names; NULL if it names none."""
    found = F.regexp_extract_all(C.col(text), F.lit(AMOUNT), F.lit(0))
    return F.array_max(F.transform(found, lambda amount: F.translate(amount, "$,", "").cast("double")))


def money_at_stake(complaints: DataFrame) -> DataFrame:
    """How much money narratives are about, per product category and state: exact median and 90th percentile.

    ``complaints`` has one row per complaint. A complaint's amount is the greatest that its narrative
    names. NULL and empty states are groups of their own; groups without any amount are left out.
    Amounts are counted before they are ranked.
    """
    group = ["product_category", "state"]
    told = complaints.where("has_narrative").select(C.product_category("product").alias("product_category"), "state", largest_amount("consumer_complaint_narrative").alias("amount"))
    counts = told.groupBy(*group, "amount").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    named = F.when(F.col("amount").isNotNull(), F.col("n"))
    placed = counts.select("*", F.sum("n").over(whole).alias("narratives"), F.sum(named).over(whole).alias("with_amount"), F.sum(named).over(whole.orderBy(F.col("amount").asc_nulls_first())).alias("up_to"))
    reached = lambda tenths: F.min(F.when(F.col("up_to") * 10 >= F.col("with_amount") * tenths, F.col("amount")))
    return placed.where("with_amount > 0").groupBy(*group, "narratives", "with_amount").agg(reached(5).alias("median_amount"), reached(9).alias("p90_amount"))
