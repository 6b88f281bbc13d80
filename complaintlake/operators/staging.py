"""Staging: type the all-text landing table and classify products.

Staging is a narrow, map-only projection: no shuffle, and Catalyst prunes the
landing columns a caller does not read (the narrative is only scanned when
asked for).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.functions import columns as C

# Text columns staging copies unchanged, in output order.
COPIED_COLUMNS: tuple[str, ...] = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "consumer_complaint_narrative",
    "company_public_response",
    "company",
    "state",
    "zip_code",
    "submitted_via",
)

STAGED_COLUMNS: tuple[str, ...] = (
    ("complaint_id", "date_received")
    + COPIED_COLUMNS
    + ("company_response", "timely_response", "consumer_disputed", "has_narrative")
)
ENRICHED_COLUMNS: tuple[str, ...] = STAGED_COLUMNS + ("product_category",)


def staged_projection(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging columns for every raw row, plus ``keep`` raw columns.

    Rows with an unusable id are kept here with a NULL ``complaint_id``;
    :func:`stage_complaints` drops them.
    """
    return raw.select(
        C.parse_complaint_id("complaint_id").alias("complaint_id"),
        C.parse_day("date_received").alias("date_received"),
        *[F.col(c) for c in COPIED_COLUMNS],
        F.col("company_response_to_consumer").alias("company_response"),
        C.yes_flag("timely_response").alias("timely_response"),
        C.yes_flag("consumer_disputed").alias("consumer_disputed"),
        C.has_text("consumer_complaint_narrative").alias("has_narrative"),
        *[F.col(c).alias(f"raw_{c}") for c in keep],
    )


def stage_complaints(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged complaints: one row per landing row whose id is an integer.

    Ids become longs, ``date_received`` a date (NULL when it does not parse,
    the row stays), the two Yes/No flags booleans, and ``has_narrative`` is
    added. Repeated rows and ids are kept.
    """
    return staged_projection(raw, keep).where(F.col("complaint_id").isNotNull())


def invalid_complaint_rows(raw: DataFrame) -> DataFrame:
    """Landing rows staging drops, with the reason: ``empty`` or ``not_integer``."""
    return raw.where(C.parse_complaint_id("complaint_id").isNull()).select(
        "complaint_id",
        "fetch_day",
        "loaded_at",
        F.when(F.coalesce(F.trim(F.regexp_replace("complaint_id", r"\s", " ")), F.lit("")) == "", "empty")
        .otherwise("not_integer")
        .alias("reason"),
    )


def enrich_product_category(staged: DataFrame) -> DataFrame:
    """Adds ``product_category`` by the ordered substring rules."""
    return staged.withColumn("product_category", C.product_category("product"))
