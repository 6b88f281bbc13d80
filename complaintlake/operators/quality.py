"""Declarative data checks over the staged, enriched and mart tables.

A check names a model, a column, a rule and a severity. Four rules exist:
``not_null`` (failures are NULL rows; '' passes), ``unique`` (distinct
non-NULL values seen twice or more), ``accepted_values`` (distinct non-NULL
values outside a list) and ``relationships`` (non-NULL child rows with no
parent row). A failing ``error`` check fails the build; a ``warn`` check only
warns.

All not-null counts of a model come from one aggregate over it. Unique
checks group by the checked column (partial aggregation first); accepted
values and relationships are anti-joins against the accepted set or the
parent keys, broadcast when their size is proven small, so the child table
is scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.functions import columns as C
from complaintlake.operators.keys import fits_broadcast

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    rule: str
    severity: str = ERROR
    values: tuple[str, ...] | None = None
    values_from: tuple[str, str] | None = None
    parent: tuple[str, str] | None = None


def complaint_suite() -> tuple[Check, ...]:
    """The 36 declared checks of the complaint models."""
    checks = [
        Check("stg_complaints", "complaint_id", "not_null"),
        Check("stg_complaints", "complaint_id", "unique"),
        Check("stg_complaints", "date_received", "not_null"),
        Check("stg_complaints", "product", "not_null"),
        Check("stg_complaints", "state", "accepted_values", WARN, values_from=("state_regions", "state_abbrev")),
        Check("int_complaints_enriched", "complaint_id", "not_null"),
        Check("int_complaints_enriched", "complaint_id", "unique"),
        Check("int_complaints_enriched", "product_category", "not_null"),
        Check("int_complaints_enriched", "product_category", "accepted_values", values=C.CATEGORIES),
        Check("fct_complaints", "complaint_id", "not_null"),
        Check("fct_complaints", "complaint_id", "unique"),
    ]
    for key, dim, severity in (
        ("date_key", "dim_date", ERROR),
        ("product_key", "dim_product", ERROR),
        ("company_key", "dim_company", WARN),
        ("state_key", "dim_geography", WARN),
        ("issue_key", "dim_issue", ERROR),
    ):
        checks.append(Check("fct_complaints", key, "not_null", severity))
        checks.append(Check("fct_complaints", key, "relationships", severity, parent=(dim, key)))
    for dim, key, attribute in (
        ("dim_date", "date_key", "full_date"),
        ("dim_product", "product_key", "product"),
        ("dim_company", "company_key", "company_name"),
        ("dim_geography", "state_key", "state_abbrev"),
        ("dim_issue", "issue_key", "issue"),
    ):
        checks.append(Check(dim, key, "not_null"))
        checks.append(Check(dim, key, "unique"))
        checks.append(Check(dim, attribute, "not_null"))
    return tuple(checks)


RESULT_SCHEMA = "model string, column_name string, rule string, severity string, failures bigint, status string"


def _one_row(df: DataFrame, check: Check, failures) -> DataFrame:
    return df.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.rule).alias("rule"),
        F.lit(check.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    )


def _accepted(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    if check.values_from is not None:
        name, column = check.values_from
        return tables[name].select(F.col(column).alias("_accepted"))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(v,) for v in check.values or ()], "_accepted string")


def outside_values(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values of the checked column outside its accepted set, with row counts."""
    accepted = _accepted(check, tables)
    values = (
        tables[check.model]
        .where(F.col(check.column).isNotNull())
        .groupBy(F.col(check.column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    side = F.broadcast(accepted) if fits_broadcast(accepted) else accepted
    return values.join(side, F.col("value") == F.col("_accepted"), "left_anti")


def repeated_values(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values of the checked column held by more than one row, with their counts."""
    return (
        tables[check.model]
        .where(F.col(check.column).isNotNull())
        .groupBy(F.col(check.column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_rows(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parent_name, parent_field = check.parent
    parents = tables[parent_name].select(F.col(parent_field).alias("_parent"))
    side = F.broadcast(parents) if fits_broadcast(parents) else parents
    child = tables[check.model].where(F.col(check.column).isNotNull())
    return child.join(side, F.col(check.column) == F.col("_parent"), "left_anti")


def run_checks(tables: dict[str, DataFrame], suite: Sequence[Check] = ()) -> DataFrame:
    """One result row per check: model, column, rule, severity, failures and status."""
    suite = tuple(suite) or complaint_suite()
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in suite:
        by_model.setdefault(check.model, []).append(check)
    for model, checks in by_model.items():
        df = tables[model]
        not_null = [c for c in checks if c.rule == "not_null"]
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_nn{i}") for i, c in enumerate(not_null)])
            for i, c in enumerate(not_null):
                parts.append(_one_row(counts, c, F.col(f"_nn{i}")))
        for c in checks:
            if c.rule == "unique":
                parts.append(_one_row(repeated_values(c, tables).agg(F.count(F.lit(1)).alias("_f")), c, F.col("_f")))
            elif c.rule == "accepted_values":
                parts.append(_one_row(outside_values(c, tables).agg(F.count(F.lit(1)).alias("_f")), c, F.col("_f")))
            elif c.rule == "relationships":
                parts.append(_one_row(orphan_rows(c, tables).agg(F.count(F.lit(1)).alias("_f")), c, F.col("_f")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == ERROR, "fail").otherwise("warn")
    return result.withColumn("status", status)


def build_failed(results: DataFrame) -> bool:
    """Whether any error-severity check failed (reads one aggregated row)."""
    return results.where(F.col("status") == "fail").limit(1).count() > 0


def not_null_violations(tables: dict[str, DataFrame], suite: Sequence[Check] = ()) -> DataFrame:
    """One row per row breaking a not-null check, with the row's complaint id where it has one."""
    suite = tuple(suite) or complaint_suite()
    parts = []
    for c in suite:
        if c.rule != "not_null":
            continue
        df = tables[c.model]
        cid = F.col("complaint_id") if "complaint_id" in df.columns else F.lit(None)
        parts.append(
            df.where(F.col(c.column).isNull()).select(
                F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), cid.cast("long").alias("complaint_id")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_violations(tables: dict[str, DataFrame], suite: Sequence[Check] = ()) -> DataFrame:
    """One row per key value held by more than one row of a unique column."""
    suite = tuple(suite) or complaint_suite()
    parts = [
        repeated_values(c, tables).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col("value").cast("long").alias("value"),
            "occurrences",
        )
        for c in suite
        if c.rule == "unique"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_violations(tables: dict[str, DataFrame], suite: Sequence[Check] = ()) -> DataFrame:
    """One row per check and value outside its accepted set, with the rows holding it."""
    suite = tuple(suite) or complaint_suite()
    parts = [
        outside_values(c, tables).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            "rows",
        )
        for c in suite
        if c.rule == "accepted_values"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_violations(tables: dict[str, DataFrame], suite: Sequence[Check] = ()) -> DataFrame:
    """One row per fact key value with no dimension row, with the fact rows holding it."""
    suite = tuple(suite) or complaint_suite()
    parts = [
        orphan_rows(c, tables)
        .groupBy(F.col(c.column).cast("long").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .select(F.lit(c.column).alias("column_name"), "key_value", "fact_rows")
        for c in suite
        if c.rule == "relationships"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
