"""Dense surrogate keys and size-checked dimension lookups.

A global ``row_number()`` over an unpartitioned window funnels every member
through one task. Here members are range-partitioned on the sort columns
instead, numbered inside their partition, and shifted by the row counts of
the partitions before them: the only global step works on one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row position within the partition below it.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1

# Dimensions up to this many rows are broadcast to the fact; larger ones take a
# shuffle join, where adaptive execution splits skewed fact partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000


def dense_keys(members: DataFrame, order_by: list[str], key: str, partitions: int | None = None) -> DataFrame:
    """Numbers distinct ``members`` 1..n in ascending order of ``order_by``.

    Strings compare by UTF-8 bytes, which is Unicode code-point order. The
    members must not contain NULLs in the sort columns. The numbered rows are
    checkpointed so the numbering is computed once and stays stable when a
    task is retried.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc() for c in order_by]
    positioned = (
        members.repartitionByRange(partitions, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    sizes = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is cheap even in one task.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = positioned.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    key_col = (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)).cast("int")
    cols = [c for c in members.columns]
    return numbered.select(key_col.alias(key), *cols)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether a table is proven small enough to broadcast: its row count is at most ``max_rows``.

    Meant for materialized tables (written dimensions, lookups, checkpoints),
    whose count comes from file metadata without a shuffle.
    """
    return df.count() <= max_rows


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    condition: Column | list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keys: list[tuple[str, str]] | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """Left-joins a dimension to a fact, broadcasting it only when its size is proven small.

    When the dimension is too large to broadcast and the equi-join ``keys``
    (fact column, dimension column) are given, the fact is split so that no
    key value lands in one task with a large share of the rows: rows with a
    NULL key cannot match and skip the join; rows whose key holds more than
    ``hot_share`` of the fact (at most ``1 / hot_share`` values, so a bounded
    set) join a broadcast slice of the dimension; only the remaining rows
    take the shuffle join.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), condition, how)
    if keys is None or how != "left":
        return fact.join(dim, condition, how)
    # The fact feeds several branches below; a reliable checkpoint computes it once.
    ensure_checkpoint_dir(fact.sparkSession)
    fact = fact.checkpoint(eager=True)
    fact_cols = [f for f, _ in keys]
    has_key = None
    for c in fact_cols:
        present = F.col(c).isNotNull()
        has_key = present if has_key is None else has_key & present
    keyed, unkeyed = fact.where(has_key), fact.where(~has_key)
    counts = keyed.groupBy(*fact_cols).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    hot = counts.where(F.col("_rows") > F.lit(max(1, int(total * hot_share)))).select(*fact_cols)
    hot_fact = keyed.join(F.broadcast(hot), fact_cols, "left_semi")
    cold_fact = keyed.join(F.broadcast(hot), fact_cols, "left_anti")
    hot_keys = hot.select(*[F.col(f).alias(d) for f, d in keys])
    hot_dim = dim.join(F.broadcast(hot_keys), [d for _, d in keys], "left_semi")
    joined_hot = hot_fact.join(F.broadcast(hot_dim), condition, "left")
    joined_cold = cold_fact.join(dim, condition, "left")
    no_match = unkeyed.select(*fact.columns, *[F.lit(None).cast(t).alias(n) for n, t in dim.dtypes])
    return joined_hot.unionByName(joined_cold).unionByName(no_match)
