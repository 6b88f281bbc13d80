"""The fact built with shuffle lookups (hot keys split out) equals the one built with broadcasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir, multiset_diff
from complaintlake.operators.fact import complaint_fact
from complaintlake.operators.keys import lookup
from complaintlake.plans import mart_jobs
from complaintlake.plans.mart import build_mart
from complaintlake.sources import tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fact_without_broadcast_equals_fact_with_broadcast(spark, name):
    folder = data_dir(name)
    mart = build_mart(spark, tables.complaint_raw(spark, folder), tables.state_regions(spark, folder), mart_jobs.AS_OF)
    shuffled = complaint_fact(mart.enriched, mart.dims, mart_jobs.AS_OF, max_broadcast_rows=0)
    got, want = [tuple(r) for r in shuffled.collect()], [tuple(r) for r in mart.fact.collect()]
    only_a, only_b = multiset_diff(got, want)
    assert len(got) == len(want) and not only_a and not only_b, (len(got), len(want), only_a, only_b)


def test_hot_and_null_keys_keep_every_fact_row(spark):
    # Made-up rows: one key holds most of the fact, others are rare, some are NULL.
    fact = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("rare", 1), ("missing", 2)] + [(None, i) for i in range(50)],
        "k string, v int",
    )
    dim = spark.createDataFrame([("hot", 10), ("rare", 20)], "dk string, key int")
    joined = lookup(fact, dim, F.col("k") == F.col("dk"), max_broadcast_rows=0, keys=[("k", "dk")], hot_share=0.1)
    assert joined.count() == fact.count()
    keys = {(r["k"], r["key"]) for r in joined.select("k", "key").distinct().collect()}
    assert keys == {("hot", 10), ("rare", 20), ("missing", None), (None, None)}
