"""Clusters of company-name spelling variants.

Names are normalized (Unicode compatibility decomposition without combining
marks, lower case, runs of other characters as one space, legal-form
suffixes stripped). Two names are linked when their norms are equal, or when
both norms have at least ``min_length`` characters and differ by one
insertion, deletion or substitution. Clusters are the connected components.

Near matches are found without comparing all pairs. Each norm emits its
one-character deletions tagged with the deleted position:

* two norms of equal length with the same (deletion, position) differ only
  at that position, so every such group is linked by joining each member to
  the group's smallest norm (a star, never all pairs);
* a norm one character longer than another links to it when one of its
  deletions equals the shorter norm, an equi-join with one match per
  deletion.

Components come from iterated min-label propagation over those edges; each
round is checkpointed to cut lineage, and the loop stops when no label
changes.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from complaintlake.session import ensure_checkpoint_dir

# Legal-form words stripped from the end of a normalized name ("n a" is a pair).
SUFFIX_WORDS: tuple[str, ...] = ("inc", "llc", "corp", "corporation", "co", "lp", "group", "n a")
MIN_NEAR_LENGTH = 8

_SUFFIX = "(?:" + "|".join(SUFFIX_WORDS) + ")"
_TRAILING_SUFFIXES = rf"(?:^| ){_SUFFIX}(?: {_SUFFIX})*$"


@F.pandas_udf(StringType())
def fold_marks(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with combining marks dropped, lower-cased."""

    def fold(name):
        if not isinstance(name, str):
            return name
        decomposed = unicodedata.normalize("NFKD", name)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

    return names.map(fold)


def normalized_name(name) -> F.Column:
    """The comparison form of a company name."""
    folded = fold_marks(name)
    spaced = F.trim(F.regexp_replace(folded, r"[^a-z0-9]+", " "))
    return F.trim(F.regexp_replace(spaced, _TRAILING_SUFFIXES, ""))


def _deletions(norms: DataFrame, min_length: int) -> DataFrame:
    """Every one-character deletion of norms at least ``min_length`` long, with its position."""
    long_enough = norms.where(F.length("norm") >= min_length)
    positions = long_enough.select("norm", F.posexplode(F.split("norm", "")).alias("pos", "_ch"))
    deleted = F.expr("concat(substring(norm, 1, pos), substring(norm, pos + 2))")
    return positions.select("norm", "pos", F.length("norm").alias("len"), deleted.alias("deleted"))


def near_match_edges(norms: DataFrame, min_length: int = MIN_NEAR_LENGTH) -> DataFrame:
    """Edges (a, b) between distinct norms one edit apart, both at least ``min_length`` long."""
    deletions = _deletions(norms, min_length)
    groups = deletions.groupBy("deleted", "pos", "len").agg(F.min("norm").alias("_root"))
    substitutions = deletions.join(groups, ["deleted", "pos", "len"]).select(
        F.col("norm").alias("a"), F.col("_root").alias("b")
    )
    shorter = norms.where(F.length("norm") >= min_length).select(F.col("norm").alias("_short"))
    indels = deletions.where(F.col("len") > min_length).join(
        shorter, F.col("deleted") == F.col("_short")
    ).select(F.col("norm").alias("a"), F.col("_short").alias("b"))
    return substitutions.unionByName(indels).where(F.col("a") != F.col("b")).distinct()


def connected_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagates the smallest label across edges until no label changes.

    ``labels`` holds (node, label); ``edges`` holds (a, b) node pairs.
    Returns (node, label) where label is the smallest label of the node's
    connected component.
    """
    ensure_checkpoint_dir(labels.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint(eager=True)
    current = labels.checkpoint(eager=True)
    while True:
        offered = both.join(current.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        candidate = current.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        updated = candidate.checkpoint(eager=True)
        changed = updated.alias("n").join(current.alias("o"), "node").where(F.col("n.label") < F.col("o.label")).limit(1).count()
        current = updated
        if changed == 0:
            return current


def company_name_clusters(names: DataFrame, min_length: int = MIN_NEAR_LENGTH) -> DataFrame:
    """One row per distinct name: its cluster (the cluster's smallest name) and the cluster size."""
    named = names.select(F.col("company_name")).distinct().withColumn("norm", normalized_name(F.col("company_name")))
    named = named.checkpoint(eager=True)
    norms = named.groupBy("norm").agg(F.min("company_name").alias("label"))
    edges = near_match_edges(norms.select("norm"), min_length)
    labels = connected_labels(norms.select(F.col("norm").alias("node"), "label"), edges)
    clustered = named.join(labels.withColumnRenamed("node", "norm"), "norm").select(
        "company_name", F.col("label").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("company_name", "cluster_id", "cluster_size")
