"""Company-name clusters against a brute-force all-pairs reference on small inputs."""

from __future__ import annotations

import re
import unicodedata

import pytest

from compare import data_dir
from complaintlake.operators.clusters import company_name_clusters
from complaintlake.plans import name_jobs

SUFFIXES = {"inc", "llc", "corp", "corporation", "co", "lp", "group"}


def norm(name: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower()
    words = re.sub(r"[^a-z0-9]+", " ", folded).strip().split()
    while words:
        if words[-1] in SUFFIXES:
            words.pop()
        elif words[-2:] == ["n", "a"]:
            words = words[:-2]
        else:
            break
    return " ".join(words)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if abs(len(a) - len(b)) != 1:
        return False
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def brute_clusters(names: list[str]) -> dict[str, tuple[str, int]]:
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    norms = {n: norm(n) for n in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            na, nb = norms[a], norms[b]
            if na == nb or (len(na) >= 8 and len(nb) >= 8 and one_edit(na, nb)):
                parent[find(a)] = find(b)
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_made_up_variants_cluster_transitively(spark):
    # Made-up company names with case, accent, suffix and one-letter variants.
    names = [
        "Acme Bank, N.A.", "ACME BANK", "Acme Bank Inc", "Acmé Bank", "Riverstone Lending", "Riverston Lending",
        "Riverstone Lendings", "Rivertone Lendings", "Zeta Co", "Zeta", "Beta LLC", "Gamma Group Inc",
        "Shortnm", "Shortnn", "Northgate Consumer Data Inc.", "Northgate Consumer Data Corporation",
    ]
    df = spark.createDataFrame([(n,) for n in names], "company_name string")
    got = {r["company_name"]: (r["cluster_id"], r["cluster_size"]) for r in company_name_clusters(df).collect()}
    assert got == brute_clusters(names)
    assert got["Rivertone Lendings"][0] == "Riverston Lending"
    assert got["Shortnm"] != got["Shortnn"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_all_pairs_reference(spark, folder):
    got = {r["company_name"]: (r["cluster_id"], r["cluster_size"]) for r in name_jobs.company_name_clusters_job(spark, data_dir(folder)).collect()}
    assert got == brute_clusters(sorted(got))
