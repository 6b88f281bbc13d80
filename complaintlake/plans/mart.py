"""Building, storing and updating the complaint mart.

``refresh_mart`` is the entry point a daily job calls for a full rebuild: it stages
and enriches the landing table (exposed as the views ``stg_complaints`` and
``int_complaints_enriched``), writes the five dimensions and then the fact, and
commits all six tables together. ``update_mart`` follows a landing table instead: it
works on the days that changed since the last build, keeps every key and adds the new
members.

The mart lies under one fixed folder. Its manifest (see ``sources.versions``) names the
builds that each dimension consists of and, for every landing day, the build that
holds its fact rows. Readers take one manifest, so they see fact and dimensions of one
state, also while an update runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlake.operators import dimensions as D
from complaintlake.operators.fact import FACT_COLUMNS, Dimensions, complaint_fact, complaint_star
from complaintlake.operators.staging import enrich_product_category, stage_complaints
from complaintlake.sources import landing, versions

DIMENSION_TABLES: tuple[str, ...] = ("dim_date", "dim_product", "dim_company", "dim_geography", "dim_issue")
MART_TABLES: tuple[str, ...] = (*DIMENSION_TABLES, "fct_complaints")


@dataclass(frozen=True)
class Mart:
    """Staged and enriched complaints, the five dimensions and the fact of one build."""

    staged: DataFrame | None
    enriched: DataFrame | None
    dims: Dimensions
    fact: DataFrame
    location: str | None = None

    def star(self) -> DataFrame:
        return complaint_star(self.fact, self.dims)

    def tables(self) -> dict[str, DataFrame]:
        views = {"stg_complaints": self.staged, "int_complaints_enriched": self.enriched}
        return {name: view for name, view in views.items() if view is not None} | {
            "dim_date": self.dims.date,
            "dim_product": self.dims.product,
            "dim_company": self.dims.company,
            "dim_geography": self.dims.geography,
            "dim_issue": self.dims.issue,
            "fct_complaints": self.fact,
        }

    def create_views(self) -> None:
        """Offers the tables of this one state to SQL, under their names."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)


def build_dimensions(
    spark: SparkSession,
    staged: DataFrame,
    enriched: DataFrame,
    state_regions: DataFrame,
    as_of: dt.date,
    finish=None,
    known: Dimensions | None = None,
) -> Dimensions:
    """The five dimensions, built concurrently.

    The builders are independent small jobs (a distinct, then dense keys), so
    they are submitted from a small thread pool and share the cluster.
    ``finish`` (name, DataFrame) -> DataFrame, when given, runs in the same
    thread after each build, e.g. to write the table. With ``known`` dimensions only
    the members new to them are built; the date dimension is always whole.
    """
    builders = {
        "dim_date": lambda: D.date_dimension(spark, as_of),
        "dim_product": lambda: D.product_dimension(enriched, known and known.product),
        "dim_company": lambda: D.company_dimension(staged, known and known.company),
        "dim_geography": lambda: D.geography_dimension(staged, state_regions, known and known.geography),
        "dim_issue": lambda: D.issue_dimension(staged, known and known.issue),
    }

    def build(name: str) -> DataFrame:
        df = builders[name]()
        return finish(name, df) if finish is not None else df

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        built = dict(zip(builders, pool.map(build, builders)))
    return Dimensions(
        date=built["dim_date"],
        product=built["dim_product"],
        company=built["dim_company"],
        geography=built["dim_geography"],
        issue=built["dim_issue"],
    )


def build_mart(spark: SparkSession, raw: DataFrame, state_regions: DataFrame, as_of: dt.date) -> Mart:
    """The mart as DataFrames, without writing it (dimension keys are checkpointed)."""
    staged = stage_complaints(raw)
    enriched = enrich_product_category(staged)
    dims = build_dimensions(spark, staged, enriched, state_regions, as_of)
    return Mart(staged, enriched, dims, complaint_fact(enriched, dims, as_of))


# The landing day that a stored fact row comes from. It decides which build's rows count.
SOURCE_DAY = "raw_fetch_day"


def write_build(
    spark: SparkSession, raw: DataFrame, state_regions: DataFrame, as_of: dt.date, location: str, before: dict, known: Dimensions | None
) -> tuple[str, dict]:
    """Writes a build of the mart for the landing rows ``raw`` and returns its name and the tables' new manifest entry.

    The dimensions are written first, then the fact, whose keys are looked up in the
    dimensions as stored. Nothing is visible to readers yet.
    """
    build = f"b{uuid.uuid4().hex[:12]}"
    staged = stage_complaints(raw, ("fetch_day",))
    enriched = enrich_product_category(staged)
    builds = {name: [build] if known is None or name == "dim_date" else [*before["dimensions"][name], build] for name in DIMENSION_TABLES}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{location}/{name}/build={build}")
        return stored_table(spark, location, name, builds.get(name, [build]))

    dims = build_dimensions(spark, staged, enriched, state_regions, as_of, finish=write, known=known)
    fact = write("fct_complaints", complaint_fact(enriched, dims, as_of, keep=(SOURCE_DAY,)))
    days = {r[0].isoformat(): build for r in fact.select(SOURCE_DAY).distinct().collect()}  # one row per day
    return build, {"as_of": as_of.isoformat(), "dimensions": builds, "days": days}


def stored_table(spark: SparkSession, location: str, name: str, builds: list[str]) -> DataFrame:
    """The rows that some builds wrote for a table, with the column ``build``."""
    return spark.read.option("basePath", f"{location}/{name}").parquet(*[f"{location}/{name}/build={build}" for build in builds])


def read_mart(spark: SparkSession, location: str, content: dict | None = None) -> Mart:
    """The stored mart as it stands, or as a given manifest has it: five dimensions and the fact of one state."""
    location = location.rstrip("/")
    content = versions.latest_version(spark, location).content if content is None else content
    dims = {name: stored_table(spark, location, name, builds).drop("build") for name, builds in content["dimensions"].items()}
    days: dict[str, list[dt.date]] = {}
    for day, build in content["days"].items():
        days.setdefault(build, []).append(dt.date.fromisoformat(day))
    # Of each build only the days count that no later build has replaced.
    live = reduce(or_, [(F.col("build") == build) & F.col(SOURCE_DAY).isin(of_build) for build, of_build in days.items()], F.lit(False))
    fact = stored_table(spark, location, "fct_complaints", list(days) or content["dimensions"]["dim_date"]).where(live)
    return Mart(
        None,
        None,
        Dimensions(dims["dim_date"], dims["dim_product"], dims["dim_company"], dims["dim_geography"], dims["dim_issue"]),
        fact.select(*FACT_COLUMNS),
        location,
    )


def refresh_mart(
    spark: SparkSession, raw: DataFrame, state_regions: DataFrame, as_of: dt.date, location: str, sources: dict[str, str] | None = None
) -> Mart:
    """Fully rebuilds the mart at ``location`` from the landing table and replaces all six tables in one commit.

    Rebuilding from the same input gives identical tables. ``sources`` says which folder
    each landing day was read from; ``update_mart`` needs it to tell what has changed.
    """
    location = location.rstrip("/")
    before = versions.latest_version(spark, location)
    build, content = write_build(spark, raw, state_regions, as_of, location, before.content, None)
    versions.commit(spark, location, before, content | {"sources": sources or {}})
    staged = stage_complaints(raw)
    mart = read_mart(spark, location, content)
    mart = replace(mart, staged=staged, enriched=enrich_product_category(staged), location=f"{location}/checks/{build}")
    mart.create_views()
    return mart


def update_mart(spark: SparkSession, landing_location: str, state_regions: DataFrame, as_of: dt.date, location: str) -> Mart:
    """Brings the stored mart in line with a landing table, in one commit; the first call builds it.

    Only days that were written or emptied since the last build are staged again; the
    fact rows of all others stay where they are. A member keeps its key, even when no
    complaint uses it any more, and new ones are numbered after the highest key. Without
    a change nothing is written.
    """
    location = location.rstrip("/")
    landed = versions.latest_version(spark, landing_location).content
    sources = {day: entry["folder"] for day, entry in landed.get("days", {}).items()}
    before = versions.latest_version(spark, location)
    if not before.number:
        return refresh_mart(spark, landing.landing_frame(spark, landing_location, landed), state_regions, as_of, location, sources)
    old = before.content
    changed = {day for day in sources.keys() | old["sources"].keys() if sources.get(day) != old["sources"].get(day)}
    if old["as_of"] != as_of.isoformat():
        # The calendar ends on another day, which decides whether later dates have a key.
        ends = min(old["as_of"], as_of.isoformat())
        changed |= {day for day, entry in landed["days"].items() if (entry["latest"] or "") > ends}
    elif not changed:
        return read_mart(spark, location, old)
    raw = landing.landing_frame(spark, landing_location, landed, sorted(changed))
    _, new = write_build(spark, raw, state_regions, as_of, location, old, read_mart(spark, location, old).dims)
    days = {day: build for day, build in old["days"].items() if day not in changed} | new["days"]
    content = new | {"days": days, "sources": sources}
    versions.commit(spark, location, before, content)
    return read_mart(spark, location, content)
