"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("complaint_raw", "feed_hits", "fetched_html", "state_regions")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for table in TABLES:
            path = os.path.join(folder, f"{table}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset_diff(left: list[tuple], right: list[tuple], limit: int = 5) -> tuple[list, list]:
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    """Asserts the DataFrame equals the SQL result as a multiset, with the same column names."""
    cols, rows = spark_rows(df)
    ref_cols, ref_rows = duckdb_rows(sql, folder)
    assert cols == ref_cols, f"columns differ: {cols} vs {ref_cols}"
    only_spark, only_sql = multiset_diff(rows, ref_rows)
    assert not only_spark and not only_sql, (
        f"{len(rows)} vs {len(ref_rows)} rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
    )
