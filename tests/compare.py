"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import re
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from tributary import jobs
from tributary.plans.reference_sql import reference_sql
from tributary.schemas import RAW_TABLES

TABLES = RAW_TABLES + ("sales_extract_lines",)


FROM_SPARK = ("silver_customers", "silver_products", "silver_sales", "silver_demographics",
              "silver_locations", "dim_customers", "dim_product", "fact_sales")
"""Tables without reference SQL: their rules are tested with written-out rows, and the SQL
of later layers reads the tables themselves."""


def duckdb_rows(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    spark = SparkSession.getActiveSession()
    sql = reference_sql(name)
    for layer in set(re.findall(r"\w+", sql)).intersection(FROM_SPARK):
        con.register(layer, getattr(jobs, layer)(spark, source_dir).toArrow())
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, drop: tuple[int, ...] = ()) -> Counter:
    return Counter(tuple(_norm(v) for i, v in enumerate(r) if i not in drop) for r in rows)


def assert_same(spark_df, source_dir: str, name: str, ignore: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(source_dir, name)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    drop = tuple(i for i, c in enumerate(cols) if c in ignore)
    got = normalize([tuple(r) for r in spark_df.collect()], drop)
    want = normalize(expected, drop)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
