"""Data-quality checks.  Each returns the offending rows; empty means pass.

Checks are aggregations with map-side partial aggregation, or plain filters,
so they run in one pass over their input and stay cheap on large tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.cleansing import match_key, measures_inconsistent
from tributary.schemas import DOMAINS


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Key values seen more than once, with ``duplicate_count``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
              .where(F.col("duplicate_count") > 1))


def check_customer_keys(dim: DataFrame) -> DataFrame:
    """Repeated ``customer_key`` values, and customer ids repeated by ERP fan-out."""
    by_key = duplicate_keys(dim.where(F.col("customer_key").isNotNull()),
                            [F.col("customer_key").alias("key_value")])
    by_id = duplicate_keys(dim.where(F.col("customer_id").isNotNull()),
                           [F.col("customer_id").alias("key_value")])
    return union_all([
        by_key.select(F.lit("customer_key").alias("key_column"), "key_value", "duplicate_count"),
        by_id.select(F.lit("customer_id").alias("key_column"), "key_value", "duplicate_count"),
    ])


def check_product_keys(dim: DataFrame) -> DataFrame:
    """Product keys with more than one current row, and repeated surrogates."""
    by_key = duplicate_keys(dim.where(F.col("product_key").isNotNull()),
                            [match_key("product_key").alias("key_value")])
    by_okey = duplicate_keys(dim.where(F.col("product_okey").isNotNull()),
                             [F.col("product_okey").cast("string").alias("key_value")])
    return union_all([
        by_key.select(F.lit("product_key").alias("key_column"), "key_value", "duplicate_count"),
        by_okey.select(F.lit("product_okey").alias("key_column"), "key_value", "duplicate_count"),
    ])


def missing_reference(customer_key: str = "customer_key",
                      product_key: str = "product_okey") -> Column:
    """'customer', 'product' or 'both' for a fact row without its dimension rows."""
    no_c, no_p = F.col(customer_key).isNull(), F.col(product_key).isNull()
    return (F.when(no_c & no_p, F.lit("both"))
             .when(no_c, F.lit("customer"))
             .when(no_p, F.lit("product")))


def check_fact_integrity(fact: DataFrame, customer_key: str = "customer_key",
                         product_key: str = "product_okey") -> DataFrame:
    """Fact rows whose customer or product is missing, each reported once.

    The key columns may also be the dimensions' natural keys of order lines
    joined on natural keys: a dimension row always has one, so it is NULL
    exactly when no dimension row matched.
    """
    return (fact.where(F.col(customer_key).isNull() | F.col(product_key).isNull())
                .withColumn("missing", missing_reference(customer_key, product_key)))


def check_primary_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL or repeated natural keys.  ``tables`` maps name -> (frame, key column)."""
    parts = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences"))
        parts.append(counted.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value",
                             F.when(F.col("key_value").isNull(), F.lit("null"))
                              .otherwise(F.lit("repeated")).alias("problem"),
                             "occurrences"))
    return union_all(parts)


def check_whitespace(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: values that begin or end with a space, and the smallest one."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        aggs = []
        for c in text_cols:
            bad = F.col(c).startswith(" ") | F.col(c).endswith(" ")
            aggs += [F.count_if(bad).alias(f"n_{c}"), F.min(F.when(bad, F.col(c))).alias(f"e_{c}")]
        one = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("violations"),
                     F.col(f"e_{c}").alias("example")) for c in text_cols]))
        parts.append(one.select(rows.alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", "r.violations", "r.example"))
    return union_all(parts).where(F.col("violations") > 0)


def check_domain(tables: Mapping[str, DataFrame],
                 domains: Mapping[tuple[str, str], Sequence[str]] = DOMAINS) -> DataFrame:
    """Counts of values outside the allowed labels (NULL included)."""
    parts = []
    for (name, column), allowed in domains.items():
        if name not in tables:
            continue
        df = tables[name]
        bad = ~F.coalesce(F.col(column).isin(*allowed), F.lit(False))
        parts.append(df.where(bad).groupBy(F.col(column).alias("value"))
                       .agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                               "value", "rows"))
    return union_all(parts)


NATURAL_KEYS = {"silver_customers": "cst_id", "silver_products": "prd_id", "silver_demographics": "CID",
                "silver_locations": "CID", "silver_categories": "ID"}
"""Key column of each clean table that has one."""

DATE_ORDER = {
    "silver_products": {"product_end_before_start": ("prd_end_dt", "prd_start_dt")},
    "silver_sales": {"ship_before_order": ("sls_ship_dt", "sls_order_dt"),
                     "due_before_order": ("sls_due_dt", "sls_order_dt"),
                     "due_before_ship": ("sls_due_dt", "sls_ship_dt")},
}
"""Per clean table and check: a date, and the one it must not lie before."""


def check_date_order(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Always four rows: counts of rows whose dates are out of order."""
    parts = []
    for name, df in (("silver_products", products), ("silver_sales", sales)):
        counts = df.agg(*[F.count_if(F.col(later) < F.col(earlier)).alias(check)
                          for check, (later, earlier) in DATE_ORDER[name].items()])
        parts.append(counts.unpivot([], list(DATE_ORDER[name]), "check_name", "violations")
                           .select(F.lit(name).alias("table_name"), "check_name", "violations"))
    return union_all(parts)


def check_measures(sales: DataFrame) -> DataFrame:
    """Clean order lines whose measures are missing, not positive or inconsistent."""
    return sales.where(measures_inconsistent("sls_sales", "sls_quantity", "sls_price"))


def clean_table_failures(name: str, df: DataFrame) -> DataFrame:
    """Failures of one clean table per check, all counted in one pass over it.

    A table with a natural key is grouped by it first, so that NULL and
    repeated keys are counted along with the other checks.
    """
    key = NATURAL_KEYS.get(name)
    conditions = {
        "domain": [~F.coalesce(F.col(column).isin(*allowed), F.lit(False))
                   for (table, column), allowed in DOMAINS.items() if table == name],
        "date_order": [F.col(later) < F.col(earlier)
                       for later, earlier in DATE_ORDER.get(name, {}).values()],
        "measures": [measures_inconsistent("sls_sales", "sls_quantity", "sls_price")]
                    if name == "silver_sales" else [],
    }
    counts = [sum((F.count_if(c) for c in found), F.lit(0).cast("bigint")).alias(check)
              for check, found in conditions.items()]
    if key is None:
        totals = df.agg(F.lit(0).cast("bigint").alias("primary_key"), *counts)
    else:
        by_key = df.groupBy(F.col(key).cast("string").alias("_key")).agg(
            F.count(F.lit(1)).alias("_rows"), *counts)
        failing = F.when(F.col("_key").isNull() | (F.col("_rows") > 1), F.col("_rows"))
        totals = by_key.agg(F.sum(failing).alias("primary_key"), *[F.sum(c).alias(c) for c in conditions])
    return totals.unpivot([], ["primary_key", *conditions], "check_name", "failures")


def clean_layer_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (check_name, failures, passed) row per check over all clean tables."""
    failures = union_all([clean_table_failures(name, df) for name, df in tables.items()])
    return failures.groupBy("check_name").agg(
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures")).select(
        "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def summary_row(check_name: str, failures: DataFrame, column: str | None) -> DataFrame:
    """One (check_name, failures, passed) row from a check's output."""
    total = F.count(F.lit(1)) if column is None else F.sum(column)
    return failures.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(check_name).alias("check_name"), "failures",
        (F.col("failures") == 0).alias("passed"))
