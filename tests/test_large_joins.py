"""Reports that must not copy or move whole order lines more often than needed.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tributary.plans import gold, reports, restatements

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
         "sls_due_dt date, sls_sales decimal(18,0), sls_quantity decimal(18,0), sls_price decimal(18,0)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sales(spark, *lines):
    day = dt.date(2025, 6, 10)
    return spark.createDataFrame([(o, p, c, day, day, day, 10, 1, 10) for o, p, c in lines],
                                 SALES.replace("decimal(18,0)", "bigint")).selectExpr(
        *[f"cast({f.split()[0]} as {f.split()[1]}) {f.split()[0]}" for f in SALES.split(", ")])


def _products(spark, *keys):
    return spark.createDataFrame([(i + 1, k, "Bikes") for i, k in enumerate(keys)],
                                 "product_okey bigint, product_key string, category string")


def test_only_lines_without_a_dimension_row_are_unmatched(spark):
    sales = _sales(spark, ("SO1", "p1 ", 1), ("SO2", "P9", 1), ("SO3", "P1", 9), ("SO4", None, 1), ("SO5", "P1", None))
    people = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    found = gold.unmatched_lines(sales, people, _products(spark, "P1"))
    assert sorted(r["sls_ord_num"] for r in found.collect()) == ["SO2", "SO3", "SO4", "SO5"]
    assert "Exchange hashpartitioning" not in _plan(found)


def test_buyers_are_counted_without_copies_of_the_lines(spark):
    # Customer 1 has two dimension rows, customer 9 none.
    sales = _sales(spark, ("SO1", "P1", 1), ("SO2", "p1", 1), ("SO3", "P1", 2), ("SO4", "P1", 9), ("SO5", "P2", None))
    people = spark.createDataFrame([(1,), (1,), (2,)], "customer_id bigint")
    totals = reports.product_totals(sales, people, _products(spark, "P1", "P2", "P3"))
    assert {r["product_key"]: (int(r["revenue"]), int(r["units"]), r["buyers"]) for r in totals.collect()} == {
        "P1": (60, 6, 2), "P2": (10, 1, 0)}
    assert "Expand" not in _plan(totals)


def test_orders_are_not_joined_with_themselves_to_pair_products(spark):
    pairs = reports.products_bought_together(_sales(spark, ("SO1", "P1", 1), ("SO1", "p2", 1), ("SO1", "P3", 1), ("SO2", "P1", 1)))
    assert sorted((r["product_a"], r["product_b"], r["orders_together"], r["orders_a"], r["lift"]) for r in pairs.collect()) == [
        ("P1", "P2", 1, 2, 1.0), ("P1", "P3", 1, 2, 1.0), ("P2", "P3", 1, 1, 2.0)]
    assert "SortMergeJoin" not in _plan(pairs)


def test_days_without_a_known_version_are_found_among_the_versions(spark):
    # Until July 1 nothing is known of P1; then a version valid from 2024 on.
    first, since, known = dt.date(1900, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 7, 1)
    periods = spark.createDataFrame([("P1", "BI_RB", since, None, known, None)], (
        "product string, category_id string, valid_from date, valid_to date, known_from date, known_to date"))
    gaps = restatements.with_gaps(periods).where("category_id IS NULL")
    assert sorted(tuple(r)[2:] for r in gaps.collect()) == [
        (dt.date(1, 1, 1), dt.date(2023, 12, 31), first, None), (since, None, first, known)]
    lines = spark.createDataFrame([("P1", dt.date(2025, 6, 10), first, 10), ("P2", dt.date(2025, 6, 10), known, 5)],
                                  "product string, order_date date, arrived date, revenue bigint")
    changes = restatements.signed_changes(lines.withColumn("revenue", F.col("revenue").cast("decimal(18,0)")), periods)
    assert {(r["day"], r["category_id"]): (r["lines"], int(r["revenue"])) for r in changes.collect()} == {
        (first, None): (1, 10), (known, None): (0, -5), (known, "BI_RB"): (1, 10)}
    assert "Window" not in _plan(changes)
