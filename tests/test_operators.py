"""Operators agree with their plain (single-task or brute-force) versions."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary import jobs
from tributary.functions.cleansing import match_key
from tributary.operators.joins import hot_keys, left_join_skew_safe
from tributary.operators.ranking import dense_rank_within, rank_at_most
from tributary.operators.surrogate import number_rows
from tributary.operators.windows import close_validity
from tributary.sources.raw import read_table


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_rows_equals_global_row_number(spark, sf001, partitions):
    sales = read_table(spark, sf001, "crm_sales_details").select("sls_ord_num", "sls_cust_id")
    order = [F.col("sls_cust_id").asc_nulls_first(), F.col("sls_ord_num").asc_nulls_first()]
    ours = number_rows(sales, order, "n", partitions)
    keys = sorted(r.n for r in ours.collect())
    assert keys == list(range(1, sales.count() + 1))
    # Numbers follow the order: the key sequence sorted by n is non-decreasing.
    seq = [(r.sls_cust_id is not None, r.sls_cust_id or 0, r.sls_ord_num or "")
           for r in ours.orderBy("n").collect()]
    assert seq == sorted(seq)


def test_salted_join_equals_plain_join(spark, sf001):
    sales = read_table(spark, sf001, "crm_sales_details").withColumn(
        "_pk", match_key("sls_prd_key"))
    prod = jobs.dim_product(spark, sf001).select(
        match_key("product_key").alias("_dim_pk"), "product_okey")
    hot = hot_keys(sales, ["_pk"], 0.01)["_pk"]
    assert hot  # one product key carries about a tenth of the lines
    salted = left_join_skew_safe(sales, prod, "_pk", "_dim_pk", hot=hot, max_broadcast_rows=0)
    plain = sales.join(prod, F.col("_pk") == F.col("_dim_pk"), "left")
    assert _bag(salted) == _bag(plain.select(*salted.columns))


def test_dense_rank_within_equals_window(spark, sf001):
    flat = jobs.sales_flat(spark, sf001)
    totals = flat.groupBy("product_okey", "category").agg(F.sum("sales").alias("revenue"))
    ours = dense_rank_within(totals, ["category"], "revenue", "r")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    plain = totals.withColumn("r", F.dense_rank().over(w))
    assert _bag(ours) == _bag(plain)


def test_rank_at_most_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 9), (4, 8), (5, None)], "id int, v int")
    got = sorted((r.id, r.rank) for r in rank_at_most(df.where("v is not null"), [], "v", 2)
                 .collect())
    assert got == [(1, 1), (2, 2), (3, 2)]


def test_buyer_estimates_within_bounds(spark, sf001):
    est = jobs.approx_buyers_per_product_month(spark, sf001)
    flat = jobs.sales_flat(spark, sf001).where(
        "product_okey is not null and customer_id is not null")
    exact = flat.groupBy("product_okey", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("buyers"))
    joined = est.join(exact, ["product_okey", "order_month"], "full").collect()
    assert all(r.lines is not None and r.buyers is not None for r in joined)
    for r in joined:
        if r.buyers <= 10:
            assert r.buyers_estimate == r.buyers
        else:
            assert abs(r.buyers_estimate - r.buyers) <= 0.05 * r.buyers


def test_quantiles_within_rank_error(spark, sf001):
    q = {r.category: r for r in jobs.order_value_quantiles(spark, sf001).collect()}
    values = {}
    for r in jobs.sales_flat(spark, sf001).where("sales is not null").select(
            "category", "sales").collect():
        values.setdefault(r.category, []).append(r.sales)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[cat].lines == n
        for target, got in ((0.5, q[cat].p50), (0.9, q[cat].p90)):
            lo = vals.index(got)
            hi = n - 1 - vals[::-1].index(got)
            goal = target * n
            assert lo - 0.01 * n <= goal <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_close_validity_equals_window_per_key(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), "crm_prd_info")
    order = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), "prd_id")
    by_window = raw.withColumn("prd_end_dt", F.date_sub(F.lead("prd_start_dt").over(order), 1))
    closed = close_validity(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    assert closed.columns == by_window.columns
    assert _bag(closed) == _bag(by_window)


def test_close_validity_null_keys_and_starts(spark):
    d = datetime.date
    rows = spark.createDataFrame(
        [(1, "A", d(2020, 1, 1)), (2, "A", None), (3, "A", d(2021, 1, 1)), (4, None, d(2020, 1, 1)),
         (5, None, d(2022, 1, 1)), (6, "B", d(2020, 5, 5))],
        "id bigint, k string, s date")
    got = {r["id"]: r["e"] for r in close_validity(rows, ["k"], "s", "e", ["id"]).collect()}
    assert got == {2: d(2019, 12, 31), 1: d(2020, 12, 31), 3: None, 4: d(2021, 12, 31),
                   5: None, 6: None}
