"""Sales reports over the fact and the wide sales rows.

Every report aggregates first (partial aggregation before the shuffle) and
only then applies windows, so windows without a partition key run over small,
bounded tables (one row per month or per year and category).  Ranks over
large groups use the distributed operators in ``tributary.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.cleansing import match_key, month_start, whole_years_between
from tributary.operators.joins import left_join_skew_safe
from tributary.operators.ranking import dense_rank_within, rank_at_most, rows_below
from tributary.operators.surrogate import number_rows
from tributary.plans.silver import kept_order_lines, repaired_measures
from tributary.schemas import SUM_WHOLE
from tributary.session import shared_dir


def _sum_whole(c: str) -> F.Column:
    return F.sum(c).cast(SUM_WHOLE)


def sales_summary(flat: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders by customer country and product category."""
    return flat.groupBy("country", "category").agg(
        _sum_whole("sales").alias("revenue"),
        _sum_whole("quantity").alias("units"),
        F.count_distinct("order_number").alias("orders"),
    )


def customer_behavior(flat: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, distinct products, first and last order date.

    Orders and products are each counted from one row per customer and value,
    so no sales row is copied for the two distinct counts.
    """
    known = flat.where(F.col("customer_id").isNotNull())
    by_order = known.groupBy("customer_id", "order_number").agg(
        F.sum("sales").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    orders = by_order.groupBy("customer_id").agg(
        F.count("order_number").alias("orders"), _sum_whole("sales").alias("revenue"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    products = (known.groupBy("customer_id", "product_key").agg(F.lit(1))
                     .groupBy("customer_id").agg(F.count("product_key").alias("products")))
    return orders.join(products, "customer_id").select(
        "customer_id", "orders", "revenue", "products", "first_order", "last_order")


def product_totals(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per current product: key, category, revenue, units and distinct buyers.

    Buyers are counted from the different pairs of product and customer alone,
    without the amounts.  A customer with several dimension rows counts that
    often in the sums, as in the fact.
    """
    lines = sales.where(F.col("sls_prd_key").isNotNull()).select(
        match_key("sls_prd_key").alias("_pk"), "sls_cust_id", "sls_sales", "sls_quantity")
    shared_dir(sales.sparkSession)
    people = customers_dim.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("_customer")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    rows = F.coalesce("_rows", F.lit(1))
    sums = left_join_skew_safe(lines, people.where("_rows > 1"), "sls_cust_id", "_customer").groupBy("_pk").agg(
        F.sum(F.col("sls_sales") * rows).cast(SUM_WHOLE).alias("revenue"),
        F.sum(F.col("sls_quantity") * rows).cast(SUM_WHOLE).alias("units"))
    pairs = lines.where(F.col("sls_cust_id").isNotNull()).select("_pk", "sls_cust_id").distinct()
    buyers = pairs.join(people, F.col("sls_cust_id") == F.col("_customer")).groupBy("_pk").agg(
        F.count(F.lit(1)).alias("buyers"))
    return products_dim.withColumn("_pk", match_key("product_key")).join(sums, "_pk").join(buyers, "_pk", "left").select(
        "product_okey", "product_key", "category", "revenue", "units", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))


def product_performance(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Product totals with the dense revenue rank within the category."""
    return dense_rank_within(product_totals(sales, customers_dim, products_dim), ["category"], "revenue", "category_rank")


def top_products_per_category(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
                              k: int = 5) -> DataFrame:
    """Best-selling current products by revenue per category, ties included."""
    totals = product_totals(sales, customers_dim, products_dim).where(F.col("revenue").isNotNull())
    return rank_at_most(totals, ["category"], "revenue", k).select(
        "category", "product_okey", "product_key", "revenue", "rank")


def top_customers(flat: DataFrame, k: int = 100) -> DataFrame:
    """Customers with the highest revenue, ties at the boundary included."""
    behavior = customer_behavior(flat).where(F.col("revenue").isNotNull())
    return rank_at_most(behavior, [], "revenue", k).select("customer_id", "revenue", "orders",
                                                            "rank")


def sales_trends(fact: DataFrame) -> DataFrame:
    """Monthly revenue, running total and change from the previous month with sales."""
    monthly = fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.coalesce(_sum_whole("sales"), F.lit(0).cast(SUM_WHOLE)).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.orderBy("order_month")
    return monthly.select(
        "order_month", "revenue", "lines",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .cast(SUM_WHOLE).alias("running_total"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast(SUM_WHOLE).alias("change"),
    )


def customer_months(flat: DataFrame) -> DataFrame:
    """One row per (customer, order month) with the month's revenue and the
    customer's first order month.  Aggregated before the per-customer window."""
    per_month = (flat.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", month_start("order_date").alias("order_month"))
                 .agg(_sum_whole("sales").alias("revenue")))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return per_month.withColumn("first_month", first)


def cohort_retention(flat: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers ordering k months later."""
    cm = customer_months(flat).where(F.col("order_month").isNotNull()).select(
        "customer_id", "order_month", F.col("first_month").alias("cohort_month"),
        F.months_between("order_month", "first_month").cast("int").alias("months_since"))
    # cm holds one row per (customer, month), so plain counts are distinct counts.
    active = cm.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cm.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def new_vs_returning_monthly(flat: DataFrame) -> DataFrame:
    """Per month: first-time versus returning customers and their revenue."""
    cm = customer_months(flat).where(F.col("order_month").isNotNull())
    is_new = F.col("order_month") == F.col("first_month")
    zero = F.lit(0).cast(SUM_WHOLE)
    return cm.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast(SUM_WHOLE)
         .alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).cast(SUM_WHOLE)
         .alias("returning_revenue"),
    )


def category_yoy_growth(flat: DataFrame) -> DataFrame:
    """Yearly revenue per category with growth over the previous year."""
    yearly = flat.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.coalesce(_sum_whole("sales"), F.lit(0).cast(SUM_WHOLE)).alias("revenue"))
    prev = yearly.select(F.col("category").alias("_pc"),
                         (F.col("order_year") + 1).alias("_py"),
                         F.col("revenue").alias("previous_revenue"))
    joined = yearly.join(prev, yearly["category"].eqNullSafe(prev["_pc"])
                         & (yearly["order_year"] == prev["_py"]), "left")
    growth = F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0),
                    F.lit(None)).otherwise(
        ((F.col("revenue") - F.col("previous_revenue")).cast("double")
         / F.col("previous_revenue").cast("double")))
    return joined.select("category", "order_year", "revenue", "previous_revenue",
                         growth.alias("growth"))


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Monthly shipping: lines, shipped, average days to ship, late and early-dated."""
    shipped = F.col("shipping_date").isNotNull()
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(shipped).alias("shipped_lines"),
        F.avg(F.when(shipped, F.datediff("shipping_date", "order_date"))).cast("double")
         .alias("avg_days_to_ship"),
        F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
        F.count_if(F.col("shipping_date") < F.col("order_date")).alias("early_dated_lines"),
    )


AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def customer_demographics_summary(dim: DataFrame, as_of) -> DataFrame:
    """Distinct customers by country, gender and age band on ``as_of``."""
    age = whole_years_between("birthdate", as_of)
    band = F.when(F.col("birthdate").isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("65+"))
    return dim.groupBy("country", "gender", band.alias("age_band")).agg(
        F.count_distinct("customer_id").alias("customers"))


def approx_buyers_per_product_month(flat: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Lines and an HLL estimate of distinct buyers per product and order month.

    The HLL sketch is exact while it is still in its list/set mode (small
    groups) and keeps a relative standard error near 0.8% at lgConfigK 14.
    """
    rows = flat.where(F.col("product_okey").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("product_okey", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double")
         .alias("buyers_estimate"),
    )


def order_value_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lines and approximate median and 90th percentile of line amounts per category."""
    rows = flat.where(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category", "lines",
        F.col("_q")[0].cast("decimal(18,0)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,0)").alias("p90"))


def revenue_bridge(raw_sales: DataFrame, flat: DataFrame) -> DataFrame:
    """Per order year: the steps from the raw sales total to that of the fact.

    The raw total plus ``dropped`` (lines the clean layer leaves out),
    ``repaired`` (amounts it rebuilds) and ``fan_out`` (lines that match
    several dimension rows) is the fact total.  Undated lines are the NULL year.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_WHOLE)
    year = F.year("sls_order_dt").alias("order_year")
    raw = raw_sales.groupBy(year).agg(total("sls_sales").alias("raw_sales"))
    clean = kept_order_lines(raw_sales).select(
        year, F.col("sls_sales").alias("_raw"), repaired_measures()[0].alias("_clean"))
    clean = clean.groupBy(F.col("order_year").alias("_clean_year")).agg(
        total("_raw").alias("_kept"), total("_clean").alias("_clean"))
    fact = flat.groupBy(F.year("order_date").alias("_fact_year")).agg(total("sales").alias("_fact"))
    # Lines the clean layer keeps are dated, so the NULL year has no partner.
    joined = (raw.join(clean, F.col("order_year") == F.col("_clean_year"), "left")
                 .join(fact, F.col("order_year") == F.col("_fact_year"), "left")
                 .fillna(0, ["_kept", "_clean", "_fact"]))
    steps = {"dropped": F.col("_kept") - F.col("raw_sales"), "repaired": F.col("_clean") - F.col("_kept"),
             "fan_out": F.col("_fact") - F.col("_clean"), "fact_total": F.col("_fact")}
    return joined.select("order_year", "raw_sales", *[c.cast(SUM_WHOLE).alias(n) for n, c in steps.items()])


def gross_margin_by_month(versioned: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category at the cost valid on the order date.

    ``versioned`` holds order lines with the product version of their day,
    ``sls_quantity`` and ``prd_cost``.  Lines without a version, amount or
    quantity are counted as ``uncosted`` and enter no sum.
    """
    costed = F.col("product_id").isNotNull() & F.col("sales").isNotNull() & F.col("sls_quantity").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(costed, c)), F.lit(0)).cast(SUM_WHOLE)
    sums = versioned.groupBy(month_start("order_date").alias("order_month"), "category_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~costed).alias("uncosted"),
        total(F.col("sales")).alias("revenue"),
        total(F.col("sls_quantity") * F.col("prd_cost")).alias("cost_of_sales"))
    return sums.withColumn("margin", (F.col("revenue") - F.col("cost_of_sales")).cast(SUM_WHOLE))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    Products are numbered in the order of their keys.  An order becomes one
    row with its products' numbers, and pairs are counted as numbers; the keys
    are put back at the end.
    """
    lines = sales.where(F.col("sls_prd_key").isNotNull()).select("sls_ord_num", match_key("sls_prd_key").alias("product"))
    products = number_rows(lines.select("product").distinct(), [F.col("product")], "no").select(
        F.col("product").alias("_product"), "no").checkpoint()
    baskets = (left_join_skew_safe(lines, products, "product", "_product").groupBy("sls_ord_num")
               .agg(F.array_sort(F.collect_set("no")).alias("held")).select("held").checkpoint())
    orders = baskets.count()
    sizes = baskets.select(F.explode("held").alias("no")).groupBy("no").agg(F.count(F.lit(1)).alias("orders"))
    sizes = products.join(sizes, "no").checkpoint()
    later = F.slice("held", F.col("at") + 2, F.size("held"))
    pairs = (baskets.select("held", F.posexplode("held").alias("at", "a")).select("a", F.explode(later).alias("b"))
                    .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in "ab":
        pairs = left_join_skew_safe(pairs, sizes.select(
            F.col("no").alias(f"_{side}"), F.col("_product").alias(f"product_{side}"),
            F.col("orders").alias(f"orders_{side}")), side, f"_{side}")
    lift = (F.col("orders_together").cast("double") * orders
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


SEGMENT_SCORES = {"recency_score": "last_order", "frequency_score": "orders", "monetary_score": "revenue"}
"""Score column -> column of ``customer_behavior`` it is taken from."""


def customer_segments(behavior: DataFrame, levels: int = 5) -> DataFrame:
    """Customers scored 1 to ``levels`` by recency, frequency and value.

    A score is the part of all customers, in ``levels`` steps, that have a
    lower value, so equal values score alike.  Only the lowest value of each
    score, at most ``levels`` per column, leaves the cluster.
    """
    behavior = behavior.select("customer_id", "last_order", "orders", "revenue").checkpoint(eager=True)
    customers = behavior.count()
    scores = []
    for name, value in SEGMENT_SCORES.items():
        level = F.floor(F.col("below") * levels / F.lit(max(customers, 1))) + 1
        starts = (rows_below(behavior, value).where(F.col(value).isNotNull())
                  .groupBy(level.alias("level")).agg(F.min(value).alias("start")).collect())
        score = F.lit(1)
        for row in sorted(starts, key=lambda r: r["level"]):
            score = F.when(F.col(value) >= F.lit(row["start"]), F.lit(int(row["level"]))).otherwise(score)
        scores.append(score.cast("int").alias(name))
    return behavior.select("*", *scores)
