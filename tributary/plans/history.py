"""Versions on two time axes: when they are valid, and since when they are known.

Changes arrive late: a row delivered tonight may be valid from last year.  A
past report can only be reproduced with what was known on its day, so every
version keeps both periods.  What is known about a key changes at the moments
its rows arrive or are replaced; between two moments its versions and their
validity ranges stay the same (``known_states``), and states that follow one
another without a difference are one (``merged_states``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.cleansing import category_id_of, match_key, product_key_of
from tributary.operators.joins import left_join_skew_safe
from tributary.operators.windows import latest_per_key
from tributary.plans import gold
from tributary.plans.silver import clean_customers, silver_products

FROM_THE_START = "1900-01-01"
"""Stands for the arrival of rows that were there before any delivery."""


def known_states(versions: DataFrame, key: str, start: str, order: Sequence[Column]) -> DataFrame:
    """The versions of a key at every moment its known rows changed.

    ``versions`` has known_from and known_to (NULL while still known).  Of
    versions that start on one day the first by ``order`` counts; it is valid
    until the day before the next start, a NULL start coming before all days.
    Adds valid_to and the state's period, state_from to state_to.  Rows grow
    with the versions of a key times the deliveries that changed it.
    """
    moments = (versions.select(key, F.explode(F.array("known_from", "known_to")).alias("state_from"))
                       .where(F.col("state_from").isNotNull()).distinct())
    moments = moments.withColumn("state_to", F.lead("state_from").over(Window.partitionBy(key).orderBy("state_from")))
    held = versions.join(moments, key).where(
        (F.col("known_from") <= F.col("state_from"))
        & (F.col("known_to").isNull() | (F.col("known_to") > F.col("state_from"))))
    first = F.row_number().over(Window.partitionBy(key, "state_from", start).orderBy(*order))
    following = F.lead(start).over(Window.partitionBy(key, "state_from").orderBy(F.col(start).asc_nulls_first()))
    return (held.withColumn("_first", first).where(F.col("_first") == 1)
                .withColumn("valid_to", F.date_sub(following, 1)).drop("_first", "known_from", "known_to"))


def merged_states(states: DataFrame) -> DataFrame:
    """States that follow one another and agree in all other columns, as one row each."""
    same = [c for c in states.columns if c not in ("state_from", "state_to")]
    in_order = Window.partitionBy(*same).orderBy("state_from")
    apart = F.coalesce(F.lag("state_to").over(in_order) != F.col("state_from"), F.lit(True))
    runs = states.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(in_order))
    return runs.groupBy(*same, "_run").agg(
        F.min("state_from").alias("known_from"), F.max_by("state_to", "state_from").alias("known_to")).drop("_run")


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Customer rows there from the start and rows delivered later, with their arrival."""
    first = customers.withColumn("arrived_at", F.lit(FROM_THE_START).cast("timestamp_ntz"))
    return first.unionByName(changes.select(*first.columns)).where(F.col("cst_id").isNotNull())


def _raw_order(versions: DataFrame) -> list[Column]:
    """Latest arrival first, then the smallest values in column order, NULL last."""
    return [F.col("arrived_at").desc(), *[F.col(c).asc_nulls_last() for c in versions.columns if c != "arrived_at"]]


def _named_customers(rows: DataFrame, carry: Sequence[str]) -> DataFrame:
    return clean_customers(rows, carry).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("valid_from"), *carry,
        F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"))


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every customer's cleaned versions with the periods they are valid and known.

    One row per customer, validity and unbroken period in which the same
    values were known for it.  A NULL known_from means from the start, a NULL
    known_to that no later arrival ended it.
    """
    # One shuffle by customer serves the join and all windows.
    versions = customer_versions(customers, changes).repartition("cst_id")
    known = versions.withColumn("known_from", F.col("arrived_at")).withColumn("known_to", F.lit(None).cast("timestamp_ntz"))
    states = known_states(known, "cst_id", "cst_create_date", _raw_order(versions))
    history = merged_states(_named_customers(states, ["valid_to", "state_from", "state_to"]))
    values = ["customer_number", "first_name", "last_name", "marital_status", "gender"]
    start = F.lit(FROM_THE_START).cast("timestamp_ntz")
    return history.select("customer_id", "valid_from", "valid_to", F.nullif("known_from", start).alias("known_from"),
                          "known_to", *values)


def customers_known_at(customers: DataFrame, changes: DataFrame, known_at: Column) -> DataFrame:
    """The customer versions known on a day, with their validity; ``is_first`` marks a customer's earliest."""
    versions = customer_versions(customers, changes.where(F.col("arrived_at") <= known_at))
    newest = latest_per_key(versions, ["cst_id", "cst_create_date"], [F.col("arrived_at").desc()])
    by_start = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    ranged = (newest.withColumn("valid_to", F.date_sub(F.lead("cst_create_date").over(by_start), 1))
                    .withColumn("is_first", F.row_number().over(by_start) == 1))
    return _named_customers(ranged, ["valid_to", "is_first"])


def products_known_at(products: DataFrame, changes: DataFrame, known_at: Column) -> DataFrame:
    """Raw product versions known on a day: a delivered row replaces the one with its ``prd_id``."""
    arrived = changes.where(F.col("arrived_at") <= known_at).select(*products.columns)
    return products.join(arrived.select("prd_id"), "prd_id", "left_anti").select(*products.columns).unionByName(arrived)


def sales_as_known(sales: DataFrame, customers: DataFrame, customer_changes: DataFrame, products: DataFrame,
                   product_changes: DataFrame, known_at: str) -> DataFrame:
    """Clean order lines with the product and customer details known at ``known_at``.

    Both are those valid on the order date; an order older than all that was
    known of its customer shows the earliest version.  Rows that arrive after
    ``known_at`` never change the result.
    """
    day = F.lit(known_at).cast("timestamp_ntz")
    versions = silver_products(products_known_at(products, product_changes, day))
    lines = gold.sales_with_valid_version(sales, versions, ["prd_cost"])
    people = customers_known_at(customers, customer_changes, day).select(
        F.col("customer_id").alias("_customer"), "valid_from", "valid_to", "is_first",
        "customer_number", "marital_status", "gender")
    begun = F.col("is_first") | (F.col("valid_from") <= F.col("order_date"))
    valid = begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("order_date")))
    return left_join_skew_safe(lines, people, "sls_cust_id", "_customer", condition=valid).select(
        "order_number", "order_date", "sls_prd_key", "sls_cust_id", "sales", "product_id", "category_id",
        F.col("prd_cost").alias("cost"), "customer_number", "marital_status", "gender")


def product_category_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Days on which a product has a version in a category, and since when that is known.

    Returns product (key for comparison), category_id, valid_from, valid_to,
    known_from and known_to (days).  A delivered version replaces the one with
    its ``prd_id``, also under another key.
    """
    arrived = changes.select(*products.columns, F.col("arrived_at").cast("date").alias("known_from"))
    replaced = arrived.select("prd_id", F.col("known_from").alias("known_to"))
    versions = (products.join(replaced, "prd_id", "left").withColumn("known_from", F.lit(FROM_THE_START).cast("date"))
                        .unionByName(arrived.withColumn("known_to", F.lit(None).cast("date"))))
    states = known_states(versions.select("prd_id", "prd_key", "prd_start_dt", "known_from", "known_to"),
                          "prd_key", "prd_start_dt", [F.col("prd_id").desc()])
    return merged_states(states.where(F.col("prd_start_dt").isNotNull()).select(
        "prd_key", F.col("prd_start_dt").alias("valid_from"), "valid_to", "state_from", "state_to")).select(
        match_key(product_key_of("prd_key")).alias("product"), category_id_of("prd_key").alias("category_id"),
        "valid_from", "valid_to", "known_from", "known_to")
