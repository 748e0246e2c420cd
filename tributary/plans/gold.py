"""Presentation (gold) layer: customer and product dimensions and the sales fact.

Surrogate keys are dense 1..N numbers assigned without a single-partition
sort (``number_rows``).  The fact is built in one pass that joins the clean
order lines to both dimensions on their natural keys: a dimension within the
checked broadcast size is broadcast; a larger one gets a salted shuffle join
that spreads the hot product and customer keys over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.cleansing import match_key, prefer_master
from tributary.operators.joins import (
    MAX_BROADCAST_ROWS,
    hot_keys,
    left_join_lookup,
    left_join_skew_safe,
)
from tributary.operators.surrogate import number_rows
from tributary.session import shared_dir

FACT_COLUMNS = ("order_number", "product_okey", "customer_key", "order_date",
                "shipping_date", "due_date", "sales", "quantity", "price")

FLAT_COLUMNS = ("order_number", "order_date", "shipping_date", "due_date", "sales", "quantity",
                "price", "customer_key", "customer_id", "country", "gender", "birthdate",
                "product_okey", "product_key", "product_name", "category", "sub_category",
                "product_line")


def enrich_customers(customers: DataFrame, demographics: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Clean customers left-joined to ERP demographics and locations.

    Keys match ignoring case and trailing spaces; k matching ERP rows give k
    rows (fan-out is kept and reported by the key checks).
    """
    c = customers.withColumn("_ck", match_key("cst_key"))
    d = demographics.select(match_key("CID").alias("_dk"), F.col("BDATE"),
                            F.col("GEN").alias("_erp_gen"))
    loc = locations.select(match_key("CID").alias("_lk"), F.col("CNTRY"))
    return (c.join(d, F.col("_ck") == F.col("_dk"), "left")
             .join(loc, F.col("_ck") == F.col("_lk"), "left"))


def customer_rows(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Enriched customers in dimension shape, without the surrogate key."""
    return enrich_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("CNTRY").alias("country"),
        prefer_master("cst_gndr", "_erp_gen").alias("gender"),
        F.col("BDATE").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by customer id."""
    merged = customer_rows(customers, demographics, locations)
    numbered = number_rows(merged, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return numbered.select("customer_key", "customer_id", "customer_number", "first_name",
                           "last_name", "marital_status", "country", "gender", "birthdate",
                           "create_date")


def current_products(products: DataFrame) -> DataFrame:
    """Product versions without a rebuilt end date."""
    return products.where(F.col("prd_end_dt").isNull())


def product_rows(current: DataFrame, categories: DataFrame,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Product versions with their category, in dimension shape without the
    surrogate key, plus the version columns named in ``carry``."""
    joined = left_join_lookup(current, categories, F.col("category_id") == F.col("ID"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        "product_key",
        F.col("prd_nm").alias("product_number"),
        "category_id",
        F.col("CAT").alias("category"),
        F.col("SUBCAT").alias("sub_category"),
        F.col("MAINTENANCE").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("p_start_date"),
        *carry,
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with categories, numbered by (start, key)."""
    shaped = product_rows(current_products(products), categories)
    numbered = number_rows(shaped, [F.col("p_start_date").asc_nulls_first(),
                                    F.col("product_key").asc_nulls_first()], "product_okey")
    return numbered.select("product_okey", "product_id", "product_key", "product_number",
                           "category_id", "category", "sub_category", "maintenance", "cost",
                           "product_line", "p_start_date")


def enriched_sales(sales: DataFrame, customers_dim: DataFrame,
                   products_dim: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean order lines joined to both dimensions on their natural keys.

    Carries every fact column and the dimension attributes the reports use,
    plus the line columns named in ``carry`` (lineage such as the source file).
    An unmatched line keeps NULL keys; k matching dimension rows give k rows.
    Dimension rows without surrogate keys (``customer_rows``, ``product_rows``)
    give the same rows without the key columns, for reports that never show a
    key and so need not pay for numbering the dimensions.
    """
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    customer_key = [c for c in ("customer_key",) if c in customers_dim.columns]
    product_key = [c for c in ("product_okey",) if c in products_dim.columns]
    cust = customers_dim.select(
        F.col("customer_id").alias("_dim_customer_id"), *customer_key, "customer_id",
        "country", "gender", "birthdate")
    prod = products_dim.select(
        match_key("product_key").alias("_dim_pk"), *product_key, "product_key",
        F.col("product_number").alias("product_name"), "category", "sub_category",
        "product_line")
    # Each dimension is built once: the few columns kept here are counted and joined.
    shared_dir(sales.sparkSession)
    cust, prod = cust.checkpoint(), prod.checkpoint()
    n_cust, n_prod = cust.count(), prod.count()
    # Hot keys matter only for a dimension too large to broadcast; they are
    # found in one pass over the un-joined lines.
    large = [k for k, n in (("sls_cust_id", n_cust), ("_pk", n_prod)) if n > MAX_BROADCAST_ROWS]
    hot = hot_keys(lines, large) if large else {}
    with_cust = left_join_skew_safe(lines, cust, "sls_cust_id", "_dim_customer_id",
                                    hot=hot.get("sls_cust_id"), right_rows=n_cust)
    both = left_join_skew_safe(with_cust, prod, "_pk", "_dim_pk",
                               hot=hot.get("_pk"), right_rows=n_prod)
    return both.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *customer_key, "customer_id", "country", "gender", "birthdate",
        *product_key, "product_key", "product_name", "category", "sub_category",
        "product_line", *carry,
    )


MAX_MISSING_KEYS = 2_000_000
"""Most missing keys, a single column, that are broadcast."""


def unmatched_lines(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Clean order lines whose customer or product has no dimension row.

    The different keys of the lines are compared with the dimensions, and the
    lines with the missing ones: whole lines are not shuffled to find them.
    """
    shared_dir(sales.sparkSession)
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    found = F.col("sls_cust_id").isNull() | F.col("_pk").isNull()
    for key, known in (("sls_cust_id", F.col("customer_id")), ("_pk", match_key("product_key"))):
        dim, name = (customers_dim, "_no_customer") if key == "sls_cust_id" else (products_dim, "_no_product")
        keys = sales.select(match_key("sls_prd_key").alias(name) if key == "_pk" else F.col(key).alias(name))
        missing = keys.where(F.col(name).isNotNull()).distinct().join(
            dim.select(known.alias("_known")), F.col(name) == F.col("_known"), "left_anti").checkpoint()
        lines = left_join_skew_safe(lines, missing, key, name, max_broadcast_rows=MAX_MISSING_KEYS)
        found = found | F.col(name).isNotNull()
    return lines.where(found).select(*sales.columns)


def fact_sales(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Order lines keyed by customer and current-product surrogates."""
    return enriched_sales(sales, customers_dim, products_dim).select(*FACT_COLUMNS)


def sales_flat(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One wide row per fact line with customer and product attributes."""
    return enriched_sales(sales, customers_dim, products_dim).select(*FLAT_COLUMNS)


def product_version_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity range and category attributes."""
    joined = left_join_lookup(products, categories, F.col("category_id") == F.col("ID"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        "product_key",
        F.col("prd_nm").alias("product_name"),
        "category_id",
        F.col("CAT").alias("category"),
        F.col("SUBCAT").alias("sub_category"),
        F.col("MAINTENANCE").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )


def sales_with_valid_version(sales: DataFrame, products: DataFrame,
                             carry: Sequence[str] = ()) -> DataFrame:
    """Each order line with the product version valid on its order date.

    A version matches when its key equals the line's product key (case and
    trailing spaces ignored) and start <= order date <= end (open end allowed);
    NULL starts never match.  Unmatched lines keep NULL version columns.
    ``carry`` names further line or version columns to keep.
    """
    lines = sales.withColumn("_pk", match_key("sls_prd_key"))
    versions = products.select(
        match_key("product_key").alias("_ver_pk"),
        F.col("prd_id").alias("product_id"), "category_id",
        F.col("prd_start_dt").alias("version_start"),
        F.col("prd_end_dt").alias("version_end"),
        *[c for c in carry if c in products.columns])
    in_range = (F.col("version_start") <= F.col("sls_order_dt")) & (
        F.col("version_end").isNull() | (F.col("version_end") >= F.col("sls_order_dt")))
    joined = left_join_skew_safe(lines, versions, "_pk", "_ver_pk", condition=in_range)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales"),
        "product_id", "category_id", "version_start", "version_end", *carry)
