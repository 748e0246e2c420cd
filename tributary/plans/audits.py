"""Audits of the raw and clean layers: duplicates, gaps, repairs and row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.cleansing import (
    amount_needs_repair,
    code,
    decode_codes,
    match_key,
    measures_inconsistent,
    normalize_synonyms,
    price_needs_repair,
)
from tributary.plans.gold import current_products
from tributary.plans.quality import union_all
from tributary.plans.silver import kept_order_lines, repaired_measures
from tributary.schemas import (
    COUNTRY_SPELLINGS,
    CRM_GENDER_CODES,
    ERP_GENDER_SPELLINGS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    SUM_WHOLE,
    UNKNOWN,
)
from tributary.sources.conform import conform


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, customers, order date and totals."""
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"),
        F.sum("sls_sales").cast(SUM_WHOLE).alias("total_sales"),
        F.sum("sls_quantity").cast(SUM_WHOLE).alias("total_quantity"),
    )


def duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw lines delivered more than once, identical in every column (NULLs equal)."""
    cols = raw_sales.columns
    return (raw_sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1))


def overlapping_versions(raw_products: DataFrame) -> DataFrame:
    """(prd_key, start day) pairs shared by several versions, with their ids."""
    return (raw_products.where(F.col("prd_start_dt").isNotNull())
            .groupBy("prd_key", "prd_start_dt")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sort_array(F.collect_list("prd_id")).alias("version_ids"))
            .where(F.col("versions") >= 2))


def unmatched_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of current products with no lookup row, and how many products."""
    current = current_products(products)
    missing = current.join(categories.select("ID").distinct(),
                           current["category_id"] == F.col("ID"), "left_anti")
    return missing.groupBy("category_id").agg(F.count(F.lit(1)).alias("current_products"))


def customer_key_crosswalk(customers: DataFrame, demographics: DataFrame,
                           locations: DataFrame) -> DataFrame:
    """Per customer: matching ERP demographic and location rows (0 when none).

    ERP rows are counted per key before the join, so a key repeated many times
    never fans out.
    """
    d = (demographics.where(F.col("CID").isNotNull())
         .groupBy(match_key("CID").alias("_dk")).agg(F.count(F.lit(1)).alias("demographic_rows")))
    loc = (locations.where(F.col("CID").isNotNull())
           .groupBy(match_key("CID").alias("_lk")).agg(F.count(F.lit(1)).alias("location_rows")))
    c = customers.select("cst_id", "cst_key", match_key("cst_key").alias("_ck"))
    joined = (c.join(d, F.col("_ck") == F.col("_dk"), "left")
               .join(loc, F.col("_ck") == F.col("_lk"), "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.coalesce("demographic_rows", F.lit(0)).cast("bigint").alias("demographic_rows"),
        F.coalesce("location_rows", F.lit(0)).cast("bigint").alias("location_rows"))


def conform_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows with ``accepted`` and the first width violation."""
    return conform(raw_customers, "crm_cust_info")


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """Kept lines counted by which repairs fired and whether they stay inconsistent."""
    kept = kept_order_lines(raw_sales)
    amount, price = repaired_measures()
    flagged = kept.select(
        amount_needs_repair("sls_sales", "sls_quantity", "sls_price").alias("amount_repaired"),
        F.coalesce(price_needs_repair("sls_price"), F.lit(False)).alias("price_repaired"),
        F.col("sls_sales").alias("raw_sales"),
        amount.alias("out_sales"), F.col("sls_quantity").alias("out_quantity"),
        price.alias("out_price"))
    flagged = flagged.withColumn(
        "still_inconsistent", measures_inconsistent("out_sales", "out_quantity", "out_price"))
    return flagged.groupBy("amount_repaired", "price_repaired", "still_inconsistent").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("raw_sales").cast(SUM_WHOLE).alias("raw_sales_total"),
        F.sum("out_sales").cast(SUM_WHOLE).alias("repaired_sales_total"))


def row_counts(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """One row per table with its row count in column ``label``."""
    return union_all([df.agg(F.count(F.lit(1)).alias(label))
                        .select(F.lit(name).alias("table_name"), label)
                      for name, df in tables.items()])


def load_reconciliation(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Raw versus clean row counts per raw table, and rows removed by cleaning."""
    b = row_counts(raw, "bronze_rows")
    s = row_counts(clean, "silver_rows")
    return b.join(s, "table_name").select(
        "table_name", "bronze_rows", "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"))


STANDARDIZED = (
    ("crm_cust_info", "cst_marital_status", decode_codes, MARITAL_STATUS_CODES),
    ("crm_cust_info", "cst_gndr", decode_codes, CRM_GENDER_CODES),
    ("crm_prd_info", "prd_line", decode_codes, PRODUCT_LINE_CODES),
    ("erp_cust_az12", "GEN", normalize_synonyms, ERP_GENDER_SPELLINGS),
    ("erp_loc_a101", "CNTRY", normalize_synonyms, COUNTRY_SPELLINGS),
)
"""Raw columns that cleaning maps to fixed labels: table, column, rule and its map."""


def unmapped_source_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values, blanks excepted, that cleaning turns into ``N/A``, with their rows.

    Values are shown as the rules compare them: upper case, no outer spaces.
    """
    return union_all([
        raw[table].where((code(column) != "") & (rule(column, labels) == UNKNOWN))
                  .groupBy(code(column).alias("source_value")).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "source_value", "rows")
        for table, column, rule, labels in STANDARDIZED])
