"""Clean (silver) layer: one function per table, raw DataFrame in, clean out.

Customers and products each shuffle once (newest version per id, validity
ranges per product key); the other four tables, the large sales table
included, are map-only projections and filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.cleansing import (
    category_id_of,
    decode_codes,
    normalize_synonyms,
    null_future_dates,
    product_key_of,
    repair_amount,
    repair_price,
    strip_key_prefix,
    strip_key_separator,
    trim_spaces,
)
from tributary.operators.windows import close_validity, latest_per_key
from tributary.schemas import (
    COUNTRY_SPELLINGS,
    CRM_GENDER_CODES,
    ERP_GENDER_SPELLINGS,
    MARITAL_STATUS_CODES,
    ORDER_DATE_FLOOR,
    PRODUCT_LINE_CODES,
    WHOLE,
)


def as_of_column(as_of: str | _dt.date | Column | None) -> Column:
    """The reference day for birthdate checks; today when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def silver_customers(raw: DataFrame) -> DataFrame:
    """One row per non-NULL ``cst_id``: the newest version, trimmed and decoded.

    The whole row with the latest ``cst_create_date`` wins; a NULL date loses
    to any date.  Names lose outer spaces; marital status and gender codes are
    decoded, anything unlisted giving ``N/A``.
    """
    return clean_customers(latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"],
                                          [F.col("cst_create_date").desc_nulls_last()]))


def clean_customers(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Customer rows with trimmed names and decoded codes, plus the columns in ``carry``."""
    return raw.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        *carry,
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Every product version with split keys and rebuilt validity end dates.

    The source end date is ignored: within a ``prd_key`` a version ends the
    day before the next one starts (NULL starts first, ties by ``prd_id``).
    """
    versioned = close_validity(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    return versioned.select(
        "prd_id",
        "prd_key",
        category_id_of("prd_key").alias("category_id"),
        product_key_of("prd_key").alias("product_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0).cast(WHOLE)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def kept_order_lines(raw: DataFrame) -> DataFrame:
    """Lines the clean layer keeps: ordered on or after the date floor."""
    return raw.where(F.col("sls_order_dt") >= F.lit(ORDER_DATE_FLOOR).cast("date"))


def repaired_measures(sales: str = "sls_sales", qty: str = "sls_quantity",
                      price: str = "sls_price") -> tuple[Column, Column]:
    """Repaired (amount, price) computed together from the raw values only."""
    return (repair_amount(sales, qty, price).alias(sales),
            repair_price(sales, qty, price).alias(price))


def silver_sales(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Order lines from 2000 on with repaired amount and unit price, plus the columns in ``carry``.

    No deduplication.  Both repairs read the raw values in one projection, so
    a repaired amount never feeds the price rule.
    """
    amount, price = repaired_measures()
    return kept_order_lines(raw).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        amount, "sls_quantity", price, *carry,
    )


def silver_demographics(raw: DataFrame, as_of=None, carry: Sequence[str] = ()) -> DataFrame:
    """ERP demographics: ``NAS`` prefix stripped, future birthdates blanked."""
    return raw.select(
        strip_key_prefix("CID", "NAS").alias("CID"),
        null_future_dates("BDATE", as_of_column(as_of)).alias("BDATE"),
        normalize_synonyms("GEN", ERP_GENDER_SPELLINGS).alias("GEN"),
        *carry,
    )


def silver_locations(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """ERP locations: dashes removed from ids, country spellings standardized."""
    return raw.select(
        strip_key_separator("CID", "-").alias("CID"),
        normalize_synonyms("CNTRY", COUNTRY_SPELLINGS).alias("CNTRY"),
        *carry,
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """The category lookup, copied unchanged."""
    return raw.select("ID", "CAT", "SUBCAT", "MAINTENANCE")
