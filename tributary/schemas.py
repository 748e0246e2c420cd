"""Declared schemas, text widths and code maps of the warehouse layers.

Raw (bronze) tables are typed as the extracts arrive; nothing is cleaned.  Clean
(silver) tables keep the raw column names.  Business rules that are plain data
(code maps, allowed labels, widths) live here so the cleansing functions stay
generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

WHOLE = T.DecimalType(18, 0)
"""Whole-unit measure type of costs, amounts, quantities and prices."""

SUM_WHOLE = T.DecimalType(38, 0)
"""Type of sums of whole-unit measures."""

RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", WHOLE),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.DateType()),
        T.StructField("sls_ship_dt", T.DateType()),
        T.StructField("sls_due_dt", T.DateType()),
        T.StructField("sls_sales", WHOLE),
        T.StructField("sls_quantity", WHOLE),
        T.StructField("sls_price", WHOLE),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("CID", T.StringType()),
        T.StructField("BDATE", T.DateType()),
        T.StructField("GEN", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("CID", T.StringType()),
        T.StructField("CNTRY", T.StringType()),
    ]),
    "erp_px_g1v2": T.StructType([
        T.StructField("ID", T.StringType()),
        T.StructField("CAT", T.StringType()),
        T.StructField("SUBCAT", T.StringType()),
        T.StructField("MAINTENANCE", T.StringType()),
    ]),
}
"""The six raw tables, columns in extract order."""

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

DELIVERED_SCHEMAS: dict[str, T.StructType] = {
    **{f"{table}_changes": T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("arrived_at", T.TimestampNTZType())])
       for table in ("crm_cust_info", "crm_prd_info")},
    **{f"{table}_next": RAW_SCHEMAS[table] for table in ("erp_cust_az12", "erp_loc_a101")},
}
"""Later deliveries: changed CRM rows with their arrival, and the next snapshots of the ERP tables."""

# Maximum text width per raw column; a longer value (trailing spaces not
# counted) does not fit the declared column.  Every text column not listed
# here is 50 wide.
TEXT_WIDTHS: dict[tuple[str, str], int] = {
    ("crm_prd_info", "prd_line"): 2,
    ("erp_px_g1v2", "MAINTENANCE"): 5,
    ("erp_px_g1v2", "ID"): 10,
}
DEFAULT_TEXT_WIDTH = 50


def text_width(table: str, column: str) -> int:
    return TEXT_WIDTHS.get((table, column), DEFAULT_TEXT_WIDTH)


EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("extract_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])
"""Raw lines of daily sales extract files as they land."""

SILVER_TABLES: dict[str, str] = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_g1v2": "silver_categories",
}
"""Raw table name -> name of the clean table built from it."""

# Code maps.  Input is trimmed and upper-cased before lookup; anything not
# listed (NULL and blank included) becomes UNKNOWN.
UNKNOWN = "N/A"

MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"R": "Road", "S": "Other sales", "M": "Mountain", "T": "Touring"}
ERP_GENDER_SPELLINGS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# Country spellings per standard label; Germany is labelled "German" by the
# source rule and that label is kept so results stay comparable.
COUNTRY_SPELLINGS = {
    "United States": ("USA", "US", "UNITED STATES"),
    "German": ("DE", "GERMANY"),
    "Australia": ("AUSTRALIA",),
    "United Kingdom": ("UNITED KINGDOM",),
    "Canada": ("CANADA",),
    "France": ("FRANCE",),
}

# Allowed labels of the standardized clean columns, checked exactly.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("silver_customers", "cst_marital_status"): ("Single", "Married", UNKNOWN),
    ("silver_customers", "cst_gndr"): ("Male", "Female", UNKNOWN),
    ("silver_products", "prd_line"): ("Road", "Mountain", "Other sales", "Touring", UNKNOWN),
    ("silver_demographics", "GEN"): ("Male", "Female", UNKNOWN),
    ("silver_locations", "CNTRY"): (
        "United States", "German", "Australia", "United Kingdom", "Canada", "France", UNKNOWN),
    ("silver_categories", "MAINTENANCE"): ("Yes", "No"),
}

ORDER_DATE_FLOOR = "2000-01-01"
"""Order lines dated before this day are dropped by the clean layer."""
