"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls.  Each reads the raw Parquet
tables from ``source_dir``, builds its plan from the layer functions and
returns a DataFrame; jobs that keep state store it under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.cleansing import month_start
from tributary.operators import profile
from tributary.plans import (
    audits,
    discovery,
    drivers,
    forecast,
    gold,
    history,
    increments,
    quality,
    reports,
    restatements,
    retention,
    silver,
    snapshots,
    warehouse,
)
from tributary.schemas import RAW_TABLES, SILVER_TABLES, SUM_WHOLE
from tributary.session import new_run_dir
from tributary.sources import extract_lines
from tributary.sources.raw import RawLayer
from tributary.sources.store import TableStore


class Warehouse:
    """Lazily built layers of one raw source folder, shared within a job."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None):
        self.spark = spark
        self.raw = RawLayer(spark, source_dir)
        self.as_of = as_of
        self._dims: dict[str, DataFrame] = {}

    @property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw.customers)

    @property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw.products)

    @property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw.sales)

    @property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw.demographics, self.as_of)

    @property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw.locations)

    @property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw.categories)

    @property
    def dim_customers(self) -> DataFrame:
        if "customers" not in self._dims:
            self._dims["customers"] = gold.dim_customers(
                self.customers, self.demographics, self.locations)
        return self._dims["customers"]

    @property
    def dim_product(self) -> DataFrame:
        if "product" not in self._dims:
            self._dims["product"] = gold.dim_product(self.products, self.categories)
        return self._dims["product"]

    @property
    def customer_rows(self) -> DataFrame:
        """Customer dimension rows without surrogate keys."""
        return gold.customer_rows(self.customers, self.demographics, self.locations)

    @property
    def product_rows(self) -> DataFrame:
        """Current-product dimension rows without surrogate keys."""
        return gold.product_rows(gold.current_products(self.products), self.categories)

    @property
    def sales_attributes(self) -> DataFrame:
        """The rows of ``sales_flat`` without its two surrogate keys.

        Joined on natural keys only, so reports that never show a key skip
        numbering the dimensions (a range partition and a checkpoint of each).
        """
        return gold.enriched_sales(self.sales, self.customer_rows, self.product_rows)

    @property
    def sales_with_product_keys(self) -> DataFrame:
        """The rows of ``sales_flat`` with the product key but no customer key,
        for product reports: the customer dimension, the largest, is not
        numbered."""
        return gold.enriched_sales(self.sales, self.customer_rows, self.dim_product)

    @property
    def enriched_sales(self) -> DataFrame:
        return gold.enriched_sales(self.sales, self.dim_customers, self.dim_product)

    @property
    def fact_sales(self) -> DataFrame:
        return self.enriched_sales.select(*gold.FACT_COLUMNS)

    @property
    def unmatched_sales(self) -> DataFrame:
        """The rows of ``fact_sales`` without a customer or without a product."""
        lines = gold.unmatched_lines(self.sales, self.dim_customers, self.dim_product)
        return gold.fact_sales(lines, self.dim_customers, self.dim_product)

    @property
    def sales_flat(self) -> DataFrame:
        return self.enriched_sales.select(*gold.FLAT_COLUMNS)


# Clean layer -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers, newest version per id."""
    return Warehouse(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM product versions with rebuilt validity ranges."""
    return Warehouse(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM order lines with repaired amounts and prices."""
    return Warehouse(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics as of today."""
    return Warehouse(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP locations with standard country names."""
    return Warehouse(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ERP category lookup, unchanged."""
    return Warehouse(spark, source_dir).categories


# Presentation layer ----------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return Warehouse(spark, source_dir).dim_customers


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-product dimension with dense surrogate keys."""
    return Warehouse(spark, source_dir).dim_product


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed by dimension surrogates."""
    return Warehouse(spark, source_dir).fact_sales


def sales_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide sales rows with customer and product attributes."""
    return Warehouse(spark, source_dir).sales_flat


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its validity range and category."""
    w = Warehouse(spark, source_dir)
    return gold.product_version_history(w.products, w.categories)


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the product version valid on the order date."""
    w = Warehouse(spark, source_dir)
    return gold.sales_with_valid_version(w.sales, w.products)


# Reports ---------------------------------------------------------------------

def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and orders by customer country and product category."""
    return reports.sales_summary(Warehouse(spark, source_dir).sales_attributes)


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, revenue, products, first and last order."""
    return reports.customer_behavior(Warehouse(spark, source_dir).sales_attributes)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current product: revenue, units, buyers and rank within category."""
    w = Warehouse(spark, source_dir)
    return reports.product_performance(w.sales, w.customer_rows, w.dim_product)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products per category, ties included."""
    w = Warehouse(spark, source_dir)
    return reports.top_products_per_category(w.sales, w.customer_rows, w.dim_product)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hundred customers with the highest revenue, ties included."""
    return reports.top_customers(Warehouse(spark, source_dir).sales_attributes)


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with running total and change."""
    return reports.sales_trends(Warehouse(spark, source_dir).sales_attributes)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of first-purchase cohorts by months since the first order."""
    return reports.cohort_retention(Warehouse(spark, source_dir).sales_attributes)


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new versus returning customers and their revenue."""
    return reports.new_vs_returning_monthly(Warehouse(spark, source_dir).sales_attributes)


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly category revenue with growth over the previous year."""
    return reports.category_yoy_growth(Warehouse(spark, source_dir).sales_attributes)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping lead times and late or early-dated shipments."""
    return reports.shipping_lead_times(Warehouse(spark, source_dir).sales_attributes)


def customer_demographics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by country, gender and age band, as of today."""
    w = Warehouse(spark, source_dir)
    return reports.customer_demographics_summary(w.customer_rows, silver.as_of_column(w.as_of))


def approx_buyers_per_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per product and month."""
    return reports.approx_buyers_per_product_month(Warehouse(spark, source_dir).sales_with_product_keys)


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    return reports.order_value_quantiles(Warehouse(spark, source_dir).sales_attributes)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: why reported revenue differs from the raw sales total."""
    w = Warehouse(spark, source_dir)
    return reports.revenue_bridge(w.raw.sales, w.sales_attributes)


def _costed_sales(w: Warehouse) -> DataFrame:
    return gold.sales_with_valid_version(w.sales, w.products, ["sls_quantity", "prd_cost"])


def gross_margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly margin per category at the product cost valid on the order date."""
    return reports.gross_margin_by_month(_costed_sales(Warehouse(spark, source_dir)))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return reports.products_bought_together(Warehouse(spark, source_dir).sales)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and value of their purchases."""
    return reports.customer_segments(customer_behavior(spark, source_dir))


def customer_return_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each customer orders again in the last three months of the sales."""
    w = Warehouse(spark, source_dir)
    return retention.return_probability(w.sales, w.customers)


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit demand per category in the last three months, forecast from earlier ones."""
    return forecast.forecast_demand(forecast.monthly_demand(_costed_sales(Warehouse(spark, source_dir))))


# History -----------------------------------------------------------------------

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions with the periods in which they are valid and known."""
    raw = RawLayer(spark, source_dir)
    return history.customer_history(raw.customers, raw["crm_cust_info_changes"])


def sales_as_known(spark: SparkSession, source_dir: str, known_at: str = "2025-12-16 00:00:00") -> DataFrame:
    """Order lines with the customer and product details known at ``known_at``."""
    w = Warehouse(spark, source_dir)
    return history.sales_as_known(w.sales, w.raw.customers, w.raw["crm_cust_info_changes"], w.raw.products,
                                  w.raw["crm_prd_info_changes"], known_at)


def erp_snapshot_changes(spark: SparkSession, source_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Customers that differ between the ERP tables and their next snapshots."""
    raw = RawLayer(spark, source_dir)
    return snapshots.erp_snapshot_changes(raw.demographics, raw["erp_cust_az12_next"], raw.locations,
                                          raw["erp_loc_a101_next"], as_of)


def revenue_change_drivers(spark: SparkSession, source_dir: str, before: int = 2024, after: int = 2025) -> DataFrame:
    """Customer and product groups that explain the change in revenue between two years."""
    return drivers.revenue_change_drivers(Warehouse(spark, source_dir).sales_attributes, before, after)


# Quality checks --------------------------------------------------------------

def check_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated customer surrogates and customer ids in the dimension."""
    return quality.check_customer_keys(Warehouse(spark, source_dir).dim_customers)


def check_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys with several current rows, and repeated surrogates."""
    return quality.check_product_keys(Warehouse(spark, source_dir).dim_product)


def check_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines missing their customer or product."""
    return quality.check_fact_integrity(Warehouse(spark, source_dir).unmatched_sales)


def _clean_tables(w: Warehouse) -> dict:
    return {
        "silver_customers": w.customers, "silver_products": w.products,
        "silver_sales": w.sales, "silver_demographics": w.demographics,
        "silver_locations": w.locations, "silver_categories": w.categories,
    }


def _raw_tables(w: Warehouse) -> dict:
    return {name: w.raw[name] for name in RAW_TABLES}


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated natural keys of the clean tables."""
    clean = _clean_tables(Warehouse(spark, source_dir))
    return quality.check_primary_key(
        {raw: (clean[table], quality.NATURAL_KEYS[table])
         for raw, table in SILVER_TABLES.items() if table in quality.NATURAL_KEYS})


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values with outer spaces in the raw tables."""
    return quality.check_whitespace(_raw_tables(Warehouse(spark, source_dir)))


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized clean values outside their allowed labels."""
    return quality.check_domain(_clean_tables(Warehouse(spark, source_dir)))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows whose dates are out of order, per check."""
    w = Warehouse(spark, source_dir)
    return quality.check_date_order(w.products, w.sales)


def check_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with missing or inconsistent measures."""
    return quality.check_measures(Warehouse(spark, source_dir).sales)


def orphan_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count and value of fact lines missing a dimension row."""
    orphans = quality.check_fact_integrity(Warehouse(spark, source_dir).sales_attributes,
                                           "customer_id", "product_key")
    return orphans.groupBy(month_start("order_date").alias("order_month"), "missing").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(SUM_WHOLE).alias("sales_total"))


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per clean-layer check: keys, spaces, domains, dates, measures."""
    w = Warehouse(spark, source_dir)
    return warehouse.silver_quality_report(_clean_tables(w), _raw_tables(w))


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per presentation-layer check: customer keys, product keys, integrity."""
    w = Warehouse(spark, source_dir)
    return quality.union_all([
        quality.summary_row("customer_keys", quality.check_customer_keys(w.dim_customers), None),
        quality.summary_row("product_keys", quality.check_product_keys(w.dim_product), None),
        quality.summary_row("fact_integrity", quality.check_fact_integrity(w.unmatched_sales), None),
    ])


# Audits ----------------------------------------------------------------------

def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every raw column."""
    return profile.column_profile(_raw_tables(Warehouse(spark, source_dir)))


def column_inclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each raw column's values occur in columns of other tables."""
    return discovery.column_inclusions(_raw_tables(Warehouse(spark, source_dir)))


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest sets of columns that determine each column of a raw table."""
    return discovery.column_dependencies(_raw_tables(Warehouse(spark, source_dir)))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines rolled up to one row per order."""
    return audits.order_totals(Warehouse(spark, source_dir).sales)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines delivered more than once."""
    return audits.duplicate_lines(Warehouse(spark, source_dir).raw.sales)


def overlapping_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys with several versions starting the same day."""
    return audits.overlapping_versions(Warehouse(spark, source_dir).raw.products)


def unmatched_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids of current products missing from the lookup."""
    w = Warehouse(spark, source_dir)
    return audits.unmatched_categories(w.products, w.categories)


def customer_key_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matching ERP rows per clean customer."""
    w = Warehouse(spark, source_dir)
    return audits.customer_key_crosswalk(w.customers, w.demographics, w.locations)


def conform_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows checked against the declared widths."""
    return audits.conform_customer_rows(Warehouse(spark, source_dir).raw.customers)


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines counted by which measure repairs fired."""
    return audits.sales_repair_audit(Warehouse(spark, source_dir).raw.sales)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw versus clean row counts per table."""
    w = Warehouse(spark, source_dir)
    clean = _clean_tables(w)
    return audits.load_reconciliation(
        _raw_tables(w), {raw: clean[SILVER_TABLES[raw]] for raw in RAW_TABLES})


def unmapped_source_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source codes and spellings that no code map knows."""
    return audits.unmapped_source_values(_raw_tables(Warehouse(spark, source_dir)))


# Extract files ---------------------------------------------------------------

def sales_extract_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted extract lines typed as raw sales rows."""
    return extract_lines.parse_extract_lines(Warehouse(spark, source_dir).raw.extract_lines)


def sales_extract_rejects(spark: SparkSession, source_dir: str,
                          store_dir: str | None = None) -> DataFrame:
    """Extract lines failing validation, with the reason, stored in a quarantine table."""
    store = _run_store(spark, "extract_rejects", store_dir)
    store.full_refresh(extract_lines.rejected_extract_lines(
        Warehouse(spark, source_dir).raw.extract_lines), "audit", "rejected_extract_lines")
    return store.read("audit", "rejected_extract_lines")


def sales_extract_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: deliveries, lines, accepted and rejected."""
    return extract_lines.extract_file_audit(Warehouse(spark, source_dir).raw.extract_lines)


# Stored layers and incremental loads ------------------------------------------
#
# These jobs write tables and return what they wrote, read back.  The tables
# live in store_dir, where the next run finds them; without it, each run works
# in a fresh folder under the session's shared checkpoint folder.

def _run_store(spark: SparkSession, job: str, store_dir: str | None) -> TableStore:
    return TableStore(spark, store_dir or new_run_dir(spark, job))


def load_silver(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build and store the six clean tables; rows written per table."""
    w = Warehouse(spark, source_dir)
    return warehouse.load_silver(spark, _raw_tables(w), _run_store(spark, "load_silver", store_dir))


def load_report(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Audit rows of one clean-layer load: status, rows, seconds, error."""
    w = Warehouse(spark, source_dir)
    store = _run_store(spark, "load_report", store_dir)
    run_id = uuid.uuid4().hex
    warehouse.load_silver(spark, _raw_tables(w), store, run_id=run_id)
    return warehouse.load_report(store, run_id).select(
        "layer", "table_name", "status", "rows", "rejected", "seconds", "error")


def publish_gold(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the clean layer, then publish the dimensions and fact by name."""
    w = Warehouse(spark, source_dir)
    store = _run_store(spark, "publish_gold", store_dir)
    warehouse.load_silver(spark, _raw_tables(w), store)
    return warehouse.publish_gold(spark, store)


def warehouse_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Rebuild clean and presentation layers, run all checks, record the run.

    Called again with the same store and run id, it resumes a stopped run.
    """
    w = Warehouse(spark, source_dir)
    return warehouse.warehouse_refresh(spark, _raw_tables(w), _run_store(spark, "refresh", store_dir),
                                       run_id=run_id or uuid.uuid4().hex)


def delete_duplicates(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the raw customers, then keep only the newest row per customer id."""
    store = _run_store(spark, "delete_duplicates", store_dir)
    store.full_refresh(Warehouse(spark, source_dir).raw.customers, "bronze", "crm_cust_info")
    return increments.delete_duplicates(store, "bronze", "crm_cust_info", "cst_id",
                                        "cst_create_date")


def append_sales_extracts(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append accepted extract lines of new files to the stored raw sales rows."""
    parsed = extract_lines.parse_extract_lines(Warehouse(spark, source_dir).raw.extract_lines)
    stored = increments.append_sales_extracts(parsed, _run_store(spark, "append_extracts", store_dir))
    return stored.select("extract_file", "line_no", *extract_lines.SALES_FIELDS)


def sales_upsert(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge extract lines into stored clean sales, latest arrival winning."""
    parsed = extract_lines.parse_extract_lines(Warehouse(spark, source_dir).raw.extract_lines)
    merged = increments.sales_upsert(parsed, _run_store(spark, "sales_upsert", store_dir))
    return merged.select(*extract_lines.SALES_FIELDS, "arrived_at")


def scheduled_sales_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge extract lines month after month into one table; what each run changed."""
    parsed = extract_lines.parse_extract_lines(Warehouse(spark, source_dir).raw.extract_lines)
    return increments.merge_sales_by_month(parsed, _run_store(spark, "scheduled_merge", store_dir))


def revenue_restatements(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep the stored monthly revenue report current; every published figure that changed."""
    raw = RawLayer(spark, source_dir)
    log = restatements.update_revenue(
        _run_store(spark, "revenue_restatements", store_dir), raw.sales,
        extract_lines.parse_extract_lines(raw.extract_lines), raw.products, raw["crm_prd_info_changes"])
    return restatements.restated_figures(log)


def silver_sales_partition_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store clean sales by order year, then add newly arrived extract lines,
    rewriting only the years they touch."""
    w = Warehouse(spark, source_dir)
    store = _run_store(spark, "sales_partition_refresh", store_dir)
    increments.store_sales_by_year(w.sales, store, "sales_by_year")
    parsed = extract_lines.parse_extract_lines(w.raw.extract_lines)
    batch = increments.append_sales_extracts(parsed, store)
    touched = increments.refresh_sales_years(batch, store, "sales_by_year")
    return increments.sales_by_year(store, "sales_by_year", touched)


def fact_sales_partitioned_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by order year and month; report the folders."""
    path = new_run_dir(spark, "fact_export") + "/fact_sales"
    increments.export_fact_partitions(Warehouse(spark, source_dir).fact_sales, path)
    return increments.exported_partitions(spark, path)
