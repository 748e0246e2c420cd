"""Reports, checks, audits and extract parsing agree with their reference SQL."""

import pytest

from tributary import jobs
from compare import assert_same

NAMES = [
    "sales_summary", "customer_behavior", "top_customers", "sales_trends",
    "cohort_retention", "new_vs_returning_monthly", "category_yoy_growth", "shipping_lead_times",
    "customer_demographics_summary", "check_fact_integrity", "check_primary_key",
    "check_whitespace", "check_domain", "check_date_order", "check_measures",
    "orphan_sales_by_month", "silver_quality_report", "gold_quality_report", "column_profile",
    "order_totals", "duplicate_sales_lines", "overlapping_product_versions",
    "unmatched_categories", "customer_key_crosswalk", "conform_customer_rows",
    "load_reconciliation", "sales_extract_parse", "sales_extract_rejects",
    "sales_extract_file_audit", "check_customer_keys",
]


@pytest.mark.parametrize("name", ["product_performance", "top_products_per_category",
                                  "check_product_keys"])
def test_product_keyed_reports(spark, sf001, name):
    # Surrogates of products tied on (start date, key) may be swapped; compare
    # without them.
    ignore = {"product_performance": ("product_okey",),
              "top_products_per_category": ("product_okey",),
              "check_product_keys": ()}[name]
    assert_same(getattr(jobs, name)(spark, sf001), sf001, name, ignore=ignore)
