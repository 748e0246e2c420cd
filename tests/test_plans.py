"""Physical plans stay JVM-side and never gather unaggregated rows in one task."""

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary import jobs

READ_JOBS = [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics",
    "silver_locations", "silver_categories", "dim_customers", "dim_product", "fact_sales",
    "sales_flat", "product_version_history", "fact_sales_point_in_time", "sales_summary",
    "customer_behavior", "product_performance", "top_products_per_category", "top_customers",
    "sales_trends", "cohort_retention", "new_vs_returning_monthly", "category_yoy_growth",
    "shipping_lead_times", "customer_demographics_summary", "approx_buyers_per_product_month",
    "order_value_quantiles", "check_customer_keys", "check_product_keys",
    "check_fact_integrity", "check_primary_key", "check_whitespace", "check_domain",
    "check_date_order", "check_measures", "orphan_sales_by_month", "silver_quality_report",
    "gold_quality_report", "column_profile", "order_totals", "duplicate_sales_lines",
    "overlapping_product_versions", "unmatched_categories", "customer_key_crosswalk",
    "conform_customer_rows", "sales_repair_audit", "load_reconciliation",
    "sales_extract_parse", "sales_extract_rejects", "sales_extract_file_audit",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
AGGREGATED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _node(line: str) -> str:
    return line.strip().lstrip(":+- ").split("(")[0].split(" ")[0]


def _problems(plan: str) -> list[str]:
    """Python evaluation nodes, and single-partition exchanges not directly
    above an aggregate or a partial group limit."""
    found = [n for n in PYTHON_NODES if n in plan]
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next(_node(x) for x in lines[i + 1:] if _node(x))
            if below not in AGGREGATED:
                found.append(f"single-partition exchange over {below}")
    return found


@pytest.mark.parametrize("name", READ_JOBS)
def test_plan_is_jvm_side_and_gathers_only_aggregates(spark, sf0001, name):
    assert _problems(_plan(getattr(jobs, name)(spark, sf0001))) == []


def test_problems_are_found(spark, sf0001):
    lines = jobs.silver_sales(spark, sf0001)
    numbered = lines.withColumn("n", F.row_number().over(Window.orderBy("sls_ord_num")))
    assert any("single-partition" in p for p in _problems(_plan(numbered)))
    upper = F.udf(lambda v: v.upper() if v else v)
    assert "BatchEvalPython" in _problems(_plan(lines.select(upper("sls_prd_key"))))
    totals = lines.groupBy("sls_cust_id").count()
    assert _problems(_plan(totals.withColumn("r", F.rank().over(Window.orderBy("count"))))) == []
