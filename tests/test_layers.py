"""Clean and presentation layers agree with their reference SQL."""

import pytest

from tributary import jobs
from compare import assert_same

EXACT = ["silver_categories", "product_version_history", "fact_sales_point_in_time"]


@pytest.mark.parametrize("name", EXACT)
def test_layer_matches_reference(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", EXACT)
def test_layer_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, name)


@pytest.mark.parametrize("name,key", [("dim_customers", "customer_key"), ("dim_product", "product_okey")])
def test_surrogate_keys_are_dense(spark, sf001, name, key):
    keys = sorted(r[0] for r in getattr(jobs, name)(spark, sf001).select(key).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_sales_flat(spark, sf001):
    flat = jobs.sales_flat(spark, sf001)
    assert_same(flat, sf001, "sales_flat", ignore=("customer_key", "product_okey"))
