"""Dimensions and fact on rows made up for the tests: ties, NULLs, fan-out, unmatched keys."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tributary.plans import gold, silver
from tributary.schemas import RAW_SCHEMAS

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 3, 1), dt.date(2021, 1, 1)


@pytest.fixture()
def raw(spark):
    def made(table, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[table])
    return made


@pytest.fixture()
def customers(raw):
    clean = silver.silver_customers(raw("crm_cust_info", [
        (3, "CU3", "Zoe ", " Ash", "x", None, D1),
        (1, "CU1 ", "Ann", None, "s", "F", D1), (1, "CU1", "Old", "Old", "M", "M", None),
        (2, "CU2", "Bea", "Ray", " m ", "m", D2), (2, "CU2", "Abe", "Ray", "M", "M", D2),
        (None, "CU9", "No", "Id", "S", "F", D1)]))
    demographics = silver.silver_demographics(raw("erp_cust_az12", [
        ("NAScu1", D1, "Male"), ("CU3", dt.date(2090, 1, 1), " female "), ("CU3", D2, None)]), "2026-01-01")
    locations = silver.silver_locations(raw("erp_loc_a101", [("CU-1", "us"), ("CU-3", "DE"), ("CU-3", "Spain"), ("CU-7", "US")]))
    return gold.dim_customers(clean, demographics, locations)


@pytest.fixture()
def products(raw):
    clean = silver.silver_products(raw("crm_prd_info", [
        (10, "AA-BB-P1", " Tent ", D(5), "r", D1, None), (11, "AA-BB-P1", "Tent 2", None, "T ", D2, D1),
        (12, "AA-CC-P2", "Rope", D(7), None, None, None), (13, "AA-BB-P1", "Tent 3", D(6), "?", D2, None)]))
    categories = raw("erp_px_g1v2", [("AA_BB", "Camp", "Tents", "Yes"), ("AA_XX", "Camp", "Other", "No")])
    return gold.dim_product(clean, categories)


def test_customer_dimension(customers):
    rows = sorted(map(tuple, customers.collect()))
    assert [r[0] for r in rows] == list(range(1, 7))
    assert [r[1:] for r in rows[:2]] == [
        (1, "CU1 ", "Ann", None, "Single", "United States", "Female", D1, D1),
        (2, "CU2", "Abe", "Ray", "Married", None, "Male", None, D2)]
    # Two demographic and two location rows: four rows of one customer.
    assert sorted((r[1:] for r in rows[2:]), key=str) == sorted([
        (3, "CU3", "Zoe", "Ash", "N/A", country, gender, born, D1)
        for gender, born in (("Female", None), ("N/A", D2)) for country in ("German", "N/A")], key=str)


def test_product_dimension(products):
    assert [tuple(r) for r in products.orderBy("product_okey").collect()] == [
        (1, 12, "P2", "Rope", "AA_CC", None, None, None, D(7), "N/A", None),
        # Version 11 starts on the same day as version 13, which therefore ends it.
        (2, 13, "P1", "Tent 3", "AA_BB", "Camp", "Tents", "Yes", D(6), "N/A", D2)]


def test_fact_lines_follow_their_matches(raw, customers, products):
    lines = silver.silver_sales(raw("crm_sales_details", [
        ("SO1", "p1 ", 1, D3, D3, None, D(10), D(2), D(5)),
        ("SO1", "P2", 3, D3, None, D3, D(7), D(1), D(7)),
        ("SO2", "P9", 8, D3, None, None, None, D(3), D(-2)),
        ("SO3", None, None, D3, None, None, D(4), D(2), None),
        ("SO4", "P1", 1, None, None, None, D(1), D(1), D(1))]))
    fact = gold.fact_sales(lines, customers, products)
    keys = {r.customer_key: r.customer_id for r in customers.collect()}
    got = sorted(((r.order_number, r.product_okey, keys.get(r.customer_key), r.sales, r.quantity, r.price) for r in fact.collect()), key=str)
    assert got == sorted([("SO1", 2, 1, D(10), D(2), D(5)), *[("SO1", 1, 3, D(7), D(1), D(7))] * 4,
                          ("SO2", None, None, D(6), D(3), None), ("SO3", None, None, D(4), D(2), D(2))], key=str)
