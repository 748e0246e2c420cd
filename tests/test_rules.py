"""Cleansing rules on small hand-made rows, including the odd cases."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tributary.functions import cleansing as C
from tributary.plans import silver
from tributary.schemas import RAW_SCHEMAS

REPAIRS = [
    # sales, quantity, price -> sales, price
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, None, 20, 10),
    (20, 2, -10, 20, 10),
    (30, 2, -10, 20, 15),
    (20, 2, 0, 0, 10),
    (None, 2, -10, 20, None),
    (None, 2, None, None, None),
    (-20, 2, None, None, -10),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10),
    (20, -2, 10, -20, 10),
    (5, 2, None, 5, 3),
    (-5, 2, None, None, -3),
]


def _sales_rows(spark, rows):
    schema = RAW_SCHEMAS["crm_sales_details"]
    day = dt.date(2020, 1, 1)
    data = [("SO1", "P1", 1, day, day, day,
             None if s is None else D(s), None if q is None else D(q), None if p is None else D(p))
            for s, q, p in rows]
    return spark.createDataFrame(data, schema)


def test_measure_repairs(spark):
    df = silver.silver_sales(_sales_rows(spark, [r[:3] for r in REPAIRS]))
    got = [(r.sls_sales, r.sls_price) for r in df.collect()]
    want = [(None if s is None else D(s), None if p is None else D(p)) for *_, s, p in REPAIRS]
    assert got == want


def test_order_date_floor(spark):
    schema = RAW_SCHEMAS["crm_sales_details"]
    rows = [("SO1", "P", 1, d, None, None, D(1), D(1), D(1))
            for d in (dt.date(1999, 12, 31), dt.date(2000, 1, 1), None)]
    kept = silver.silver_sales(spark.createDataFrame(rows, schema)).collect()
    assert [r.sls_order_dt for r in kept] == [dt.date(2000, 1, 1)]


def test_newest_customer_version(spark):
    schema = RAW_SCHEMAS["crm_cust_info"]
    rows = [(1, "K", "a", "x", "S", "M", dt.date(2021, 1, 1)),
            (1, "K", " b ", "x", "m", " f ", dt.date(2021, 2, 1)),
            (1, "K", "c", "x", "S", "M", None),
            (None, "K", "d", "x", "S", "M", dt.date(2021, 1, 1)),
            (None, "K", "e", "x", "S", "M", dt.date(2021, 1, 1))]
    out = silver.silver_customers(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    assert (out[0].cst_firstname, out[0].cst_marital_status, out[0].cst_gndr) == (
        "b", "Married", "Female")


@pytest.mark.parametrize("value,label", [(" f ", "Female"), ("Female", "N/A"), (None, "N/A")])
def test_crm_gender_codes(spark, value, label):
    df = spark.createDataFrame([(value,)], "g string")
    assert df.select(C.decode_codes("g", {"M": "Male", "F": "Female"})).first()[0] == label


@pytest.mark.parametrize("value,label", [(" us", "United States"), ("Germany", "German"),
                                         ("Spain", "N/A"), ("UK", "N/A"), (None, "N/A")])
def test_country_allow_list(spark, value, label):
    df = spark.createDataFrame([("C", value)], "CID string, CNTRY string")
    assert silver.silver_locations(df).first().CNTRY == label


@pytest.mark.parametrize("key,cat,prod", [("XX-YY-ZZ-1", "XX_YY", "ZZ-1"), ("XX-Y", "XX_Y", "")])
def test_split_product_key(spark, key, cat, prod):
    df = spark.createDataFrame([(key,)], "prd_key string")
    got = df.select(C.category_id_of("prd_key"), C.product_key_of("prd_key")).first()
    assert tuple(got) == (cat, prod)


@pytest.mark.parametrize("cid,out", [("NASK1", "K1"), ("K1", "K1"), ("NASNASK1", "NASK1"),
                                     ("nasK1", "K1")])
def test_strip_prefix(spark, cid, out):
    df = spark.createDataFrame([(cid,)], "c string")
    assert df.select(C.strip_key_prefix("c", "NAS")).first()[0] == out


def test_validity_ranges(spark):
    schema = RAW_SCHEMAS["crm_prd_info"]
    rows = [(1, "AA-BB-P1", "n", D(1), "R", dt.date(2020, 1, 1), None),
            (2, "AA-BB-P1", "n", D(1), "R", dt.date(2020, 3, 1), dt.date(1999, 1, 1)),
            (3, "AA-BB-P2", "n", D(1), "R", dt.date(2020, 1, 1), None),
            (4, "AA-BB-P2", "n", D(1), "R", dt.date(2020, 1, 1), None)]
    out = {r.prd_id: r.prd_end_dt for r in
           silver.silver_products(spark.createDataFrame(rows, schema)).collect()}
    assert out == {1: dt.date(2020, 2, 29), 2: None, 3: dt.date(2019, 12, 31), 4: None}


def test_future_birthdates(spark):
    as_of = dt.date(2025, 1, 1)
    df = spark.createDataFrame([("K", d, "M") for d in (as_of, dt.date(2025, 1, 2),
                                                        dt.date(1900, 1, 1))],
                               "CID string, BDATE date, GEN string")
    got = [r.BDATE for r in silver.silver_demographics(df, as_of).collect()]
    assert got == [as_of, None, dt.date(1900, 1, 1)]


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 6, 15),)], "b date")
    ages = df.select(C.whole_years_between("b", F.lit("2025-06-14").cast("date")),
                     C.whole_years_between("b", F.lit("2025-06-15").cast("date"))).first()
    assert tuple(ages) == (24, 25)
