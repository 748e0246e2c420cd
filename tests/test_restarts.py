"""Stored tables after a stop between two writes, and loads bound by position."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tributary import jobs
from tributary.plans import warehouse
from tributary.schemas import RAW_SCHEMAS
from tributary.sources.csv_extract import read_extract
from tributary.sources.raw import read_table
from tributary.sources.store import TableStore


class Stopped(Exception):
    pass


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_replaced_table_keeps_its_rows_until_the_new_ones_are_written(spark, root):
    store = TableStore(spark, root)
    store.full_refresh(spark.range(10), "bronze", "t")

    @F.udf("long")
    def broken(i):
        raise ValueError(i)

    with pytest.raises(Exception):
        store.replace_from_self(store.read("bronze", "t").select(broken("id").alias("id")), "bronze", "t")
    assert store.read("bronze", "t").count() == 10
    store.replace_from_self(store.read("bronze", "t").where("id < 3"), "bronze", "t")
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [0, 1, 2]


def test_full_refresh_leaves_no_old_partition(spark, root):
    store = TableStore(spark, root)
    for first in (0, 1):
        store.full_refresh(spark.range(first, 3).withColumn("p", F.col("id")), "gold", "t", ["p"])
    assert not os.path.exists(f"{store.path('gold', 't')}/p=0")


def test_jobs_find_their_tables_again(spark, sf0001, root):
    once = _rows(jobs.append_sales_extracts(spark, sf0001, root))
    assert _rows(jobs.append_sales_extracts(spark, sf0001, root)) == once
    rejects = _rows(jobs.sales_extract_rejects(spark, sf0001, root))
    assert _rows(TableStore(spark, root).read("audit", "rejected_extract_lines")) == rejects


def _category_extract(folder, lines):
    with open(f"{folder}/erp_px_g1v2.csv", "w", newline="") as file:
        file.write("\r\n".join(lines) + "\r\n")


def test_extract_header_is_the_first_line_whatever_it_says(spark, root):
    columns = ",".join(f.name for f in RAW_SCHEMAS["erp_px_g1v2"].fields)
    _category_extract(root, ["id,cat,sub,maint", "A_B,Bikes,\"Road\" Bikes,Yes", columns])
    rows = read_extract(spark, f"{root}/erp_px_g1v2.csv", "erp_px_g1v2").collect()
    assert [tuple(r)[:4] for r in rows] == [("A_B", "Bikes", '"Road" Bikes', "Yes"), tuple(columns.split(","))]


def test_extract_values_are_converted_once(spark, root):
    # Order lines made up for the test: odd days and numbers, blanks, wide text, a wrong field count.
    fits, day = "SO1,P1,7,2024-02-29,20240301,,5,1,5", "2024-02-29"
    lines = [fits, ",,,,,,,,", fits.replace(day, "2023-02-29"), fits.replace(day, " 2024-02-29"), fits.replace(day, "2024-2-29"),
             fits.replace(",7,", ",7.0,"), fits.replace("P1", "P" * 51 + "  "), fits.replace("P1", "P" * 50 + "  "), fits + ","]
    with open(f"{root}/lines.csv", "w", newline="") as file:
        file.write("\r\n".join(["header", *lines]) + "\r\n")
    read = read_extract(spark, f"{root}/lines.csv", "crm_sales_details")
    rows = read.collect()
    assert [r.reason for r in rows] == [None, None, "bad_value:sls_order_dt", "bad_value:sls_order_dt", "bad_value:sls_order_dt",
                                        "bad_value:sls_cust_id", "too_long:sls_prd_key", None, "field_count"]
    assert [r.accepted for r in rows] == [r.reason is None for r in rows]
    assert tuple(rows[0])[:9] == ("SO1", "P1", 7, dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, 5, 1, 5)
    assert tuple(rows[1])[:9] == (None,) * 9
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4 + 2 * 3   # four numbers, three dates in two formats
    assert plan.count("split(") == 1


@pytest.mark.parametrize("rejects,status", [(10, "loaded"), (11, "failed")])
def test_raw_load_reports_every_table_and_the_batch(spark, root, rejects, status):
    _category_extract(root, ["h", "A_B,Bikes,Road,Yes", *["too,few"] * rejects])
    store = TableStore(spark, f"{root}/store")
    results = {r.table_name: r for r in warehouse.load_bronze(spark, root, store, "run").collect()}
    assert results["erp_px_g1v2"].status == status and results["erp_px_g1v2"].rows_rejected == rejects
    # The other extracts are missing: each is reported, and none stops the rest.
    assert sum(r.status == "failed" for r in results.values()) == 5 + (status == "failed")
    report = {r.table_name: r for r in warehouse.load_report(store, "run").collect()}
    assert len(report) == 7 and report["batch"].status == "failed" and report["crm_cust_info"].error


def test_raw_load_writes_a_table_once_and_empties_failed_ones(spark, root, monkeypatch):
    # Made up for the test: an earlier load left rows; now one extract fits, one has too many rejects, four are missing.
    store, writes, refresh = TableStore(spark, f"{root}/store"), [], TableStore.full_refresh
    for table, schema in RAW_SCHEMAS.items():
        store.full_refresh(spark.createDataFrame([(None,) * len(schema)] * 3, schema), "bronze", table)
    _category_extract(root, ["h", "A_B,Bikes,Road,Yes"])
    with open(f"{root}/erp_loc_a101.csv", "w") as file:
        file.write("h\nC1,Canada\n" + "too,many,fields\n" * 11)
    monkeypatch.setattr(TableStore, "full_refresh", lambda self, *a: writes.append(a[2]) or refresh(self, *a))
    warehouse.load_bronze(spark, root, store)
    assert writes.count("erp_px_g1v2") == 1
    assert {t: store.read("bronze", t).count() for t in RAW_SCHEMAS} == {**dict.fromkeys(RAW_SCHEMAS, 0), "erp_px_g1v2": 1}
    assert all(store.read("bronze", t).columns == s.names for t, s in RAW_SCHEMAS.items())


def test_fact_keys_lead_to_the_right_dimension_rows(spark, sf0001):
    fact, people, products = (getattr(jobs, n)(spark, sf0001) for n in ("fact_sales", "dim_customers", "dim_product"))
    lines = jobs.silver_sales(spark, sf0001)
    led = (fact.join(people.select("customer_key", "customer_id"), "customer_key")
               .join(products.select("product_okey", "product_key"), "product_okey"))
    got = {(r[0], r[1], r[2].upper()) for r in led.select("order_number", "customer_id", "product_key").collect()}
    known = {(r[0], r[1], (r[2] or "").rstrip(" ").upper()) for r in lines.select("sls_ord_num", "sls_cust_id", "sls_prd_key").collect()}
    assert got and {(a, b, c.rstrip(" ")) for a, b, c in got} <= known
    for rows in (people.select("customer_key", "customer_id"), products.select("product_okey", "p_start_date")):
        ordered = [r[1] for r in sorted(rows.collect()) if r[1] is not None]
        assert ordered == sorted(ordered)
