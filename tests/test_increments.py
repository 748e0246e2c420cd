"""Stored tables: reruns change nothing, redeliveries add nothing, layouts hold."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tributary.plans import warehouse
from tributary.schemas import RAW_TABLES
from tributary.sources.raw import RawLayer, read_table
from tributary.sources.store import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _year_files(path):
    found = {}
    for d in os.listdir(path):
        if d.startswith("order_year="):
            full = os.path.join(path, d)
            found[d] = sorted((f, os.path.getmtime(os.path.join(full, f)))
                              for f in os.listdir(full))
    return found


def test_load_silver_twice_never_doubles(spark, sf0001, store):
    raw = RawLayer(spark, sf0001)
    tables = {t: raw[t] for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details",
                                  "erp_cust_az12", "erp_loc_a101", "erp_px_g1v2")}
    first = _rows(warehouse.load_silver(spark, tables, store))
    second = _rows(warehouse.load_silver(spark, tables, store))
    assert first == second
    stamped = store.read("silver", "silver_sales").select("dwh_create_date").distinct().count()
    assert stamped == 1
    report = warehouse.load_report(store).where("layer = 'silver'")
    assert report.count() == 12 and report.where("status != 'ok'").count() == 0


def test_warehouse_refresh_resumes(spark, sf0001, store):
    raw = RawLayer(spark, sf0001)
    tables = {t: raw[t] for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details",
                                  "erp_cust_az12", "erp_loc_a101", "erp_px_g1v2")}
    first = _rows(warehouse.warehouse_refresh(spark, tables, store, "run-1"))
    log = store.read("audit", "run_log").where("run_id = 'run-1'").count()
    again = _rows(warehouse.warehouse_refresh(spark, tables, store, "run-1"))
    assert again == first
    assert store.read("audit", "run_log").where("run_id = 'run-1'").count() == log == 4
    assert [r.check_name for r in store.read("audit", "gold_quality").collect()]


def test_refresh_counts_stored_tables_once(spark, sf0001, store, monkeypatch):
    raw, reads, read = RawLayer(spark, sf0001), [], TableStore.read
    tables = {t: raw[t] for t in RAW_TABLES}
    monkeypatch.setattr(TableStore, "read", lambda self, *a: reads.append(a[:2]) or read(self, *a))
    # A first attempt, made up for the test, stores fewer customers and stops at the locations.
    broken = {**tables, "crm_cust_info": tables["crm_cust_info"].limit(5), "erp_loc_a101": tables["erp_loc_a101"].withColumn(
        "CNTRY", F.raise_error(F.lit("unreadable")).cast("string"))}
    with pytest.raises(Exception, match="unreadable"):
        warehouse.warehouse_refresh(spark, broken, store, "run-1")
    reads.clear()
    found = warehouse.warehouse_refresh(spark, tables, store, "run-1").collect()
    # Order lines are counted, joined and checked; the fact is checked, and counted by name.
    assert reads.count(("silver", "silver_sales")) == 3 and reads.count(("gold", "fact_sales")) == 1
    assert len(found) == 9
    assert all(r.row_count == read(store, r.layer, r.object_name).count() for r in found)


def test_create_layer_tables_gives_empty_typed_tables(spark, store):
    first = {(r[0], r[1]): r[2] for r in warehouse.create_layer_tables(spark, store).collect()}
    assert len(first) == 12
    assert first[("bronze", "crm_sales_details")] == 9
    assert first[("silver", "silver_products")] == 10
    customers = spark.table("silver.silver_customers")
    assert customers.count() == 0
    assert customers.schema["dwh_create_date"].dataType.simpleString() == "timestamp_ntz"
    # Rows stored in a layer table are gone after the layers are created again.
    store.full_refresh(read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001",
                                  "erp_px_g1v2"), "bronze", "erp_px_g1v2")
    assert spark.read.parquet(store.path("bronze", "erp_px_g1v2")).count() > 0
    again = {(r[0], r[1]): r[2] for r in warehouse.create_layer_tables(spark, store).collect()}
    assert again == first
    assert spark.table("bronze.erp_px_g1v2").count() == 0
