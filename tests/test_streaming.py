"""Streams over landing folders: exactly-once sinks, restarts, late lines.

The extract lines below are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tributary.schemas import EXTRACT_LINE_SCHEMA
from tributary.sources.store import TableStore
from tributary.streaming import ingest, revenue

HEADER = ("sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
          "sls_sales,sls_quantity,sls_price")


def _deliver(spark, landing, name, arrived, lines):
    rows = [(name, 1, HEADER, arrived)] + [(name, i + 2, line, arrived)
                                          for i, line in enumerate(lines)]
    spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(
        landing)


def test_ingest_and_revenue_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store = f"{root}/landing", TableStore(spark, f"{root}/store")
    first = ["SO1,P1,1,2025-06-10,2025-06-12,2025-06-20,100,1,100",
             "SO2,P2,2,20250611,,,50,2,25",
             "SO3,P1,1,2025-06-10,,,abc,1,100"]
    _deliver(spark, landing, "a.csv", dt.datetime(2025, 7, 1, 10), first)
    _deliver(spark, landing, "b.csv", dt.datetime(2025, 7, 2, 10),
             ["SO4,P3,3,2025-05-01,,,30,1,30", "SO5,P1,1,2025-07-01,,,10,1,10"])
    _deliver(spark, landing, "a.csv", dt.datetime(2025, 7, 3, 10), first)   # redelivered
    ingest.run_extract_ingest(spark, landing, store, f"{root}/ck/ingest")
    accepted_dir = store.path("bronze", "sales_extract_stream")
    revenue.run_monthly_revenue(spark, accepted_dir, store, f"{root}/ck/revenue")

    # A later delivery, picked up by restarting both streams from their checkpoints.
    _deliver(spark, landing, "c.csv", dt.datetime(2025, 7, 4, 10),
             ["SO6,P1,1,2025-07-02,,,20,2,10"])
    ingest.run_extract_ingest(spark, landing, store, f"{root}/ck/ingest")
    revenue.run_monthly_revenue(spark, accepted_dir, store, f"{root}/ck/revenue")

    def keys(df):
        return sorted((r["extract_file"], r["line_no"]) for r in df.collect())

    accepted = store.read("bronze", "sales_extract_stream")
    assert keys(accepted) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3),
                              ("c.csv", 2)]
    rejects = store.read("audit", "sales_extract_quarantine")
    assert [(r["extract_file"], r["line_no"], r["reason"]) for r in rejects.collect()] == [
        ("a.csv", 4, "bad_number")]

    # Replaying a processed micro-batch (as after a failure) adds nothing.
    replay = spark.read.parquet(landing).where(F.col("extract_file") == "b.csv")
    ingest.ingest_batch(replay, store, "sales_extract_stream", "sales_extract_quarantine")
    assert keys(store.read("bronze", "sales_extract_stream")) == keys(accepted)

    monthly = {r["order_month"]: (r["lines"], r["revenue"])
               for r in revenue.monthly_revenue(store).collect()}
    # SO4 (May) arrived after May closed (May 31 + 31 days) and is not counted.
    assert monthly == {dt.date(2025, 6, 1): (2, Decimal(150)),
                       dt.date(2025, 7, 1): (2, Decimal(30))}
    late = revenue.late_lines(store.read("bronze", "sales_extract_stream")).collect()
    assert [(r["sls_ord_num"], r["days_late"]) for r in late] == [("SO4", 62)]


def test_lines_of_one_file_are_validated_by_many_tasks(spark, monkeypatch):
    root, tasks = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    monkeypatch.setattr(ingest, "validate_lines", lambda lines, check=ingest.validate_lines: (
        tasks.append(lines.rdd.getNumPartitions()), check(lines))[1])
    _deliver(spark, f"{root}/landing", "a.csv", dt.datetime(2025, 7, 1, 10),
             [f"SO{i},P1,1,2025-06-10,,,100,1,100" for i in range(50)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.ingest_batch(spark.read.parquet(f"{root}/landing"), TableStore(spark, f"{root}/store"), "lines", "rejects")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks == [8]
    assert TableStore(spark, f"{root}/store").read("bronze", "lines").count() == 50


def test_few_rows_are_stored_in_few_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, f"{root}/store")
    _deliver(spark, f"{root}/landing", "a.csv", dt.datetime(2025, 7, 1, 10),
             [f"SO{i},P1,1,2025-06-10,,,{'x' if i % 2 else 100},1,100" for i in range(50)])
    ingest.ingest_batch(spark.read.parquet(f"{root}/landing"), store, "lines", "rejects")
    for layer, table in (("bronze", "lines"), ("audit", "rejects")):
        stored = store.read(layer, table)
        assert (stored.count(), len(stored.inputFiles())) == (25, 1)
