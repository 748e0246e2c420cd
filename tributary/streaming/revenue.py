"""Streaming monthly revenue that closes each order month a fixed time after it ends.

A line counts toward its order month only if it arrives no later than
``grace_days`` after the month's last day; later lines are reported by
``late_lines``.  The stream aggregates counted lines per (arrival day, order
month) with a watermark on the arrival time, so the state of an arrival day
is dropped once the stream has moved past it and never grows with history.
Each micro-batch writes the updated partial rows to a partition of its own, which
a replay of the batch overwrites; the monthly result is the sum of the latest
version of every partial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.cleansing import month_start
from tributary.plans.increments import EXTRACT_SALES_SCHEMA, clean_extract_rows
from tributary.schemas import SUM_WHOLE
from tributary.sources.store import TableStore

GRACE_DAYS = 31
"""Days after the end of an order month during which its lines still count."""


def month_close(order_date: Column, grace_days: int = GRACE_DAYS) -> Column:
    """Last arrival day that still counts for the order date's month."""
    return F.date_add(F.last_day(order_date), grace_days)


def is_late(order_date: Column, arrived_at: Column, grace_days: int = GRACE_DAYS) -> Column:
    return F.to_date(arrived_at) > month_close(order_date, grace_days)


def late_lines(accepted: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Accepted lines that arrived after their order month closed."""
    dated = accepted.where(F.col("sls_order_dt").isNotNull())
    return dated.where(is_late(F.col("sls_order_dt"), F.col("arrived_at"), grace_days)).select(
        "extract_file", "line_no", "sls_ord_num", "sls_order_dt", "arrived_at",
        F.datediff(F.to_date("arrived_at"), F.col("sls_order_dt")).alias("days_late"))


def counted_lines(accepted: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Cleaned accepted lines that arrived in time for their order month."""
    cleaned = clean_extract_rows(accepted)
    return cleaned.where(~is_late(F.col("sls_order_dt"), F.col("arrived_at"), grace_days))


def run_monthly_revenue(spark: SparkSession, accepted_dir: str, store: TableStore,
                        checkpoint_dir: str, table: str = "monthly_revenue_parts",
                        grace_days: int = GRACE_DAYS) -> None:
    """Stream the accepted lines in ``accepted_dir`` into monthly partial sums."""
    lines = spark.readStream.schema(EXTRACT_SALES_SCHEMA).parquet(accepted_dir)
    parts = (counted_lines(lines, grace_days)
             .withColumn("_arrival_ts", F.col("arrived_at").cast("timestamp"))
             .withWatermark("_arrival_ts", "1 day")
             .groupBy(F.window("_arrival_ts", "1 day").start.alias("arrival_day"),
                      month_start("sls_order_dt").alias("order_month"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("sls_sales").cast(SUM_WHOLE).alias("revenue")))

    def write_parts(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), "gold", table, ["batch_id"])

    query = (parts.writeStream.outputMode("update")
             .foreachBatch(write_parts)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def monthly_revenue(store: TableStore, table: str = "monthly_revenue_parts") -> DataFrame:
    """Per order month: counted lines and revenue (NULL when every amount is NULL)."""
    parts = store.read("gold", table)
    latest = F.max("batch_id").over(Window.partitionBy("arrival_day", "order_month"))
    current = parts.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
    return current.groupBy("order_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(SUM_WHOLE).alias("revenue"))
