"""A stored monthly revenue report that only changed rows keep current.

Every order line adds its count and amount to a month and category for as long
as it is known and a product version says so.  An update therefore is a set of
signed changes: lines that arrived, and lines that a product correction moves
from one category to another.  The report is stored as a log with one row per
figure and day it changed; a figure that no change affects keeps its last row,
and the report of any day can still be read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.cleansing import match_key, month_start
from tributary.operators.joins import left_join_skew_safe
from tributary.operators.windows import latest_per_key
from tributary.plans.history import FROM_THE_START, product_category_history
from tributary.plans.silver import silver_sales
from tributary.schemas import SUM_WHOLE
from tributary.session import shared_dir
from tributary.sources.store import TableStore

LOG, UPDATES = "monthly_revenue_log", "monthly_revenue_updates"
FIGURE = ("order_month", "category_id")


def dated_lines(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Clean order lines with their product, order date and day of arrival.

    ``sales`` was there from the start; of ``arrivals``, accepted lines of
    extract files, a line sent again counts once, on its first day.
    """
    once = latest_per_key(arrivals, ["extract_file", "line_no"], [F.col("arrived_at").asc_nulls_last()])
    first = silver_sales(sales.withColumn("arrived", F.lit(FROM_THE_START).cast("date")), ["arrived"])
    later = silver_sales(once.withColumn("arrived", F.col("arrived_at").cast("date")), ["arrived"])
    return first.unionByName(later).select(
        match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("order_date"), "arrived",
        F.coalesce("sls_sales", F.lit(0)).alias("revenue"))


def with_gaps(periods: DataFrame) -> DataFrame:
    """The periods of every product, and with a NULL category those in which it has no version.

    The order dates of a product are cut where a version begins or ends; within
    each range a gap lasts as long as no version is known for it.
    """
    ranges = periods.select("product", F.explode(F.array(
        F.lit("0001-01-01").cast("date"), "valid_from", F.date_add("valid_to", 1))).alias("valid_from")).where(
        F.col("valid_from").isNotNull()).distinct()
    following = F.lead("valid_from").over(Window.partitionBy("product").orderBy("valid_from"))
    ranges = ranges.withColumn("valid_to", F.date_sub(following, 1))
    versions = periods.select("product", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                              "known_from", "known_to")
    turns = ranges.join(versions, "product").where(
        (F.col("_from") <= F.col("valid_from")) & (F.col("_to").isNull() | (F.col("_to") >= F.col("valid_from")))).select(
        *ranges.columns, F.explode(F.array(
            F.struct(F.col("known_from").alias("day"), F.lit(1).alias("sign")),
            F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("sign")))).alias("t")).select(*ranges.columns, "t.*")
    start = ranges.select("*", F.lit(FROM_THE_START).cast("date").alias("day"), F.lit(0).alias("sign"))
    changes = turns.where(F.col("day").isNotNull()).unionByName(start).groupBy(*ranges.columns, "day").agg(
        F.sum("sign").alias("sign"))
    in_order = Window.partitionBy("product", "valid_from").orderBy("day")
    gaps = changes.withColumn("known", F.sum("sign").over(in_order)).withColumn("known_to", F.lead("day").over(in_order))
    return periods.unionByName(gaps.where("known = 0").select(
        "product", F.lit(None).cast("string").alias("category_id"), "valid_from", "valid_to",
        F.col("day").alias("known_from"), "known_to"))


def signed_changes(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """What each day adds to and takes from every figure: day, order_month, category_id, lines, revenue.

    A line without a valid version counts for the NULL category, but only
    while no version is known for it.  Gaps are found among the versions, so
    the lines are joined once and summed where they lie.
    """
    shared_dir(lines.sparkSession)
    periods = with_gaps(periods).withColumnRenamed("product", "_product").checkpoint()
    valid = ((F.col("valid_from") <= F.col("order_date"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("order_date")))
             & (F.col("known_to").isNull() | (F.col("known_to") > F.col("arrived"))))
    turns = left_join_skew_safe(lines, periods, "product", "_product", condition=valid).select(
        "order_date", "category_id", "revenue", F.explode(F.array(
            F.struct(F.greatest("arrived", "known_from").alias("day"), F.lit(1).alias("sign")),
            F.struct(F.col("known_to").alias("day"), F.lit(-1).alias("sign")))).alias("t"))
    return turns.where(F.col("t.day").isNotNull()).groupBy(
        F.col("t.day").alias("day"), month_start("order_date").alias("order_month"), "category_id").agg(
        F.sum("t.sign").cast("bigint").alias("lines"),
        F.sum(F.col("t.sign") * F.col("revenue")).cast(SUM_WHOLE).alias("revenue"))


def revenue_log(store: TableStore) -> DataFrame:
    """All finished updates: a row per figure and day it changed, with its value from then on."""
    schema = "order_month date, category_id string, lines bigint, revenue decimal(38,0), revenue_change decimal(38,0), update_date date"
    done = store.read("audit", UPDATES, "through date").agg(F.max("through")).first()[0]
    return store.read("gold", LOG, schema).where(F.col("update_date") <= F.lit(done).cast("date"))


def monthly_revenue(log: DataFrame) -> DataFrame:
    """The report as it stands after the updates in ``log``."""
    newest = log.groupBy(*FIGURE).agg(F.max_by(F.struct("lines", "revenue"), "update_date").alias("v"))
    return newest.select(*FIGURE, "v.lines", "v.revenue").where("lines <> 0 OR revenue <> 0")


def update_revenue(store: TableStore, sales: DataFrame, arrivals: DataFrame, products: DataFrame,
                   changes: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Bring the stored report up to the end of day ``through``, by default all that arrived.

    Each day of arrival is one update.  Only lines that arrived since the last
    update, and lines of products corrected since, are looked at.  Days are
    marked as finished after their figures are written: a stopped update is
    simply repeated, and repeating a finished one changes nothing.  Returns
    the log.
    """
    since = store.read("audit", UPDATES, "through date").agg(F.max("through")).first()[0]
    days = arrivals.select("arrived_at").unionAll(changes.select("arrived_at"))
    through = through or days.agg(F.max("arrived_at")).first()[0] or dt.date.fromisoformat(FROM_THE_START)
    through = through.date() if isinstance(through, dt.datetime) else through
    if since is not None and through <= since:
        return revenue_log(store)
    upto = F.col("arrived_at").cast("date") <= F.lit(through)
    lines = dated_lines(sales, arrivals.where(upto))
    periods = product_category_history(products, changes.where(upto))
    if since is not None:
        corrected = periods.where((F.col("known_from") > F.lit(since)) | (F.col("known_to") > F.lit(since)))
        moved = lines.where(F.col("arrived") <= F.lit(since)).join(corrected.select("product").distinct(), "product", "left_semi")
        lines = lines.where(F.col("arrived") > F.lit(since)).unionByName(moved.select(*lines.columns))
    new = signed_changes(lines, periods).where("lines <> 0 OR revenue <> 0")
    new = new if since is None else new.where(F.col("day") > F.lit(since))
    before = monthly_revenue(revenue_log(store)).select(
        *[F.col(c).alias(f"_{c}") for c in FIGURE], F.col("lines").alias("_lines"), F.col("revenue").alias("_revenue"))
    same = F.col("order_month").eqNullSafe(F.col("_order_month")) & F.col("category_id").eqNullSafe(F.col("_category_id"))
    upto_day = Window.partitionBy(*FIGURE).orderBy("day")
    total = lambda c: F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.sum(c).over(upto_day)
    log = new.join(before, same, "left").select(
        *FIGURE, total("lines").cast("bigint").alias("lines"), total("revenue").cast(SUM_WHOLE).alias("revenue"),
        F.col("revenue").alias("revenue_change"), F.col("day").alias("update_date"))
    store.overwrite_partitions(log.hint("rebalance", "update_date"), "gold", LOG, ["update_date"])
    store.append(store.spark.createDataFrame([(through,)], "through date").coalesce(1), "audit", UPDATES)
    return revenue_log(store)


def restated_figures(log: DataFrame) -> DataFrame:
    """The published figures that updates changed, without the first report."""
    return log.where(F.col("update_date") > F.lit(FROM_THE_START).cast("date")).select(
        "update_date", *FIGURE, "lines", "revenue", "revenue_change")
