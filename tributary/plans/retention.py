"""How likely each customer is to order again within the next months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_MONTHS = 3
MOST_LEVELS = 14
PRIOR_CUSTOMERS = 20
"""Weight of the average rate in the rate of a level with few customers."""


def return_probability(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Chance that a customer orders in the last ``PERIOD_MONTHS`` months of the sales.

    Customers are put into levels by how many orders they had before the
    period, and a level's chance is the share of its customers a year earlier
    who ordered in the same season.  Only lines ordered before the period are
    learned from.  Returns customer_id and probability for every known
    customer with an order before the period; 0.5 where no year came before.
    """
    first = F.trunc(F.add_months(F.lit(sales.agg(F.max("sls_order_dt")).first()[0]).cast("date"), 1 - PERIOD_MONTHS), "month")
    season, season_end = F.add_months(first, -12), F.add_months(first, PERIOD_MONTHS - 12)
    orders = (sales.where(F.col("sls_order_dt") < first).groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num")
                   .agg(F.min("sls_order_dt").alias("first_day"), F.max("sls_order_dt").alias("last_day")))
    known = customers.select(F.col("cst_id").alias("customer_id")).distinct()
    history = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("first_day") < season).alias("earlier_orders"),
        F.max((F.col("last_day") >= season) & (F.col("last_day") < season_end)).cast("double").alias("returned"))
    history = history.join(known, "customer_id")
    # Two levels for each doubling of the number of orders.
    level = lambda c: F.least(F.floor(2 * F.log2(c)), F.lit(MOST_LEVELS)).cast("int")
    seen = history.where(F.col("earlier_orders") > 0).groupBy(level("earlier_orders").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("returned").alias("returned")).collect()
    average = sum(r.returned for r in seen) / sum(r.n for r in seen) if seen else 0.5
    chance = F.lit(average)
    for r in seen:
        rate = (r.returned + PRIOR_CUSTOMERS * average) / (r.n + PRIOR_CUSTOMERS)
        chance = F.when(level("orders") == r.level, F.lit(rate)).otherwise(chance)
    return history.select("customer_id", chance.cast("double").alias("probability"))
