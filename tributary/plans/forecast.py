"""Monthly demand per product category, forecast from the same months of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.cleansing import month_start

FORECAST_MONTHS = 3
YEARS_BACK = (1, 2)
MOST_GROWTH = 2.0
"""Total demand is taken to grow or shrink at most by this factor between the years compared."""


def monthly_demand(versioned: DataFrame) -> DataFrame:
    """Units sold per category and order month, from lines with a product version."""
    units = F.when(F.col("sls_quantity") > 0, F.col("sls_quantity"))
    return versioned.where(F.col("product_id").isNotNull()).groupBy(
        "category_id", month_start("order_date").alias("month")).agg(
            F.coalesce(F.sum(units), F.lit(0)).cast("double").alias("units"))


def forecast_demand(demand: DataFrame) -> DataFrame:
    """Forecast the last ``FORECAST_MONTHS`` months of ``demand`` from the months before them.

    A forecast is the mean of the same month's demand in earlier years, each
    scaled by how total demand has changed since: the twelve months before
    the forecast against the twelve months the same number of years earlier.
    Returns category_id, forecast_month and units, for every category sold before.
    """
    demand = demand.checkpoint(eager=True)
    first = F.add_months(F.lit(demand.agg(F.max("month")).first()[0]).cast("date"), 1 - FORECAST_MONTHS)
    history = demand.where(F.col("month") < first)

    def year(back: int) -> F.Column:
        inside = (F.col("month") >= F.add_months(first, -12 * (back + 1))) & (
            F.col("month") < F.add_months(first, -12 * back))
        return F.struct(F.sum(F.when(inside, F.col("units"))).alias("units"),
                        F.count_distinct(F.when(inside, F.col("month"))).alias("months"))

    latest, *earlier_years = history.agg(*[year(back) for back in (0, *YEARS_BACK)]).first()
    # Only a year with sales in every month can be compared with the latest one.
    known = [(back, min(max((latest.units or 0.0) / then.units, 1 / MOST_GROWTH), MOST_GROWTH))
             for back, then in zip(YEARS_BACK, earlier_years) if then.months == 12 and then.units] or [(1, 1.0)]
    wanted = history.select("category_id").distinct().withColumn("forecast_month", F.explode(F.array(
        *[F.add_months(first, i) for i in range(FORECAST_MONTHS)])))
    earlier = history.withColumn("_year", F.explode(F.array(*[
        F.struct(F.add_months("month", 12 * back).alias("forecast_month"), F.lit(g / len(known)).alias("weight"))
        for back, g in known])))
    expected = earlier.groupBy("category_id", F.col("_year.forecast_month").alias("forecast_month")).agg(
        F.sum(F.col("units") * F.col("_year.weight")).alias("units"))
    return wanted.join(expected, ["category_id", "forecast_month"], "left").select(
        "category_id", "forecast_month", F.coalesce("units", F.lit(0.0)).alias("units"))
