"""Groups of customers and products that explain why revenue changed between two years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.schemas import SUM_WHOLE

ATTRIBUTES = ("country", "gender", "category", "sub_category", "product_line")
LEAST_PERCENT = 5
"""Groups with a smaller part of the total change are left out."""

EXPLAINED_PERCENT = 80
"""A group is left out if one attribute more keeps this much of its change."""


def revenue_change_drivers(flat: DataFrame, before: int, after: int) -> DataFrame:
    """Groups whose revenue moved by a good part of the total change from one year to the other.

    A group fixes the values of one or more attributes (NULL is a value).  The
    sales are summed per combination of all attributes first; what is left no
    longer grows with them, and every group is a sum of its rows.
    """
    years = {f"revenue_{year}": F.when(F.year("order_date") == year, F.col("sales")) for year in (before, after)}
    old, new = years
    in_years = flat.where((F.col("order_date") >= f"{before}-01-01") & (F.col("order_date") < f"{after + 1}-01-01")
                          & F.year("order_date").isin(before, after))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_WHOLE)
    cells = in_years.groupBy(*ATTRIBUTES).agg(*[total(c).alias(name) for name, c in years.items()]).checkpoint()
    change = (F.col(new) - F.col(old)).cast(SUM_WHOLE)
    # Bits of free attributes are 1, the last attribute's is the lowest.
    groups = (cells.cube(*ATTRIBUTES).agg(*[total(name).alias(name) for name in years], F.grouping_id().alias("free"))
                   .withColumn("change", change)).checkpoint()
    whole = cells.agg(total(change)).first()[0]
    bit = {name: 1 << n for n, name in enumerate(reversed(ATTRIBUTES))}
    fixed = lambda name: F.col("free").bitwiseAND(F.lit(bit[name])) == 0

    def wider(name: str) -> Column:
        return F.when(fixed(name), F.struct((F.col("free") + bit[name]).alias("free"), *[
            (F.lit(None).cast("string") if other == name else F.col(other)).alias(other) for other in ATTRIBUTES]))

    parts = (groups.select("change", F.explode(F.array(*map(wider, ATTRIBUTES))).alias("g")).where("g IS NOT NULL")
                   .groupBy("g").agg(F.max("change").alias("most"), F.min("change").alias("least")))
    keys = ["free", *ATTRIBUTES]
    parts = parts.select(*[F.col(f"g.{k}").alias(f"_{k}") for k in keys], "most", "least")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    explained = F.when(F.col("change") > 0, F.col("most") * 100 >= F.col("change") * EXPLAINED_PERCENT).otherwise(
        F.col("least") * 100 <= F.col("change") * EXPLAINED_PERCENT)
    notable = (F.col("change") != 0) & (F.abs("change") * 100 >= F.lit(abs(whole or 0)) * LEAST_PERCENT)
    every_attribute_free = sum(bit.values())
    kept = (groups.where(notable & (F.col("free") < every_attribute_free)).join(parts, same, "left")
                  .where(~F.coalesce(explained, F.lit(False))))
    share = F.col("change").cast("double") / F.nullif(F.lit(float(whole or 0)), F.lit(0.0))
    return kept.select(F.concat_ws(",", *[F.when(fixed(name), name) for name in ATTRIBUTES]).alias("attributes"),
                       *ATTRIBUTES, old, new, "change", share.alias("share"))
