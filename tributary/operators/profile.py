"""Column profiles: row count, NULLs, exact distinct count, minimum and maximum.

Everything but the distinct counts comes from one aggregation per table, which
sends a single row from each partition.  Only different values are shuffled,
each with a short number for its column, so a column with few values never
moves many rows.  Minimum and maximum compare typed values (numbers and dates
by value, text by code point) and are rendered as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.plans.quality import union_all


def render(value: Column, data_type: T.DataType) -> Column:
    """Text form: plain digits for numbers, yyyy-MM-dd for dates, strings as is."""
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name) with rows, nulls, distinct, min, max.

    An empty table has its columns listed with zero rows.
    """
    totals, values, first = [], [], 0
    for table, rows in tables.items():
        fields = list(enumerate(rows.schema.fields, first))
        first += len(fields)
        measured = rows.agg(F.count(F.lit(1)).alias("rows"), *[
            F.struct(F.lit(n).alias("place"), F.lit(f.name).alias("column_name"), F.count(f.name).alias("present"),
                     render(F.min(f.name), f.dataType).alias("min_value"),
                     render(F.max(f.name), f.dataType).alias("max_value")).alias(f"_{n}") for n, f in fields])
        totals.append(measured.select(F.lit(table).alias("table_name"), "rows",
                                      F.explode(F.array(*[f"_{n}" for n, _ in fields])).alias("c"))
                              .select("table_name", "rows", "c.*"))
        cells = [F.struct(F.lit(n).alias("place"), render(F.col(f.name), f.dataType).alias("value")) for n, f in fields]
        values.append(rows.select(F.explode(F.array(*cells)).alias("c")).select("c.*"))
    distinct = (union_all(values).where(F.col("value").isNotNull()).distinct()
                .groupBy("place").agg(F.count(F.lit(1)).alias("distinct_values")))
    return union_all(totals).join(distinct, "place", "left").select(
        "table_name", "column_name", "rows", (F.col("rows") - F.col("present")).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values"), "min_value", "max_value")
