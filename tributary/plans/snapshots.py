"""Customers that differ between two full snapshots of an ERP table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.cleansing import match_key
from tributary.plans.quality import union_all
from tributary.plans.silver import silver_demographics, silver_locations


def snapshot_changes(raw_before: DataFrame, raw_after: DataFrame, clean) -> DataFrame:
    """Per customer that differs: what changed, and its rows in each snapshot.

    ``clean`` turns a raw snapshot into its clean table.  All rows of a
    customer are compared, in any order, repeats counted: values first, and
    the spelling of the raw id only where the values agree.
    """
    sides = []
    for sign, raw in ((-1, raw_before), (1, raw_after)):
        rows = clean(raw.withColumn("_id", F.col("CID")), ["_id"])
        sides.append(rows.withColumn("customer_number", match_key("CID")).drop("CID").withColumn("side", F.lit(sign)))
    both = union_all(sides)
    values = [c for c in both.columns if c not in ("customer_number", "side", "_id")]

    def unequal(columns: list[str], name: str) -> DataFrame:
        """Customers with some combination of values that one side has more often."""
        return (both.groupBy("customer_number", *columns).agg(F.sum("side").alias("more"))
                    .groupBy("customer_number").agg(F.max(F.col("more") != 0).alias(name)))

    sizes = both.groupBy("customer_number").agg(F.count_if(F.col("side") < 0).alias("rows_before"),
                                                F.count_if(F.col("side") > 0).alias("rows_after"))
    compared = sizes.join(unequal(values, "_values"), "customer_number").join(unequal(["_id"], "_spelling"), "customer_number")
    change = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
               .when(F.col("_values"), "changed").when(F.col("_spelling"), "respelled"))
    return compared.select("customer_number", change.alias("change"), "rows_before", "rows_after").where("change IS NOT NULL")


def erp_snapshot_changes(demographics: DataFrame, next_demographics: DataFrame, locations: DataFrame,
                         next_locations: DataFrame, as_of: str) -> DataFrame:
    """Customers whose demographics or location differ between two snapshots."""
    found = {
        "erp_cust_az12": snapshot_changes(demographics, next_demographics, lambda raw, carry: silver_demographics(raw, as_of, carry)),
        "erp_loc_a101": snapshot_changes(locations, next_locations, silver_locations),
    }
    return union_all([rows.select(F.lit(table).alias("table_name"), "*") for table, rows in found.items()])
