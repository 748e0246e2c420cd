"""Steps that several collection operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of anything but ASCII white space (what ``bytes.split()`` splits on)."""


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The stored table ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: str, bucket: str, order: Sequence[Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows follow ``bucket`` and then ``order``.  Only one bucket is ever sorted
    in a task, so a group holding a third of all rows is still spread; the
    sums of whole buckets are added from a table with one row per bucket.
    """
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy(group).orderBy(bucket).rowsBetween(*earlier)
    starts = (df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
                .select(group, bucket, F.coalesce(F.sum("_sum").over(across), F.lit(0))
                        .alias("_start")))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
              .join(starts, [group, bucket])
              .withColumn(name, F.col("_start") + F.col("_inside"))
              .drop("_start", "_inside"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: columns node, component.

    ``edges`` has two integer columns a and b.  The component is the smallest
    node reachable.  Large-star and small-star steps alternate until every
    node hangs directly under its component's smallest node.  Each step is an
    aggregation and a join on the node, so no neighbourhood is gathered in
    one task, and the driver only sees two numbers per round.
    """
    pairs = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u > v").distinct().checkpoint())
    seen = None
    while True:
        both = pairs.select("u", "v").unionAll(pairs.select(F.col("v"), F.col("u")))
        root = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = (both.join(root, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .where("u > v").distinct())
        root = wide.groupBy("u").agg(F.min("v").alias("m"))
        joined = wide.join(root, "u")
        flat = F.when(F.col("v") == F.col("m"), F.struct("u", F.col("m").alias("v")))
        flat = F.coalesce(flat, F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = joined.select(flat.alias("e")).select("e.u", "e.v").distinct().checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = pairs.select("v").distinct()
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionAll(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
