"""Ranks within groups that stay distributed when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.surrogate import number_rows


def dense_rank_within(df: DataFrame, groups: Sequence[str], value: str, name: str,
                      descending: bool = True) -> DataFrame:
    """Add ``name``: dense rank of ``value`` within ``groups`` (NULL values rank last).

    A window would sort a whole, possibly huge, group in one task.  Instead the
    distinct (group, value) pairs are numbered globally in rank order with
    ``number_rows``, and a pair's rank is its number minus the first number of
    its group, plus one.  The input (typically an aggregate) is checkpointed
    once.  NULL group values form one group.
    """
    order_value: Column = (F.col(value).desc_nulls_last() if descending
                           else F.col(value).asc_nulls_last())
    df = df.checkpoint(eager=True)
    pairs = df.select(*groups, value).distinct()
    numbered = number_rows(pairs, [*[F.col(g).asc_nulls_first() for g in groups], order_value],
                           "_pair_no")
    first = numbered.groupBy(*groups).agg(F.min("_pair_no").alias("_first_no"))
    first = first.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_first_no")
    on = _null_safe_on([numbered[g] for g in groups], [first[f"_g_{g}"] for g in groups])
    ranked = numbered.join(first, on, "inner").select(
        *[F.col(g).alias(f"_r_{g}") for g in [*groups, value]],
        (F.col("_pair_no") - F.col("_first_no") + 1).cast("int").alias(name))
    on = _null_safe_on([df[c] for c in [*groups, value]],
                       [ranked[f"_r_{c}"] for c in [*groups, value]])
    return df.join(ranked, on, "left").select(*[df[c] for c in df.columns], ranked[name])


def rows_below(df: DataFrame, value: str, name: str = "below") -> DataFrame:
    """Every distinct ``value`` with the number of rows whose value is lower.

    NULL is lower than anything.  Equal values are counted before they are
    ordered, so a value that many rows share is one row here; the running
    count is taken within range partitions and shifted by what lies before them.
    """
    lowest_first = F.col(value).asc_nulls_first()
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
                 .repartitionByRange(partitions, lowest_first)
                 .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("_part").agg(F.sum("_rows").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(lowest_first).rowsBetween(Window.unboundedPreceding, -1)
    return counted.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_offset") + F.coalesce(F.sum("_rows").over(inside), F.lit(0))).alias(name))


def _null_safe_on(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = None
    for a, b in zip(left, right):
        eq = a.eqNullSafe(b)
        cond = eq if cond is None else cond & eq
    return cond


def rank_at_most(df: DataFrame, groups: Sequence[str], value: str, k: int,
                 name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly higher ``value``) is at most ``k``.

    Ties at the boundary are all kept.  The filter on ``rank()`` lets Spark
    keep only the top rows of every group in each partition before the
    shuffle, so no task ever holds a whole group.
    """
    w = (Window.partitionBy(*groups) if groups else Window).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
