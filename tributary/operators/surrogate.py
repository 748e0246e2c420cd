"""Dense surrogate keys numbered 1..N in a global order, without a single task.

``row_number()`` over a window with no partitioning moves every row into one
partition.  Instead, the rows are range-partitioned on the sort key, sorted
within partitions and written to a reliable checkpoint, which freezes both the
partitioning and the row order.  Each row's position inside its partition
comes from ``monotonically_increasing_id`` (partition index in the upper bits,
position in the lower 33), and the offset of each partition is the running sum
of the partition sizes before it: one row per partition, so that table is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import shared_dir

_POS_BITS = 33

def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint): 1..N following ``order`` across all rows.

    Rows equal on every ``order`` expression are numbered in an unspecified
    order among themselves; the numbering is frozen by a reliable checkpoint,
    so every later use sees the same numbers.  Requires a checkpoint folder on
    the session.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    positioned = ranged.select(
        "*",
        F.shiftright(mid, _POS_BITS).alias("_part"),
        (mid.bitwiseAND(F.lit((1 << _POS_BITS) - 1))).alias("_pos"))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part", "left")
    return (numbered
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
                        .cast("bigint"))
            .drop("_part", "_pos", "_offset"))
