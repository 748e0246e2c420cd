"""Fixity audit of web archives: hash trees locate damaged records.

Every record of an archive file is hashed, the hashes of a stretch of offsets
make a leaf, and sixteen neighbouring nodes make the node above them, up to
one root per file.  Two replicas first compare their roots, then only the
children of nodes that differ, down to single records: for undamaged files
nothing below the root is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import stored

LEAF_BYTES = 1 << 16
FANOUT = 16


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _node(parts: DataFrame, place: str, width: int) -> DataFrame:
    """One node per ``width`` places: the hash of its parts' places and hashes in order.

    A leaf covers a fixed stretch of bytes and an inner node sixteen children,
    so the lists stay short whatever the size of a file.
    """
    ordered = F.array_sort(F.collect_list(F.struct(place, "hash")))
    text = F.array_join(F.transform(ordered, lambda p: F.concat_ws(":", p[place].cast("string"), F.hex(p["hash"]))), ",")
    return parts.groupBy("archive", F.floor(F.col(place) / width).alias("node")).agg(_digest(text).alias("hash"))


def tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Hash tree of every archive, records first, roots last.

    ``records`` has archive, offset and record (binary).  Rows without an
    archive or offset belong to no place and are left out; a NULL record
    counts as empty.
    """
    hashed = records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
        "archive", F.col("offset").cast("bigint").alias("node"),
        _digest(F.coalesce("record", F.lit(b""))).alias("hash"))
    # Several records at one offset are one place, whose hash covers them all.
    hashed = hashed.groupBy("archive", "node").agg(F.array_sort(F.collect_list("hash")).alias("all"))
    hashed = hashed.select("archive", "node", F.when(F.size("all") == 1, F.get("all", F.lit(0))).otherwise(
        _digest(F.array_join(F.transform("all", F.hex), ","))).alias("hash"))
    levels = [stored(hashed, "records")]
    for level in range(height):
        levels.append(stored(_node(levels[-1], "node", FANOUT if level else LEAF_BYTES), f"level-{level}"))
    return levels


def audit(kept: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archive files.

    Returns archive, offset and status: changed, missing (only in ``kept``) or
    extra (only in ``replica``).
    """
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in (kept, replica))
    height, reach = 1, LEAF_BYTES
    while reach <= last:
        height, reach = height + 1, reach * FANOUT
    ours, theirs = tree(kept, height), tree(replica, height)
    suspects = None
    for level in reversed(range(height + 1)):
        sides = [ours[level], theirs[level]]
        if suspects is not None:
            width = FANOUT if level else LEAF_BYTES
            parents = suspects.select("archive", F.col("node").alias("parent"))
            sides = [side.withColumn("parent", F.floor(F.col("node") / width))
                         .join(parents, ["archive", "parent"], "left_semi").drop("parent") for side in sides]
        a, b = (side.withColumnRenamed("hash", name) for side, name in zip(sides, ("ours", "theirs")))
        suspects = a.join(b, ["archive", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        if level:
            suspects = stored(suspects, f"differing-{level}")
    status = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed"))
    return suspects.select("archive", F.col("node").alias("offset"), status.alias("status"))
