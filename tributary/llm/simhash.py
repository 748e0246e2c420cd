"""Near copies by SimHash fingerprints and covering locality-sensitive hashing.

Every bit position gets a non-zero code of ``radius + 1`` bits, and every
non-zero vector v of that length gives one mask: the positions whose code has
an odd product with v.  At most ``radius`` differing positions leave some v
orthogonal to all their codes, so two fingerprints within the radius agree on
all bits of at least one mask: no pair can be missed.

Fingerprints that meet in a mask's bucket are linked through midpoints.  Two
fingerprints differ in at most two bits exactly when some value differs from
both in at most one, so each one names the values a flip of one bit outside
the mask away from it, and those that name the same value are linked.  That
grows with the number of fingerprints, never with the square of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import connected_components, stored

BITS = 64
RADIUS = 2
"""Fingerprints with at most this many differing bits are near copies."""


def covering_masks(bits: int = BITS, radius: int = RADIUS) -> list[int]:
    """Bit masks such that any ``radius`` positions are all absent from one of them."""
    codes = [i % (2 ** (radius + 1) - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: bytes | None, shingle_words: int, chunk: int = 1 << 16) -> int:
    """Majority vote of the shingles' hash bits, as a signed integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), chunk):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + chunk], ends[at:at + chunk])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` (a NULL text counts as empty: fingerprint 0)."""

    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text).cast("binary")))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two differing bits.

    ``distinct`` has one column, fingerprint, without repeats.  Pairs are not
    listed one by one: the links join the same fingerprints together.
    """
    masks = covering_masks()
    table = F.explode(F.array(*[
        F.struct(F.lit(t).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(masks)])).alias("t")
    keyed = distinct.select("fingerprint", table).select("fingerprint", "t.*")
    shared = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = keyed.join(shared, ["mask", "key"])
    flips = reduce(
        lambda rest, tm: F.when(F.col("mask") == tm[0], F.array(
            *[F.lit(_signed(1 << i)) for i in range(BITS) if not tm[1] >> i & 1], F.lit(0))
        ).otherwise(rest), enumerate(masks), F.array(F.lit(0).cast("bigint")))
    named = (met.select("fingerprint", F.explode(flips).alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")))
    # A midpoint has at most 65 fingerprints around it, so these lists stay short.
    around = (named.groupBy("midpoint").agg(F.collect_set("fingerprint").alias("near"))
                   .where(F.size("near") > 1))
    return around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")


def near_copies(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns ``doc_id``, fingerprint (bigint) and component_id, the smallest
    document id that links of at most two differing bits lead to.  Repeated
    rows stay repeated; documents without words share fingerprint 0; rows
    without an id take part, but never name a group.
    """
    marked = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), "text"), shingle_words)
                    .select("doc_id", "fingerprint"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint")))
    placed = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                      .select("fingerprint", "first_id",
                              F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(lookup, "fingerprint").select(
        F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row of the document with the smallest id of each near-copy group.

    Rows without a doc_id cannot be told apart by it and all stay.
    """
    groups = near_copies(docs, shingle_words)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
