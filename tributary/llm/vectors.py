"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart, and
no projection takes them further apart.  The vectors are projected on their
leading principal axes and sorted by the grid cells, of that width, they fall
into.  Stretches of this order are joined pair by pair: a pair whose bounding
boxes are too far apart is skipped, any other is halved and tried again until
it is small enough to be multiplied out.

A block pair returns the number of links of each vector and one edge to a
vector linked to it, directly or not, instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import connected_components, stored
from tributary.llm.topk import matrix, usable

BLOCK_ROWS = 1024
SMALL_ROWS = 128
AXES = 8
SAMPLE_ROWS = 4096
"""Vectors, chosen by a hash of the id, that the principal axes are found from."""


def unit_rows(vectors: pd.Series, width: int = 0) -> np.ndarray:
    rows = matrix(vectors, width)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: pd.Series, width: int) -> np.ndarray:
    """Orthonormal columns along which the sampled unit vectors differ most."""
    if not len(vectors):
        return np.zeros((width, AXES))
    rows = unit_rows(vectors, width)
    _, axes = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(width, width))
    return axes[:, ::-1][:, :AXES]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least squared distance between the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float((gap * gap).sum())


def linked(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray,
           cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into a, into b) with at least the given cosine, by recursive joins."""
    work = [(0, len(a), 0, len(b))]
    # A little slack keeps rounding in the projection from hiding a link.
    most = 2 - 2 * cosine + 1e-9
    while work:
        a0, a1, b0, b1 = work.pop()
        if a0 == a1 or b0 == b1 or _apart(places_a[a0:a1], places_b[b0:b1]) > most:
            continue
        if max(a1 - a0, b1 - b0) <= SMALL_ROWS:
            i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= cosine)
            yield i + a0, j + b0
        elif a1 - a0 >= b1 - b0:
            half = (a0 + a1) // 2
            work += [(a0, half, b0, b1), (half, a1, b0, b1)]
        else:
            half = (b0 + b1) // 2
            work += [(a0, a1, b0, half), (a0, a1, half, b1)]


def _join_blocks(cosine: float, width: int, axes: np.ndarray):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        same = rows["left"].iloc[0] == rows["right"].iloc[0]
        a = rows if same else rows[rows["block"] == rows["left"].iloc[0]]
        b = rows if same else rows[rows["block"] == rows["right"].iloc[0]]
        ua, ub = unit_rows(a["vector"], width), unit_rows(b["vector"], width)
        pairs = list(linked(ua, ub, ua @ axes, ub @ axes, cosine))
        i = np.concatenate([p for p, _ in pairs] or [np.zeros(0, int)])
        j = np.concatenate([p for _, p in pairs] or [np.zeros(0, int)])
        if same:
            i, j = i[i != j], j[i != j]
        ids = a["vec_id"].to_numpy() if same else np.concatenate([a["vec_id"], b["vec_id"]])
        copies = a["copies"].to_numpy() if same else np.concatenate([a["copies"], b["copies"]])
        j = j if same else j + len(a)
        links = np.bincount(i, copies[j], len(ids))
        if not same:
            links += np.bincount(j, copies[i], len(ids))
        group = np.arange(len(ids))
        while len(i):
            lower = group.copy()
            np.minimum.at(lower, i, group[j])
            np.minimum.at(lower, j, group[i])
            lower = lower[lower]
            if (lower == group).all():
                break
            group = lower
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found].astype(np.int64), "linked_to": ids[group][found]})
    return join


def similar_vectors(vectors: DataFrame, cosine: float, vec_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between the vectors of each label whose cosine is ``cosine`` or more.

    Returns one row per row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links lead to) and kept (whether that is
    the row itself).  Vectors that are NULL, zero or hold NULL or non-finite
    components, and rows without a label or an id, link with nothing.  Equal
    vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    sound = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    classes = stored(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    axes = principal_axes(sample["vector"], width)
    cell = math.sqrt(2 - 2 * cosine)

    @F.pandas_udf("array<int>")
    def cells(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.floor(unit_rows(batch, width) @ axes / cell).astype(np.int32)))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size, label = TaskContext.get().partitionId() << 40, 0, None
        for batch in batches:
            numbers = []
            for now in batch["label"]:
                if size == BLOCK_ROWS or (size and now != label):
                    block, size = block + 1, 0
                numbers.append(block)
                size, label = size + 1, now
            yield batch.assign(block=numbers, place=np.arange(len(batch)))

    order = ["label", "cells", "vec_id"]
    located = classes.withColumn("cells", cells("vector"))
    label_type = classes.schema["label"].dataType.simpleString()
    placed = stored(located.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        blocks, f"label {label_type}, vector {classes.schema['vector'].dataType.simpleString()}, vec_id bigint, "
                "copies bigint, cells array<int>, block bigint, place bigint"), "ordered-vectors")

    sides = range(min(AXES, axes.shape[1]))
    boxes = placed.groupBy("label", "block").agg(
        F.array(*[F.min(F.get("cells", F.lit(i))) for i in sides]).alias("low"),
        F.array(*[F.max(F.get("cells", F.lit(i))) for i in sides]).alias("high"))
    first = lambda name, reach: boxes.select("label", F.col("block").alias(name), F.col("low").alias(f"{name}_low"),
                                             F.col("high").alias(f"{name}_high"), F.explode(F.sequence(
                                                 F.get("low", F.lit(0)) - reach, F.get("high", F.lit(0)) + reach)).alias("cell"))
    near = F.col("left") <= F.col("right")
    for i in sides:
        near &= ((F.get("left_low", F.lit(i)) <= F.get("right_high", F.lit(i)) + 1)
                 & (F.get("right_low", F.lit(i)) <= F.get("left_high", F.lit(i)) + 1))
    pairs = first("left", 0).join(first("right", 1), ["label", "cell"]).where(near).select("left", "right").distinct()
    members = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    joined = stored(placed.select("block", "place", "vec_id", "copies", "vector").join(members, "block")
                    .groupBy("left", "right").applyInPandas(
                        _join_blocks(cosine, width, axes), "vec_id bigint, links bigint, linked_to bigint"), "links")

    groups = connected_components(joined.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counts = joined.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
                    .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "vec_id").alias("component_id")))
    result = rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
