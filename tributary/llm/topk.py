"""Exact highest inner products by distributed histogram selection.

All queries are scored against all rows, block against block.  No scores
travel: each block pair sends counts of scores per interval, the sums over all
blocks show which interval holds a query's k-th highest score, and the next
pass counts within that interval until it is one score wide.  A last pass
keeps the scores from there up and settles ties by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import stored

SCALE = 1024
BLOCK_ROWS = 4096
ASKING_ROWS = 16384
"""Queries of one block: every row travels once for each such block in each pass."""
ROWS_AT_ONCE = 1024
"""Queries of a block that are scored together, which bounds a task's memory."""
INTERVALS = 2048


def usable(vector: Column) -> Column:
    """True for vectors without missing, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (x < F.lit(math.inf)) & (x > F.lit(-math.inf)))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _scores(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Some queries at a time, candidate ids in ascending order, and whole-number scores; -inf for the query itself."""
    asked = rows[rows["is_query"]]
    others = rows[~rows["is_query"]].sort_values("vec_id")
    width = max(map(len, rows["vector"]))
    ids, candidates = others["vec_id"].to_numpy(), matrix(others["vector"], width).T
    for at in range(0, len(asked), ROWS_AT_ONCE):
        some = asked[at:at + ROWS_AT_ONCE]
        # Products of whole numbers stay exact in double precision up to 2**53.
        scores = matrix(some["vector"], width) @ candidates
        scores[some["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
        yield some, ids, scores


def _count(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "interval": [], "n": []}, dtype=np.int64)]
        for asked, _, scores in _scores(rows):
            for query, low, step, line in zip(asked["vec_id"], asked["low"], asked["step"], scores):
                line = line[line >= low]
                if len(line) > k:
                    # The k-th highest of all is no lower than the k-th highest here.
                    line = np.partition(line, len(line) - k)[-k:]
                at, n = np.unique((line - low) // step, return_counts=True)
                found.append(pd.DataFrame({"vec_id": query, "interval": at.astype(np.int64), "n": n}))
        return pd.concat(found)
    return count


def _select(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def select(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        for asked, ids, scores in _scores(rows):
            for query, low, line in zip(asked["vec_id"], asked["low"], scores):
                at = np.flatnonzero(line >= low)
                at = at[np.argsort(-line[at], kind="stable")[:k]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": line[at].astype(np.int64)}))
        return pd.concat(found)
    return select


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` best rows for every query row, all if there are fewer.

    Components count as floor(1024 * x).  Returns query_id, rank, vec_id and
    score; the query's own id is no candidate, and ties go to the smaller id.
    Rows without an id and vectors that are NULL or hold NULL or non-finite
    components take no part.  Of several query rows with one id, the smallest
    vector asks.
    """
    rows = stored(vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        is_query.alias("is_query")), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, n_queries, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1)), F.max(norm)).first()
    asked = rows.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks, n_asking = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(n_queries / ASKING_ROWS))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    reach = int((longest or 0) ** 2) + 1
    step = math.ceil((2 * reach + 1) / INTERVALS)
    ranges = asked.select("vec_id", F.lit(-reach).cast("bigint").alias("low"), F.lit(step).cast("bigint").alias("step"))

    def compared(ranges: DataFrame, work: Callable, schema: str) -> DataFrame:
        left = asked.join(ranges, "vec_id").select(
            block(n_asking).alias("asking"), every(n_blocks).alias("block"), F.lit(True).alias("is_query"),
            "vec_id", "vector", "low", "step")
        right = rows.select(every(n_asking).alias("asking"), block(n_blocks).alias("block"), F.lit(False).alias("is_query"),
                            "vec_id", "vector", F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("step"))
        return left.unionAll(right).groupBy("asking", "block").applyInPandas(work, schema)

    while True:
        counts = compared(ranges, _count(k), "vec_id bigint, interval bigint, n bigint")
        from_top = Window.partitionBy("vec_id").orderBy(F.col("interval").desc())
        summed = counts.groupBy("vec_id", "interval").agg(F.sum("n").alias("n"))
        # The interval where the k-th highest score lies; the lowest one if there are fewer.
        reached = (summed.withColumn("upto", F.sum("n").over(from_top))
                         .groupBy("vec_id").agg(F.coalesce(F.max(F.when(F.col("upto") >= k, F.col("interval"))),
                                                           F.min("interval")).alias("interval")))
        ranges = stored(ranges.join(reached, "vec_id").select(
            "vec_id", (F.col("low") + F.col("interval") * F.col("step")).alias("low"),
            F.lit(math.ceil(step / INTERVALS)).cast("bigint").alias("step")), "ranges")
        if step == 1:
            break
        step = math.ceil(step / INTERVALS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = compared(ranges, _select(k), "query_id bigint, vec_id bigint, score bigint")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
