"""Documents drawn by importance for a target distribution of word runs.

A document's weight is the log-likelihood ratio of its features, hashed runs
of consecutive words, between the target texts and the whole collection; the
draw without replacement adds Gumbel noise to it.

Features are counted once per different line.  Collections repeat their lines
(menus, licences, copies), so texts are cut at newlines, equal lines meet, and
the counts of a line are multiplied by how often it occurs.  Runs that reach
over a line's end belong to their document and are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import stored
from tributary.llm.words import terms
from tributary.operators.surrogate import number_rows

BUCKETS = 10_000
LONGEST_RUN = 1
"""Most words in a feature."""

MIN_WORDS = 20
"""Shorter documents are never drawn."""

SEED = 2024
FREQUENT = 1000
"""Lines that make up more than one in this many are joined by broadcast: there can be no more of them."""


def buckets_of(words: list[bytes], longest: int, buckets: int, line: np.ndarray | None = None) -> np.ndarray:
    """Bucket of every run of up to ``longest`` words.

    With ``line``, the number of each word's line, only runs over several lines.
    """
    found = []
    for size in range(1 if line is None else 2, min(longest, len(words)) + 1):
        starts = range(len(words) - size + 1)
        if line is not None:
            starts = np.flatnonzero(line[size - 1:] != line[:len(line) - size + 1]).tolist()
        runs = words if size == 1 else [b" ".join(words[i:i + size]) for i in starts]
        found.append(np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _line_features(longest: int, buckets: int):
    kind = np.min_scalar_type(buckets - 1)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [terms(line) for line in batch["line"]]
            features = [buckets_of(w, longest, buckets).astype(kind).tobytes() for w in words]
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "times": batch["times"],
                                "n_words": [len(w) for w in words], "features": features})
    return counted


def _crossing(longest: int, buckets: int):
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("binary")
    def crossing(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lines = [terms(line) for line in (text or b"").split(b"\n")]
            number = np.repeat(np.arange(len(lines)), [len(words) for words in lines])
            out.append(buckets_of([w for words in lines for w in words], longest, buckets, number).astype(kind).tobytes())
        return pd.Series(out, dtype=object)
    return crossing


def _key(line: Column) -> list[Column]:
    """Two hashes that tell all lines of a collection apart."""
    return [F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")]


class LineFeatures:
    """Features of a collection: those within each different line, and those across lines.

    ``docs`` has doc_id and text.  ``lines`` has one row per different line
    (its key, times and features), ``documents`` one row per document (its
    number, id, line keys and features over several lines).
    """

    def __init__(self, docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS):
        self.buckets = buckets
        texts = F.filter(F.split("text", "\n"), lambda line: line != "")
        lines = docs.select(F.explode(texts).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
        self.lines = stored(lines.select(*_key(F.col("line")), "times", F.col("line").cast("binary").alias("line")).mapInPandas(
            _line_features(longest, buckets), "a bigint, b bigint, times bigint, n_words bigint, features binary"), "lines")
        across = _crossing(longest, buckets)(F.col("text").cast("binary")) if longest > 1 else F.lit(b"")
        keys = F.transform(texts, lambda line: F.struct(*_key(line)))
        self.documents = stored(docs.select("doc_id", F.coalesce(keys, F.array().cast("array<struct<a:bigint,b:bigint>>"))
                                            .alias("lines"), across.alias("features"))
                                    .withColumn("row", F.monotonically_increasing_id()), "documents")

    def histogram(self) -> np.ndarray:
        """Occurrences of every bucket; each task sends one count per bucket."""
        buckets, kind = self.buckets, np.min_scalar_type(self.buckets - 1)

        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(buckets, np.int64)
            for batch in batches:
                found = [np.frombuffer(f, kind) for f in batch["features"]]
                times = np.repeat(batch["times"].to_numpy(), [len(f) for f in found])
                # Counts stay exact in double precision up to 2**53.
                total += np.bincount(np.concatenate(found), times, buckets).astype(np.int64)
            held = np.flatnonzero(total)
            yield pd.DataFrame({"bucket": held, "n": total[held]})

        both = self.lines.select("times", "features").unionAll(self.documents.where(F.octet_length("features") > 0)
                                                                   .select(F.lit(1).cast("bigint"), "features"))
        out = np.zeros(buckets, np.int64)
        for bucket, n in both.mapInPandas(summed, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
            out[bucket] = n
        return out

    def weights(self, gains: np.ndarray) -> DataFrame:
        """doc_id, n_words, n_features and weight (sum of gains) of every document."""
        kind = np.min_scalar_type(self.buckets - 1)

        @F.pandas_udf("n_features bigint, weight bigint")
        def weigh(features: pd.Series) -> pd.DataFrame:
            found = [np.frombuffer(f, kind) for f in features]
            return pd.DataFrame({"n_features": [len(f) for f in found], "weight": [int(gains[f].sum()) for f in found]})

        columns = ["n_words", "n_features", "weight"]
        lines = stored(self.lines.withColumn("w", weigh("features")).select("a", "b", "times", "n_words", "w.*"), "line-weights")
        held = self.documents.select("row", F.explode("lines").alias("line")).select("row", "line.*")
        frequent = F.col("times") * FREQUENT > (lines.agg(F.sum("times")).first()[0] or 0)
        often, seldom = lines.where(frequent), lines.where(~frequent)
        common = held.join(F.broadcast(often), ["a", "b"])
        rest = held.join(F.broadcast(often), ["a", "b"], "left_anti").join(seldom, ["a", "b"])
        across = self.documents.withColumn("w", weigh("features")).select("row", F.lit(0).alias("n_words"), "w.*")
        sums = (common.select("row", *columns).unionAll(rest.select("row", *columns)).unionAll(across)
                      .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]))
        return self.documents.select("row", "doc_id").join(sums, "row").select("doc_id", *columns)


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandfold log-likelihood ratio of each bucket, rounded down, with one added to every count."""
    t, s = (int(counts.sum()) + len(counts) for counts in (target, source))
    return np.array([math.floor(1000 * math.log((int(a) + 1) * s / ((int(b) + 1) * t)))
                     for a, b in zip(target, source)], np.int64)


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = LONGEST_RUN,
         buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``MIN_WORDS`` words, those like ``target`` likelier.

    ``docs`` has doc_id and text, ``target`` text.  Returns every document's
    doc_id, n_features, weight, score (weight plus noise that depends on
    ``seed`` and doc_id only) and rank, from 1 by falling score and then
    doc_id; NULL for those not drawn.  A NULL or empty text has no features
    and weight 0.  Repeated rows are drawn singly; documents without an id
    count in the statistics, but have no score and are never drawn.
    """
    collection = LineFeatures(docs.select("doc_id", "text"), longest, buckets)
    wanted = LineFeatures(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(wanted.histogram(), collection.histogram())
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((luck.cast("double") + 0.5) / 2.0 ** 32)))
    scored = stored(collection.weights(gains).withColumn("score", F.col("weight") + noise), "scores")
    able = F.col("n_words") >= MIN_WORDS
    places = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able & F.col("score").isNotNull()), [F.col("score").desc(), F.col("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
    others = scored.where(~able | F.col("score").isNull()).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
