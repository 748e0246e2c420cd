"""Document quality from supervised subword embeddings.

Every word contributes hashed vectors: one for the word itself and one for
each of its character trigrams (of UTF-8 bytes, the ends of the word marked).  A document is the average of the
vectors of all its words, and a softmax layer turns it into the two class
probabilities.  Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.

A word that follows itself adds one further, shared vector, so that text that
repeats any word again and again is recognised whatever the word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.words import mix, word_hashes

BUCKETS = 1 << 16
DIMENSIONS = 8
REPEATED = 0
"""Bucket of the vector for a word that follows itself."""

SAMPLE_DOCUMENTS = 3000
"""Most labelled documents the model is trained on, chosen by a hash of the id."""

THRESHOLD = 0.3
"""Documents that score lower are rejected."""


def text_features(text: bytes | None) -> np.ndarray:
    """Buckets of all features of a text, repeats included."""
    words = word_hashes(text)
    data = np.frombuffer(b" " + (text or b"") + b" ", np.uint8).astype(np.uint64)
    # Three bytes in a row whose middle one belongs to a word; the outer ones mark its ends.
    grams = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    grams = mix(grams[data[1:-1] > 32] + np.uint64(1))
    hashed = np.concatenate([words, grams]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    again = np.count_nonzero(words[1:] == words[:-1])
    return np.concatenate([hashed.astype(np.int64), np.full(again, REPEATED)])


@dataclass
class QualityModel:
    """What scoring needs of the trained vectors: each bucket's pull towards class 1.

    The softmax of two linear outputs of an average is the logistic function
    of the average of these pulls, so a document needs one number per feature.
    """

    pull: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        """Probability of class 1; without words, what the bias alone says."""
        found = text_features(text)
        mean = self.pull[found].mean() if len(found) else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50))))


def features(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Feature buckets and their counts for each (text, label) row."""
    for batch in texts:
        rows = []
        for text, label in zip(batch["text"], batch["label"]):
            counts = np.bincount(text_features(text), minlength=BUCKETS).astype(np.float32)
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.uint16).tobytes(), counts[used].tobytes(), int(label)))
        yield pd.DataFrame(rows, columns=["buckets", "counts", "label"])


def fit(rows: list, epochs: int = 8, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Train vectors and softmax layer on feature rows by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    data = []
    for row in rows:
        counts = np.frombuffer(row["counts"], np.float32).astype(float)
        if len(counts):
            data.append((np.frombuffer(row["buckets"], np.uint16).astype(int),
                         counts / counts.sum(), row["label"]))
    steps = max(1, epochs * len(data))
    for step in range(epochs * len(data)):
        if step % len(data) == 0:
            order = rng.permutation(len(data))
        buckets, share, label = data[order[step % len(data)]]
        mean = share @ vectors[buckets]
        out = mean @ layer + bias
        error = np.exp(out - out.max())
        error /= error.sum()
        error[label] -= 1
        now = rate * (1 - step / steps)
        back = layer @ error
        layer -= now * np.outer(mean, error)
        bias -= now * error * 0.1
        vectors[buckets] -= now * share[:, None] * back * 10
    toward = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ toward).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, label 0 or 1).

    At most ``sample`` labelled documents are used, their whole texts reduced
    to feature counts before they leave the executors.  Without any usable
    label every text scores 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
                .select("text", "label")
                .mapInPandas(features, "buckets binary, counts binary, label int").collect())
    return fit(sorted(rows, key=lambda r: (r["label"], r["buckets"], r["counts"])))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that a document is of good quality."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(text) for text in batch], dtype="float64")

    return docs.withColumn(name, score(F.col("text").cast("binary")))
