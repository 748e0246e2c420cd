"""Ranked lexical search the other way round: documents look up the queries.

The queries, here called items, are few and the documents many.  So the
inverted index is built over the items' terms and sent to every task, and the
documents stream through it once: a document's term counts select the items
it scores for, and each item keeps its best documents in a heap of ``k``
entries.  Only those heaps leave a task; merging them gives the ranking.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.words import terms

INDEX_ENTRIES = 500_000
"""Pairs of item and term in one index; more items are searched block by block."""

DOCUMENTS, TERMS = -1, -2
"""Places of the collection's two totals among the document frequencies."""


@dataclass
class ItemIndex:
    """Items by term: those of term ``t`` are ``postings[starts[t]:starts[t + 1]]``."""

    items: list
    terms: dict[bytes, int]
    starts: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, items: list, found: list[set[bytes]]) -> ItemIndex:
        names = sorted(set().union(*found))
        places = {name: t for t, name in enumerate(names)}
        pairs = sorted((places[name], i) for i, each in enumerate(found) for name in each)
        term, item = np.array(pairs, np.int64).reshape(-1, 2).T
        return cls(items, places, np.searchsorted(term, np.arange(len(names) + 1)), item)

    def counts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the index among ``words``, and how often each occurs."""
        known = self.terms
        found = Counter([known[w] for w in words if w in known])
        return np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _frequencies(index):
    """Documents that hold each term of the index, and the collection's totals, per task."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(index.value.terms), np.int64)
        documents = length = 0
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                documents += bool(words)
                length += len(words)
                held[index.value.counts(words)[0]] += 1
        seen = np.flatnonzero(held)
        yield pd.DataFrame({"term": [*seen, DOCUMENTS, TERMS], "n": [*held[seen], documents, length]})
    return counted


def _best(index, weights: np.ndarray, documents: int, length: int, k: int):
    """The ``k`` best documents of each item among those of one task."""
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in found.items]
        least = np.ones(len(heaps))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                held, times = found.counts(words)
                if not len(held):
                    continue
                share = 10 + 90 * len(words) * documents // length
                gains = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * share))
                first, sizes = found.starts[held], found.starts[held + 1] - found.starts[held]
                at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                # Sums of whole numbers stay exact in double precision up to 2**53.
                scores = np.bincount(found.postings[at], np.repeat(gains, sizes), len(heaps))
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(found.items[i], -doc_id, score) for i, heap in enumerate(heaps) for score, doc_id in heap]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"])
    return searched


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    counts = docs.select("text").mapInPandas(_frequencies(shared), "term bigint, n bigint")
    totals = dict(counts.groupBy("term").agg(F.sum("n")).collect())
    documents, length = totals.get(DOCUMENTS, 0), totals.get(TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1)))
                        for t in range(len(index.terms))], np.int64)
    return docs.where("doc_id IS NOT NULL").mapInPandas(
        _best(shared, weights, documents, length, k), "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item, all if fewer score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Returns item_id,
    rank (from 1), doc_id and score.  A document scores, for each of the item's
    terms that it holds, the term's rarity times a share that grows with the
    term's count and falls with the document's length.  Equal scores go to the
    smaller doc_id; repeated rows are ranked singly.  Rows of ``items`` with
    one id are one item; those without an id are left out.  A NULL or empty
    text has no terms.  Documents without an id count in the frequencies, but
    are never ranked.
    """
    rows = items.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # A term takes at least two bytes with its separator.
    entries = rows.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    blocks = max(1, math.ceil(entries / INDEX_ENTRIES))
    found = []
    for block in range(blocks):
        held: dict[int, set[bytes]] = {}
        for item_id, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(item_id, set()).update(terms(text))
        found.append(_search(docs, ItemIndex.build(list(held), list(held.values())), k))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    merged = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
