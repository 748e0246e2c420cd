"""Passages repeated from earlier documents, found with an index per shard.

A window is a run of consecutive words.  Each window has an anchor, the
smallest hash of the short word runs in it, so equal windows have equal
anchors wherever they stand.  Neighbouring windows with one anchor form a
segment.  Segments are compared in the shard of their anchor:

* equal segments are represented by one of the first document that has them,
  and all its copies share what is found for it;
* the representatives of an anchor are put in a compressed full-text index
  and streamed against it, window by window;
* an anchor with too many different segments for one index sends its single
  windows by their own hash instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.fm_index import FMIndex
from tributary.llm.shared import stored
from tributary.llm.words import mix, range_hashes, word_hashes

GRAM_STEPS = (1, 2, 4)
"""Doublings that make a hash of eight words out of single ones."""

SEGMENT_WINDOWS = 64
SHARD_SEGMENTS = 6000
CROWDED = 2000
"""Different segments of one anchor that an index takes; more are compared by hash."""


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of eight words within each window."""
    grams = words
    for step in GRAM_STEPS:
        grams = mix(grams[:-step] * np.uint64(0xD1B54A32D192ED03) + grams[step:])
    span, reach = window - sum(GRAM_STEPS), 1
    while 2 * reach <= span:
        grams, reach = np.minimum(grams[:-reach], grams[reach:]), 2 * reach
    return np.minimum(grams[:len(grams) - span + reach], grams[span - reach:])


def segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each segment of a text."""
    anchor = anchors(words, window)
    first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    sizes = np.diff(first, append=len(anchor))
    parts = -(-sizes // SEGMENT_WINDOWS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + part * SEGMENT_WINDOWS
    return start, np.minimum(np.repeat(first + sizes, parts) - start, SEGMENT_WINDOWS), anchor[start]


def _list_segments(window: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = []
                for row, doc, text in batch[["row", "doc_id", "text"]].iloc[at:at + 500].itertuples(index=False):
                    words = word_hashes(text)
                    if len(words) >= window:
                        start, windows, anchor = segments(words, window)
                        content = range_hashes(words, start, start + windows + window - 1)
                        found.append(pd.DataFrame({"row": row, "doc_id": doc, "start": start, "windows": windows,
                                                   "anchor": anchor.view(np.int64), "content": content.view(np.int64)}))
                if found:
                    yield pd.concat(found)
    return listed


def _open_segments(window: int):
    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                found = []
                for doc, text, chosen in batch[["doc_id", "text", "chosen"]].iloc[at:at + 200].itertuples(index=False):
                    words = word_hashes(text)
                    for part in chosen:
                        start, count, anchor, content = part["start"], part["windows"], part["anchor"], part["content"]
                        if part["crowded"]:
                            first = np.arange(start, start + count)
                            hashed = range_hashes(words, first, first + window).view(np.int64)
                            found += [(doc, anchor, content, n, h, None) for n, h in enumerate(hashed)]
                        else:
                            found.append((doc, anchor, content, 0, 0, words[start:start + count + window - 1].tobytes()))
                yield pd.DataFrame(found, columns=["doc_id", "anchor", "content", "at", "hash", "words"])
    return opened


def _search_shard(window: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        # Only windows that share an anchor are to meet, but equal windows always do.
        _, symbols = np.unique(np.concatenate(texts), return_inverse=True)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        index = FMIndex(np.split(symbols + 1, np.cumsum(lengths)[:-1]), rows["doc_id"].to_numpy(), int(symbols.max()) + 2)
        ends = np.repeat(index.ends, lengths + 1)
        place = np.arange(len(ends)) - (ends - np.repeat(lengths, lengths + 1))
        stops = np.flatnonzero((place >= window - 1) & (index.left > 0))
        owner = np.repeat(np.arange(len(texts)), lengths + 1)[stops]
        hit = index.first_owners(stops, window) < rows["doc_id"].to_numpy()[owner]
        owner, end = owner[hit], place[stops][hit] + 1
        # Windows that follow one another in a segment are reported as one interval.
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(end, prepend=-9) != 1))
        last = np.append(first[1:], len(end)) - 1 if len(end) else first
        return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[owner[first]], "content": rows["content"].to_numpy()[owner[first]],
                             "from": end[first] - window, "to": end[last]})
    return search


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Word intervals covered by windows that also start in an earlier document.

    ``docs`` has row (a hash of the row), doc_id and text (binary).  Returns
    row, start and end (exclusive) in words; intervals may overlap.
    """
    listed = stored(docs.where("doc_id IS NOT NULL").mapInPandas(
        _list_segments(window), "row bigint, doc_id bigint, start int, windows int, anchor bigint, content bigint"), "segments")
    contents = listed.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n"))
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"), F.min("first_doc").alias("least"),
                                              F.max("first_doc").alias("most"), F.sum("n").alias("all")).where("all > 1")
    shared = contents.join(variants, "anchor").select("anchor", "content", "first_doc", (
        (F.col("variants") > 1) & (F.col("least") < F.col("most"))).alias("open"), (F.col("variants") > CROWDED).alias("crowded"))
    met = stored(listed.join(shared, ["anchor", "content"]).where("doc_id > first_doc OR open"), "shared-segments")
    copied = met.where("doc_id > first_doc").select("row", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))

    undecided = met.where("doc_id = first_doc AND open")
    # A document may repeat a segment any number of times; one of them is opened.
    one = undecided.groupBy("anchor", "content").agg(F.min(F.struct("row", "start", "windows", "crowded")).alias("s"))
    chosen = stored(one.select("anchor", "content", "s.*"), "chosen-segments")
    shards = max(1, math.ceil(chosen.count() / SHARD_SEGMENTS))
    wanted = chosen.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "crowded")).alias("chosen"))
    opened = stored(docs.join(wanted, "row").dropDuplicates(["row"]).mapInPandas(
        _open_segments(window), "doc_id bigint, anchor bigint, content bigint, at int, hash bigint, words binary"), "open-segments")
    searched = (opened.where("words IS NOT NULL").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
                      .applyInPandas(_search_shard(window), "anchor bigint, content bigint, from int, to int"))
    single = opened.where("words IS NULL")
    earliest = single.groupBy("hash").agg(F.min("doc_id").alias("first_doc"))
    alone = single.join(earliest, "hash").where("doc_id > first_doc").select(
        "anchor", "content", F.col("at").alias("from"), (F.col("at") + window).alias("to"))
    inside = undecided.join(searched.unionAll(alone), ["anchor", "content"]).select(
        "row", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    return copied.unionAll(inside)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the words that repeat an earlier document's passages.

    Returns doc_id, n_words, n_removed and kept (the remaining words joined by
    one space).  Documents are compared by doc_id; those without one are left
    whole, and so are rows that repeat only each other's id.  A NULL text has
    no words.
    """
    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    found = repeated_passages(keyed, window).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("r"))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept binary")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends):
            words = (text or b"").split()
            if start is None:
                out.append((len(words), 0, b" ".join(words)))
                continue
            depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            keep = np.cumsum(depth)[:-1] == 0
            out.append((len(words), int((~keep).sum()), b" ".join([words[i] for i in np.flatnonzero(keep)])))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    cleaned = keyed.join(found.select("row", "r.start", "r.end"), "row", "left").select(
        "doc_id", remove("text", "start", "end").alias("c"))
    return cleaned.select("doc_id", "c.n_words", "c.n_removed", F.decode("c.kept", "UTF-8").alias("kept"))
