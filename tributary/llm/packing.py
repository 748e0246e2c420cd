"""Documents packed into as few training sequences as possible.

A sequence holds a fixed number of tokens, so there are only so many different
lengths: the whole collection is planned from one count per length.  The plan
first fixes sets of documents that provably belong together in some best
packing (Martello and Toth's dominance), which shrinks the instance, and then
puts what remains, longest first, where it leaves the least room.  Each row
finds its place in the plan by its number among the pieces of its length, so
neither the plan nor any task grows with the collection.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import running_total, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
"""Id put behind every document."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pattern by which the byte-level vocabulary cuts texts into words."""


def ranks_path() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token: the vocabulary file has one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_level(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Encoding of the vocabulary, in which no text stands for a special token."""
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, cut where they exceed a sequence.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids
    (little-endian 32-bit numbers).  Only documents longer than ``capacity``
    are cut, into full pieces behind a shorter first one.  Every document ends
    with ``END_OF_DOCUMENT``, which is all that a NULL or empty text gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level(shared.value).encode_ordinary
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[at:at + 500].itertuples(index=False):
                    ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                    total = len(ids)
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
                found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield found.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


class _Lengths:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.left)

    def take(self, group: Counter, times: int) -> None:
        for size, each in group.items():
            self.left[size] -= each * times
            if not self.left[size]:
                del self.left[size]
                self.sizes.remove(size)

    def times(self, group: Counter) -> int:
        return min(self.left[size] // each for size, each in group.items())

    def smallest(self, above: int, without: Counter, n: int) -> list[int]:
        """The ``n`` smallest pieces longer than ``above``, beside those in ``without``."""
        found: list[int] = []
        for size in self.sizes[bisect_right(self.sizes, above):]:
            found += [size] * min(n - len(found), self.left[size] - without[size])
            if len(found) == n:
                break
        return found

    def largest(self, room: int, without: Counter) -> int:
        """The longest piece that fits into ``room``, 0 if none does."""
        for at in range(bisect_right(self.sizes, room) - 1, -1, -1):
            if self.left[self.sizes[at]] > without[self.sizes[at]]:
                return self.sizes[at]
        return 0


def dominating_group(size: int, lengths: _Lengths, capacity: int) -> Counter | None:
    """A group with a piece of ``size`` that some best packing contains, if one is evident.

    A group dominates another one if the other's pieces can be exchanged for
    its own, each part of them for one piece at least as long.
    """
    room, alone = capacity - size, Counter([size])
    small = lengths.smallest(0, alone, 3)
    if not small or small[0] > room:
        return alone
    partner = lengths.largest(room, alone)
    pair = Counter([size, partner])
    # One piece fills the room, or no two fit: the longest one stands for all that fit.
    if partner == room or sum(small[:2]) > room or len(small) < 2:
        return pair
    if len(small) == 3 and sum(small) <= room:
        return None
    # At most two pieces fit.  The longest one replaces the longer of any two, and
    # the third the shorter, unless two pieces longer than the third fit as well.
    third = lengths.largest(room - partner, pair)
    longer = lengths.smallest(third, alone, 2)
    if third and (len(longer) < 2 or sum(longer) > room):
        return pair + Counter([third])
    return None


def plan_groups(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Groups of lengths that fill one sequence each, with how often each group occurs."""
    lengths, groups = _Lengths(counts), []
    shrunk = True
    while shrunk:
        shrunk = False
        for size in reversed(lengths.sizes[:]):
            while size in lengths.left and (group := dominating_group(size, lengths, capacity)):
                times = lengths.times(group)
                lengths.take(group, times)
                groups.append((times, group))
                shrunk = True
    # Best fit: equal sequences are filled together, by the room they have left.
    opened: dict[int, list[tuple[int, Counter]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, group: Counter) -> None:
        if times and room not in opened:
            opened[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        if times:
            opened[room].append((times, group))

    for size in reversed(lengths.sizes):
        left = lengths.left[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, group = opened[room].pop()
                if not opened[room]:
                    del opened[room], rooms[at]
            else:
                room, times, group = capacity, left, Counter()
            each = room // size
            full = min(times, left // each)
            put(room - each * size, full, group + Counter({size: each}))
            left -= full * each
            if full < times and 0 < left < each:
                put(room - left * size, 1, group + Counter({size: left}))
                full, left = full + 1, 0
            if group:
                put(room, times - full, group)
    return groups + [entry for entries in opened.values() for entry in entries]


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of documents.

    ``cut`` has a column length, from 1 to ``capacity``; all its columns are
    kept.  The pieces of a sequence follow one another without a gap from
    offset 0.  At most ``capacity`` counts reach the driver.
    """
    placed = stored(cut.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = plan_groups(dict(placed.groupBy("length").count().collect()), capacity)
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, group in groups:
        offset = 0
        for size, each in group.items():
            rows.append((size, used[size], used[size] + times * each, each, sequence, offset))
            used[size] += times * each
            offset += size * each
        sequence += times
    plan = cut.sparkSession.createDataFrame(
        rows, "_size bigint, _from bigint, _to bigint, _each bigint, _sequence bigint, _offset bigint")
    numbered = running_total(
        placed.withColumn("_part", F.shiftright("_row", 33)).withColumn("_one", F.lit(1).cast("bigint")),
        "length", "_part", [F.col("_row")], "_one", "_number")
    inside = (F.col("length") == F.col("_size")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    at = F.col("_number") - F.col("_from")
    return numbered.join(F.broadcast(plan), inside).select(
        *cut.columns, (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
