"""Sampled SentencePiece segmentations that every rerun repeats, and lossless decoding.

A text is cut into units that no piece can cross: a word with the spaces
before it, or a line end.  A unit's segmentations are the paths through the
lattice of its pieces.  Filtering runs forward and sums the weight of all paths
to every position; sampling runs backward from the end and draws the last
piece, then the one before it, each with its exact share of those sums.  The
draws come from a hash of the row's key and of the place in the text, so a row
gets the same segmentation on every cluster and in every rerun.

The model gives pieces ranks, not probabilities; a piece weighs
``(rank + 10) ** -sharpness``.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import mix

SPACE = "▁"
"""What pieces show instead of a space; in a text, this character becomes bytes."""

BYTE = 0x10FF00
"""Code points from here on stand for single bytes while a text is segmented."""

UNIT = re.compile(f"{chr(BYTE + 10)}| {{0,100}}[^ {chr(BYTE + 10)}]{{1,100}}| {{1,100}}")
"""A line end, or a word with the spaces before it; runs of over 100 characters are cut."""

UNITS_AT_ONCE = 80_000
ROWS_AT_ONCE = 500
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = np.uint64(64 - 20)


def model_path() -> str:
    """The piece model in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """Pieces of a SentencePiece model with byte fallback, with their weights."""

    def __init__(self, path: str, sharpness: float = 0.5):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        found: list[tuple[str, int, float]] = []
        ordinary = 0
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                byte = int(piece[3:5], 16)
                found.append((chr(BYTE + byte), i, 1.0))
                self.bytes_of.append(bytes([byte]))
            elif processor.is_control(i) or processor.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                found.append((text, i, 10 * (ordinary + 10.0) ** -sharpness))
                self.bytes_of.append(text.encode())
                ordinary += 1
        self.longest = max(len(text) for text, _, _ in found)
        single = "".join(re.escape(text) for text, _, _ in found if len(text) == 1 and ord(text) < BYTE)
        self.without_piece = re.compile(f"[^{single}]")
        hashes = np.zeros(len(found), np.uint64)
        for n, (text, _, _) in enumerate(found):
            for code in text:
                hashes[n:n + 1] = hashes[n:n + 1] * _BASE + np.uint64(ord(code) + 1)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i, _ in found], np.int32)[order]
        self.weights = np.array([w for _, _, w in found])[order]
        self.slots = np.full(1 << 20, -1, np.int32)
        self.slots[self.hashes * _BASE >> _SLOT_BITS] = np.arange(len(order))
        self.crowded_out = np.flatnonzero(self.slots[self.hashes * _BASE >> _SLOT_BITS] != np.arange(len(order)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and to which."""
        slot = self.slots[hashes * _BASE >> _SLOT_BITS]
        at = np.flatnonzero(slot >= 0)
        slot, hashes = slot[at], hashes[at]
        known = self.hashes[slot] == hashes
        # A few pieces share their slot with a later one and are searched for.
        others = np.flatnonzero(~known)
        rest = self.hashes[self.crowded_out]
        place = np.minimum(np.searchsorted(rest, hashes[others]), len(rest) - 1)
        found = rest[place] == hashes[others]
        slot[others[found]] = self.crowded_out[place[found]]
        known[others[found]] = True
        return at[known], slot[known]

    def units(self, text: str) -> list[str]:
        """The text, a space put before it, as units; characters without a piece as bytes."""
        return UNIT.findall(self.without_piece.sub(
            lambda c: "".join(chr(BYTE + b) for b in c.group().encode()), " " + text))

    def decode(self, ids: np.ndarray | None) -> bytes | None:
        """The text of a segmentation, without the space put before it."""
        return None if ids is None else b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:]


class Lattices:
    """Piece lattices of many units at once, filtered forward.

    Positions are numbered through all units; ``last`` has each unit's end.
    Edges are sorted by the position they lead to, and position n's edges
    carry n plus their running share in [0, 1), so one search finds the drawn
    edge of any number of units.
    """

    def __init__(self, model: PieceModel, units: list[str]):
        lengths = np.fromiter(map(len, units), np.int32, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.last = np.cumsum(lengths, dtype=np.int32) - 1
        first = np.repeat(self.last - lengths + 1, lengths)
        start, hashed, edges = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64), []
        room = np.repeat(self.last, lengths) - start
        for more in range(min(model.longest, int(lengths.max()))):
            inside = np.flatnonzero(room >= more)
            start, room = start[inside], room[inside]
            hashed = hashed[inside] * _BASE + codes[start + more]
            at, known = model.find(hashed)
            edges.append((start[at], start[at] + np.int32(more), known))
        start, end, known = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(end, kind="stable")
        start, end, known = start[order], end[order], known[order]
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        # sums[n] belongs to position n; the start of every unit reads the 1 behind the last.
        sums, mass = np.ones(len(codes) + 1), model.weights[known]
        self.before = np.where(start == first[start], -1, start - 1)
        self.piece = model.ids[known]
        depth = (end - first[end]).astype(np.uint8)
        order = np.argsort(depth, kind="stable")
        for some in np.split(order, np.cumsum(np.bincount(depth))[:-1]):
            if len(some):
                mass[some] *= sums[self.before[some]]
                firsts = np.flatnonzero(np.diff(end[some], prepend=-1))
                sums[end[some][firsts]] = np.add.reduceat(mass[some], firsts)
        share = mass / sums[end]
        reached = np.cumsum(share) - share
        reached -= np.repeat(reached[heads], np.diff(heads, append=len(end)))
        self.shares = end + np.clip(reached, 0, 0.9999999)

    def sample(self, units: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn for the given units, last one first, and their number per unit."""
        who, at, drawn = np.arange(len(units)), self.last[units], []
        while len(who):
            keys = mix(keys + _BASE)
            luck = (keys[who] >> np.uint64(11)).astype(float) * 2.0 ** -53
            edge = np.searchsorted(self.shares, at + luck * 0.9999999, side="right") - 1
            drawn.append((who, self.piece[edge]))
            at = self.before[edge]
            who, at = who[at >= 0], at[at >= 0]
        counts = np.zeros(len(units), np.int64)
        for who, _ in drawn:
            counts[who] += 1
        last = np.cumsum(counts) - 1
        out = np.zeros(counts.sum(), np.int32)
        for step, (who, ids) in enumerate(drawn):
            out[last[who] - step] = ids
        return out, counts


class _Numbers(dict):
    """Numbers the distinct units in the order they are first asked for."""

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number


def segment(texts: list[str | None], keys: np.ndarray, model: PieceModel) -> list[np.ndarray | None]:
    """One sampled segmentation per text; None for None."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    index = _Numbers()
    units: list[int] = []
    parts: list[tuple[int, int, int]] = []

    def flush() -> None:
        if parts:
            rows, places, sizes = (np.array(x) for x in zip(*parts))
            place = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes - places, sizes)
            seeds = mix(keys.astype(np.int64).view(np.uint64)[rows]).repeat(sizes) + place.astype(np.uint64)
            ids, counts = Lattices(model, list(index)).sample(np.array(units), mix(seeds))
            ends = np.cumsum(counts)[np.cumsum(sizes) - 1]
            for row, ids_of_row in zip(rows, np.split(ids, ends[:-1])):
                found[row].append(ids_of_row)
            index.clear()
            units.clear()
            parts.clear()

    for row, text in enumerate(texts):
        all_units = model.units(text) if text is not None else []
        for at in range(0, len(all_units), UNITS_AT_ONCE):
            some = all_units[at:at + UNITS_AT_ONCE]
            units.extend(map(index.__getitem__, some))
            parts.append((row, at, len(some)))
            if len(units) >= UNITS_AT_ONCE:
                flush()
    flush()
    return [None if t is None else np.concatenate(f) for t, f in zip(texts, found)]


def encode(docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",), key: str = "doc_id",
           text: str = "text", lossless: str | None = None) -> DataFrame:
    """The columns ``keep`` and ``pieces``, the ids of a sampled segmentation of each text.

    Rows with equal keys and texts get equal segmentations.  An empty text is
    the piece of the space put before it; a NULL text gives NULL.  With a name
    for ``lossless``, each segmentation is decoded again, and that column says
    whether the result is the text.
    """
    fields = [*[docs.schema[c] for c in keep], T.StructField("pieces", T.ArrayType(T.IntegerType()))]
    if lossless:
        fields.append(T.StructField(lossless, T.BooleanType()))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                *kept, texts, keys = part.columns
                ids = segment(texts.to_pylist(), keys.to_numpy(), model)
                out = [*kept, pa.array(ids, pa.list_(pa.int32()))]
                if lossless:
                    out.append(pa.array([i is None or model.decode(i) == t.encode()
                                         for i, t in zip(ids, texts.to_pylist())], pa.bool_()))
                yield pa.RecordBatch.from_arrays(out, [f.name for f in fields])

    return docs.select(*keep, F.col(text).alias("_text"), F.xxhash64(key).alias("_key")).mapInArrow(
        sampled, T.StructType(fields))


def decode(pieces: Column, model: PieceModel) -> Column:
    """The text that a segmentation came from, exactly."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(model.decode, na_action=None)

    return F.decode(decoded(pieces), "UTF-8")
