"""A compressed full-text index over word sequences, searched backwards.

The sequences are sorted by all their suffixes; the word before each suffix,
in that order, is kept in a wavelet matrix: one packed bit row per bit of the
word numbers, with running counts.  Extending a match by the word before it
takes two counts per bit, whatever the size of the index.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.rows: list[tuple[int, BitRow]] = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> bit & 1).astype(np.uint8)
            self.rows.append((bit, BitRow(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        every = np.arange(alphabet)
        self.first = self._follow(every, np.zeros(alphabet, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, row in self.rows:
            ones = row.ones(at)
            at = np.where(symbol >> bit & 1, row.zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbol, at) - self.first[symbol]


def suffix_order(text: np.ndarray, left: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes, each read up to its own end (``left`` symbols away)."""
    rank, reach = text.astype(np.int64), 1
    while True:
        place = np.minimum(np.arange(len(text)) + reach, len(text) - 1)
        key = rank * (len(text) + 1) + np.where(left >= reach, rank[place] + 1, 0)
        if reach > longest:
            return np.argsort(key, kind="stable")
        order = np.argsort(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        reach *= 2


class FMIndex:
    """Index over many sequences of symbols 1 and up, with an owner for each."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, alphabet: int):
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        text = np.zeros(lengths.sum() + len(sequences), np.int64)
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.concatenate(sequences)
        left = np.repeat(ends, lengths + 1) - np.arange(len(text))
        order = suffix_order(text, left, int(lengths.max()) + 1)
        self.words = WaveletMatrix(text[order - 1], alphabet)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.owner = np.repeat(owners, lengths + 1)[order]
        self.text, self.left, self.ends = text, left, ends

    def first_owners(self, stops: np.ndarray, length: int) -> np.ndarray:
        """Smallest owner of each ``length``-symbol match that ends at a text position.

        All matches grow backwards together.  One whose interval has shrunk to
        a single suffix occurs nowhere else and is given up; its own owner
        cannot be smaller than itself, so the largest number is returned.
        """
        found = np.full(len(stops), np.iinfo(np.int64).max)
        alive = np.arange(len(stops))
        symbol = self.text[stops]
        low, high = self.smaller[symbol], self.smaller[symbol + 1]
        for back in range(1, length):
            several = high - low > 1
            alive, low, high = alive[several], low[several], high[several]
            symbol = self.text[stops[alive] - back]
            low = self.smaller[symbol] + self.words.count(symbol, low)
            high = self.smaller[symbol] + self.words.count(symbol, high)
        several = high - low > 1
        alive, low, high = alive[several], low[several], high[several]
        if len(alive):
            # Intervals of equally long matches are equal or disjoint.
            starts, which = np.unique(low, return_inverse=True)
            stop = np.zeros(len(starts), np.int64)
            stop[which] = high
            edges = np.stack([starts, stop], axis=1).ravel()
            least = np.minimum.reduceat(np.append(self.owner, found[0]), edges)[::2]
            found[alive] = least[which]
        return found
