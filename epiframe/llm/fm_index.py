"""A compressed full-text index over word sequences, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of any symbol before any place, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.digits = max(int(n_symbols - 1).bit_length(), 1)
        self.levels, seq = [], symbols
        for d in range(self.digits - 1, -1, -1):
            bit = (seq >> d) & 1
            packed = np.packbits(np.pad(bit.astype(np.uint8), (0, 64 - len(bit) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((d, packed, before, len(bit) - int(bit.sum())))
            seq = np.concatenate([seq[bit == 0], seq[bit == 1]])
        self.origin = self._down(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for d, packed, before, zeros in self.levels:
            word, rest = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            place = np.where((symbol >> d) & 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the place given with it."""
        return self._down(symbol, place) - self.origin[symbol]


class FMIndex:
    """Index of a symbol sequence for patterns of up to ``depth`` symbols.

    Suffixes are ordered by their first symbols only, as many as patterns can
    have; that is all that searching backwards relies on.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int, depth: int):
        rank, reach = symbols.astype(np.int64), 1
        while reach < depth:
            ahead = np.zeros_like(rank)
            ahead[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (len(rank) + n_symbols + 1) + ahead, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.size = len(symbols)
        self.before = WaveletMatrix(symbols[order - 1], n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])[:-1]

    def search(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin like ``symbols[start:start + length]``, for many starts at once.

        A pattern known to occur once needs no further steps; its range is then
        that of a shorter ending.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size, np.int64)
        active = np.arange(len(starts))
        for k in range(length - 1, -1, -1):
            c = symbols[starts[active] + k]
            low[active] = self.smaller[c] + self.before.count(c, low[active])
            high[active] = self.smaller[c] + self.before.count(c, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
