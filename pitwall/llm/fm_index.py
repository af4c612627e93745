"""An FM-index over word codes: find every occurrence of many phrases at once.

The text is a sequence of numbers; 0 separates pieces and matches nothing.
Phrases are searched backwards, all of them in step, by ranks in a wavelet
matrix over the Burrows-Wheeler transform.  Matches are located by walking
back to the nearest sampled suffix.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order; each 0 counts as a symbol of its own.

    Prefix doubling; after each step only suffixes that still tie are sorted
    again.  ``codes`` must end in 0.
    """
    n, cuts = len(codes), codes == 0
    keys = np.where(cuts, np.cumsum(cuts) - 1, codes.astype(np.int64) + cuts.sum())
    order = np.argsort(keys, kind="stable")
    rank, step = np.empty(n, np.int64), 1
    at, found = np.arange(n), keys[order]
    while len(at):
        fresh = np.r_[True, found[1:] != found[:-1]]
        first = np.maximum.accumulate(np.where(fresh, at, 0))
        rank[order[at]] = first
        alone = fresh & np.r_[fresh[1:], True]
        at, first = at[~alone], first[~alone]
        places = order[at]
        found = first * n + rank[np.minimum(places + step, n - 1)]
        sort = np.argsort(found, kind="stable")
        order[at], found, step = places[sort], found[sort], 2 * step
    return order


class _Bits:
    """Bits with a constant-time count of those set before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class FmIndex:
    """Index of one shard of text."""

    def __init__(self, codes: np.ndarray, sample: int = 8):
        order = suffix_order(codes)
        last = codes[order - 1]
        self.levels: list[tuple[_Bits, int]] = []
        self.width = max(1, int(codes.max(initial=0)).bit_length())
        rest = last
        for level in reversed(range(self.width)):
            bit = (rest >> level) & 1 == 1
            self.levels.append((_Bits(bit), len(bit) - int(bit.sum())))
            rest = np.concatenate([rest[~bit], rest[bit]])
        counts = np.bincount(codes, minlength=1 << self.width)
        self.first = np.r_[0, np.cumsum(counts)]
        #: Where each symbol's block starts on the lowest level.
        self.base = np.full(1 << self.width, 0, np.int64)
        fresh = np.flatnonzero(np.r_[True, rest[1:] != rest[:-1]])
        self.base[rest[fresh]] = fresh
        # suffixes at the start of a piece are sampled too, so no walk leaves its piece
        kept = (order % sample == 0) | (last == 0)
        self.sampled, self.places = _Bits(kept), order[kept]

    def _back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows that start with ``symbol`` before those that follow row ``at``."""
        for level, (bits, zeros) in zip(reversed(range(self.width)), self.levels):
            ones = bits.ones(at)
            at = np.where((symbol >> level) & 1 == 1, zeros + ones, at - ones)
        return self.first[symbol] + at - self.base[symbol]

    def _step(self, at: np.ndarray) -> np.ndarray:
        """The row of the suffix one symbol longer."""
        symbol = np.zeros(len(at), np.int64)
        for bits, zeros in self.levels:
            bit, ones = bits.get(at), bits.ones(at)
            at, symbol = np.where(bit, zeros + ones, at - ones), 2 * symbol + bit
        return self.first[symbol] + at - self.base[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase number, position); ``phrases`` are rows of equal length, without 0."""
        live = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.first[-1])
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            low, high = self._back(symbol, low), self._back(symbol, high)
            some = high > low
            live, low, high = live[some], low[some], high[some]
        count = high - low
        phrase = np.repeat(live, count)
        rows = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return phrase, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled.get(rows)
            places[open_[known]] = self.places[self.sampled.ones(rows[known])] + steps
            open_, rows, steps = open_[~known], self._step(rows[~known]), steps + 1
        return places
