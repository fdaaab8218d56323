"""A compressed full-text index over words: the Burrows-Wheeler transform in a wavelet tree of plain bits."""

from __future__ import annotations

import numpy as np

#: Suffixes are ordered by this many words, so patterns up to this length are counted exactly.
DEPTH = 64


class Bits:
    """A bit sequence that counts its ones before any place, in 1.5 bits a bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.zeros(len(self._words), np.uint32)
        np.cumsum(np.bitwise_count(self._words)[:-1], out=self._before[1:], dtype=np.uint32)
        self.zeros = len(bits) - int(bits.sum())

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = self._words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
        return self._before[word] + np.bitwise_count(below).astype(np.int64)


class WordIndex:
    """Counts how often word sequences occur in a text, by backward search."""

    def __init__(self, text: np.ndarray):
        self.vocabulary, symbols = np.unique(text, return_inverse=True)
        symbols = symbols.astype(np.int64)
        order = self._suffixes(symbols)
        transformed = symbols[order - 1]
        self._levels = []
        self._bits = max(1, int(len(self.vocabulary) - 1).bit_length())
        for bit in range(self._bits - 1, -1, -1):
            ones = (transformed >> bit & 1).astype(bool)
            self._levels.append(Bits(ones))
            transformed = np.concatenate((transformed[~ones], transformed[ones]))
        self.size = len(text)
        counts = np.bincount(symbols, minlength=len(self.vocabulary))
        self._smaller = np.cumsum(counts) - counts
        every = np.arange(len(self.vocabulary))
        self._begins = self._down(every, np.zeros(len(every), np.int64))

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """Places in order of the DEPTH words that follow, the text taken as a ring."""
        ranks, span = symbols, 1
        order = np.argsort(ranks, kind="stable")
        while span < DEPTH:
            pairs = ranks * (int(ranks.max(initial=0)) + 1) + np.roll(ranks, -span)
            order = np.argsort(pairs, kind="stable")
            ordered = pairs[order]
            ranks = np.empty_like(ranks)
            ranks[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1]))) if len(order) else ranks
            span *= 2
        return order

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Follow each symbol from the root of the wavelet tree to its leaf."""
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(places)
            places = np.where(symbols >> (self._bits - 1 - level) & 1, bits.zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes for patterns with one more word in front."""
        base = self._smaller[symbols] - self._begins[symbols]
        return base + self._down(symbols, low), base + self._down(symbols, high)


def repeated_windows(index: WordIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> list[np.ndarray]:
    """For each piece text[start:end] of the indexed text, whether each of its windows occurs twice or more.

    All pieces are searched side by side, backwards from an end: words are put in front while the match
    still occurs twice. A match of m words settles the m - window + 1 windows in it; the search then
    goes on from the end of the first window left.
    """
    symbols = np.searchsorted(index.vocabulary, text)
    found = np.zeros(len(text), bool)
    piece = np.flatnonzero(ends - starts >= window)
    first, end = starts[piece], ends[piece]
    at, low, high = end.copy(), np.zeros(len(piece), np.int64), np.full(len(piece), index.size)
    while len(end):
        can = (at > first) & (end - at < DEPTH)
        step = np.flatnonzero(can)
        lower, upper = index.extend(symbols[at[step] - 1], low[step], high[step])
        goes = upper - lower > 1
        step, lower, upper = step[goes], lower[goes], upper[goes]
        at[step] -= 1
        low[step], high[step] = lower, upper
        done = np.ones(len(end), bool)
        done[step] = False
        length = end - at
        for k in np.flatnonzero(done & (length >= window)):
            found[at[k]: end[k] - window + 1] = True
        # the next window to settle starts just before the match, or before the window that failed
        end[done] = np.where(length >= window, at + window - 1, end - 1)[done]
        at[done], low[done], high[done] = end[done], 0, index.size
        left = end - first >= window
        first, end, at, low, high = first[left], end[left], at[left], low[left], high[left]
    return [found[a: max(a, b - window + 1)] for a, b in zip(starts, ends, strict=True)]
