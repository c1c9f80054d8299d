"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitRank:
    """Bits packed in words of 64 with running counts, so that counting before a position takes one lookup."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max(initial=1)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """Where each place leads on the way down its symbol's bits; places of one symbol end as far apart as it occurs between them."""
        for bit, level in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            counts = [(at, level.ones(at)) for at in places]
            places = [np.where(one, level.zeros + n, at - n) for at, n in counts]
        return list(places)


class FMIndex:
    """Backward search over ``text``, an array of symbols from 0 on.

    Suffixes are ordered by their first ``depth`` symbols, which is as far as patterns of
    up to that length tell them apart.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text, n = text, len(text)
        rank, span = text.astype(np.int64), 1
        while span < depth:
            after = np.zeros(n, np.int64)
            after[: n - span] = rank[span:] + 1
            rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + after, return_inverse=True)[1]
            span *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.place = np.empty(n, np.int64)
        self.place[self.suffixes] = np.arange(n)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = WaveletMatrix(text[self.suffixes - 1])
        symbols = np.arange(len(self.before) - 1)
        self.shift = self.before[:-1] - self.last.descend(symbols, np.zeros_like(symbols))[0]

    def search(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix interval of each pattern ``text[end - length : end]``.

        A pattern whose last symbols already occur only once is not searched further: with
        more symbols before them they can't occur elsewhere, so its suffix is its own.
        """
        symbol = self.text[ends - 1]
        low, high = self.before[symbol], self.before[symbol + 1]
        open_ = np.arange(len(ends))
        for back in range(2, length + 1):
            open_ = open_[high[open_] - low[open_] > 1]
            symbol = self.text[ends[open_] - back]
            low[open_], high[open_] = (self.shift[symbol] + x for x in self.last.descend(symbol, low[open_], high[open_]))
        once = np.flatnonzero(high - low == 1)
        low[once] = self.place[ends[once] - length]
        high[once] = low[once] + 1
        return low, high
