"""A full-text index over words that patterns can be extended in from both ends.

The words stand in one text with a delimiter on both sides of each. The index holds the
suffixes of this text and of its reverse in order, and for a pattern the interval of each
that starts with it. A symbol on the left narrows the first interval; the second one, which
is of the same size, then moves by the smaller symbols that stand there as well, and the
other way round.
"""

from __future__ import annotations

import numpy as np

from adlake.llm.fm_index import WaveletMatrix

LEFT, RIGHT = 0, 1
DELIMITER = 0


class _Side(WaveletMatrix):
    """The symbols before each suffix of one of the two texts."""

    def __init__(self, text: np.ndarray, suffixes: np.ndarray):
        super().__init__(text[suffixes - 1])
        before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        symbols = np.arange(len(before) - 1)
        self.shift = before[:-1] - self.descend(symbols, np.zeros_like(symbols))[0]

    def extend(self, symbol: np.ndarray, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each interval leads with its symbol before it, its size then, and how many smaller symbols it has."""
        high, smaller = low + size, np.zeros_like(low)
        for bit, level in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            below, within = level.ones(low), level.ones(high)
            zeros = high - low - (within - below)
            smaller += np.where(one, zeros, 0)
            low, high = np.where(one, level.zeros + below, low - below), np.where(one, level.zeros + within, high - within)
        return self.shift[symbol] + low, high - low, smaller

    def branch(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for every symbol that an interval has: first the interval's number and the symbol."""
        which, high = np.arange(len(low)), low + size
        symbol = smaller = np.zeros_like(low)
        for _, level in self.levels:
            below, within = level.ones(low), level.ones(high)
            zeros = high - low - (within - below)
            which, symbol = np.tile(which, 2), np.concatenate([symbol << 1, symbol << 1 | 1])
            smaller = np.concatenate([smaller, smaller + zeros])
            low, high = np.concatenate([low - below, level.zeros + below]), np.concatenate([high - within, level.zeros + within])
            some = high > low
            which, symbol, smaller, low, high = (x[some] for x in (which, symbol, smaller, low, high))
        return which, symbol, self.shift[symbol] + low, high - low, smaller


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the next ``depth`` symbols or more, the text being read in a circle."""
    rank, span = text, 1
    while span < depth:
        rank = np.unique(rank * (int(rank.max()) + 1) + np.roll(rank, -span), return_inverse=True)[1]
        span *= 2
    return np.argsort(rank, kind="stable")


class WordIndex:
    """Distinct ``words``, strings that are not empty, searched for those one edit away from each other."""

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(lengths + 1) - lengths
        self.ends = self.starts + lengths
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.text = np.full(int(lengths.sum()) + len(words) + 1, DELIMITER, np.int64)
        inside = np.ones(len(self.text), bool)
        inside[0] = inside[self.ends] = False
        self.text[inside] = np.unique(codes, return_inverse=True)[1] + 1
        depth = int(lengths.max()) + 3
        self.suffixes = _sorted_rotations(self.text, depth)
        reverse = self.text[::-1].copy()
        self.sides = (_Side(self.text, self.suffixes), _Side(reverse, _sorted_rotations(reverse, depth)))

    def _extended(self, side: int, symbol: np.ndarray, lows: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, size, smaller = self.sides[side].extend(symbol, lows[side], size)
        return (np.stack([low, lows[RIGHT] + smaller]) if side == LEFT else np.stack([lows[LEFT] + smaller, low])), size

    def _near(self, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words that share the half on ``side``, with one edit in the other half."""
        text, other = self.text, 1 - side
        middle = (self.starts + self.ends) // 2
        # The exact half, from the middle to the delimiter on its side.
        word = np.arange(len(self.starts))
        lows, size = np.zeros((2, len(word)), np.int64), np.full(len(word), len(text))
        step, at, last = (-1, middle - 1, self.starts - 1) if side == LEFT else (1, middle.copy(), self.ends)
        going = word
        while len(going):
            lows[:, going], size[going] = self._extended(side, text[at[going]], lows[:, going], size[going])
            going = going[at[going] != last[going]]
            at[going] += step
        # The other half, to the delimiter at its end. ``at`` is the next symbol of the word to match.
        step, at, last = (1, middle, self.ends) if other == RIGHT else (-1, middle - 1, self.starts - 1)
        edited = np.zeros(len(word), bool)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            open_ = np.flatnonzero(~edited)
            which, symbol, low, sizes, smaller = self.sides[other].branch(lows[other, open_], size[open_])
            which = open_[which]
            new = (symbol != text[at[which]]) & (symbol != DELIMITER)
            which, low, sizes, smaller = which[new], low[new], sizes[new], smaller[new]
            branched = np.stack([low, lows[side, which] + smaller] if other == LEFT else [lows[side, which] + smaller, low])
            replaced = at[which] != last[word[which]]
            skipped = open_[at[open_] != last[word[open_]]]
            exact_lows, exact_size = self._extended(other, text[at], lows, size)
            done = at == last[word]
            hit = np.flatnonzero(done & edited & (exact_size > 0))
            found.append((word[hit], exact_lows[LEFT, hit]))
            on = np.flatnonzero(~done & (exact_size > 0))
            # The word's own symbol, another one before it, another one in its place, none in its place.
            parts = (
                (word[on], at[on] + step, exact_lows[:, on], exact_size[on], edited[on]),
                (word[which], at[which], branched, sizes, np.ones(len(which), bool)),
                (word[which[replaced]], at[which[replaced]] + step, branched[:, replaced], sizes[replaced], np.ones(int(replaced.sum()), bool)),
                (word[skipped], at[skipped] + step, lows[:, skipped], size[skipped], np.ones(len(skipped), bool)),
            )
            word, at, lows, size, edited = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
        words, places = (np.concatenate(x) for x in zip(*found, strict=True))
        # A hit is the delimiter before a word.
        return words, np.searchsorted(self.starts, self.suffixes[places] + 1)

    def one_edit_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words that differ by one inserted, deleted or replaced character, each pair in both orders."""
        left, right = (np.concatenate(x) for x in zip(self._near(LEFT), self._near(RIGHT), strict=True))
        pairs = np.unique(left * len(self.starts) + right)
        return pairs // len(self.starts), pairs % len(self.starts)
