"""A compressed full-text index over whole numbers, searched for many patterns at once.

The Burrows-Wheeler transform of the text lies in a wavelet tree: one bit per symbol and
level, with running counts per 64 bits. Backward search extends a pattern to the left by one
symbol at a time and keeps the range of sorted suffixes that start with it.
"""

from __future__ import annotations

import numpy as np

# Suffixes are sorted by this many symbols, which is the longest pattern to search for.
MAX_PATTERN = 16
# Ranges of all substrings of this length are known from sorting; searches start from them.
SEED = 8


class FmIndex:
    """Index of ``text`` (0 separates its pieces; patterns hold no 0)."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank = text.astype(np.int64)
        for half in (1, 2, 4, 8):
            behind = np.zeros(n, np.int64)
            behind[:-half or None] = rank[half:] if half < n else 0
            pair = rank * (max(n, int(text.max(initial=0))) + 1) + behind
            self.suffixes = np.argsort(pair, kind="stable")
            ordered = pair[self.suffixes]
            new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            first = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = first[group]
            if 2 * half == SEED:
                self.seed_low = rank
                size = np.diff(np.append(first, n))
                self.seed_size = np.empty(n, np.int64)
                self.seed_size[self.suffixes] = size[group]
        self.text = text
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._build_tree(text[self.suffixes - 1])

    def _build_tree(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.int32)
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Where each symbol's run begins after the last level.
        self.runs = np.searchsorted(
            _bit_reversed(symbols, len(self.levels)), _bit_reversed(np.arange(len(self.starts)), len(self.levels)))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``symbol`` followed by the patterns with ranges ``low`` to ``high``."""
        at, both = np.concatenate([low, high]), np.concatenate([symbol, symbol])
        for bit, words, counts, zeros in self.levels:
            word = at >> 6
            inside = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[word] + np.bitwise_count(inside)
            at = np.where(both >> bit & 1, zeros + ones, at - ones)
        at += self.starts[both] - self.runs[both]
        return at[:len(low)], at[len(low):]

    def ranges(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with the ``length`` symbols from each place ``at`` on."""
        low = self.seed_low[at + length - SEED]
        high = low + self.seed_size[at + length - SEED]
        for i in reversed(range(length - SEED)):
            more = np.flatnonzero(high - low > 1)  # otherwise the pattern occurs only where it was read
            low[more], high[more] = self.extend(self.text[at[more] + i], low[more], high[more])
        return low, high


def _bit_reversed(values: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for i in range(bits):
        out |= (values >> i & 1) << (bits - 1 - i)
    return out

