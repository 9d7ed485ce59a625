"""A run-length grammar of a symbol sequence by recompression, and exact extensions of equal places in it.

Two steps alternate until one symbol is left. The first replaces every maximal run of one
symbol, the second every pair of a left and a right symbol, for a division of the symbols
into left and right ones. Each decides by the symbols at hand alone, so equal parts of the
sequence are compressed alike but for a few symbols at their ends on every level. How far two
places agree then shows within a few comparisons on each level, up to where the difference
lies within one symbol and down again into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from ackrelay.llm.windows import mixed


class Grammar:
    """The levels of the grammar; level 0 is the sequence itself.

    The sequence's first and last symbols must occur nowhere else. ``above[k]`` has the
    place on level k+1 of every symbol of level k, ``first[k]`` the other way round the first
    symbol that each one there stands for, and the level's length at its end. On the even
    levels runs are replaced, on the odd ones pairs.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.above, self.first = [pd.factorize(symbols)[0].astype(np.int64)], [], []
        while len(self.symbols[-1]) > 1:
            now = self.symbols[-1]
            size = np.int64(len(now) + 1)
            if len(self.first) % 2 == 0:
                first = np.flatnonzero(np.append(True, now[1:] != now[:-1]))
                names = now[first] * size + np.diff(np.append(first, len(now)))
            else:
                right = (mixed(now.astype(np.uint64) + np.uint64(len(self.first) << 40)) >> np.uint64(63)).astype(bool)
                if np.count_nonzero(right[:-1] & ~right[1:]) > np.count_nonzero(~right[:-1] & right[1:]):
                    right = ~right
                second = np.append(False, ~right[:-1] & right[1:])
                first = np.flatnonzero(~second)
                names = now[first] * size
                paired = np.append(second[1:], False)[first]
                names[paired] += now[first[paired] + 1] + 1
            first = np.append(first, len(now))
            self.above.append(np.repeat(np.arange(len(first) - 1), np.diff(first)))
            self.first.append(first)
            self.symbols.append(pd.factorize(names)[0].astype(np.int64))

    def _left(self, level: int, at: np.ndarray, step: int) -> np.ndarray:
        """How many symbols, the own one included, follow in the direction of ``step`` below the same symbol."""
        first, above = self.first[level], self.above[level][at]
        return first[above + 1] - at if step > 0 else at - first[above] + 1

    def _steps(self, level: int, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How far both places may go on if their symbols are equal: over what both have left of a run."""
        return np.minimum(self._left(level, a, step), self._left(level, b, step)) * step if level % 2 == 0 else np.int64(step)

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from the places a and b on, to the right for step 1 or to the left for -1.

        The places of a pair must differ.
        """
        start, met = a, []
        query = np.arange(len(a))
        for level, first in enumerate(self.first):
            # Up while both places begin a symbol of the next level, on which they are compared then.
            climbed = []
            while len(query):
                back = self._left(level, a, -step) == 1
                ready = back & (self._left(level, b, -step) == 1)
                climbed.append((query[ready], self.above[level][a[ready]], self.above[level][b[ready]]))
                query, a, b = query[~ready], a[~ready], b[~ready]
                equal = self.symbols[level][a] == self.symbols[level][b]
                met.append((level, query[~equal], a[~equal], b[~equal]))
                query, a, b = query[equal], a[equal], b[equal]
                steps = self._steps(level, a, b, step)
                a, b = a + steps, b + steps
            if not climbed:
                break
            query, a, b = (np.concatenate(parts) for parts in zip(*climbed))
        query = a = b = np.zeros(0, np.int64)
        for level in range(len(self.first), -1, -1):
            if level < len(self.first) and len(query):
                # Down into the first symbols that differ.
                first = self.first[level]
                a, b = (first[a], first[b]) if step > 0 else (first[a + 1] - 1, first[b + 1] - 1)
                equal = np.flatnonzero(self.symbols[level][a] == self.symbols[level][b])
                while len(equal):
                    steps = self._steps(level, a[equal], b[equal], step)
                    a[equal] += steps
                    b[equal] += steps
                    equal = equal[self.symbols[level][a[equal]] == self.symbols[level][b[equal]]]
            here = [m[1:] for m in met if m[0] == level]
            query, a, b = (np.concatenate(parts) for parts in zip((query, a, b), *here))
        found = np.zeros(len(start), np.int64)
        found[query] = (a - start[query]) * step
        return found
