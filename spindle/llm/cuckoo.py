"""A cuckoo filter of 64-bit names that can grow, with vectorised lookups, insertions and deletions.

Each name leaves a 16-bit mark in one of two buckets of four slots. When both are full, a mark that
is there moves to its own other bucket. A lookup never misses a name that was added, and takes one that wasn't
for present in about one of 8,000 cases.
"""

from __future__ import annotations

import numpy as np

from spindle.llm.words import mix

SLOTS = 4
# Share of all slots filled at most before the filter grows, and rounds of moves before it gives up on a size.
LOAD = 0.85
ROUNDS = 200


class CuckooFilter:
    """Marks of a set of distinct names. ``names`` keeps them for growing, since marks alone don't tell where they go."""

    def __init__(self, names: np.ndarray | None = None, table: np.ndarray | None = None):
        self.names = np.empty(0, np.uint64) if names is None else names
        self.table = np.zeros((1, SLOTS), np.uint16) if table is None else table.reshape(-1, SLOTS).copy()

    def _places(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(names >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (mix(names) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def has(self, names: np.ndarray) -> np.ndarray:
        """Whether each name may have been added."""
        marks, at = self._places(names)
        return ((self.table[at] == marks[:, None]) | (self.table[self._other(marks, at)] == marks[:, None])).any(1)

    def add(self, names: np.ndarray) -> None:
        """Add distinct names that aren't in the filter; it doubles until all of them fit."""
        self.names = np.concatenate([self.names, names])
        if len(self.names) <= LOAD * self.table.size and self._place(names):
            return
        size = 1 << max(0, int(np.ceil(np.log2(max(1, len(self.names)) / (LOAD * SLOTS)))))
        self.table = np.zeros((max(size, len(self.table)), SLOTS), np.uint16)
        while not self._place(self.names):
            self.table = np.zeros((2 * len(self.table), SLOTS), np.uint16)

    def _place(self, names: np.ndarray) -> bool:
        marks, at = self._places(names)
        luck = np.random.default_rng(0)
        for _ in range(ROUNDS):
            order = np.argsort(at, kind="stable")
            marks, at = marks[order], at[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            taken = self.table[at] != 0
            fits = turn < SLOTS - taken.sum(1)
            self.table[at[fits], np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), turn[fits]]] = marks[fits]
            marks, at = marks[~fits], at[~fits]
            if not len(at):
                return True
            # One newcomer of each full bucket takes a place there; the mark that had it and all others try elsewhere.
            full, first = np.unique(at, return_index=True)
            slot = luck.integers(0, SLOTS, len(full))
            marks[first], self.table[full, slot] = self.table[full, slot], marks[first]
            at = self._other(marks, at)
        return False

    def drop(self, names: np.ndarray) -> None:
        """Remove distinct names that were added."""
        self.names = self.names[~np.isin(self.names, names)]
        marks, at = self._places(names)
        while len(at):
            # Names with equal marks and buckets take one slot each, so they go one by one.
            pairs = np.minimum(at, self._other(marks, at)) << 16 | marks
            now = np.unique(pairs, return_index=True)[1]
            here = (self.table[at[now]] == marks[now, None]).any(1)
            home = np.where(here, at[now], self._other(marks[now], at[now]))
            self.table[home, (self.table[home] == marks[now, None]).argmax(1)] = 0
            marks, at = np.delete(marks, now), np.delete(at, now)
