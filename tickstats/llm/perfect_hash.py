"""A minimal perfect hash for keys of two 64-bit numbers."""

from __future__ import annotations

import numpy as np

from tickstats.llm.textcodes import mix


class PerfectHash:
    """Numbers distinct keys 0..n-1 without storing them.

    Each level hashes the keys left over into twice as many places; keys alone
    in their place are done. Unknown keys get some number or -1, so callers
    compare a stored fingerprint.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        done = 0
        while len(high):
            place = self._place(high, low, len(self.levels), 2 * len(high))
            alone = np.bincount(place, minlength=2 * len(high)) == 1
            number = np.where(alone, np.cumsum(alone) - 1 + done, -1).astype(np.int32)
            self.levels.append((number, len(number)))
            done += int(alone.sum())
            high, low = high[~alone[place]], low[~alone[place]]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (number, size) in enumerate(self.levels):
            got = number[self._place(high[left], low[left], level, size)]
            found[left] = got
            left = left[got < 0]
        return found
