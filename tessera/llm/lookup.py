"""A map from integers to integers that answers whole arrays at once."""

from __future__ import annotations

import numpy as np

_FREE = -1


class Lookup:
    """Keys and values are non-negative 64-bit integers; open addressing, at most half full."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.missing, self.size = missing, 0
        self._make_room(len(keys))
        self.add(keys, values)

    def _make_room(self, entries: int) -> None:
        bits = max(16, int(entries * 2).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, _FREE, np.int64)
        self._values = np.full(1 << bits, self.missing, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Enter keys that are new and different."""
        if 2 * (self.size + len(keys)) > len(self._keys):
            used = self._keys != _FREE
            keys, values = np.concatenate((self._keys[used], keys)), np.concatenate((self._values[used], values))
            self._make_room(2 * len(keys))
            self.size = 0
        self.size += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == _FREE
            self._keys[slots[free]] = keys[free]  # of several keys for a slot, one stays
            left = self._keys[slots] != keys
            self._values[slots[~left]] = values[~left]
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & (len(self._keys) - 1)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._keys[slots]
        values = self._values[slots]
        open_ = np.flatnonzero((found != keys) & (found != _FREE))
        values[found == _FREE] = self.missing
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            found = self._keys[slots[open_]]
            values[open_] = self._values[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found != _FREE)]
        return values
