"""A compact hash table that is read and filled with whole arrays."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Maps 64-bit hashes other than 0 to numbers from 0 up, by open addressing in two arrays."""

    def __init__(self, slots: int = 1 << 12):
        """``slots``: a power of two; the table doubles before it is half full."""
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, np.int32)
        self.size = 0

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where there is none."""
        out = np.full(len(keys), -1, np.int32)
        mask = np.uint64(len(self.keys) - 1)
        at, slot = np.arange(len(keys)), keys & mask
        while len(at):
            found = self.keys[slot]
            hit = found == keys[at]
            out[at[hit]] = self.values[slot[hit]]
            on = ~hit & (found != 0)
            at, slot = at[on], (slot[on] + np.uint64(1)) & mask
        return out

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add ``keys``, which must be distinct and not in the table yet."""
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            used = self.keys != 0
            keys, values = np.concatenate([self.keys[used], keys]), np.concatenate([self.values[used], values])
            slots = len(self.keys)
            while 2 * self.size > slots:
                slots *= 2
            self.keys, self.values = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        mask = np.uint64(len(self.keys) - 1)
        at, slot = np.arange(len(keys)), keys & mask
        while len(at):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[at[free]]  # of several keys that want one slot, the last stays
            placed = self.keys[slot] == keys[at]
            self.values[slot[placed]] = values[at[placed]]
            at, slot = at[~placed], (slot[~placed] + np.uint64(1)) & mask
