"""Minimal perfect hashing of 64-bit keys, with stored fingerprints."""

from __future__ import annotations

import numpy as np

_GAMMA = 2.0  # bits per key of a level: more means fewer levels


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A seeded 64-bit finalizer (multiply and xor-shift)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the slots 0..n-1, in about three bits a key.

    Each level is a bit array; keys alone on their bit settle there, the rest
    go on to the next level.  A key's slot is the rank of its bit.  Keys that
    were never added are told by a 32-bit fingerprint per slot.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, prints: np.ndarray):
        self.bits, self.sizes, self.prints = bits, sizes, prints
        self.starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        ones = np.bitwise_count(bits).astype(np.int64)
        self.ranks = np.concatenate(([0], np.cumsum(ones)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct int64 values; none at all is allowed."""
        left, levels, sizes = keys.view(np.uint64), [], []
        while len(left):
            size = max(64, int(_GAMMA * len(left)) // 64 * 64)
            at = (mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[at]]
        table = cls(np.concatenate(levels) if levels else np.zeros(0, np.uint64),
                    np.array(sizes, np.int64), np.zeros(len(keys), np.uint32))
        table.prints[table._slots(keys)] = cls._prints(keys)
        return table

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64), 977) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (mix(keys[open_rows].view(np.uint64), level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_rows[here]] = (self.ranks[at >> 6] + below)[here]
            open_rows = open_rows[~here]
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where the fingerprint tells it was never added."""
        slots = self._slots(keys)
        if len(self.prints):
            slots[(slots >= 0) & (self.prints[slots] != self._prints(keys))] = -1
        return slots
