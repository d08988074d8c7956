"""Minimal perfect hashing of 64-bit keys using multilevel bit arrays (Limasset et al., 2017).

At each level, keys that hash without a collision set their bit, and colliding keys move to the next level. A key's
slot is the number of set bits before its own, so n keys map exactly to slots 0 to n - 1 using under a byte per key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwise.functions import draws

_BITS_PER_KEY = 2


def _bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (draws.random_bits(level, keys) % np.uint64(n_bits)).view(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash. ``keys`` stores each slot's key to detect unknown keys, which can also map to a slot."""

    level_bits: list[int]
    words: np.ndarray
    set_before: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash for the given keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        levels, pending_keys = [], keys
        while len(pending_keys):
            n_bits = -(-_BITS_PER_KEY * len(pending_keys) // 64) * 64
            bit_idx = _bit_index(pending_keys, len(levels), n_bits)
            levels.append(np.bincount(bit_idx, minlength=n_bits) == 1)
            pending_keys = pending_keys[~levels[-1][bit_idx]]
        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        perfect_hash = cls(
            [len(level) for level in levels],
            words,
            popcounts.cumsum() - popcounts,
            np.empty_like(keys),
        )
        perfect_hash.keys[perfect_hash._unverified(keys)] = keys
        return perfect_hash

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Raise ``KeyError`` if any key is unknown."""
        slots = self._unverified(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("the perfect hash was not built for this key")
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits):
            word_idx, bit_offset = np.divmod(
                level_offset + _bit_index(keys[pending_idx], level, n_bits), 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_offset).view(np.uint64)
            is_set = prefix_bits >> np.uint64(63) == 1
            slots[pending_idx[is_set]] = (
                self.set_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending_idx = pending_idx[~is_set]
            level_offset = level_offset + n_bits
        return slots
