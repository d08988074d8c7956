"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings.

Each key is eight bytes. A group of strings is partitioned three ways by whether its current key is less than, equal
to or greater than the pivot. Only the equal partition advances to the next key, so a shared prefix is never compared
twice. Groups are processed together in batches sized to fit the CPU cache.
"""

from __future__ import annotations

import numpy as np

_STRINGS_PER_BATCH = 2**15


def _keys(strings: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def sorted_ranks(strings: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of rows that sort before it. Equal rows get equal ranks."""
    keys = _keys(strings)
    ranks = np.zeros(len(strings), np.int64)
    n_keys = keys.shape[1]
    keys = keys.ravel()
    rng = np.random.default_rng(0)
    # Each batch holds the index of every string's current key (ordered by group), the group sizes and the group ranks.
    batches = [
        (
            np.arange(len(strings)) * n_keys,
            np.array([len(strings)]),
            np.zeros(1, np.int64),
        )
    ]
    while batches:
        key_idx, sizes, group_ranks = batches.pop()
        if not len(key_idx):
            continue
        starts, current_keys = np.cumsum(sizes) - sizes, keys.take(key_idx)
        a, b, c = current_keys.take(
            starts + (rng.random((3, 1)) * sizes).astype(np.int64)
        )
        pivot = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)).repeat(
            sizes
        )
        less, equal, greater = (
            current_keys < pivot,
            current_keys == pivot,
            current_keys > pivot,
        )
        n_less, n_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in (less, equal)
        )
        key_idx = np.concatenate(
            [key_idx.compress(less), key_idx.compress(equal), key_idx.compress(greater)]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        group_ranks = np.concatenate(
            [group_ranks, group_ranks + n_less, group_ranks + n_less + n_equal]
        )

        ends = np.cumsum(sizes)
        is_unsorted = sizes > 1
        equal_groups = slice(len(starts), 2 * len(starts))
        next_key_idx = key_idx.take(ends[equal_groups] - 1) + 1
        is_unsorted[equal_groups] &= next_key_idx // n_keys * n_keys < next_key_idx
        is_pending = is_unsorted.repeat(sizes)
        ranks[key_idx.compress(~is_pending) // n_keys] = group_ranks.compress(
            ~is_unsorted
        ).repeat(sizes.compress(~is_unsorted))
        key_idx[ends[equal_groups.start - 1] : ends[equal_groups.stop - 1]] += 1
        key_idx = key_idx.compress(is_pending)
        sizes = sizes.compress(is_unsorted)
        group_ranks = group_ranks.compress(is_unsorted)

        half = len(sizes) // 2 if len(key_idx) > _STRINGS_PER_BATCH else 0
        split = sizes[:half].sum()
        batches += [
            (key_idx[:split], sizes[:half], group_ranks[:half]),
            (key_idx[split:], sizes[half:], group_ranks[half:]),
        ]
    return ranks
