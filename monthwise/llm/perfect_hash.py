"""Minimal perfect hash function built from multi-level bit arrays (Limasset et al., 2017), using about 3 bits per key.

Each level hashes the keys that are still unassigned and sets the bits that have no collision. A key's slot is the
rank of its bit, i.e. the number of set bits before it. Keys are the rows of an array with two 64-bit columns.
"""

from itertools import pairwise

import numpy as np

from monthwise.llm.arrays import lengths_to_offsets

_BITS_PER_UNPLACED_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIXER
    values = (values ^ values >> 27) * _SECOND_MIXER
    return values ^ values >> 31


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (
        _mix_hash(_mix_hash(high + level * _STEP % 2**64) ^ low) % (64 * n_words)
    ).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash stored as the concatenated 64-bit `words` of all levels, with `level_sizes` in words."""

    def __init__(self, words: np.ndarray, level_sizes: np.ndarray):
        self.words, self.level_sizes = words, level_sizes
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps each key to a unique slot in `range(len(keys))`. Keys must be distinct."""
        levels = []
        while len(keys):
            n_words = -(-_BITS_PER_UNPLACED_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            collision_free = np.bincount(positions, minlength=64 * n_words) == 1
            if not collision_free.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("keys must be distinct")
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            np.array(list(map(len, levels)), "<i8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(self.level_sizes).tolist())
        ):
            word_idx, bit_idx = np.divmod(
                64 * start + _bit_positions(keys[unresolved], level, stop - start), 64
            )
            shifted_words = self.words[word_idx] >> bit_idx.astype(np.uint64)
            is_set = shifted_words & 1 == 1
            slots[unresolved[is_set]] = (
                self._set_before[word_idx + 1] - np.bitwise_count(shifted_words)
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots
