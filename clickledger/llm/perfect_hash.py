"""A minimal perfect hash function that uses about five bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Collision-free keys set their bit, and the rest are rehashed into a smaller array.
A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from clickledger.llm.arrays import RankBitVector, mix64, lengths_to_offsets

BITS_PER_UNPLACED_KEY = 2
_MAX_LEVELS = 256


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct 128-bit keys, given as high and low 64-bit halves, to the integers in ``[0, n)``."""

    bits: RankBitVector
    levels: np.ndarray

    @classmethod
    def over(cls, high: np.ndarray, low: np.ndarray) -> Self:
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = BITS_PER_UNPLACED_KEY * len(high)
            positions = _hash_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        return cls(
            RankBitVector.of(np.concatenate([[False], *levels])[1:]),
            lengths_to_offsets([len(level) for level in levels]),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or, as a false positive, to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            positions = start + _hash_positions(
                high[pending], low[pending], level, end - start
            )
            is_hit = self.bits.get(positions)
            slots[pending[is_hit]] = self.bits.rank(positions[is_hit])
            if not len(pending := pending[~is_hit]):
                break
        return slots


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + level) ^ low) % size).view(np.int64)
