"""NumPy building blocks for the work inside a task.

Many lists are kept as one flat array and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple, Self

import numpy as np

LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit words in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive integers from each ``starts[i]``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Flags the values that differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(starts: np.ndarray) -> np.ndarray:
    """The offsets of the runs that begin at the flagged places."""
    return np.append(np.flatnonzero(starts), len(starts))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags the places below ``size`` that lie in any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def merge_classes(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the classes of ``members``. ``labels`` gives for each element the first of its class."""
    merged = np.zeros(len(labels), bool)
    merged[labels[members]] = True
    labels[merged[labels]] = merged.argmax()


class RankBitVector(NamedTuple):
    """Packed bits that tell in constant time how many ones precede a place."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> Self:
        padded = np.zeros((len(flags) // 64 + 1) * 64, bool)
        padded[: len(flags)] = flags
        words = np.packbits(padded, bitorder="little").view("<u8")
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.int32)
        )

    def get(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & 1).astype(
            bool
        )

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        return self.ones_before.take(word) + np.bitwise_count(
            self.words.take(word) & LOW_BIT_MASKS.take(places & 63)
        )
