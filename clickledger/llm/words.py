"""Vectorized word tokenization and n-gram hashing for batches of texts.

Throughout the package, words are delimited by ASCII whitespace: space, and tab through carriage return.
"""

import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickledger.llm.arrays import (
    LOW_BIT_MASKS,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    run_starts,
)

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

# Lookup tables from byte to class. A token is a run of bytes with the same nonzero class.
SPACE_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
SPACE_PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(SPACE_BYTE_CLASSES)
)

_LONG_WORD_BYTES = 48
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Words:
    """Word boundaries for UTF-8 ``texts``, which are concatenated in ``data`` at the byte offsets ``text_starts``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of word indices.
    """

    def __init__(self, texts: Sequence[bytes], class_table: bytes = SPACE_BYTE_CLASSES):
        self.data = b" ".join([*texts, b" " * 8])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(run_starts(byte_classes))
        word_runs = np.flatnonzero(byte_classes.take(boundaries) != 0)
        self.starts = boundaries.take(word_runs)
        self.ends = boundaries.take(word_runs + 1)
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        return list_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, vectorized over 8-byte blocks. The rare long words are hashed individually."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts

        def mix_block(
            state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state
                ^ (blocks[positions] & LOW_BIT_MASKS[::8].take(remaining, mode="clip"))
            )

        hashes = mix_block(
            lengths.astype(np.uint64) * _GOLDEN_RATIO, self.starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix_block(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the ``n``-gram starting at each word. Only the values at ``gram_starts`` are valid."""
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes *= _GOLDEN_RATIO
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of each ``n``-gram that lies within a single text."""
        end_text_indices = self.text_of[n - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)


def shingle_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``n``-gram hashes of each ASCII-lowercased text.

    A non-blank text with fewer than ``n`` words produces a single shingle.
    """
    texts = [text.lower() for text in texts]
    words, results = Words(texts), []
    ngram_hashes = words.grams(n)
    for text, (start, end) in zip(texts, pairwise(words.offsets.tolist()), strict=True):
        if end - start >= n:
            shingles = np.sort(ngram_hashes[start : end - n + 1])
            results.append(shingles[run_starts(shingles)])
        else:
            results.append(
                np.array(
                    [xxh3_64_intdigest(b" ".join(text.split()))] if end > start else [],
                    np.uint64,
                )
            )
    return results


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
