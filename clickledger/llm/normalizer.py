"""SentencePiece text normalisation that maps each output byte to its offset in the original text."""

import re

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickledger.llm.arrays import concat_ranges

SPACE_MARK = "▁".encode()

_SPACE = ord(" ")
_REPLACEMENT_CHARACTER = "\ufffd".encode()

# Maps a span's start offset to its end offset and replacement bytes.
Rewrites = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over bytes, whose leaves point into a list of strings."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & (1 << 31 | 0xFF)
        self._values = units & (1 << 31) - 1
        self._has_leaf = units >> 8 & 1 == 1
        self._offsets = units >> 10 << ((units & 1 << 9) >> 6)
        self._replacements = charsmap[4 + trie_size :]

    def longest_matches(self, data: np.ndarray) -> Rewrites:
        """Return the longest matching rule at each offset, if any. Trie traversal is vectorised across offsets."""
        if not len(self._labels):
            return {}
        ends, leaves = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        data = np.append(data, 0)
        while len(starts):
            byte = data[starts + depth]
            is_match = (self._labels[nodes ^ byte] == byte) & (byte != 0)
            starts, children, depth = (
                starts[is_match],
                (nodes ^ byte)[is_match],
                depth + 1,
            )
            nodes = children ^ self._offsets[children]
            has_leaf = self._has_leaf[children]
            ends[starts[has_leaf]], leaves[starts[has_leaf]] = (
                starts[has_leaf] + depth,
                self._values[nodes[has_leaf]],
            )
        starts = np.flatnonzero(ends)
        texts = [
            self._replacements[leaf : self._replacements.index(0, leaf)]
            for leaf in leaves[starts].tolist()
        ]
        return dict(
            zip(
                starts.tolist(),
                zip(ends[starts].tolist(), texts, strict=True),
                strict=True,
            )
        )


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: ModelProto):
        self._rules = CharacterMap(model.normalizer_spec.precompiled_charsmap)
        self._squeezes = model.normalizer_spec.remove_extra_whitespaces
        self._escapes = model.normalizer_spec.escape_whitespaces
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._space_goes_last = model.trainer_spec.treat_whitespace_as_suffix
        symbols = sorted(
            (
                entry.piece.encode()
                for entry in model.pieces
                if entry.type == entry.USER_DEFINED
            ),
            key=len,
        )
        self._protected = (
            re.compile(b"(?=(%b))" % b"|".join(map(re.escape, symbols[::-1])))
            if symbols
            else None
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text, with unescaped spaces, and the offsets in ``text`` of its bytes and its end."""
        rewrites = self._rewrites(text)
        start = _skip_leading_spaces(text, rewrites) if self._squeezes else 0
        if start == len(text):
            return b"", np.zeros(1, np.int32)
        data, offsets = _apply_rewrites(text, rewrites)
        if self._squeezes:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[np.append(keep_mask, True)]

        normalized = data.tobytes()
        if self._escapes and SPACE_MARK in normalized:
            mark_starts = np.array(
                [match.start() for match in re.finditer(SPACE_MARK, normalized)]
            )
            normalized, offsets = normalized.replace(SPACE_MARK, b" "), np.delete(
                offsets, [mark_starts + 1, mark_starts + 2]
            )
        if self._adds_space and not self._space_goes_last:
            normalized, offsets = b" " + normalized, np.append(np.int32(start), offsets)
        if self._squeezes:
            normalized = normalized.rstrip(b" ")
            offsets = offsets[: len(normalized) + 1]
        if self._adds_space and self._space_goes_last:
            normalized, offsets = normalized + b" ", np.append(offsets, offsets[-1])
        return normalized, offsets

    def _rewrites(self, text: bytes) -> Rewrites:
        """Select non-overlapping leftmost-longest matches. A user-defined symbol overrides a rule at its offset."""
        matches = _invalid_utf8_rewrites(text) | self._rules.longest_matches(
            np.frombuffer(text, np.uint8)
        )
        if self._protected:
            matches |= {
                symbol.start(): (symbol.end(1), symbol[1])
                for symbol in self._protected.finditer(text)
            }
        rewrites, cursor = {}, 0
        for start in sorted(matches):
            if start >= cursor:
                cursor, _ = rewrites[start] = matches[start]
        return rewrites


def _invalid_utf8_rewrites(text: bytes) -> Rewrites:
    """Return rewrites that map each invalid UTF-8 byte to the Unicode replacement character."""
    try:
        text.decode()
    except UnicodeDecodeError:
        sanitized = text.decode(errors="surrogateescape").encode(errors="replace")
        invalid_offsets = np.flatnonzero(
            np.frombuffer(sanitized, np.uint8) != np.frombuffer(text, np.uint8)
        )
        return {
            offset: (offset + 1, _REPLACEMENT_CHARACTER)
            for offset in invalid_offsets.tolist()
        }
    return {}


def _skip_leading_spaces(text: bytes, rewrites: Rewrites) -> int:
    offset = 0
    while True:
        end, replacement = rewrites.get(offset, (offset + 1, text[offset : offset + 1]))
        if replacement != b" ":
            return offset
        offset = end


def _apply_rewrites(text: bytes, rewrites: Rewrites) -> tuple[np.ndarray, np.ndarray]:
    """Return the rewritten bytes and, for each, the start offset of its source character or replaced span."""
    data = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    for _ in range(3):
        offsets[continuation_indices] = offsets.take(
            continuation_indices - 1, mode="clip"
        )
    if not rewrites:
        return data, offsets

    parts, starts, cursor = [], [], 0
    for start, (end, replacement) in rewrites.items():
        parts += [text[cursor:start], replacement]
        starts += [cursor, start]
        offsets[start], cursor = start, end
    parts.append(text[cursor:])
    starts = np.array([*starts, cursor])
    lengths = np.array([len(part) for part in parts])
    is_replacement = np.repeat(np.arange(len(parts)) % 2 == 1, lengths)
    source_indices = np.where(
        is_replacement, np.repeat(starts, lengths), concat_ranges(starts, lengths)
    )
    return (
        np.frombuffer(b"".join(parts), np.uint8),
        offsets[np.append(source_indices, len(text))],
    )
