"""SentencePiece tokenization of normalised text, cached to avoid repeating BPE merges for common words.

BPE merges never cross a pair of bytes that are not adjacent in any piece. Splitting at all such boundaries produces
*pre-tokens*, mostly single words and symbols, whose encoding does not depend on context. Each worker caches these
encodings and sends only cache misses to the sentencepiece library, which runs with its own normaliser disabled.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from clickledger.llm.arrays import lengths_to_offsets, concat_ranges
from clickledger.llm.normalizer import SPACE_MARK

# A worker clears its pre-token cache once it exceeds this size.
MEMORY_BYTES = 32 << 20

_ENTRY_OVERHEAD_BYTES = 128


class Segmenter:
    """Produces the same pieces as the sentencepiece library. Text is split into pre-tokens only for BPE models."""

    def __init__(self, model: ModelProto):
        escape = model.normalizer_spec.escape_whitespaces
        self._space = SPACE_MARK if escape else b" "
        piece_bytes = [
            b"?" if entry.type == entry.BYTE else self._spelling(entry.piece)
            for entry in model.pieces
        ]
        self._widths = np.array([len(piece) for piece in piece_bytes], np.int32)
        self._can_cut = _safe_split_table(model, piece_bytes).ravel()

        noop_spec = NormalizerSpec(
            add_dummy_prefix=False,
            remove_extra_whitespaces=False,
            escape_whitespaces=escape,
        )
        pieces_only = ModelProto(
            pieces=model.pieces,
            trainer_spec=model.trainer_spec,
            normalizer_spec=noop_spec,
        )
        self._library = SentencePieceProcessor(
            model_proto=pieces_only.SerializeToString()
        )
        self._memory, self._memory_bytes = {}, 0

    def segment(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's piece ids and the number of bytes each piece covers."""
        pretokens, text_offsets = self._stretches(texts)
        dict_encoded = pretokens.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        indices = dict_encoded.indices.to_numpy()
        counts = np.fromiter(map(len, packed), np.int64) // flat_ids.itemsize
        ids = flat_ids[
            concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])
        ]
        widths = self._widths.take(ids)
        has_unknown = self._library.unk_id() in flat_ids
        bounds = pairwise(lengths_to_offsets(counts[indices])[text_offsets].tolist())
        for text, (start, end) in zip(texts, bounds, strict=True):
            yield ids[start:end], (
                self._spelled_widths(text) if has_unknown else widths[start:end]
            )

    def _stretches(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the offsets that delimit each text in it."""
        data = b"".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        byte_pairs = np.ndarray(len(data) + 1, ">u2", b" " + data + b" ", strides=1)
        is_split = self._can_cut[byte_pairs]
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, text_starts)

    def _packed_ids(self, pretokens: Sequence[bytes]) -> list[bytes]:
        """Return the packed 32-bit ids for each of the distinct ``pretokens``, encoding cache misses in one batch."""
        if self._memory_bytes > MEMORY_BYTES:
            self._memory, self._memory_bytes = {}, 0
        if cache_misses := [
            pretoken for pretoken in pretokens if pretoken not in self._memory
        ]:
            packed = [
                array("i", ids).tobytes()
                for ids in self._library.encode(cache_misses, num_threads=1)
            ]
            self._memory.update(zip(cache_misses, packed, strict=True))
            self._memory_bytes += (
                sum(map(len, cache_misses + packed))
                + len(cache_misses) * _ENTRY_OVERHEAD_BYTES
            )
        return list(map(self._memory.get, pretokens))

    def _spelled_widths(self, text: bytes) -> np.ndarray:
        """Compute widths from piece strings. Slow path needed because the unknown piece has no fixed width."""
        piece_lists = map(
            self._library.encode_as_pieces, self._stretches([text])[0].to_pylist()
        )
        return np.array(
            [len(self._spelling(piece)) for pieces in piece_lists for piece in pieces],
            np.int32,
        )

    def _spelling(self, piece: str) -> bytes:
        return piece.encode().replace(self._space, b" ")


def _safe_split_table(model: ModelProto, piece_bytes: Sequence[bytes]) -> np.ndarray:
    """Flag the byte pairs that can be split without breaking a piece, a character or a run of unknown characters."""
    can_split = np.full((256, 256), model.trainer_spec.model_type == TrainerSpec.BPE)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in piece_bytes for pair in pairwise(piece)}:
        can_split[pair] = False
    if not model.trainer_spec.byte_fallback:
        normal_pieces = {
            piece_bytes[i]
            for i, entry in enumerate(model.pieces)
            if entry.type == entry.NORMAL
        }
        is_piece = np.array([bytes([byte]) in normal_pieces for byte in range(256)])
        can_split &= is_piece[:, None] | is_piece
    return can_split
