"""SentencePiece encoding and decoding, with each piece mapped to its byte span in the original text.

Text is normalised with an alignment to its source and then tokenized. Piece lengths are mapped through the alignment
to the original byte offsets, so annotations can be transferred between a text and its tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickledger.llm.arrays import lengths_to_offsets
from clickledger.llm.normalizer import Normalizer
from clickledger.llm.segmenter import Segmenter
from clickledger.llm.tasks import with_computed_columns


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped to executors in the task closure.

    Rows are processed independently without a shuffle: duplicate rows and nulls in other columns pass through, and
    empty input gives empty output. Added columns replace existing columns of the same name.
    """

    serialized: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> Self:
        return cls(Path(path).read_bytes())

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        begin: bool = False,
        end: bool = True,
        round_trip: bool = False,
    ) -> DataFrame:
        """Add ``ids`` and ``offsets`` columns. Piece ``i`` covers the UTF-8 bytes ``[offsets[i], offsets[i + 1])``.

        ``begin`` and ``end`` add the BOS and EOS ids with empty spans. When a character is encoded as several byte
        pieces, the last one gets its span. Null text is treated as empty, invalid UTF-8 bytes as U+FFFD, and text is
        never truncated. ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass.
        """
        columns = dict.fromkeys(["ids", "offsets"], pa.list_(pa.int32()))
        if round_trip:
            columns["decoded"] = pa.string()
        return with_computed_columns(
            docs,
            partial(self._encode, begin, end, round_trip),
            pa.schema(columns),
            text_col,
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column. Null lists decode to empty text, and null or invalid ids to the unknown piece."""
        return with_computed_columns(
            df, self._decode, pa.schema({"decoded": pa.string()}), F.lit(""), ids_col
        )

    def _encode(
        self, begin: bool, end: bool, round_trip: bool, texts: Sequence[bytes]
    ) -> dict:
        codec = _get_codec(self.serialized)
        ids, offsets = zip(*codec.encode_all(texts, begin, end), strict=True)
        decoded = (
            {"decoded": [codec.decode(row_ids) for row_ids in ids]}
            if round_trip
            else {}
        )
        return {
            "ids": _to_list_array(ids),
            "offsets": _to_list_array(offsets),
        } | decoded

    def _decode(self, _: Sequence[bytes], batch: pa.ListArray) -> dict:
        codec = _get_codec(self.serialized)
        return {
            "decoded": [
                (
                    codec.decode(ids.values.fill_null(-1).to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in batch
            ]
        }


class Codec:
    """Executor-side encoder and decoder built from a serialized model."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        self._normalizer = Normalizer(model)
        self._segmenter = Segmenter(model)
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._size = len(model.pieces)

    def encode(
        self, text: bytes, begin: bool = False, end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        return next(self.encode_all([text], begin, end))

    def encode_all(
        self, texts: Sequence[bytes], begin: bool, end: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's piece ids and the byte offsets that delimit their spans."""
        bos_ids = np.array([self._decoder.bos_id()] * begin, np.int32)
        eos_ids = np.array([self._decoder.eos_id()] * end, np.int32)
        normalized_texts, alignments = zip(
            *map(self._normalizer.normalize, texts), strict=True
        )
        for (ids, widths), alignment in zip(
            self._segmenter.segment(normalized_texts), alignments, strict=True
        ):
            widths = np.concatenate([bos_ids * 0, widths, eos_ids * 0])
            yield np.concatenate([bos_ids, ids, eos_ids]), alignment[
                lengths_to_offsets(widths)
            ]

    def decode(self, ids: np.ndarray) -> str:
        in_vocab = (ids >= 0) & (ids < self._size)
        return self._decoder.decode(
            np.where(in_vocab, ids, self._decoder.unk_id()).astype(np.int32)
        )


_get_codec = lru_cache(maxsize=2)(Codec)


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
