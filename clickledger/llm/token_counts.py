"""Count greedy WordPiece tokens in a single pass over each word, without materializing the tokens.

Based on Song et al., "Fast WordPiece Tokenization" (2021). When a character cannot extend the current match, the trie
node gives the number of tokens completed so far and a failure link to the node where matching resumes.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickledger.llm.tasks import with_computed_columns

MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 16

_WORD_START, _WORD_REST = 0, 1
_COUNTS = pa.schema(dict.fromkeys(["n_words", "n_tokens", "n_unknown"], pa.int64()))


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: Iterable[str], prefix: str = "##") -> Self:
        pieces = frozenset(pieces)
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            pieces - prefixed,
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a WordPiece vocabulary list, a WordPiece ``.json`` tokenizer or a SentencePiece ``.model``.

        For SentencePiece, pieces with the whitespace marker are word-initial, and single characters match anywhere.
        """
        path = Path(path)
        if path.suffix == ".json":
            model = json.loads(path.read_bytes())["model"]
            return cls.of(
                model["vocab"], model.get("continuing_subword_prefix") or "##"
            )
        if path.suffix != ".model":
            return cls.of(path.read_text("utf-8").split("\n"))
        entries = ModelProto.FromString(path.read_bytes()).pieces
        pieces = {entry.piece for entry in entries if entry.type == entry.NORMAL}
        continuing = frozenset(piece for piece in pieces if "▁" not in piece)
        starting = {piece[1:] for piece in pieces if piece.rfind("▁") == 0}
        return cls(
            frozenset(starting | {piece for piece in continuing if len(piece) == 1}),
            continuing,
        )


class LongestMatchAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.starting
        }
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in vocabulary.continuing
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                else:
                    self._failure[node], popped = self._read(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + popped
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        node, n_tokens = self._read(_WORD_START, word)
        while node is not None and node != _WORD_REST:
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return 0 if node is None else n_tokens

    def _read(self, node: int | None, characters: str) -> tuple[int | None, int]:
        children = self._children
        failure = self._failure
        popped = self._popped
        n_tokens = 0
        for character in characters:
            while node is not None and character not in children[node]:
                node, n_tokens = failure[node], n_tokens + popped[node]
            if node is None:
                break
            node = children[node][character]
        return node, n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns, without a shuffle.

    Words are split on whitespace and matched in full, with no length limit. A word that cannot be tokenized counts
    as one unknown token. All three counts are zero for null or blank text. Rows are processed independently, so
    duplicates and nulls in other columns are preserved, and empty input gives empty output.
    """
    return with_computed_columns(
        docs, partial(_count_batch_tokens, vocabulary), _COUNTS, text_col
    )


@lru_cache(maxsize=1)
class _CachedTokenCounter(dict):
    """A per-worker automaton with a bounded cache of token counts for short words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._automaton = LongestMatchAutomaton(vocabulary)

    def __missing__(self, word: bytes) -> int:
        n_tokens = self._automaton.count(word.decode(errors="replace"))
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = n_tokens
        return n_tokens


def _count_batch_tokens(vocabulary: Vocabulary, texts: Sequence[bytes]) -> dict:
    get_token_count = _CachedTokenCounter(vocabulary).__getitem__
    counts = np.zeros((3, len(texts)), np.int64)
    for row, text in enumerate(texts):
        tokens_per_word = list(map(get_token_count, text.split()))
        n_unknown = tokens_per_word.count(0)
        counts[:, row] = (
            len(tokens_per_word),
            sum(tokens_per_word) + n_unknown,
            n_unknown,
        )
    return dict(zip(_COUNTS.names, counts, strict=True))
