"""Document quality filtering based on repetition heuristics and similarity to trusted text.

Similarity is the importance weight from Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023): unigrams and bigrams are hashed into buckets, one multinomial is fitted on trusted text and one
on the full raw corpus, and a document's score is its mean log-likelihood ratio per n-gram. A fixed threshold
replaces resampling. Only the bucket counts are shuffled, and the model size is independent of the corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import count_per_list, interval_mask, mix64
from clickledger.llm.sampling import sample_by_id
from clickledger.llm.tasks import (
    to_utf8_bytes,
    map_batches,
    chunk_slices,
    with_computed_columns,
)
from clickledger.llm.words import (
    SPACE_BYTE_CLASSES,
    SPACE_PUNCTUATION_BYTE_CLASSES,
    Words,
)
from clickledger.session import materialize, run_concurrently

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_NOT_WORD_CHARACTERS = bytes(
    byte for byte in range(256) if not SPACE_BYTE_CLASSES[byte] or 0x80 <= byte < 0xC0
)
_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
    | {"log_ratio": pa.float64()}
)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of trusted text to raw text."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        raw_docs: DataFrame,
        trusted_docs: DataFrame,
        n_buckets: int = 1 << 16,
        prior: float = 4.0,
    ) -> Self:
        """Fit the weights from the n-gram counts of the ``text`` column in both DataFrames.

        ``prior`` pseudo-counts smooth each ratio towards 1, limiting the influence of rare n-grams. Without trusted
        text all weights are 0.
        """
        count_jobs = [
            _bucket_counts(texts, n_buckets).toArrow
            for texts in (raw_docs, trusted_docs)
        ]
        raw_counts, trusted_counts = (
            np.bincount(counts["bucket"].to_numpy(), counts["n"].to_numpy(), n_buckets)
            for counts in run_concurrently(raw_docs.sparkSession, *count_jobs)
        )
        expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
        return cls(np.log((trusted_counts + prior) / (expected_counts + prior)))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        buckets, rows = _hash_ngram_features(texts, len(self.weights))
        return np.bincount(rows, self.weights[buckets], len(texts)) / np.bincount(
            rows, minlength=len(texts)
        ).clip(1)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000, seed: int = 0
) -> DataFrame:
    """Deterministically sample up to ``max_documents`` documents labelled ``quality`` 1 and not ``toxic``."""
    trusted_ids = (
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    eligible_ids = materialize(
        trusted_ids.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    return sample_by_id(docs, eligible_ids, max_documents, seed)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on a document's word count, percentage of repeated words and log-likelihood ratio."""

    model: LikelihoodRatio
    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.35

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and filter results to every row, replacing existing columns of the same names.

        - ``n_words``, ``n_symbols``: word and symbol counts.
        - ``word_chars``: number of code points in words.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words in 5-grams that occur more than once in the text.
        - ``log_ratio``: the model's score.
        - ``base_failed``: whether the text is too short or too repetitive.
        - ``kept``: whether the document passes all checks.

        Null or blank text gets 0 for every metric and fails. Text is never truncated, and a score equal to the
        threshold passes. Rows are evaluated independently, so duplicate rows get the same result and nulls in other
        columns have no effect. Empty input gives empty output.
        """
        n_words = F.col("n_words")
        base_failed = (n_words < self.min_words) | (
            F.col("n_repeat_words") * 100 > n_words * self.max_repeat_percent
        )
        metrics_df = with_computed_columns(
            docs, partial(_compute_metrics, self.model), _METRICS_SCHEMA, "text"
        )
        meets_threshold = F.col("log_ratio") >= self.min_log_ratio
        return metrics_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & meets_threshold}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all checks, with their original columns unchanged."""
        return (
            self.judge(docs.select("text", F.struct("*").alias("row")))
            .filter("kept")
            .select("row.*")
        )


def _hash_ngram_features(
    texts: Sequence[bytes], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's bucket and text index. Case is preserved; a punctuation run is one token."""
    tokens = Words(texts, SPACE_PUNCTUATION_BYTE_CLASSES)
    starts = tokens.gram_starts(2)
    hashes = np.concatenate([tokens.hashes, tokens.grams(2)[starts]])
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64), np.concatenate(
        [tokens.text_of, tokens.text_of[starts]]
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            counts += np.bincount(
                _hash_ngram_features(to_utf8_bytes(texts), n_buckets)[0],
                minlength=n_buckets,
            )
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    schema = pa.schema({"bucket": pa.int64(), "n": pa.int64()})
    partial_counts = map_batches(
        docs.select(F.col("text").cast("string")), count_ngrams, schema
    )
    return partial_counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def _compute_metrics(model: LikelihoodRatio, texts: Sequence[bytes]) -> dict:
    words = Words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": model.scores(texts),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.gram_starts(REPEAT_WINDOW)
    window_hashes = words.grams(REPEAT_WINDOW)[starts] + mix64(
        words.text_of[starts].view(np.uint64)
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return count_per_list(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.offsets,
    )
