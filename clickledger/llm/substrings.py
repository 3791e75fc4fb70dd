"""Substring deduplication that uses FM-index search to remove passages found in an earlier document.

Querying every shard's index with every document would be quadratic in the corpus size, so data is sharded by content.
Each window of words has an *anchor* (minimizer), the minimum hash of its shorter n-grams, so equal windows have equal
anchors. A *passage* is a run of consecutive windows with the same anchor, and is routed only to that anchor's shard.

1. Hash-partition documents into blocks, count each block's anchors and find those that occur in multiple documents.
2. Route passages with a shared anchor to their shards. No other passage can contain a duplicate.
3. In each shard, index the distinct passages, query the index with all passages in document order, and emit the
   intervals whose matching statistics reach the window length.
4. Remove those intervals from the documents in each block.

The texts are shuffled once; all three passes over a block reuse that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    count_per_list,
    interval_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)
from clickledger.llm.fm_index import FMIndex
from clickledger.llm.tasks import to_utf8_bytes, map_groups, map_tables, prepare_workers
from clickledger.llm.words import Words

BLOCKS_PER_BUCKET = 3
SHARDS_PER_BLOCK = 4

# Small records are packed into one message per sender and receiver for the shuffle.
_MESSAGE_SCHEMA = pa.schema({"to": pa.int64(), "records": pa.binary()})
_ANCHOR = np.dtype(
    [("anchor", "<i8"), ("block", "<i4"), ("passages", "<i4"), ("in_several", "?")]
)
_SHARED = np.dtype([("anchor", "<i8"), ("is_hot", "?")])
_REPEAT = np.dtype([("start", "<i4"), ("words", "<i4")])

_PASSAGES = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "text": pa.binary(),
    }
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string()}
    | {"n_words": pa.int64(), "n_removed": pa.int64(), "spans": pa.list_(_SPAN)}
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 3 << 20,
    skew_threshold: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words`` before
    removal, ``n_removed``, and the removed ``spans`` as half-open byte ranges of the input text. Windows are matched
    against the original input, so the first document keeps all of its own occurrences of a passage.

    ``block_bytes`` sets the target data size per task. If an anchor has more than ``skew_threshold`` passages, they
    are split into single windows and distributed across all shards. Neither setting affects the result.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not deduplicated against
    each other, so duplicate rows get identical results. Rows with a null id are unchanged and do not affect other
    rows. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 0
    )
    n_blocks = max(
        total_bytes // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _RepeatedPassageSearch(
        window,
        n_blocks // BLOCKS_PER_BUCKET + 1,
        n_blocks * SHARDS_PER_BLOCK,
        skew_threshold,
        2 * block_bytes,
    )

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    ).groupBy("block")
    anchor_counts = map_tables(blocks, search.count_anchors, _MESSAGE_SCHEMA)
    shared_anchors = map_tables(
        anchor_counts.groupBy("to"), search.shared_anchors, _MESSAGE_SCHEMA
    )
    passages = map_tables(
        blocks.cogroup(shared_anchors.groupBy("to")), search.deal_passages, _PASSAGES
    )
    repeats = map_groups(
        passages, ["shard"], ["doc_id"], search.stream_shard, _MESSAGE_SCHEMA
    )
    return map_tables(
        blocks.cogroup(repeats.groupBy("to")), _remove_repeated_spans, _RESULT
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    window: int
    buckets: int
    shards: int
    hot_passages: int
    stream_bytes: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Aggregate a block's passages into one count record per distinct anchor."""
        block, words = _sort_and_tokenize(block)
        starts, anchors = self._anchored_windows(block, words)
        is_passage_start = self._passage_heads(words, starts, anchors)
        order = np.argsort(anchors[is_passage_start])
        anchors = anchors[is_passage_start][order]
        rows = words.text_of[starts[is_passage_start][order]]
        offsets = run_offsets(run_starts(anchors))
        group_starts = offsets[:-1]
        in_multiple_docs = np.minimum.reduceat(
            rows, group_starts
        ) < np.maximum.reduceat(rows, group_starts)
        fields = (
            anchors[group_starts],
            block["block"][0].as_py(),
            np.diff(offsets),
            in_multiple_docs,
        )
        return pa.table(
            _pack_messages(anchors[group_starts] >> 32, _ANCHOR, *fields),
            _MESSAGE_SCHEMA,
        )

    def shared_anchors(self, bucket: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in multiple documents, flagging hot keys."""
        records = _unpack_messages(bucket, _ANCHOR)
        anchor_ids = np.unique(records["anchor"], return_inverse=True)[1]
        is_shared = (np.bincount(anchor_ids, 1 + records["in_several"]) > 1)[anchor_ids]
        is_hot = (np.bincount(anchor_ids, records["passages"]) > self.hot_passages)[
            anchor_ids
        ]
        shared = records[is_shared]
        return pa.table(
            _pack_messages(
                shared["block"], _SHARED, shared["anchor"], is_hot[is_shared]
            ),
            _MESSAGE_SCHEMA,
        )

    def deal_passages(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the passages that may contain duplicates, each with its assigned shard.

        When a block has several copies of a passage, only those from the earliest document go to the primary shard.
        Later copies only need comparing with that document, so they are matched in a shard salted with its id.
        """
        shared = _unpack_messages(messages, _SHARED)
        if not len(shared):
            return _PASSAGES.empty_table()
        block, words = _sort_and_tokenize(block)
        starts, anchors = self._anchored_windows(block, words)
        is_passage_start = self._passage_heads(words, starts, anchors)
        shared = shared[np.argsort(shared["anchor"])]
        anchor_records = shared.take(
            np.searchsorted(shared["anchor"], anchors[is_passage_start]), mode="clip"
        )
        passage_ids = np.cumsum(is_passage_start) - 1
        candidates = np.flatnonzero(anchor_records["anchor"][passage_ids] == anchors)
        starts = starts[candidates]
        is_hot = anchor_records["is_hot"][passage_ids[candidates]]
        content_hashes = words.grams(self.window)[starts]

        offsets = run_offsets(is_passage_start[candidates] | is_hot)
        first_word = starts[offsets[:-1]]
        last_word = starts[offsets[1:] - 1] + self.window - 1
        shard_keys = np.where(
            is_hot, content_hashes, mix64(anchors[candidates].astype(np.uint64))
        )[offsets[:-1]]
        content_hashes = np.add.reduceat(content_hashes, offsets[:-1])
        doc_ids = block["doc_id"].fill_null(0).to_numpy()[words.text_of[first_word]]
        _, unique_indices, inverse = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        first_occurrence = unique_indices[inverse]
        is_later_copy = doc_ids > doc_ids[first_occurrence]
        salted = np.union1d(
            np.flatnonzero(is_later_copy), first_occurrence[is_later_copy]
        )
        salted_keys = mix64(
            content_hashes[salted] + doc_ids[first_occurrence[salted]].astype(np.uint64)
        )

        emitted = np.concatenate([np.flatnonzero(~is_later_copy), salted])
        bounds = zip(
            words.starts[first_word[emitted]].tolist(),
            words.ends[last_word[emitted]].tolist(),
            strict=True,
        )
        passages = {
            "shard": np.concatenate([shard_keys[~is_later_copy], salted_keys])
            % self.shards,
            "block": np.full(len(emitted), block["block"][0].as_py()),
            "doc_id": doc_ids[emitted],
            "start": first_word[emitted],
            "text": [words.data[start:end] for start, end in bounds],
        }
        return pa.table(passages, _PASSAGES)

    def stream_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield a shard's repeated spans. Most shards fit in one chunk; only distinct passages carry to the next."""
        seen = []
        for chunk in _chunk_batches(batches, self.stream_bytes):
            passages = pa.concat_batches(seen + chunk)
            doc_ids = passages["doc_id"].to_numpy()
            texts = passages["text"].cast(pa.binary())
            tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
            symbols = tokens.values.dictionary_encode().indices.to_numpy() + 1
            offsets = tokens.offsets.to_numpy()
            distinct = np.unique(
                texts.dictionary_encode().indices.to_numpy(), return_index=True
            )[1]
            lengths = np.diff(offsets)[distinct]
            index = FMIndex(
                symbols[concat_ranges(offsets[distinct], lengths)],
                lengths_to_offsets(lengths),
                doc_ids[distinct],
            )

            n_seen = sum(map(len, seen))
            match_lengths = index.matching_statistics(
                symbols, offsets[n_seen:], doc_ids[n_seen:], self.window
            )
            # Skip matches already covered by the match starting at the previous word.
            positions = np.flatnonzero(
                (match_lengths >= self.window)
                & (match_lengths >= np.roll(match_lengths, 1))
            )
            passage_ids = np.searchsorted(offsets, positions, "right") - 1
            starts = (
                passages["start"].to_numpy()[passage_ids]
                + positions
                - offsets[passage_ids]
            )
            yield _pack_messages(
                passages["block"].to_numpy()[passage_ids],
                _REPEAT,
                starts,
                match_lengths[positions],
            )
            seen = [passages.take(distinct)]

    def _anchored_windows(
        self, block: pa.Table, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first word index and anchor. The anchor's upper 32 bits identify its bucket."""
        ngram_size = (self.window + 1) // 2
        ngram_hashes = words.grams(ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, self.window - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        starts = words.gram_starts(self.window)
        starts = starts[
            : np.searchsorted(
                starts, words.offsets[len(block) - block["doc_id"].null_count]
            )
        ]
        return starts, (mix64(min_hashes[starts]) % (self.buckets << 32)).astype(
            np.int64
        )

    def _passage_heads(
        self, words: Words, starts: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Flag each passage's first window. Long runs are split, as periodic text can keep one anchor indefinitely."""
        is_passage_start = run_starts(anchors) | run_starts(words.text_of[starts])
        offsets = run_offsets(is_passage_start)
        for run in np.flatnonzero(np.diff(offsets) > self.window):
            is_passage_start[offsets[run] : offsets[run + 1] : self.window] = True
        return is_passage_start


def _remove_repeated_spans(block: pa.Table, parcels: pa.Table) -> pa.Table:
    block, words = _sort_and_tokenize(block)
    repeats = _unpack_messages(parcels, _REPEAT)
    is_removed = interval_mask(
        repeats["start"], repeats["start"] + repeats["words"], len(words)
    )
    runs = run_offsets(run_starts(is_removed) | run_starts(words.text_of))
    first_word = runs[:-1][is_removed[runs[:-1]]]
    last_word = runs[1:][is_removed[runs[:-1]]] - 1
    removed_ranges = np.column_stack([words.starts[first_word], words.ends[last_word]])
    offsets = np.searchsorted(first_word, words.offsets)

    texts = []
    for (start, end), (low, high) in zip(
        pairwise(words.text_starts), pairwise(offsets), strict=True
    ):
        bounds = [start, *removed_ranges[low:high].ravel(), end - 1]
        texts.append(
            b"".join(
                words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    spans = removed_ranges - words.text_starts[words.text_of[first_word], None]
    result = {
        "doc_id": block["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": count_per_list(is_removed, words.offsets),
        "spans": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(spans.T), fields=list(_SPAN))
        ),
    }
    return pa.table(result, _RESULT)


def _sort_and_tokenize(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a block by id, nulls last, and split it into words. Sorting keeps word indices stable across passes."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, Words(to_utf8_bytes(block["text"]))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(buffered.nbytes for buffered in chunk) >= target_bytes:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _pack_messages(receivers: np.ndarray, dtype: np.dtype, *fields) -> dict:
    records = np.empty(len(receivers), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    order = np.argsort(receivers, kind="stable")
    receivers, records = receivers[order].astype(np.int64), records.take(order)
    offsets = run_offsets(run_starts(receivers))
    return {
        "to": receivers[offsets[:-1]],
        "records": [records[a:b].tobytes() for a, b in pairwise(offsets.tolist())],
    }


def _unpack_messages(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parcels["records"].to_pylist()), dtype)
