"""Deduplicates lines shared by many documents by probing a sharded minimal perfect hash instead of joining on lines.

A line's *key* is the line with surrounding whitespace stripped and ASCII letters lowercased. Only 128-bit hashes of
the keys are shuffled, and they are counted with partial aggregation, so even a line in every document costs one row
per task. Each shard then gets a perfect hash over its distinct keys, which indexes three arrays: a fingerprint to
reject unknown keys, the document count, and the maximum document id. Keys found in only one document are not indexed,
since a lookup miss gives the same result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickledger.llm.arrays import (
    RankBitVector,
    count_per_list,
    lengths_to_offsets,
    list_parent_indices,
    run_offsets,
    run_starts,
)
from clickledger.llm.mapped import Arrays, MappedShards, deserialize, serialize
from clickledger.llm.perfect_hash import PerfectHash
from clickledger.llm.tasks import (
    to_utf8_bytes,
    map_batches,
    map_groups,
    map_tables,
    chunk_slices,
    with_computed_columns,
)
from clickledger.operators.joins import broadcast_if_small
from clickledger.session import materialize

PROBES_PER_SLOT = 8
MISSES_PER_WITNESS = 1024

_KEYS = pa.schema(dict.fromkeys(["doc_id", "key", "fingerprint"], pa.int64()))
_SHARDS = pa.schema(
    dict.fromkeys(["shard", "bytes", "hits"], pa.int64()) | {"content": pa.binary()}
)
_CLEANED = pa.schema(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


@dataclass(frozen=True)
class LineIndex:
    """An index of line keys of at least ``min_length`` code points, kept in shared storage and valid for any threshold.

    Every row counts as a document, including duplicate rows. Rows with a null id are not counted and keep all lines.
    """

    stored: DataFrame
    shards: int
    min_length: int
    shard_keys: int
    misses: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 20, shard_keys: int = 1 << 18
    ) -> Self:
        by_key = _distinct_keys(docs, min_length).groupBy("key", "fingerprint")
        key_counts = by_key.agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        # Also keep a small sample of the unindexed keys to estimate how many probes will miss.
        is_repeated = F.col("documents") > 1
        key_counts = materialize(
            key_counts.filter(
                is_repeated | (F.col("fingerprint") % MISSES_PER_WITNESS == 0)
            )
        )
        n_repeated, n_sampled = key_counts.agg(
            F.count_if(is_repeated), F.count_if(~is_repeated)
        ).first()
        shards = n_repeated // shard_keys + 1
        entries = key_counts.filter(is_repeated).withColumn(
            "shard", F.pmod("key", F.lit(shards))
        )
        stored = materialize(map_groups(entries, ["shard"], [], _build_shard, _SHARDS))
        return cls(
            stored, shards, min_length, shard_keys, n_sampled * MISSES_PER_WITNESS
        )

    def drop_repeats(
        self, docs: DataFrame, min_documents: int = 3, max_mapped_bytes: int = 1 << 30
    ) -> DataFrame:
        """Remove lines whose key occurs in at least ``min_documents`` documents, except from the one with the largest id.

        Rewrites ``text`` and adds or overwrites ``n_lines`` and ``n_dropped``; other columns are preserved. Lines are
        split on line feeds only. A null or empty text counts as one empty line and is returned as an empty string.
        Texts are never truncated, and empty input produces empty output.

        An index of up to ``max_mapped_bytes`` is memory-mapped on every executor, which avoids shuffling documents.
        A larger index stays distributed and line hashes are shuffled to its shards. Both give the same result.
        """
        if min_documents < 2:
            raise ValueError("a repeated line is in at least two documents")
        doc_id = F.col("doc_id").cast("long")
        if (self.stored.agg(F.sum("bytes")).first()[0] or 0) <= max_mapped_bytes:
            mapped = MappedShards.distribute(self.stored)
            clean = partial(
                _clean_by_index_lookup,
                mapped,
                self.shards,
                self.min_length,
                min_documents,
            )
            return with_computed_columns(docs, clean, _CLEANED, "text", doc_id)

        to_drop = self._probe_remotely(docs, min_documents)
        joined = docs.join(to_drop, docs["doc_id"] == to_drop["asker"], "left")
        clean = partial(_clean_by_fingerprints, self.min_length)
        return with_computed_columns(
            joined, clean, _CLEANED, "text", to_drop["lost"]
        ).drop(to_drop["asker"], to_drop["lost"])

    def _probe_remotely(self, docs: DataFrame, min_documents: int) -> DataFrame:
        """Return the line fingerprints to drop per document. Shards with hot keys are replicated to mitigate skew."""
        load = (F.col("hits") + self.misses / self.shards) / (
            PROBES_PER_SLOT * self.shard_keys
        )
        shards = self.stored.withColumn("copies", F.ceil(load))
        replicas = shards.select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
            "content",
        )
        probes = _distinct_keys(docs, self.min_length).withColumn(
            "shard", F.pmod("key", F.lit(self.shards))
        )
        probes = probes.join(
            broadcast_if_small(materialize(shards.select("shard", "copies"))), "shard"
        )
        probes = probes.select(
            "shard",
            F.pmod(F.xxhash64("doc_id", "key"), "copies").alias("copy"),
            *_KEYS.names,
        )

        def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
            arrays = deserialize(shard["content"][0].as_py())[1]
            drop_mask = _probe(
                arrays,
                min_documents,
                *[probe_rows[name].to_numpy() for name in _KEYS.names],
            )
            return probe_rows.select(_KEYS.names).filter(drop_mask)

        cogrouped = probes.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        to_drop = map_tables(cogrouped, probe_shard, _KEYS)
        return to_drop.groupBy(F.col("doc_id").alias("asker")).agg(
            F.collect_set("fingerprint").alias("lost")
        )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``docs`` with repeated lines removed from ``text`` and all other columns unchanged."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = LineIndex.build(docs, min_length).drop_repeats(rows, min_documents)
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


class _Lines:
    """Texts split into lines. Each line in ``long_enough`` has a ``key``, a ``fingerprint`` and a row index in ``rows``."""

    def __init__(self, texts: Sequence[bytes], min_length: int):
        self._lines = [text.split(b"\n") for text in texts]
        self._offsets = lengths_to_offsets([len(lines) for lines in self._lines])
        keys = (line.strip().lower() for lines in self._lines for line in lines)
        digests = {
            line_index: xxh3_128_digest(key)
            for line_index, key in enumerate(keys)
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        }
        self.long_enough = np.fromiter(digests, np.int64)
        self.key, self.fingerprint = (
            np.frombuffer(b"".join(digests.values()), "<i8").reshape(-1, 2).T
        )
        self.rows = list_parent_indices(self._offsets)[self.long_enough]

    def without(self, drop_mask: np.ndarray) -> dict:
        keep_mask = np.ones(self._offsets[-1], bool)
        keep_mask[self.long_enough[drop_mask]] = False
        bounds = pairwise(self._offsets.tolist())
        texts = [
            b"\n".join(compress(lines, keep_mask[a:b]))
            for lines, (a, b) in zip(self._lines, bounds, strict=True)
        ]
        return {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_lines": np.diff(self._offsets),
            "n_dropped": count_per_list(~keep_mask, self._offsets),
        }


def _distinct_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the distinct hashed line keys of each row."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            lines = _Lines(to_utf8_bytes(rows["text"]), min_length)
            order = np.lexsort([lines.fingerprint, lines.rows])
            distinct = order[
                run_starts(lines.rows[order]) | run_starts(lines.fingerprint[order])
            ]
            doc_ids = rows["doc_id"].to_numpy()[lines.rows[distinct]]
            yield {
                "doc_id": doc_ids,
                "key": lines.key[distinct],
                "fingerprint": lines.fingerprint[distinct],
            }

    return map_batches(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        ).dropna(),
        hash_lines,
        _KEYS,
    )


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    entries = pa.concat_batches(list(batches))
    shard_id = entries["shard"][0].as_py()
    doc_counts = entries["documents"].to_numpy()
    hash_halves = [
        entries[name].to_numpy().view(np.uint64) for name in ("key", "fingerprint")
    ]
    perfect_hash = PerfectHash.over(*hash_halves)
    slot_order = np.argsort(perfect_hash.slots(*hash_halves))
    content = serialize(
        shard_id,
        **perfect_hash.bits._asdict(),
        levels=perfect_hash.levels,
        fingerprint=entries["fingerprint"].take(slot_order),
        documents=doc_counts[slot_order].astype(np.min_scalar_type(doc_counts.max())),
        keeper=entries["keeper"].take(slot_order),
    )
    yield {
        "shard": [shard_id],
        "bytes": [len(content)],
        "hits": [doc_counts.sum()],
        "content": [content],
    }


def _probe(
    shard: Arrays,
    min_documents: int,
    doc_ids: np.ndarray,
    keys: np.ndarray,
    fingerprints: np.ndarray,
):
    """Return a boolean mask of the lines to drop from their documents."""
    arrays = {name: array.to_numpy() for name, array in shard.items()}
    perfect_hash = PerfectHash(
        RankBitVector(arrays["words"], arrays["ones_before"]), arrays["levels"]
    )
    slots = perfect_hash.slots(keys.view(np.uint64), fingerprints.view(np.uint64))
    is_indexed = (slots >= 0) & (arrays["fingerprint"][slots] == fingerprints)
    return (
        is_indexed
        & (arrays["documents"][slots] >= min_documents)
        & (arrays["keeper"][slots] != doc_ids)
    )


def _clean_by_index_lookup(
    mapped: MappedShards,
    shards: int,
    min_length: int,
    min_documents: int,
    texts: Sequence[bytes],
    doc_ids: pa.Array,
) -> dict:
    lines = _Lines(texts, min_length)
    shards_by_id = mapped.open()
    probes = doc_ids.fill_null(0).to_numpy()[lines.rows], lines.key, lines.fingerprint
    shard_ids = lines.key % shards
    drop_mask = np.zeros(len(lines.key), bool)
    order = np.argsort(shard_ids)
    for start, end in pairwise(run_offsets(run_starts(shard_ids[order]))):
        indices = order[start:end]
        if shard := shards_by_id.get(shard_ids[indices[0]]):
            drop_mask[indices] = _probe(
                shard, min_documents, *[values[indices] for values in probes]
            )
    return lines.without(
        drop_mask & doc_ids.is_valid().to_numpy(zero_copy_only=False)[lines.rows]
    )


def _clean_by_fingerprints(
    min_length: int, texts: Sequence[bytes], lost: pa.Array
) -> dict:
    lines, lost = _Lines(texts, min_length), [
        set(fingerprints or ()) for fingerprints in lost.to_pylist()
    ]
    pairs = zip(lines.rows.tolist(), lines.fingerprint.tolist(), strict=True)
    return lines.without(
        np.array([fingerprint in lost[row] for row, fingerprint in pairs], bool)
    )
