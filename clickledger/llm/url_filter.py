"""Allow or block URLs by host and path, using rule lists too large to fit in task memory.

Rules are stored as sorted arrays of 64-bit xxHash digests alongside their full strings. Executors memory-map these
files, binary-search a batch of digests at a time, and verify each hit against its string, so hash collisions never
affect a verdict. Pages are scanned once and never shuffled, so skew by host adds no cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickledger.llm.arrays import concat_ranges
from clickledger.llm.mapped import Arrays, MappedShards, serialize
from clickledger.llm.tasks import to_utf8_bytes, map_groups, with_computed_columns
from clickledger.llm.words import ascii_lower
from clickledger.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class UrlRules:
    """A sharded index with one entry per rule, plus one per host listing the path lengths of its rules."""

    stored: MappedShards
    shards: int
    longest_host: int
    digest_mask: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        shard_bytes: int = 32 << 20,
        max_bytes: int = 16 << 30,
        digest_bits: int = 64,
    ) -> Self:
        """Build the index from the ``host``, ``path`` and ``verdict`` ('allow' or 'block') columns.

        A rule matches its host and all subdomains if its path is a prefix of the URL's. A null or empty path matches
        any path. Rules with no host, a path without a leading slash or an unknown verdict are ignored. Conflicting
        duplicates resolve to 'block'. Every executor stores the index on disk, up to ``max_bytes``.
        """
        host = ascii_lower(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        is_well_formed = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
        valid_rules = rules.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
        rule_entry = _entry(
            F.concat(host, path), F.col("verdict") == BLOCK, F.lit(None)
        )
        exploded = valid_rules.select(
            F.inline(
                F.array(rule_entry, _entry(host, F.lit(None), F.octet_length(path)))
            )
        )
        lengths = F.sort_array(F.collect_set("path_length"), asc=False).alias(
            "path_lengths"
        )
        entries = materialize(
            exploded.groupBy("key").agg(F.max("blocks").alias("blocks"), lengths)
        )

        index_bytes, longest_host = entries.agg(
            F.zeroifnull(F.sum(F.length("key") + 24)),
            F.max(F.when(F.size("path_lengths") > 0, F.length("key"))),
        ).first()
        if index_bytes > max_bytes:
            raise ValueError(
                f"the rules need {index_bytes} bytes on every executor, but max_bytes is {max_bytes}"
            )
        n_shards = index_bytes // shard_bytes + 1
        mask = -1 << 64 - digest_bits
        entries = entries.withColumn("digest", F.xxhash64("key").bitwiseAND(mask))
        entries = entries.withColumn("shard", F.pmod("digest", F.lit(n_shards)))
        shards = map_groups(
            entries,
            ["shard"],
            ["digest"],
            _serialize_sorted_shard,
            pa.schema({"content": pa.binary()}),
        )
        return cls(MappedShards.distribute(shards), n_shards, longest_host or 0, mask)

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = ALLOW
    ) -> DataFrame:
        """Match each URL against the rules, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

        The host runs from the first '://' to '/', '?' or '#' and is ASCII-lowercased. The path runs from there to
        '?' or '#'. Both are empty for a null URL or one without '://'. The longest matching rule applies, with ties
        broken by the longer host. If none matches, ``rule`` is null and the verdict is ``default``. URLs may have
        any length. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
        """
        host, path = (
            F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH, group), F.lit(""))
            for group in (1, 2)
        )
        parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
        schema = pa.schema({"rule": pa.string(), "verdict": pa.string()})
        return with_computed_columns(
            parsed, self._match, schema, "path", "host"
        ).fillna({"verdict": default})

    def _match(self, paths: Sequence[bytes], hosts: pa.Array) -> dict:
        shards, hosts = self.stored.open(), to_utf8_bytes(hosts)
        domains = {host: self._domains(host) for host in set(hosts)}
        path_lengths = self._probe(
            shards,
            {domain for suffixes in domains.values() for domain in suffixes},
            "path_lengths",
        )
        candidates = [
            [
                domain + path[:n]
                for domain in domains[host]
                for n in path_lengths.get(domain, ())
                if n <= len(path)
            ]
            for host, path in zip(hosts, paths, strict=True)
        ]
        is_blocked = self._probe(
            shards, {key for keys in candidates for key in keys}, "blocks"
        )
        rules = [
            max(filter(is_blocked.__contains__, keys), key=_char_length, default=None)
            for keys in candidates
        ]
        return {
            "rule": rules,
            "verdict": [
                rule and (BLOCK if is_blocked[rule] else ALLOW) for rule in rules
            ],
        }

    def _domains(self, host: bytes) -> list[bytes]:
        """Return the host and its parent domains, longest first, skipping any longer than the longest rule host."""
        labels = host[-self.longest_host - 1 :].split(b".")
        return [
            b".".join(labels[start:])
            for start in range(len(host) > self.longest_host, len(labels))
        ]

    def _probe(self, shards: dict[int, Arrays], keys: set[bytes], column: str) -> dict:
        """Look up ``keys`` in the index and map each key found to its ``column`` value."""
        keys, matches = list(keys), {}
        digests = np.array(
            [xxh64_intdigest(key, _SPARK_HASH_SEED) for key in keys], np.uint64
        )
        digests, keys = digests.view(np.int64) & self.digest_mask, pa.array(
            keys, pa.binary()
        )
        shard_ids = digests % self.shards
        for shard_id in shards.keys() & set(shard_ids.tolist()):
            arrays, key_indices = shards[shard_id], np.flatnonzero(
                shard_ids == shard_id
            )
            shard_digests = arrays["digest"].to_numpy()
            start, end = (
                np.searchsorted(shard_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            probe_keys = keys.take(np.repeat(key_indices, end - start))
            slots = concat_ranges(start, end - start)
            is_match = pc.equal(probe_keys, arrays["key"].take(slots))
            values = arrays[column].take(slots).filter(is_match)
            matches.update(
                zip(
                    probe_keys.filter(is_match).to_pylist(),
                    values.to_pylist(),
                    strict=True,
                )
            )
        return matches


def _char_length(rule: bytes) -> int:
    return len(rule.decode())


def _entry(key: Column, is_blocked: Column, path_length: Column) -> Column:
    return F.struct(
        key.cast("binary").alias("key"),
        is_blocked.alias("blocks"),
        path_length.alias("path_length"),
    )


def _serialize_sorted_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    entries = pa.concat_batches(list(batches))
    arrays = {
        name: entries[name] for name in ("digest", "key", "blocks", "path_lengths")
    }
    yield {"content": [serialize(entries["shard"][0].as_py(), **arrays)]}
