"""Verifies groups of near-duplicate candidates on their full shingle sets, without enumerating all pairs.

Each group's *consensus* set is built by majority vote over a small random sample of members, and each member is
encoded as its symmetric *difference* from it. At threshold t, a member that lacks m of the n consensus shingles and
adds x has *cost* m + tx. Two members a and b whose differences have o shingles in common match if and only if

    cost(a) + cost(b) <= (1 - t) n + (1 + t) o.

1. The lowest-cost member is the *pivot*. Members that match it on the *allowance* (1 - t) n alone are linked to it,
   which resolves a group of near-identical documents in linear time, regardless of its size.
2. The remaining *outliers* (``is_stray``) need a candidate whose *gain* covers their cost in excess of the allowance.
   Gain is (1 + t) times the number of shingles in a member's difference that any other member shares, minus its cost.
   An independently edited copy has almost no gain, so most outliers and candidates are pruned, also in linear time.
3. Outliers are compared with the remaining candidates in tiles of bounded size. Only the differences are shuffled.

Every step preserves connectivity, and a task emits only links that connect separate components. All quantities are
scaled by the threshold's denominator to keep them exact integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    merge_classes,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from clickledger.llm.tasks import to_utf8_bytes, map_groups, chunk_slices
from clickledger.llm.words import shingle_sets
from clickledger.operators.joins import broadcast_if_small, salted_join, union_by_name
from clickledger.session import materialize

VOTERS = 15
MEMBERS_PER_PART = 128
# Bucket boundaries for the gain levels, measured in shared shingles.
GAIN_LEVELS = 0, 1, 4, 16
# When sizing tiles, a difference with more shingles than this counts as multiple documents.
SHINGLES_PER_SEAT = 128

_DIFFERENCES = pa.schema(
    dict.fromkeys(["group", "doc_id", "cost", "allowance"], pa.int64())
    | {"difference": pa.list_(pa.int64())}
)
_LINKS = pa.schema({"doc_id": pa.int64(), "partner": pa.int64()})


@dataclass(frozen=True)
class ExactSimilarityJoin:
    """Links documents with Jaccard similarity of at least ``threshold``. Tiles hold about ``tile_documents`` per side."""

    threshold: Fraction
    shingle_words: int
    tile_documents: int

    def within(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough verified (``doc_id``, ``partner``) links to span the connected components of each group."""
        members = self.appraised(groups, texts)
        pivot_links = members.filter(~F.col("is_stray")).select(
            "doc_id", F.col("pivot.doc_id").alias("partner")
        )
        tile_keys = ["group", "grid", "row", "column"]
        sort_keys = ["asks", "doc_id"]
        return union_by_name(
            [
                pivot_links,
                map_groups(
                    self.tiles(members),
                    tile_keys,
                    sort_keys,
                    self._compare_tile,
                    _LINKS,
                ),
            ]
        )

    def appraised(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each group member with its ``difference``, ``cost``, ``pivot``, ``gain`` and ``is_stray`` flag."""
        members = self._differences(groups, texts).withColumn(
            "member", F.xxhash64("doc_id", "difference")
        )
        by_shingle = members.withColumn("shingle", F.explode("difference")).groupBy(
            "group", "shingle"
        )
        unshared = by_shingle.agg(
            F.count("*").alias("holders"), F.min("member").alias("member")
        ).filter("holders = 1")
        unshared_counts = unshared.groupBy("group", "member").agg(
            F.count("*").alias("own")
        )
        pivots = members.groupBy("group").agg(
            F.min(F.struct("cost", "doc_id")).alias("pivot")
        )
        derived_columns = {
            "gain": (F.size("difference") - F.zeroifnull("own"))
            * self._per_common_shingle
            - F.col("cost"),
            "is_stray": F.col("cost") + F.col("pivot.cost") > F.col("allowance"),
        }
        joined = salted_join(members, pivots, "group").join(
            unshared_counts, ["group", "member"], "left"
        )
        return materialize(joined.withColumns(derived_columns).drop("member", "own"))

    def tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition outliers across the rows of a tile grid and their candidates across its columns.

        Each gain level has its own grid. An outlier is only assigned to levels whose gain can cover its excess cost.
        """
        gain = F.col("gain")
        excess = F.col("cost") - F.col("allowance")
        is_probe = F.col("asks")
        candidates = members.filter(gain + F.col("pivot.cost") > 0).withColumn(
            "grid", self._level(gain)
        )
        levels = F.sequence(self._level(excess), F.lit(len(GAIN_LEVELS)))
        outliers = members.filter("is_stray").withColumn("grid", F.explode(levels))
        entries = union_by_name(
            [
                candidates.withColumn("asks", F.lit(False)),
                outliers.withColumn("asks", F.lit(True)),
            ]
        )
        weight = (
            F.greatest(F.size("difference") / SHINGLES_PER_SEAT, F.lit(1))
            / self.tile_documents
        )
        grid_sizes = entries.groupBy("group", F.col("grid").alias("measured")).agg(
            F.ceil(F.sum(F.when(is_probe, weight))).alias("height"),
            F.ceil(F.sum(F.when(~is_probe, weight))).alias("width"),
        )
        return (
            salted_join(
                entries,
                grid_sizes.dropna(),
                "group",
                on=F.col("grid") == F.col("measured"),
            )
            .withColumn(
                "row",
                F.explode(
                    F.when(is_probe, _hashed_partition_id("height")).otherwise(
                        _all_partition_ids("height")
                    )
                ),
            )
            .withColumn(
                "column",
                F.explode(
                    F.when(is_probe, _all_partition_ids("width")).otherwise(
                        _hashed_partition_id("width")
                    )
                ),
            )
            .drop("pivot", "gain", "measured", "height", "width")
        )

    @property
    def _per_common_shingle(self) -> int:
        return self.threshold.denominator + self.threshold.numerator

    def _level(self, amount: Column) -> Column:
        return sum(
            (amount > bound * self._per_common_shingle).cast("int")
            for bound in GAIN_LEVELS
        )

    def _differences(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Diff members against the consensus. Large groups are split, with voters replicated so all parts agree on it."""
        bucket = F.pmod(F.hash("doc_id"), F.lit(VOTERS))
        sample_key = F.xxhash64("doc_id")
        voters = F.array(
            *[
                F.min_by("doc_id", F.when(bucket == i, sample_key))
                for i in range(VOTERS)
            ]
        )
        plans = groups.groupBy("group").agg(
            voters.alias("voters"), F.ceil(F.count("*") / MEMBERS_PER_PART).alias("n")
        )
        is_voter = (
            F.array_contains("voters", F.col("doc_id"))
            .eqNullSafe(True)
            .alias("is_voter")
        )
        members = materialize(
            salted_join(groups, plans, "group").select("group", "doc_id", "n", is_voter)
        )
        rows = (
            texts.join(broadcast_if_small(members), "doc_id")
            .withColumn(
                "part",
                F.explode(
                    F.when(F.col("is_voter"), _all_partition_ids("n")).otherwise(
                        _hashed_partition_id("n")
                    )
                ),
            )
            .withColumn("is_home", F.col("part") == _hashed_partition_id("n")[0])
        )
        voters_first = [~F.col("is_voter"), "doc_id", "text"]
        return materialize(
            map_groups(
                rows, ["group", "part"], voters_first, self._compare_part, _DIFFERENCES
            )
        )

    def _compare_part(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = _deduplicate_sorted_batches(batches)
        head = next(chunks)
        while (
            head["is_voter"][-1].as_py()
            and (next_chunk := next(chunks, None)) is not None
        ):
            head = pa.concat_batches([head, next_chunk])
        voter_sets = shingle_sets(
            to_utf8_bytes(head["text"].filter(head["is_voter"])), self.shingle_words
        )
        shingles, counts = np.unique(np.concatenate(voter_sets), return_counts=True)
        consensus, (numerator, denominator) = (
            shingles[2 * counts > len(voter_sets)],
            self.threshold.as_integer_ratio(),
        )

        for rows in chain([head], chunks):
            sets = shingle_sets(to_utf8_bytes(rows["text"]), self.shingle_words)
            indices = [
                row
                for row, is_home in enumerate(rows["is_home"].to_pylist())
                if is_home and len(sets[row])
            ]
            differences = [
                np.setxor1d(sets[row], consensus, assume_unique=True).view(np.int64)
                for row in indices
            ]
            diff_sizes = np.array(
                [len(difference) for difference in differences], np.int64
            )
            n_added = (
                diff_sizes
                + np.array([len(sets[row]) for row in indices], np.int64)
                - len(consensus)
            ) // 2
            yield {
                name: rows[name].to_numpy()[indices] for name in ("group", "doc_id")
            } | {
                "cost": (diff_sizes - n_added) * denominator + n_added * numerator,
                "allowance": np.full(
                    len(indices), len(consensus) * (denominator - numerator)
                ),
                "difference": differences,
            }

    def _compare_tile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Link each outlier to matching candidates, counting overlaps with an inverted index of their differences."""
        tile = pa.concat_batches(list(batches))
        doc_ids, costs, allowances = (
            tile[name].to_numpy() for name in ("doc_id", "cost", "allowance")
        )
        shingles, offsets = tile["difference"].flatten().to_numpy(), lengths_to_offsets(
            tile["difference"].value_lengths()
        )
        differences = np.split(shingles, offsets[1:-1])
        n_candidates = tile["asks"].false_count
        order = np.argsort(shingles[: offsets[n_candidates]])
        shingles, postings = shingles[order], list_parent_indices(offsets)[order]

        labels, links = np.arange(len(tile)), []
        merge_classes(
            labels, np.flatnonzero(~tile["is_stray"].to_numpy(zero_copy_only=False))
        )
        for outlier in range(n_candidates, len(tile)):
            starts, ends = (
                np.searchsorted(shingles, differences[outlier], side)
                for side in ("left", "right")
            )
            overlaps = np.bincount(
                postings[concat_ranges(starts, ends - starts)], minlength=n_candidates
            )
            limits = allowances[outlier] + self._per_common_shingle * overlaps
            matches = np.flatnonzero(costs[:n_candidates] + costs[outlier] <= limits)
            matches = matches[np.unique(labels[matches], return_index=True)[1]]
            links += [(outlier, candidate) for candidate in matches]
            merge_classes(labels, matches)
        edges = doc_ids[np.array(links, np.int64).reshape(-1, 2)]
        yield dict(zip(_LINKS.names, edges[edges[:, 0] != edges[:, 1]].T, strict=True))


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted rows in chunks, dropping consecutive duplicates on ``doc_id`` and ``text``."""
    keys = [None]
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        keys = [
            keys[-1],
            *zip(rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"]), strict=True),
        ]
        yield rows.filter([key != prev_key for prev_key, key in pairwise(keys)])


def _all_partition_ids(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _hashed_partition_id(count_column: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id"), count_column))
