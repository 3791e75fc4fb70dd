"""Generates candidate groups for a set similarity join by recursively partitioning on MinHash tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node samples its
own token positions and partitions its sets by the tokens at those positions. This is repeated for several branches,
so two similar sets are expected to share more than one child. Each level, across all trees, costs one aggregation and
one salted join on narrow rows; only small nodes are ever collected into a single task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import merge_classes, mix64, lengths_to_offsets
from clickledger.llm.tasks import to_utf8_bytes, map_groups
from clickledger.operators.joins import salted_join, union_by_name
from clickledger.session import materialize

TOKENS = 128
TOKENS_PER_STEP = 3
# The recall target holds for pairs that must share a node down to this depth. Nearly all are resolved at depth 1.
PLANNED_DEPTH = 4

_MULTIPLIERS = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1


def minhash_tokens(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature of ``TOKENS`` 16-bit tokens for each non-empty set of 64-bit hashes."""
    hashes = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
    starts = lengths_to_offsets([len(items) for items in sets])[:-1]
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    return mix64(min_hashes.astype(np.uint64)).astype("<u2")


@dataclass(frozen=True)
class ChosenPaths:
    """Candidate search that groups two sets of Jaccard similarity ``threshold`` with probability ``recall``.

    The false negative rate is far lower for more similar pairs. Nodes of up to ``leaf_size`` sets are compared pairwise.
    """

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold lies in (0, 1] and recall in (0, 1)")

    @cached_property
    def branches(self) -> int:
        """Branching factor at which a pair at the threshold is expected to share 1.5 child nodes."""
        return math.ceil(1.5 / self.threshold**TOKENS_PER_STEP)

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens to keep a pair. This filter uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees for the target recall, from the extinction probability of a pair's shared paths."""
        collision_prob = (np.arange(TOKENS + 1) / TOKENS) ** TOKENS_PER_STEP
        miss_prob = np.zeros(TOKENS + 1)
        for _ in range(PLANNED_DEPTH):
            miss_prob = (
                1 - collision_prob + collision_prob * miss_prob
            ) ** self.branches
        miss_prob[: self.least_agreement] = 1
        if self._agreement_chances[miss_prob == 1].sum() >= 1 - self.recall:
            raise ValueError(
                f"{TOKENS} tokens cannot reach this recall at so low a threshold"
            )
        return next(
            n_trees
            for n_trees in count(1)
            if self._agreement_chances @ miss_prob**n_trees <= 1 - self.recall
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return np.array(
            [
                math.comb(TOKENS, n) * p_match**n * p_mismatch ** (TOKENS - n)
                for n in range(TOKENS + 1)
            ]
        )

    def candidate_groups(self, sketches: DataFrame) -> DataFrame:
        """Assign ``doc_id`` and ``tokens`` rows to overlapping candidate groups so that similar sets share a group.

        Returns ``group`` and ``doc_id``. Each leaf is labeled with its minimum id, then relabeled with the minimum
        group id of that document. This deduplicates candidates found by several trees without merging transitively.
        """
        leaves = self._leaves(sketches).withColumnRenamed("smallest", "group")
        is_small = F.col("size") <= self.leaf_size
        small_leaves = (
            leaves.filter(is_small)
            .select("group", "doc_id")
            .distinct()
            .join(sketches, "doc_id")
        )
        schema = pa.schema({"group": pa.int64(), "doc_id": pa.int64()})
        matches = map_groups(
            small_leaves, ["group"], ["doc_id"], self._compare_all, schema
        )
        members = materialize(
            union_by_name(
                [matches, leaves.filter(~is_small).select("group", "doc_id")]
            ).distinct()
        )
        min_groups = (
            members.groupBy("doc_id")
            .agg(F.min("group").alias("home"))
            .withColumnRenamed("doc_id", "group")
        )
        relabeled = salted_join(members, min_groups, "group").select(
            F.col("home").alias("group"), "doc_id"
        )
        return materialize(relabeled.distinct())

    def _leaves(self, sketches: DataFrame) -> DataFrame:
        """Return the members of leaves: nodes that are small, or so uniform they retain over half their parent's sets."""
        roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(self.trees)))
        members = sketches.select(
            "doc_id", "tokens", roots.alias("node"), F.lit(1 << 62).alias("size")
        )
        is_leaf = (F.col("size") <= self.leaf_size) | (
            F.col("size") * 2 > F.col("parent_size")
        )
        leaves = []
        while True:
            children = self._branch(members)
            node_stats = children.groupBy("node").agg(
                F.count("*").alias("size"), F.min("doc_id").alias("smallest")
            )
            assigned = materialize(
                salted_join(children, node_stats.filter("size > 1"), "node")
            )
            leaves.append(assigned.filter(is_leaf))
            if assigned.filter(~is_leaf).isEmpty():
                return union_by_name(leaves)
            members = materialize(
                assigned.filter(~is_leaf)
                .select("doc_id", "node", "size")
                .join(sketches, "doc_id")
            )

    def _branch(self, members: DataFrame) -> DataFrame:
        branched = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), F.lit(self.branches)))
        )
        path = F.xxhash64(F.lit(self.seed), "node", "branch")
        positions = [
            F.pmod(F.xxhash64(path, F.lit(step)), F.lit(TOKENS))
            for step in range(TOKENS_PER_STEP)
        ]
        sampled = [
            F.substring("tokens", position.cast("int") * 2 + 1, F.lit(2))
            for position in positions
        ]
        return branched.select(
            "doc_id",
            F.xxhash64(path, *sampled).alias("node"),
            F.col("size").alias("parent_size"),
        )

    def _compare_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Compare all signatures pairwise and regroup the sets into connected components of matching pairs."""
        members = pa.concat_batches(list(batches))
        tokens = np.frombuffer(
            b"".join(to_utf8_bytes(members["tokens"])), "<u2"
        ).reshape(-1, TOKENS)
        labels = np.arange(len(tokens))
        for row in range(1, len(tokens)):
            match_counts = (tokens[: row + 1] == tokens[row]).sum(axis=1)
            merge_classes(labels, np.flatnonzero(match_counts >= self.least_agreement))
        doc_ids = members["doc_id"].to_numpy()
        has_match = np.bincount(labels)[labels] > 1
        yield {"group": doc_ids[labels[has_match]], "doc_id": doc_ids[has_match]}
