"""Clusters near-duplicate documents by the similarity of their word shingle sets.

Identical sets are matched by fingerprint, and only one representative enters the Chosen Path search. Its candidate
groups are verified against the full sets, then connected components label each document with the smallest id in its
cluster. Only candidate texts are shuffled, unless there are too many candidates to broadcast their ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from clickledger.llm.chosen_paths import ChosenPaths, minhash_tokens
from clickledger.llm.exact_links import ExactSimilarityJoin
from clickledger.llm.tasks import with_computed_columns
from clickledger.llm.words import shingle_sets
from clickledger.operators.graphs import connected_components
from clickledger.operators.joins import broadcast_if_small, salted_join, union_by_name
from clickledger.operators.ranking import first_within
from clickledger.session import materialize

_SKETCHES = pa.schema(
    {"n_shingles": pa.int64(), "fingerprint": pa.string(), "tokens": pa.binary()}
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer words forms a single shingle, and long text is not truncated. Null
    or blank text has no shingles and matches nothing. There are no false positives, and a pair exactly at the
    threshold is found with probability ``recall``. ``leaf_size`` and ``tile_documents`` control task size.

    Rows that share an id are one document, which can match through any of their texts. Rows with a null id match
    nothing and are kept. Empty input gives empty output.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 64
    tile_documents: int = 4096
    seed: int = 0

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the
        row's own id. Other columns of ``docs`` are ignored.
        """
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        sketches = materialize(
            with_computed_columns(texts, self._sketch, _SKETCHES, "text").drop("text")
        )
        valid_sketches = sketches.dropna()
        aggregates = (
            F.min("doc_id").alias("partner"),
            F.count("*").alias("rows"),
            F.any_value("tokens").alias("tokens"),
        )
        distinct_sets = materialize(
            valid_sketches.groupBy("fingerprint").agg(*aggregates)
        )
        duplicates = salted_join(
            valid_sketches.select("doc_id", "fingerprint"),
            distinct_sets.filter("rows > 1").drop("tokens"),
            "fingerprint",
        )

        search = ChosenPaths(
            float(self.threshold), self.recall, self.leaf_size, self.seed
        )
        candidates = search.candidate_groups(
            distinct_sets.select(F.col("partner").alias("doc_id"), "tokens")
        )
        exact_join = ExactSimilarityJoin(
            Fraction(self.threshold).limit_denominator(),
            self.shingle_words,
            self.tile_documents,
        )
        edges = union_by_name(
            [
                duplicates.select("doc_id", "partner"),
                exact_join.within(candidates, texts),
            ]
        )

        labels = connected_components(edges, "doc_id", "partner").withColumnRenamed(
            "node", "doc_id"
        )
        return sketches.join(labels, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping all columns of the document with the smallest id in each cluster.

        If several rows share that id, keep the one whose text sorts first in code point order.
        """
        id_counts = (
            self.components(docs)
            .dropna(subset="doc_id")
            .groupBy("doc_id", "kept")
            .count()
        )
        affected_ids = materialize(
            id_counts.filter(~F.col("kept") | (F.col("count") > 1)).select(
                "doc_id", "kept"
            )
        )
        deduped = docs.join(
            broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
        )
        repeated_ids = affected_ids.filter("kept").select("doc_id")
        if not repeated_ids.isEmpty():
            rows = docs.join(repeated_ids, "doc_id", "left_semi").select(
                "doc_id", "text", F.struct("*").alias("row")
            )
            deduped = deduped.unionByName(
                first_within(rows, ["doc_id"], [F.asc_nulls_last("text")]).select(
                    "row.*"
                )
            )
        return deduped.to(docs.schema)

    def _sketch(self, texts: Sequence[bytes]) -> dict:
        doc_shingles = shingle_sets(texts, self.shingle_words)
        tokens = iter(
            minhash_tokens([shingles for shingles in doc_shingles if len(shingles)])
        )
        return {
            "n_shingles": [len(shingles) for shingles in doc_shingles],
            "fingerprint": [xxh3_128_hexdigest(shingles) for shingles in doc_shingles],
            "tokens": [
                next(tokens).tobytes() if len(shingles) else None
                for shingles in doc_shingles
            ],
        }
