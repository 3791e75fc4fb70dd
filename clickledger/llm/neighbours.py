"""Maximum inner product search using binary quantization, with one bit per rotated dimension.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (2024). Each
vector is mean-centred, randomly rotated and reduced to its sign bits. Together with three scalars, these bits give an
unbiased estimate of any inner product and an error bound. A vector is rescored exactly only if that bound shows it
could be in the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import run_starts
from clickledger.llm.tasks import to_utf8_bytes, map_batches, map_tables
from clickledger.operators.ranking import top_within
from clickledger.session import materialize

QUERY_BITS = 4

_SCALARS = ("scale", "spread", "shift")
_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64()}
    | dict.fromkeys(["score", "estimate", "error_bound"], pa.float64())
)


class Codes(NamedTuple):
    """Binary codes. Column ``i`` of ``words`` packs the sign bits of vector ``i``, and ``ones[i]`` is its popcount."""

    words: np.ndarray
    ones: np.ndarray
    scale: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, codes: list[bytes], *scalars: np.ndarray) -> Self:
        words = (
            np.frombuffer(b"".join(codes), np.uint64).reshape(len(codes), -1).T.copy()
        )
        return cls(
            words, np.bitwise_count(words).sum(axis=0, dtype=np.float64), *scalars
        )


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer. ``rotation`` has shape (dimensions, bits)."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> Self:
        n_bits = math.ceil(max(len(centroid), min_bits) / 64) * 64
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> dict:
        n_bits = self.rotation.shape[1]
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        norms = np.linalg.norm(residuals, axis=1)
        projection = np.abs(rotated).sum(axis=1) / math.sqrt(n_bits)
        cosine = np.divide(
            projection, norms, out=np.ones(len(norms)), where=norms > 0
        ).clip(max=1)
        return {
            "code": [signs.tobytes() for signs in np.packbits(rotated > 0, axis=1)],
            "scale": norms / cosine / math.sqrt(n_bits),
            "spread": norms / cosine * np.sqrt((1 - cosine**2) / (n_bits - 1)),
            "shift": residuals @ self.centre,
        }

    def estimate(
        self, query: np.ndarray, codes: Codes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's estimated inner products with the encoded vectors, and their standard errors.

        The query is quantized to ``QUERY_BITS`` bits per dimension, so this takes one popcount per bit plane.
        """
        rotated = (query - self.centre) @ self.rotation
        low = rotated.min()
        step = np.ptp(rotated) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        dequantized = low + step * levels

        weighted_popcount = np.zeros(len(codes.ones), np.uint32)
        for bit in range(QUERY_BITS):
            plane = np.packbits(levels >> bit & 1).view(np.uint64)
            weighted_popcount += (
                np.bitwise_count(codes.words & plane[:, None]).sum(
                    axis=0, dtype=np.uint32
                )
                << bit
            )
        signed_sum = (
            2 * (low * codes.ones + step * weighted_popcount) - dequantized.sum()
        )
        norm_bound = np.linalg.norm(rotated) + np.linalg.norm(rotated - dequantized)
        return (
            codes.scale * signed_sum + codes.shift + query @ self.centre,
            codes.spread * norm_bound,
        )


@dataclass(frozen=True)
class BitIndex:
    """An index of valid vectors and their binary codes, materialized in the shared folder.

    A row is excluded if its id is null, or its vector is null, empty, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded to the longest. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. The same rules apply to queries. Other columns are ignored, and empty input gives no results.
    """

    rows: DataFrame
    size: int
    quantizer: Quantizer

    @classmethod
    def build(cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> Self:
        """Index ``vec_id`` and ``embedding``. Short vectors are rotated into ``min_bits`` dimensions, for precision."""
        valid_df = _filter_valid_vectors(vectors)
        dimension_stats = (
            valid_df.select(F.posexplode("embedding"))
            .groupBy("pos")
            .agg(F.sum("col"), F.count("*"))
        )
        totals = sorted(dimension_stats.collect()) or [(0, 0.0, 0)]
        n_vectors = totals[0][2]
        quantizer = Quantizer.around(
            np.array([total for _, total, _ in totals]) / max(n_vectors, 1),
            min_bits,
            seed,
        )

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                codes = quantizer.encode(_to_matrix(batch["embedding"], len(totals)))
                yield {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                } | codes

        element_type = (
            pa.float32()
            if dict(valid_df.dtypes)["embedding"] == "array<float>"
            else pa.float64()
        )
        columns = {
            "vec_id": pa.int64(),
            "embedding": pa.list_(element_type),
            "code": pa.binary(),
        }
        encoded_df = map_batches(
            valid_df,
            encode_batches,
            pa.schema(columns | dict.fromkeys(_SCALARS, pa.float64())),
        )
        return cls(materialize(encoded_df), n_vectors, quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int,
        z_score: float = 3.0,
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Find each query's top ``k`` vectors by inner product, excluding its own id and breaking ties by smaller id.

        Returns ``query_id``, ``rank``, ``vec_id``, the exact ``score`` in double precision, and the ``estimate``
        and ``error_bound`` used for pruning. The bound is ``z_score`` standard errors. Query blocks are cross-joined
        with index blocks, each of at most about ``block_bytes``, and each pair emits at most ``k`` rows per query.
        """
        quantizer = self.quantizer
        queries = materialize(_filter_valid_vectors(queries))
        rows_per_block = max(block_bytes // quantizer.centre.nbytes, 1)
        n_query_blocks = queries.count() // rows_per_block + 1
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_index_blocks = max(
            self.size // rows_per_block + 1, math.ceil(parallelism / n_query_blocks)
        )

        def group_by_tile(
            df: DataFrame,
            n_blocks: int,
            stride: int,
            n_other_blocks: int,
            other_stride: int,
        ):
            first_tile = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) * stride
            tiles = F.sequence(
                first_tile,
                first_tile + (n_other_blocks - 1) * other_stride,
                F.lit(other_stride),
            )
            return df.withColumn("tile", F.explode(tiles)).groupBy("tile")

        def search_tile(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_tile(index_rows, query_rows, quantizer, k, z_score), _HITS
            ).combine_chunks()

        index_side = group_by_tile(
            self.rows, n_index_blocks, n_query_blocks, n_query_blocks, 1
        )
        query_side = group_by_tile(
            queries, n_query_blocks, 1, n_index_blocks, n_query_blocks
        )
        hits = map_tables(index_side.cogroup(query_side), search_tile, _HITS)
        top_k = top_within(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        return top_k.select("query_id", "rank", *_HITS.names[1:])


def _search_tile(
    index_rows: pa.Table,
    query_rows: pa.Table,
    quantizer: Quantizer,
    k: int,
    z_score: float,
) -> Iterator[pa.RecordBatch]:
    if not (len(index_rows) and len(query_rows)):
        return
    index_rows, vectors = _deduplicate_by_id(index_rows, len(quantizer.centre))
    query_rows, queries = _deduplicate_by_id(query_rows, len(quantizer.centre))
    ids = index_rows["vec_id"].to_numpy()
    codes = Codes.of(
        to_utf8_bytes(index_rows["code"]),
        *[index_rows[name].to_numpy() for name in _SCALARS]
    )
    for query_id, query in zip(query_rows["vec_id"].to_numpy(), queries, strict=True):
        estimate, std_error = quantizer.estimate(query, codes)
        is_not_self = ids != query_id
        # Score the top estimates exactly to get the pruning threshold that other vectors' upper bounds must reach.
        in_shortlist = is_not_self & (estimate >= _kth_largest(estimate, 2 * k + 1))
        threshold = _kth_largest((vectors[in_shortlist] * query).sum(axis=1), k)
        candidates = np.flatnonzero(
            in_shortlist | is_not_self & (estimate + z_score * std_error >= threshold)
        )
        scores = (vectors[candidates] * query).sum(axis=1)
        order = np.argsort(-scores, kind="stable")[:k]
        top_k = candidates[order]
        hits = [
            np.full(len(top_k), query_id),
            ids[top_k],
            scores[order],
            estimate[top_k],
            z_score * std_error[top_k],
        ]
        yield pa.record_batch(hits, schema=_HITS)


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _deduplicate_by_id(rows: pa.Table, dimension: int) -> tuple[pa.Table, np.ndarray]:
    """Return the rows and their vectors sorted by id, keeping the lexicographically smallest vector per id."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"], dimension)
    order = np.argsort(ids)
    if not run_starts(ids[order]).all():
        order = np.lexsort([*vectors.T[::-1], ids])
        order = order[run_starts(ids[order])]
    return rows.drop_columns("embedding").take(order), vectors[order]
