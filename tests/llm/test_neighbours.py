"""Test the one-bit quantized index against exact nearest neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm.neighbours import BitIndex, Codes, Quantizer
from clickledger.llm.queries import nearest_neighbours
from tests.llm.corpus import sample_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(rows, every, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_idx in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        yield from (((ids[query_idx], ids[idx]), scores[idx]) for idx in top_k)


def assert_recall(actual, expected, min_recall):
    actual = {(row.query_id, row.vec_id): row.score for row in actual.collect()}
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= min_recall * len(
        expected
    )
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in matched_pairs
    )


def test_recall_on_sample_data(spark, sample):
    expected = dict(
        exact_neighbours(
            sample_rows("embeddings", "vec_id", "embedding"), every=20, k=20
        )
    )
    assert_recall(nearest_neighbours(spark, sample), expected, 0.99)


def test_recall_across_blocks_of_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8, 24))[rng.integers(8, size=1500)] + rng.normal(
        2, 0.5, (1500, 24)
    )
    rows = list(enumerate((points * rng.lognormal(0, 0.3, (1500, 1))).tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 3 = 0"), 5, block_bytes=300 * 24 * 8
    )
    assert_recall(neighbours_df, dict(exact_neighbours(rows, every=3, k=5)), 0.99)


def test_estimates_are_unbiased_with_valid_error_bounds_that_prune_most_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(1, 1, (4000, 64))
    quantizer = Quantizer.around(vectors.mean(axis=0), min_bits=256, seed=0)
    codes = Codes.of(*quantizer.encode(vectors).values())
    for query in rng.normal(1, 1, (5, 64)):
        (estimates, errors), exact_scores = (
            quantizer.estimate(query, codes),
            vectors @ query,
        )
        z_scores = (estimates - exact_scores) / errors
        assert abs(z_scores.mean()) < 0.1 and 0.6 < z_scores.std() < 1.1
        assert (np.abs(z_scores) > 3).mean() < 0.005
        assert (estimates + 3 * errors >= np.sort(exact_scores)[-20]).mean() < 0.1


def test_search_handles_ties_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (-1, [-3.0]),
        (None, [9.0, 9.0]),
        (5, [9.0, 9.0]),
    ]
    rows += [(vec_id, [1.0, 1.0]) for vec_id in (7, 6, 5)] + list(
        enumerate(invalid_vectors, 100)
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["score", "tile", "pos"], F.lit("mine"))
    )
    neighbours_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 100"), 9
    )
    expected = [(0, 1, 5, 3.0), (0, 2, 6, 3.0), (0, 3, 7, 3.0), (0, 4, -1, -3.0)]
    assert (
        collect_sorted_rows(neighbours_df, "query_id", "rank", "vec_id", "score")
        == expected
    )


def test_search_returns_smallest_ids_for_identical_vectors(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)], SCHEMA
    )
    neighbours_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), 3
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert BitIndex.build(vectors_df).search(vectors_df, 3).collect() == []
