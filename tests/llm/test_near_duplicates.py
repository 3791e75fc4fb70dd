"""Test near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from fractions import Fraction

import numpy as np
import pytest

from clickledger.llm.chosen_paths import ChosenPaths, minhash_tokens
from clickledger.llm.exact_links import ExactSimilarityJoin
from clickledger.llm.near_duplicates import NearDuplicateDetector
from clickledger.llm.queries import near_duplicate_groups
from tests.brute_force import components
from tests.llm.brute_force import near_duplicate_components
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose, sample_rows
from tests.support import assert_same_rows, collect_sorted_rows

STRICT_THRESHOLD = Fraction(85, 100)


def assign_single_group(docs_df):
    return docs_df.selectExpr("0L AS group", "doc_id")


def test_groups_match_brute_force_on_sample_data(spark, sample):
    expected = near_duplicate_components(
        sample_rows("documents", "doc_id", "text"), STRICT_THRESHOLD
    )
    assert_same_rows(near_duplicate_groups(spark, sample).collect(), expected)


def test_handles_clusters_chains_and_threshold_boundaries_with_small_leaves_and_tiles(
    documents, as_on_a_cluster
):
    rng = random.Random(1)
    original = prose(rng, 150)
    boilerplate = prose(rng, 60)
    chain = [prose(rng, 120)]
    edited_copies = [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)
    ]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Each text has 100 shingles; the truncated versions retain 85 and 84, respectively.
    at_threshold = prose(rng, 104).split()
    below_threshold = prose(rng, 104).split()
    texts = [
        *edited_copies,
        *chain,
        *[apply_random_edits(rng, text, 1) for text in edited_copies[:60]],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ]
    texts += [f"{boilerplate} {prose(rng, 25)}" for _ in range(80)] + [
        "Two  WORDS",
        "two\nwords",
        "two",
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -100))
    result_df = NearDuplicateDetector(
        STRICT_THRESHOLD, leaf_size=8, tile_documents=40
    ).components(documents(rows, "tokens", "component"))
    assert_same_rows(
        result_df.collect(), near_duplicate_components(rows, STRICT_THRESHOLD)
    )


def test_skips_pairwise_comparison_of_independently_edited_copies(documents):
    rng = random.Random(4)
    original = prose(rng, 100).split()
    edited_copies = [
        [f"own{i}" if rng.random() < 0.03 else word for word in original]
        for i in range(2000)
    ]
    derived_copy = [
        *max(edited_copies, key=lambda words: " ".join(words).count("own")),
        "end",
    ]
    docs_df = documents(
        list(enumerate(map(" ".join, [original, *edited_copies, derived_copy])))
    )
    similarity_join = ExactSimilarityJoin(
        STRICT_THRESHOLD, shingle_words=5, tile_documents=50
    )
    members_df = similarity_join.appraised(
        assign_single_group(docs_df), docs_df.union(docs_df)
    )
    assert members_df.filter("is_stray").count() > 1000
    assert (
        similarity_join.tiles(members_df)
        .filter("NOT asks")
        .select("doc_id")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), STRICT_THRESHOLD])
def test_similarity_join_matches_brute_force_without_original_document(
    documents, threshold
):
    rng = random.Random(5)
    original = prose(rng, 100)
    edit_range = (1, 3) if threshold == STRICT_THRESHOLD else (4, 9)
    rows = list(
        enumerate(
            [
                apply_random_edits(rng, original, rng.randint(*edit_range))
                for _ in range(200)
            ]
            + ["", prose(rng, 9)]
        )
    )
    docs_df = documents(rows)
    edges_df = ExactSimilarityJoin(
        threshold, shingle_words=5, tile_documents=60
    ).within(assign_single_group(docs_df), docs_df)
    component_ids = components(edges_df.collect())
    expected = [
        component for _, _, component, _ in near_duplicate_components(rows, threshold)
    ]
    assert [component_ids.get(doc_id, doc_id) for doc_id, _ in rows] == expected
    assert 10 < len(set(expected)) < 190


def test_drop_keeps_one_row_per_group_and_preserves_columns(documents):
    rng = random.Random(2)
    long_text = prose(rng, 120_000)
    short_text = prose(rng, 30)
    retained_rows = [
        (1, long_text),
        (3, short_text),
        (5, None),
        (6, None),
        (7, "a"),
        (None, short_text),
        (9, f"{long_text[:9999]} {short_text}"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(rng, long_text, 50)),
        (3, short_text),
        (4, short_text),
        (7, "b"),
        (8, "b"),
    ]
    result_df = NearDuplicateDetector().drop(
        documents(duplicate_rows + retained_rows, "kept", "row")
    )
    assert_same_rows(
        result_df.collect(), [(*row, "mine", "mine") for row in retained_rows]
    )


def test_chosen_paths_meets_target_recall_for_pairs_at_threshold(spark):
    shingles = np.random.default_rng(3).integers(
        2**63, size=(1500, 100), dtype=np.uint64
    )
    tokens = minhash_tokens(
        [doc_shingles for pair in shingles for doc_shingles in (pair[:90], pair[10:])]
    )
    sketches_df = spark.createDataFrame(
        [(doc_id, row.tobytes()) for doc_id, row in enumerate(tokens)],
        "doc_id long, tokens binary",
    )
    search = ChosenPaths(0.8, recall=0.9)
    members = collect_sorted_rows(
        search.candidate_groups(sketches_df), "group", "doc_id"
    )
    assert all(group == doc_id - doc_id % 2 for group, doc_id in members)
    assert len(members) >= 0.9 * 3000
    assert search.trees < ChosenPaths(0.8).trees


def test_chosen_paths_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall"):
        ChosenPaths(0.8, recall=1)
