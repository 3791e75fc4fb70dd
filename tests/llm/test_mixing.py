"""Test that source mixing meets its targets exactly and samples from the expected distributions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import mixing
from clickledger.llm.queries import source_mix, source_targets
from tests.llm.brute_force import compute_capped_mixture, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def number(value):
    return F.lit(value).cast("long")


def test_source_mix_meets_word_count_targets_on_sample_data(spark, sample):
    docs = sample_rows("documents", "doc_id", "source", "text")
    doc_sizes = {
        doc_id: (source, len(split_words(text))) for doc_id, source, text in docs
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in doc_sizes.values():
        source_sizes[source] += size
    targets = compute_capped_mixture(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))},
        1.5,
        2,
    )

    result_df = source_mix(spark, sample)
    rows = result_df.collect()
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, (source, size) in doc_sizes.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        sampled_sizes[row.source] += row.taken
        assert row.taken <= 2 * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result_df))


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.1, [0, 10, 2, 2, 0, 0]),
        (1, [0, 20, 40, 80, 0, 0]),
        (5, [0, 20, 40, 200, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, targets):
    rows = [
        ("a", 0, 9.0),
        ("b", 10, 5.0),
        ("c", 20, 1.0),
        ("d", 100, 1.0),
        ("e", 5, 0.0),
        ("f", 5, None),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            mixing.allocate_capped_targets(sources_df, share, 2)
        )
    ] == pytest.approx(targets)


def test_hypergeometric_samples_match_expected_distribution(spark):
    small_draws = mixing.hypergeometric(number(20), number(7), number(12), F.col("id"))
    large_draws = mixing.hypergeometric(
        number(10**12), number(400), number(5 * 10**11), F.col("id")
    )
    small_draws, large_draws = np.array(
        spark.range(6000).select(small_draws, large_draws).collect()
    ).T
    expected_pmf = [
        math.comb(7, k) * math.comb(13, 12 - k) / math.comb(20, 12) for k in range(8)
    ]
    assert np.bincount(small_draws, minlength=8) / 6000 == pytest.approx(
        expected_pmf, abs=0.02
    )
    assert (large_draws.mean(), large_draws.std()) == pytest.approx((200, 10), abs=0.5)


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas = {"hot": 10_000, "mid": 9_000, "rare": 1_002, "single": 1}
    allocations = collect_sorted_rows(
        mixing.split_quotas(
            spark.createDataFrame(quotas.items(), "item string, quota long"), 200
        )
    )
    shard_totals, item_totals = Counter(), Counter()
    for shard, item, offset, quota in allocations:
        assert offset == item_totals[item]
        shard_totals[shard] += quota
        item_totals[item] += quota
    assert item_totals == quotas
    assert list(shard_totals) == list(range(200)) and set(shard_totals.values()) == {
        100,
        101,
    }
    assert np.std(
        [quota for _, item, _, quota in allocations if item == "hot"]
    ) == pytest.approx(5, abs=0.8)


@pytest.mark.parametrize("size", [1, 2, 997])
def test_permute_index_is_bijective_and_uncorrelated_with_input_order(spark, size):
    permuted_df = spark.range(size).withColumn(
        "to", mixing.permute_index(F.col("id"), number(size), number(3))
    )
    positions = [position for _, position in collect_sorted_rows(permuted_df)]
    assert sorted(positions) == list(range(size))
    assert size < 10 or abs(np.corrcoef(positions, range(size))[0, 1]) < 0.15


def test_shards_are_balanced_disjoint_and_independent_of_input_order(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    rows = [
        (
            i,
            prose(rng, rng.randrange(1, 20)),
            rng.choice(["a", "a", "a", "b", "é", None]),
        )
        for i in range(1500)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    mixer = mixing.Mixer(block_words=50, shard_blocks=40, min_shards=1)
    sizes_df = mixing.document_sizes(docs_df)
    targets_df = source_targets(sizes_df)
    draws = collect_sorted_rows(mixer.draw(sizes_df, targets_df))
    assert draws == collect_sorted_rows(mixer.draw(sizes_df.repartition(5), targets_df))

    assert collect_sorted_rows(targets_df, "source", "weight") == [
        (None, 5),
        ("a", 5),
        ("b", 2),
        ("é", 1),
    ]
    assert len({(doc_id, epoch) for _, _, doc_id, _, epoch, _ in draws}) == len(draws)
    word_counts_by_shard = defaultdict(list)
    for shard, position, *_, word_count in draws:
        word_counts_by_shard[shard].append(word_count)
        assert position == len(word_counts_by_shard[shard])
    assert len(word_counts_by_shard) > 10 and all(
        1700 < sum(counts) < 2100 for counts in word_counts_by_shard.values()
    )


def test_whole_document_mixing_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "twice told", "a")] * 2 + [(None, "no id", "a")]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["size", "shard", "row"], F.lit("mine"))
    )
    sizes_df = mixing.document_sizes(docs_df)
    assert collect_sorted_rows(sizes_df, "doc_id", "size") == [
        *enumerate(len(split_words(text)) for text in EDGE_CASE_TEXTS),
        (50, 4),
    ]
    draws_df = mixing.Mixer(whole_documents=True).draw(
        sizes_df, source_targets(sizes_df, share=2)
    )
    expected_per_epoch = [
        (*row, "mine", "mine", "mine")
        for row in rows
        if row[0] is not None and split_words(row[1])
    ]
    assert_same_rows(
        mixing.mixed_documents(docs_df, draws_df).collect(), expected_per_epoch * 2
    )
