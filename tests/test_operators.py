"""Tests that compare the generic operators with brute-force results, using cluster-like planner settings."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickledger.operators.graphs import bipartite_page_rank, connected_components
from clickledger.operators.intervals import overlap_depth_intervals, merge_intervals
from clickledger.operators.joins import (
    SkewedKey,
    broadcast_if_small,
    expand_range,
    rows_in_conflicting_groups,
    salted_join,
)
from clickledger.operators.ranking import rank_within, running_totals, top_within
from clickledger.operators.similarity import (
    candidate_pairs,
    ordered_members,
    similar_sets,
)
from clickledger.session import materialize
from tests import brute_force
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def max_partition_share(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: group 0 has over half the rows, mostly with tied values, and one group key is null."""
    group = F.when(F.col("id") % 5 < 3, 0).when(F.col("id") % 5 == 3, F.col("id") % 37)
    value = F.when(F.col("id") % 7 == 0, F.col("id") % 11 - 5).otherwise(0)
    return spark.range(4000).select("id", group.alias("group"), value.alias("value"))


@pytest.mark.parametrize("groups", [["group"], []])
def test_running_totals_match_window_sums(lopsided, groups):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy(*groups)
    expected_df = lopsided.select(
        "*", F.sum("value").over(window.orderBy(*order)), F.sum("value").over(window)
    )
    assert collect_sorted_rows(
        running_totals(lopsided, groups, order, {"value": F.col("value")})
    ) == collect_sorted_rows(expected_df)


def test_ranking_distributes_skewed_group_with_ties_across_partitions(lopsided):
    order = [F.desc("value"), "id"]
    ranked_df = rank_within(lopsided, ["group"], order)
    baseline_df = lopsided.withColumn(
        "rk", F.row_number().over(Window.partitionBy("group").orderBy(*order))
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(baseline_df)
    assert (
        max_partition_share(ranked_df) < 0.35 < 0.6 <= max_partition_share(baseline_df)
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_within_matches_row_number_filter(lopsided, n):
    order = [F.desc("value"), "id"]
    baseline_df = lopsided.withColumn(
        "rk", F.row_number().over(Window.partitionBy("group").orderBy(*order))
    )
    assert collect_sorted_rows(top_within(lopsided, ["group"], order, n)) == [
        row for row in collect_sorted_rows(baseline_df) if row[-1] <= n
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", ["-1", str(2**63 - 1)])
def test_salted_join_matches_unsalted_join(
    spark, lopsided, settings, how, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lookup = spark.createDataFrame(
        [(0, -1), (0, 2), (0, 2), (3, 0), (None, 0), (99, 0)], "group long, floor long"
    )
    condition = F.col("value") >= F.col("floor")
    expected_df = lopsided.join(
        lookup, (lopsided.group == lookup.group) & condition, how
    ).drop(lookup.group)
    assert collect_sorted_rows(
        salted_join(lopsided, lookup, "group", how, condition)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("heavy", [5, None])
def test_salting_distributes_hot_or_null_key_across_partitions(spark, heavy):
    facts = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, heavy).otherwise(F.col("id"))
    )
    lookup = spark.range(60_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    assert max_partition_share(salted_join(facts, lookup, "key", "left")) < 0.3
    assert max_partition_share(facts.join(lookup, "key", "left")) > 0.5


def test_salt_count_scales_with_frequency_of_each_hot_key(spark, settings):
    settings({"spark.sql.shuffle.partitions": "64"})
    facts = spark.range(400_000).withColumn(
        "key", F.greatest(F.col("id") % 60 - 19, F.lit(0))
    )
    key = SkewedKey(facts, "key")
    joined_df = key.join(facts, spark.range(99).toDF("key"))
    hottest_key_salts, *other_key_salts = [
        salts
        for _, salts in collect_sorted_rows(
            joined_df.groupBy("key").agg(F.count_distinct(key.salt))
        )
    ]
    assert (
        len(other_key_salts) == 40
        and min(other_key_salts) >= 4
        and hottest_key_salts >= 8 * max(other_key_salts)
    )


def test_salting_distributes_duplicate_rows_from_single_file(spark):
    duplicates = materialize(
        spark.range(0, 20_000, numPartitions=1).select(F.lit(5).alias("key"))
    )
    lookup = spark.range(9).select(F.col("id").alias("key"), F.lit(1).alias("found"))
    assert (
        max_partition_share(
            salted_join(duplicates.filter("key > 0").select("key"), lookup, "key")
        )
        < 0.4
    )


def test_salted_join_rejects_join_type_that_would_duplicate_lookup_rows(lopsided):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lopsided, "group", "full")


def test_only_small_dataframes_are_broadcast(spark):
    facts = spark.range(100)
    lookup = spark.range(1000)
    assert "BroadcastHashJoin" in get_final_plan(
        facts.join(broadcast_if_small(lookup), "id")
    )
    assert "Broadcast" not in get_final_plan(
        facts.join(broadcast_if_small(lookup, max_bytes=7999), "id")
    )


def test_joins_on_same_skewed_key_shuffle_facts_once(spark, lopsided):
    key = SkewedKey(lopsided, "group")
    first_lookup, second_lookup = (spark.range(size).toDF("group") for size in (30, 20))
    assert (
        get_final_plan(
            key.join(key.join(lopsided, first_lookup, "left"), second_lookup)
        ).count("Exchange hashpartitioning")
        == 3
    )


def test_finds_conflicting_groups_without_partition_skew(lopsided):
    window = Window.partitionBy("group", "value")
    group_stats_df = lopsided.dropna().withColumns(
        {"least": F.min("id").over(window), "size": F.count("*").over(window)}
    )
    result = rows_in_conflicting_groups(lopsided, ["group", "value"], "id")
    assert collect_sorted_rows(result) == collect_sorted_rows(
        group_stats_df.filter("size > 1").drop("size")
    )
    assert max_partition_share(result) < 0.4


def test_ranges_expand_across_block_boundaries(spark):
    ranges = [(1, 1), (2, 9), (5, 4), (-3, 8)]
    expanded_df = expand_range(
        spark.createDataFrame(ranges, "a long, b long"), "a", "b", "n", block=4
    )
    assert collect_sorted_rows(expanded_df) == sorted(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )


def test_overlap_depths_and_merged_intervals_match_daily_counts(spark):
    rng = random.Random(3)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(45)]
    starts = [(rng.randrange(40), rng.randrange(1, 35)) for _ in range(300)]
    intervals = [
        (key, days[start], days[start + rng.randrange(-1, 8)]) for key, start in starts
    ]
    invalid_intervals = [
        (None, days[0], days[9]),
        (1, None, days[9]),
        (1, days[0], None),
    ]

    expected_depths, expected_merged = [], []
    for key in range(40):
        key_intervals = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key and start <= end
        ]
        depths = {
            day: sum(start <= day <= end for start, end in key_intervals)
            for day in days
        }
        for depth, run in (
            (depth, list(run)) for depth, run in groupby(days, depths.get) if depth
        ):
            expected_depths.append((key, run[0], run[-1], depth))
        is_covered = {day: depth > 0 for day, depth in depths.items()}
        for run in (
            list(run) for covered, run in groupby(days, is_covered.get) if covered
        ):
            expected_merged.append(
                (key, run[0], run[-1], sum(start in run for start, _ in key_intervals))
            )

    df = spark.createDataFrame(
        intervals + invalid_intervals, "key long, beg_dt date, end_dt date"
    )
    assert collect_sorted_rows(overlap_depth_intervals(df, "key")) == expected_depths
    assert collect_sorted_rows(merge_intervals(df, "key")) == expected_merged


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *[(2999, leaf) for leaf in range(2000, 2300)],
        *[(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(220)],
        *[(5000, 5000), (1, 2), (2, 1)],
    ]
    expected = sorted(
        (node, root)
        for node, root in brute_force.components(edges).items()
        if node != root
    )
    df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    assert collect_sorted_rows(connected_components(df, "a", "b")) == expected


def test_page_rank_matches_brute_force_across_checkpoint(spark):
    rng = random.Random(7)
    edges = Counter(
        (rng.choice([1, rng.randrange(20)]), rng.randrange(30)) for _ in range(200)
    )
    df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in edges.items()],
        "a long, b long, weight long",
    )
    scores = bipartite_page_rank(df, ("a", "b"), iterations=11)
    expected = brute_force.page_rank(
        {(("a", a), ("b", b)): weight for (a, b), weight in edges.items()}, 11
    )
    actual = [(side, *row) for side, nodes in scores.items() for row in nodes.collect()]
    assert_same_rows(actual, [(*node, *result) for node, result in expected.items()])


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(11)
    sets = {
        n: {
            rng.choice([0, rng.randrange(6), rng.randrange(40)])
            for _ in range(n % 14 + 1)
        }
        for n in range(150)
    }
    sets |= {200: sets[13], 201: set(range(40)), 202: set(range(20))}
    eligible_ids = [set_id for set_id, items in sets.items() if len(items) >= 3]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection >= threshold * union
    ]

    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    df = spark.createDataFrame(
        [*rows, *rows[:50], (None, 1), (1, None)], "who long, what long"
    )
    assert expected
    assert_same_rows(
        similar_sets(df, "who", "what", threshold, min_size=3).collect(), expected
    )


def test_similarity_join_handles_varying_set_sizes(spark):
    rng = random.Random(13)
    sizes = [*range(1, 40), *range(40, 200, 7)] * 2
    sets = {
        set_id: set(rng.sample(range(size * 3 // 2), size))
        for set_id, size in enumerate(sizes)
    }
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    df = spark.createDataFrame(
        [(set_id, item) for set_id in sets for item in sets[set_id]],
        "who long, what long",
    )
    assert collect_sorted_rows(similar_sets(df, "who", "what"), "a", "b") == expected


def test_candidate_pairs_are_pruned_when_all_items_are_frequent(spark):
    rng = random.Random(17)
    rows = [
        (set_id, item) for set_id in range(8000) for item in rng.sample(range(200), 6)
    ]
    members = ordered_members(spark.createDataFrame(rows, "who long, what long"))
    # Over five million pairs share an item.
    assert candidate_pairs(members, Fraction(1, 2)).count() < 150_000
