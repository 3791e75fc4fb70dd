"""An exact Jaccard similarity join that does not compare all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import salted_join
from clickledger.operators.ranking import running_totals
from clickledger.session import materialize


def similar_sets(
    memberships: DataFrame,
    owner_col: str,
    item_col: str,
    threshold: Fraction = Fraction(1, 2),
    min_size: int = 1,
) -> DataFrame:
    """Return all owner pairs, ``a`` < ``b``, whose item sets have a Jaccard similarity of at least ``threshold``.

    Uses the prefix, length and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). With items sorted by ascending frequency, two similar sets must share several items in their
    prefixes. Candidates are joined on *two-item* signatures, so one frequent item does not pair up all its owners,
    even those with no rarer items. A full set is never collected into an array.
    """
    members = ordered_members(memberships.select(owner_col, item_col), min_size)
    overlaps = _count_overlap(candidate_pairs(members, threshold), members)
    return overlaps.filter(
        _meets_threshold(F.col("shared"), F.col("sizes"), threshold)
    ).select(
        F.least("larger", "smaller").alias("a"),
        F.greatest("larger", "smaller").alias("b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
    )


def ordered_members(memberships: DataFrame, min_size: int = 1) -> DataFrame:
    """Return ``owner``, ``item``, set ``size`` and inclusive suffix length (``remaining``) for multi-owner items."""
    members = materialize(memberships.toDF("owner", "item").dropna().distinct())
    item_counts = members.groupBy("item").agg(F.count("*").alias("owners"))
    ordered = running_totals(
        salted_join(members, item_counts, "item"),
        ["owner"],
        ["owners", "item"],
        {"n": F.lit(1)},
    )
    return materialize(
        ordered.filter(
            (F.col("n_in_group") >= min_size) & (F.col("owners") > 1)
        ).select(
            "owner",
            "item",
            F.col("n_in_group").alias("size"),
            (F.col("n_in_group") - F.col("n_so_far") + 1).alias("remaining"),
        )
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a signature and whose maximum possible overlap meets the threshold."""
    size, max_overlap = F.col("size"), F.col("reach")
    # The smaller set determines the level, so the larger side emits signatures for every level a match could have.
    # The best-case match has ``max_overlap`` items for the larger side, and the same size for the smaller side.
    levels = F.sequence(
        _level(_ceil_fraction(size, threshold), threshold), _level(size, threshold)
    )
    larger = _prefix_signatures(
        members, F.explode(levels), size + max_overlap, threshold
    ).withColumnRenamed("owner", "larger")
    smaller = _prefix_signatures(
        members, _level(size, threshold), size + size, threshold
    ).withColumnsRenamed(
        {"owner": "smaller", "size": "smaller_size", "reach": "smaller_reach"}
    )
    size_sum = size + F.col("smaller_size")
    is_ordered = F.when(
        F.col("smaller_size") == size, F.col("smaller") < F.col("larger")
    ).otherwise(F.col("smaller_size") < size)
    position_filter = _meets_threshold(
        F.least(max_overlap, "smaller_reach"), size_sum, threshold
    )
    pairs = salted_join(
        materialize(larger), smaller, "signature", on=is_ordered & position_filter
    )
    return pairs.select("larger", "smaller", size_sum.alias("sizes")).distinct()


def _prefix_signatures(
    members: DataFrame, level: Column, best_case_size_sum: Column, threshold: Fraction
) -> DataFrame:
    """Build item-pair signatures from each set's prefix, each with an upper bound on the overlap (``reach``).

    Items are hashed into k = 2 ** ``level`` buckets. By the pigeonhole principle, two of any k + 1 shared items fall
    in the same bucket, so pairs within a bucket suffice, and their number grows linearly with the set size. At
    level -1, where a single shared item can be enough, each item is its own signature.
    """
    num_buckets = F.col("classes")
    items = F.col("items")
    prefixes = (
        members.withColumn("level", level)
        .withColumn("classes", F.floor(F.pow(2.0, "level")))
        .withColumn("reach", F.least(F.col("remaining") + num_buckets, "size"))
        .filter(_meets_threshold(F.col("reach"), best_case_size_sum, threshold))
        .withColumn(
            "class",
            F.when(num_buckets > 0, F.pmod(F.hash("item"), num_buckets)).otherwise(
                F.col("remaining")
            ),
        )
        .groupBy("owner", "size", "classes", "class")
        .agg(
            F.sort_array(F.collect_list(F.struct("remaining", "reach", "item"))).alias(
                "items"
            )
        )
    )
    earlier_items = F.when(
        num_buckets > 0, F.slice(items, F.col("place") + 2, F.size(items))
    ).otherwise(items)
    return (
        prefixes.select(
            "owner",
            "size",
            "classes",
            items,
            F.posexplode(items).alias("place", "second"),
        )
        .withColumn("first", F.explode(earlier_items))
        .select(
            "owner",
            "size",
            "second.reach",
            F.xxhash64(num_buckets, "first.item", "second.item").alias("signature"),
        )
    )


def _level(size: Column, threshold: Fraction) -> Column:
    """Return a level whose bucket count is about a quarter of the minimum overlap with a set at least as large."""
    min_overlap = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    return F.when(
        min_overlap > 1, F.greatest(F.length(F.bin(min_overlap)) - 3, F.lit(0))
    ).otherwise(-1)


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div",
        size * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _count_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each candidate pair's shared items by joining the smaller set's items to the larger set's."""
    smaller_items = members.select(F.col("owner").alias("smaller"), "item")
    larger_items = members.select(F.col("owner").alias("larger"), "item")
    return (
        salted_join(smaller_items, candidates, "smaller")
        .join(larger_items, ["larger", "item"])
        .groupBy("larger", "smaller", "sizes")
        .agg(F.count("*").alias("shared"))
    )
