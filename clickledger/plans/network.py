"""Graph and similarity analysis of publishers and the sellers they refer buyers to."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import is_affiliate_sale, is_attributed
from clickledger.operators.graphs import bipartite_page_rank, connected_components
from clickledger.operators.joins import (
    rows_in_conflicting_groups,
    salted_join,
    union_by_name,
)
from clickledger.operators.similarity import similar_sets
from clickledger.plans.sellers import referred_sales
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import SALE_KEY_COLUMNS


def similar_publishers(
    sales: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_sellers: int = 5,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return all publisher pairs whose seller sets have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_sets(
        referred_sales(sales, rules),
        "publisher_id",
        "seller_id",
        threshold,
        min_sellers,
    )
    return pairs.withColumnsRenamed(
        {"a": "publisher_a", "b": "publisher_b", "shared": "shared_sellers"}
    )


def publisher_families(
    publishers: DataFrame, sales: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Group publisher accounts into connected components, linked by a shared company name or credited sale.

    Names are normalized for case and extra spaces. ``family_id`` is the smallest publisher ID in the component.
    """
    valid_publishers = publishers.filter(is_attributed(rules))
    attributed_sales = sales.filter(is_affiliate_sale(rules) & is_attributed(rules))
    normalized_name = F.regexp_replace(F.lower(F.trim("company_name")), " {2,}", " ")
    named_publishers = valid_publishers.filter(F.trim("company_name") != "").withColumn(
        "name", normalized_name
    )

    # Link each account to the smallest ID with the same name or sale to avoid generating all pairwise edges.
    edges = union_by_name(
        rows_in_conflicting_groups(
            df.select(*keys, "publisher_id"), keys, "publisher_id"
        )
        for df, keys in (
            (named_publishers, ["name"]),
            (attributed_sales, SALE_KEY_COLUMNS),
        )
    )
    non_root_members = connected_components(edges, "publisher_id", "least").toDF(
        "publisher_id", "family_id"
    )
    family_sizes = non_root_members.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    account_dfs = [
        valid_publishers.select("publisher_id"),
        attributed_sales.select("publisher_id"),
        salted_join(non_root_members, family_sizes, "family_id"),
        family_sizes.withColumn("publisher_id", F.col("family_id")),
    ]
    return (
        union_by_name(account_dfs)
        .groupBy("publisher_id")
        .agg(
            F.coalesce(F.max("family_id"), "publisher_id").alias("family_id"),
            F.coalesce(F.max("family_size"), F.lit(1)).alias("family_size"),
        )
    )


def publisher_seller_influence(
    sales: DataFrame, iterations: int = 10, rules: Rules = LEGACY
) -> DataFrame:
    """Compute PageRank on the bipartite publisher-seller graph, with edges weighted by referred sale count."""
    node_cols = ("publisher_id", "seller_id")
    edges = (
        referred_sales(sales, rules)
        .groupBy(*node_cols)
        .agg(F.count("*").alias("weight"))
    )
    return union_by_name(
        scores.select(
            F.lit(node_col.removesuffix("_id")).alias("kind"),
            F.col(node_col).alias("node_id"),
            F.col("weight").alias("sale_rows"),
            "score",
        )
        for node_col, scores in bipartite_page_rank(
            edges, node_cols, iterations
        ).items()
    )
