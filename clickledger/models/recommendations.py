"""Recommend sellers to publishers based on referrals by other publishers in the same niche (graph community).

There is no publisher self-join or publisher-seller cross join: the cost scales linearly with the number of
publisher-seller links.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import (
    SkewedKey,
    expand_range,
    salted_join,
    union_by_name,
)
from clickledger.operators.ranking import running_totals, top_within
from clickledger.plans.sellers import referred_sales
from clickledger.rules import LEGACY, Rules
from clickledger.session import materialize

# Weight of a seller's share within the niche, relative to its share of all links.
COMMUNITY_WEIGHT = 0.3
# Smoothing term that keeps a niche with very few links from outweighing global popularity.
COMMUNITY_PRIOR = 2.0

_FIXED_POINT = 2**16


def recommend_sellers(
    sales: DataFrame,
    test_from: date,
    n: int = 10,
    iterations: int = 2,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Return each publisher's top ``n`` sellers among those it had not referred before ``test_from``.

    Later sales are held out from training and only set ``hit``, which flags recommendations that led to a referral.
    """
    referred = referred_sales(sales, rules)
    pair_keys = ["publisher_id", "seller_id"]
    training = referred.filter(F.col("trans_dt") < test_from)
    graph = _PublisherSellerGraph(
        training.groupBy(pair_keys).agg(F.count("*").alias("sale_rows"))
    )

    niches = graph.find_niches(iterations)
    candidates = _score_candidates(niches, graph.seller_lists(niches), n).join(
        graph.links, pair_keys, "left_anti"
    )
    top_sellers = top_within(
        candidates, ["publisher_id"], [F.desc("score"), "seller_id"], n
    )

    holdout = referred.filter(F.col("trans_dt") >= test_from).groupBy(pair_keys).count()
    is_hit = F.col("count").isNotNull()
    return top_sellers.join(holdout, pair_keys, "left").select(
        "publisher_id", "rk", "seller_id", is_hit.alias("hit")
    )


class _PublisherSellerGraph:
    """Bipartite graph whose links carry the publisher's degree (``sellers``) and the seller's (``publishers``)."""

    def __init__(self, links: DataFrame):
        links = materialize(links)
        self._keys = {
            key: SkewedKey(links, key) for key in ("publisher_id", "seller_id")
        }
        self._link_count = max(links.count(), 1)
        with_degrees = links
        for key, degree_col in (
            ("publisher_id", "sellers"),
            ("seller_id", "publishers"),
        ):
            with_degrees = self._keys[key].join(
                with_degrees, links.groupBy(key).agg(F.count("*").alias(degree_col))
            )
        self.links = materialize(
            with_degrees.select(*links.columns, "sellers", "publishers")
        )

    def find_niches(self, iterations: int) -> DataFrame:
        """Assign niches by label propagation, seeded with each publisher's most informative seller.

        An informative seller is shared, but not by everyone. Each iteration updates seller labels, then publisher
        labels, by weighted vote. High-degree publishers and sellers spread across many niches are down-weighted.
        """
        sale_rows = F.col("sale_rows")
        seller_degree = F.col("publishers")
        seed_vote = sale_rows * F.log(seller_degree) / F.sqrt(seller_degree)
        niches = _majority_vote(
            self.links.withColumns({"niche": F.col("seller_id"), "vote": seed_vote}),
            "publisher_id",
        )
        for _ in range(iterations):
            seller_votes = self._join(niches, "publisher_id").withColumn(
                "vote", sale_rows / F.col("sellers")
            )
            labeled_links = self._join(
                _majority_vote(seller_votes, "seller_id"), "seller_id"
            )
            vote = sale_rows * F.col("majority") * (1 - 1 / seller_degree)
            niches = _majority_vote(
                labeled_links.withColumn("vote", vote), "publisher_id"
            )
        return materialize(
            niches.select(
                "publisher_id", "niche", F.col("links").alias("known_sellers")
            )
        )

    def seller_lists(self, niches: DataFrame) -> DataFrame:
        """Return each seller's ``score`` per niche, plus a global popularity-only score under a null niche."""
        popularity = F.col("publishers") / self._link_count
        niche_sizes = niches.groupBy("niche").agg(
            _deterministic_sum(F.sqrt("known_sellers")).alias("niche_size")
        )
        members = salted_join(niches, niche_sizes, "niche").drop("known_sellers")
        niche_share = _deterministic_sum(1 / F.sqrt("sellers")) / (
            F.col("niche_size") + COMMUNITY_PRIOR
        )
        niche_scores = (
            self._join(members, "publisher_id")
            .groupBy("niche", "niche_size", "seller_id", "publishers")
            .agg((COMMUNITY_WEIGHT * niche_share + popularity).alias("score"))
        )
        global_scores = self.links.select(
            "seller_id", popularity.alias("score")
        ).distinct()
        return union_by_name(
            [niche_scores.drop("niche_size", "publishers"), global_scores]
        )

    def _join(self, lookup: DataFrame, key: str) -> DataFrame:
        return self._keys[key].join(self.links, lookup)


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order and ties break the same way in every run."""
    return F.sum((value * _FIXED_POINT).cast("long")) / _FIXED_POINT


def _majority_vote(votes: DataFrame, node_col: str) -> DataFrame:
    """Return each node's top-voted ``niche``, that niche's vote share (``majority``) and the count of ``links``."""
    per_niche = votes.groupBy(node_col, "niche").agg(
        _deterministic_sum(F.col("vote")).alias("votes"), F.count("*").alias("links")
    )
    return per_niche.groupBy(node_col).agg(
        F.min_by("niche", F.struct(-F.col("votes"), "niche")).alias("niche"),
        F.zeroifnull(F.try_divide(F.max("votes"), F.sum("votes"))).alias("majority"),
        F.sum("links").alias("links"),
    )


def _score_candidates(niches: DataFrame, seller_scores: DataFrame, n: int) -> DataFrame:
    """Return scored candidates for each publisher from the top of its niche ranking and the global ranking.

    For a publisher with k known sellers, the top ``n`` unseen sellers are within the first k + ``n`` entries of a
    ranking, so truncating there does not change the recommendations.
    """
    ranked = running_totals(
        seller_scores,
        [],
        ["niche", F.desc("score"), "seller_id"],
        {"entries": F.lit(1)},
    )
    entries = materialize(
        ranked.select(
            "niche", "seller_id", "score", F.col("entries_so_far").alias("entry")
        )
    )
    entry_range = F.struct(F.min("entry").alias("first"), F.max("entry").alias("last"))
    niche_ranges = entries.groupBy("niche").agg(entry_range.alias("own"))
    global_range = niche_ranges.filter(F.col("niche").isNull()).select("own").scalar()

    top_ranges = (
        salted_join(niches, niche_ranges, "niche")
        .withColumn("overall", global_range)
        .select("publisher_id", "known_sellers", F.inline(F.array("own", "overall")))
        .select(
            "publisher_id",
            "first",
            F.least("last", F.col("first") + F.col("known_sellers") + n - 1).alias(
                "last"
            ),
        )
    )
    candidates = expand_range(materialize(top_ranges), "first", "last", "entry").select(
        "publisher_id", "entry"
    )
    # The optimizer underestimates the size of the exploded ranges and would broadcast them without the merge hint.
    scored = SkewedKey(candidates, "entry", strategy="merge").join(candidates, entries)
    return scored.groupBy("publisher_id", "seller_id").agg(
        F.max("score").alias("score")
    )
