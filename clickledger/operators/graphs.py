"""Iterative graph algorithms on edge lists. No step collects adjacency lists, so high-degree nodes are safe."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import (
    SkewedKey,
    broadcast_if_small,
    salted_join,
    union_by_name,
)
from clickledger.session import materialize, run_concurrently

# Checkpoint scores at this interval to limit recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and paths shrink geometrically rather than by one edge per iteration.
    """
    endpoints = (src_col, dst_col)
    links = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high > low")
    links = materialize(links.distinct())
    while not _is_forest_of_stars(links):
        links = materialize(
            _small_star(_large_star(links), SkewedKey(links, "high")).distinct()
        )
    return links.toDF("node", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = salted_join(
        edges,
        _smallest_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, high_key: SkewedKey) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return high_key.join(edges, _smallest_neighbours(edges)).select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("is_high").alias("smaller_neighbours")
    )
    return degrees.filter("smaller_neighbours > 0 AND degree > 1").isEmpty()


def bipartite_page_rank(
    edges: DataFrame,
    sides: tuple[str, str],
    iterations: int = 10,
    damping: float = 0.85,
) -> dict[str, DataFrame]:
    """Compute weighted PageRank on an undirected bipartite graph.

    ``edges`` has one row per pair, with the two id columns named in ``sides`` and a positive ``weight``. Returns
    one DataFrame per side, with the id, the node's total ``weight`` and its ``score``.

    Each side joins the edges the same way in every iteration, so Spark shuffles them once per side and afterwards
    shuffles only the scores. A shuffled hash join avoids re-sorting the edges in each iteration.
    """
    edges = materialize(edges.select(*sides, "weight"))
    hinted_edges = broadcast_if_small(edges)
    join_keys = {
        side: SkewedKey(edges, side, strategy="shuffle_hash") for side in sides
    }
    nodes = {
        side: edges.groupBy(side).agg(F.sum("weight").alias("weight")) for side in sides
    }
    uniform_score = 1 / max(union_by_name(nodes.values()).count(), 1)

    def propagate_scores(
        src_scores: DataFrame, src_col: str, dst_col: str
    ) -> DataFrame:
        contributions = src_scores.select(
            src_col, (F.col("score") / F.col("weight")).alias("offer")
        )
        score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("offer") * F.col("weight")
        )
        by_dst = join_keys[src_col].join(hinted_edges, contributions).groupBy(dst_col)
        return by_dst.agg(F.sum("weight").alias("weight"), score.alias("score"))

    scores = {
        side: nodes[side].withColumn("score", F.lit(uniform_score)) for side in sides
    }
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            checkpoints = run_concurrently(
                edges.sparkSession,
                *[partial(materialize, scores[side]) for side in sides]
            )
            scores = dict(zip(sides, checkpoints, strict=True))
        scores = {
            dst: propagate_scores(scores[src], src, dst)
            for dst, src in (sides, sides[::-1])
        }
    return scores
