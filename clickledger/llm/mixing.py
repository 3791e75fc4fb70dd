"""Mixes sources to target weights and partitions the result into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in pseudo-random order and split into blocks with a fixed word count. The
source's target determines its *quota* of blocks. A binary tree over the shards splits all quotas recursively by
multivariate hypergeometric sampling. This gives the same distribution as a global shuffle of all blocks without
performing one, and meets every quota exactly. Each shard receives a disjoint range of a source's permuted blocks.
Finally, documents are shuffled within each shard.

All randomness is derived from hashes of the seed, so results are deterministic across reruns and task retries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.words import WORD
from clickledger.operators.joins import broadcast_if_small
from clickledger.operators.ranking import running_totals
from clickledger.session import materialize

PERMUTATION_PASSES = 64
LEVELS_PER_SHUFFLE = 6


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` in words.

    Null text has zero words, long text is not truncated, and null is a valid source. Word counts are summed over rows
    with the same id and source. Rows with a null id are dropped, and other columns are ignored.
    """
    word_count = F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)))
    source = F.col("source").cast("string").alias("source")
    grouped_docs = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id", source)
    return materialize(grouped_docs.agg(F.sum(word_count).alias("size")))


def source_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return sources.withColumn(
        "weight", F.get(F.array(*[F.lit(float(weight)) for weight in weights]), index)
    )


def allocate_capped_targets(
    sources: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by allocating ``fraction`` times the total ``source_size`` in proportion to ``weight``.

    Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the others by
    weight. A source without a positive weight gets a target of zero.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(F.try_divide(cap, weight), "source")
    # Water-filling: compute each level assuming all preceding sources are capped. The maximum is the true level.
    capped = F.zeroifnull(
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = F.sum(weight).over(
        window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = F.try_divide(
        F.sum("source_size").over(Window.partitionBy()) * float(fraction) - capped,
        uncapped_weight,
    )
    target = F.least(cap, weight * F.max("target").over(Window.partitionBy()))
    return sources.withColumn("target", level).withColumn("target", target)


@dataclass(frozen=True)
class Mixer:
    """Samples documents into at least ``min_shards`` shards of up to ``shard_blocks`` blocks of ``block_words`` words.

    A document belongs to the block in which it starts. A source's target usually ends mid-document. That document is
    truncated to meet the target exactly or, with ``whole_documents``, included in full if at least half of it fits.
    Documents without words are never sampled, and empty input gives empty output. Sources are assumed to be few
    enough to weight manually: only one row per source is ever gathered in a single partition.
    """

    block_words: int = 1024
    shard_blocks: int = 4096
    min_shards: int = 16
    whole_documents: bool = False
    seed: int = 0

    def draw(self, sizes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return one row per document draw: ``shard``, ``position``, ``doc_id``, ``source``, ``epoch`` and ``words``.

        ``sizes`` comes from ``document_sizes``; ``targets`` has ``source``, ``source_size`` and ``target``.
        """
        order = [F.xxhash64(F.lit(self.seed), "doc_id"), "doc_id"]
        cumulative_sizes = running_totals(
            sizes.filter("size > 0"), ["source"], order, {"words": F.col("size")}
        )
        start = F.col("words_so_far") - F.col("size")
        docs = cumulative_sizes.select(
            "doc_id",
            "size",
            _source_join_key(),
            start.alias("start"),
            _int_divide(start, self.block_words).alias("block"),
        )
        n_words = F.least("size", F.col("epoch_end") - F.col("start"))
        if self.whole_documents:
            n_words = F.when(n_words * 2 >= F.col("size"), F.col("size"))
        draws = (
            docs.join(self.blocks(targets), ["origin", "block"])
            .withColumn("words", n_words)
            .filter("words > 0")
        )
        keys = ("doc_id", "origin", "epoch")
        position = F.row_number().over(
            Window.partitionBy("shard").orderBy(
                F.xxhash64(F.lit(self.seed), *keys), *keys
            )
        )
        return draws.select(
            "shard",
            position.alias("position"),
            "doc_id",
            "origin.source",
            "epoch",
            "words",
        )

    def blocks(self, targets: DataFrame) -> DataFrame:
        """Assign blocks to shards. Returns ``shard``, ``origin``, ``epoch``, ``block`` and ``epoch_end`` in words.

        A partial final epoch uses the first blocks of its source, which hold a random sample of its documents.
        """
        size = F.col("source_size")
        target = F.col("wanted")
        epoch_blocks = self._blocks_in(size)
        quota = _int_divide(target, size) * epoch_blocks + self._blocks_in(
            target % size
        )
        sources = targets.filter(size > 0).select(
            _source_join_key(), size, F.round("target").cast("long").alias("wanted")
        )
        quotas = materialize(
            sources.filter(target > 0).select(
                F.struct("*").alias("item"), quota.alias("quota")
            )
        )
        n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
        shard_quotas = split_quotas(
            quotas,
            max(math.ceil(n_blocks / self.shard_blocks), self.min_shards),
            self.seed,
        )

        slots = F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
        draws = shard_quotas.select("shard", "item.*", slots.alias("slot")).withColumn(
            "epoch", _int_divide("slot", epoch_blocks)
        )
        draws = draws.withColumn(
            "epoch_end", F.least(size, target - F.col("epoch") * size)
        )
        key = F.xxhash64(F.lit(self.seed), "origin", "epoch")
        block = permute_index(
            F.col("slot") % epoch_blocks, self._blocks_in(F.col("epoch_end")), key
        )
        return materialize(
            draws.select("shard", "origin", "epoch", block.alias("block"), "epoch_end")
        )

    def _blocks_in(self, n_words: Column) -> Column:
        return _int_divide(n_words + (self.block_words - 1), self.block_words)


def mixed_documents(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Return the full, untruncated rows of ``docs`` once per draw, partitioned by shard and sorted by position."""
    rows = docs.select("doc_id", _source_join_key(), F.struct("*").alias("row"))
    positions = broadcast_if_small(
        materialize(draws.select("doc_id", _source_join_key(), "shard", "position"))
    )
    joined = rows.join(positions, ["doc_id", "origin"]).select(
        "shard", "position", "row"
    )
    return (
        joined.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split each ``item``'s positive ``quota`` across shards so that shard totals differ by at most one.

    Returns ``shard``, ``item``, its ``quota`` in that shard, and ``first``, its cumulative quota in earlier shards.
    """
    share = F.struct(
        "item",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").cast("long").alias("quota"),
    )
    nodes = quotas.agg(
        F.sort_array(F.collect_list(share)).alias("shares"),
        F.sum("quota").alias("total"),
    )
    nodes = nodes.withColumns(
        {"shard": F.lit(0).cast("long"), "width": F.lit(n_shards).cast("long")}
    )

    left_width = _int_divide("width", 2)
    left_total = _int_divide(F.col("total") * left_width, "width")
    key = F.xxhash64(F.lit(seed), "shard", "width")
    left_quotas = multivariate_hypergeometric(
        F.col("shares.quota"), F.col("total"), left_total, key
    )

    def build_child(
        shard: Column,
        width: Column,
        total: Column,
        split_fn: Callable[[Column, Column], tuple],
    ) -> Column:
        def split_share(share: Column, left_quota: Column) -> Column:
            offset, quota = split_fn(share, left_quota)
            return F.struct(
                share["item"].alias("item"), offset.alias("first"), quota.alias("quota")
            )

        shares = F.filter(
            F.zip_with("shares", "to_left", split_share),
            lambda share: share["quota"] > 0,
        )
        return F.struct(
            shares.alias("shares"),
            total.alias("total"),
            shard.alias("shard"),
            width.alias("width"),
        )

    left = build_child(
        F.col("shard"),
        left_width,
        left_total,
        lambda share, left_quota: (share["first"], left_quota),
    )
    right = build_child(
        F.col("shard") + left_width,
        F.col("width") - left_width,
        F.col("total") - left_total,
        lambda share, left_quota: (
            share["first"] + left_quota,
            share["quota"] - left_quota,
        ),
    )
    children = F.inline(F.filter(F.array(left, right), lambda node: node["total"] > 0))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("to_left", left_quotas).select(children)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = materialize(nodes).repartition(
                min(1 << level, n_shards, 4096), "shard"
            )
    return nodes.select("shard", F.inline("shares"))


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample per-category counts for ``draws`` of ``total`` items without replacement, one category at a time."""

    def make_state(population: Column, remaining: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("things"),
            remaining.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        population = acc["things"]
        remaining = acc["wanted"]
        samples = acc["taken"]
        sample = hypergeometric(
            population, count, remaining, F.xxhash64(key, F.size(samples))
        )
        return _let(
            sample,
            lambda n: make_state(
                population - count, remaining - n, F.array_append(samples, n)
            ),
        )

    return F.aggregate(
        counts, make_state(total, draws, F.array().cast("array<long>")), sample_category
    )["taken"]


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current selection with a
    probability equal to its share of the cumulative mass. Outcomes more than ten standard deviations from the mean
    are skipped, as their probability is negligible in double precision.
    """
    mean = draws * (successes / population)
    radius = 10 * F.sqrt(mean * (1 - successes / population)) + 20
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - radius))
    high = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(probability: Column, selected: Column) -> Column:
        return F.struct(probability.alias("share"), selected.alias("pick"))

    def update_state(acc: Column, k: Column) -> Column:
        odds = (
            acc["share"]
            * (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        uniform = F.shiftrightunsigned(F.xxhash64(key, k), 11) / float(1 << 53)
        return _let(
            odds / (1 + odds),
            lambda prob: make_state(
                prob, F.when(uniform < prob, k).otherwise(acc["pick"])
            ),
        )

    remaining_outcomes = F.filter(F.sequence(low, high), lambda _, index: index > 0)
    return F.aggregate(remaining_outcomes, make_state(F.lit(1.0), low), update_state)[
        "pick"
    ]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of ``[0, size)``: the swap-or-not shuffle of Hoang, Morris and Rogaway (2012)."""

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.shiftright(round_key, 1) - position, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = F.transform(
        F.sequence(F.lit(1), F.lit(PERMUTATION_PASSES)), lambda i: F.xxhash64(key, i)
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _int_divide(dividend: Column | str, divisor: Column | str | int) -> Column:
    return F.call_function(
        "div", dividend, F.lit(divisor) if isinstance(divisor, int) else divisor
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")
