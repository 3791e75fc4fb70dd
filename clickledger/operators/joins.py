"""Skew-resistant join and union helpers."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 10 * 1024 * 1024
SPLITS_PER_TASK = 4
SKEW_SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 3


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of full outer joins with one shuffle, and lets null keys match.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``max_bytes``; otherwise return it unchanged.

    The estimate is based on input file sizes, so a small result of a large computation must be materialized first.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast_limit(df: DataFrame) -> bool:
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def deterministic_row_hash(df: DataFrame) -> Column:
    """Return a row hash that distributes exact duplicates and is stable across task retries, regardless of row order.

    Duplicates are distinguished by row index when read directly from Parquet, and otherwise by partition id.
    """
    try:
        discriminator = df.metadataColumn("_metadata")["row_index"]
        df.select(discriminator)
    except AnalysisException:
        discriminator = F.spark_partition_id()
    return F.hash(*df.columns, discriminator)


class SkewedKey:
    """A join key for which a few values, or null, may account for most of the rows of ``df``.

    A value is hot if it exceeds one *split*, a fraction of an average task's rows. Hot values get salts in proportion
    to their frequency, and their lookup rows are replicated once per salt; all other rows shuffle as in a regular
    join. Hot values are detected once, from a sample, and only if a lookup is too large to broadcast. They affect
    partitioning but never the result. ``strategy`` is the join hint for salted joins.
    """

    def __init__(self, df: DataFrame, name: str, strategy: str | None = None):
        self.name = name
        self.strategy = strategy
        self.salt = f"_{name}_salt"
        self._probed = df
        self._pieces = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        on: Column | None = None,
    ) -> DataFrame:
        """Perform an inner or left join on the key and the optional extra condition ``on``.

        The result may include the ``salt`` column, which lets the next join on this key avoid another shuffle.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
        conditions = [F.col(self.name) == F.col("_key")] + ([] if on is None else [on])
        if _fits_broadcast_limit(lookup):
            lookup = F.broadcast(lookup)
        else:
            facts, lookup = self._salted(facts, lookup)
            conditions.append(F.col(self.salt) == F.col("_copy"))
        return facts.join(
            lookup.withColumnRenamed(self.name, "_key"), conditions, how
        ).drop("_key", "_copy")

    def _salted(
        self, facts: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        key = F.col(self.name)
        num_salts = F.when(key.isNull(), self._pieces)
        for count, values in self._hot_values.items():
            num_salts = num_salts.when(key.isin(values), count)
        num_salts = num_salts.otherwise(1)
        if self.salt not in facts.columns:
            facts = facts.withColumn(
                self.salt, F.pmod(deterministic_row_hash(facts), num_salts)
            )
        lookup = lookup.filter(key.isNotNull()).withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return facts, lookup.hint(self.strategy) if self.strategy else lookup

    @cached_property
    def _hot_values(self) -> dict[int, list]:
        """Key values that exceed one split, grouped by salt count, which is rounded up to a power of two.

        There are always fewer hot values than splits, so collecting that many rows misses none. Before rounding,
        the salt count is capped at the value's estimated row count.
        """
        sample = (
            self._probed.select(self.name).sample(SKEW_SAMPLE_FRACTION, seed=1).dropna()
        )
        counts = (
            sample.rollup(self.name).count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
        )
        top_counts = dict(counts.orderBy(F.desc("count"), self.name).take(self._pieces))
        sample_size = top_counts.pop(None, 0)
        values_by_salt_count = defaultdict(list)
        for value, row_count in top_counts.items():
            num_splits = math.ceil(
                min(
                    row_count / sample_size * self._pieces,
                    row_count / SKEW_SAMPLE_FRACTION,
                )
            )
            if num_splits > 1:
                values_by_salt_count[1 << (num_splits - 1).bit_length()].append(value)
        return values_by_salt_count


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    on: Column | None = None,
) -> DataFrame:
    """Perform a one-off join on a ``SkewedKey`` and drop the salt column."""
    skewed_key = SkewedKey(facts, key)
    return skewed_key.join(facts, lookup, how, on).drop(skewed_key.salt)


def rows_in_conflicting_groups(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows whose group has more than one distinct ``value_col``, with the group minimum as ``least``.

    Conflicts are found by aggregating only the key and value columns. When they are rare, as is typical, the full
    rows are never shuffled. Rows with a null key are excluded.
    """
    join_key, *other_keys = keys
    groups = df.dropna(subset=list(keys)).groupBy(
        join_key, *[F.col(key).alias(f"_{key}") for key in other_keys]
    )
    conflicts = groups.agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("most")
    ).filter(F.col("least") < F.col("most"))
    same_group = reduce(
        and_, (F.col(key) == F.col(f"_{key}") for key in other_keys), F.lit(True)
    )
    return salted_join(
        df, materialize(conflicts.drop("most")), join_key, on=same_group
    ).select(*df.columns, "least")


def expand_range(
    df: DataFrame, start_col: str, end_col: str, name: str, block: int = 4096
) -> DataFrame:
    """Explode each row's inclusive range into one row per integer, repartitioning long ranges in blocks."""
    block_starts = F.sequence(start_col, end_col, F.lit(block))
    blocks = df.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_start", F.explode(block_starts)
    )
    block_values = F.sequence("_start", F.least(F.col("_start") + (block - 1), end_col))
    return blocks.repartition(*blocks.columns).select(
        *df.columns, F.explode(block_values).alias(name)
    )
