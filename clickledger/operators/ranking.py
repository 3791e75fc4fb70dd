"""Ranks and running totals within groups that are too large for one task.

A regular window sorts each group in a single task. With few programs and a growing number of publishers, that
leaves most of the cluster idle, so groups are range-partitioned, processed in parallel and combined using offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import materialize, get_shuffle_partitions

Ordering = Sequence[str | Column]


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Ordering, measures: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total (``<name>_so_far``) and a group total (``<name>_in_group``) per non-null measure.

    ``order`` must be unique within each group. Each task processes at most one range partition, regardless of ties.
    """
    # Range bounds are sampled, so materialize the result to give both downstream plans the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", F.struct(F.lit(0), *keys))

    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = []
    for name, measure in measures.items():
        columns.append(
            (
                F.sum(measure).over(running_frame) + F.zeroifnull(f"_{name}_before")
            ).alias(f"{name}_so_far")
        )
        columns.append(
            (F.sum(measure).over(full_frame) + F.zeroifnull(f"_{name}_outside")).alias(
                f"{name}_in_group"
            )
        )

    # Safe to broadcast: only a partition's first and last groups can span others, so each yields at most two rows.
    offsets = F.broadcast(_cross_range_offsets(partitioned, measures))
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return repartitioned.join(offsets, ["_range", "_group"], "left").select(
        *df.columns, *columns
    )


def _cross_range_offsets(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """For each partition of a multi-partition group, sum the group's measures in preceding and all other partitions."""
    subtotals = df.groupBy("_range", "_group").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        "_group",
        F.count("*").over(full_frame).alias("_pieces"),
        *[
            F.sum(name).over(preceding_frame).alias(f"_{name}_before")
            for name in measures
        ],
        *[
            (F.sum(name).over(full_frame) - F.col(name)).alias(f"_{name}_outside")
            for name in measures
        ],
    )
    return offsets.filter(F.col("_pieces") > 1).drop("_pieces")


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Ordering, rank_col: str = "rk"
) -> DataFrame:
    """Number all rows from 1 within each group, like ``row_number``."""
    numbered = running_totals(df, keys, order, {"rows": F.lit(1)})
    return numbered.select(
        *df.columns, F.col("rows_so_far").cast("int").alias(rank_col)
    )


def top_within(
    df: DataFrame, keys: Sequence[str], order: Ordering, n: int, rank_col: str = "rk"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark keeps only ``n`` rows per group in each task before the shuffle,
    which makes a regular window safe. For larger ``n``, the full ranking is computed and then filtered.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_within(df, keys, order, rank_col)
    else:
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return ranked.filter(F.col(rank_col) <= n)


def first_within(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the first row of each group."""
    return top_within(df, keys, order, 1, "_position").drop("_position")
