"""Sweep-line algorithms over inclusive date intervals (``beg_dt``, ``end_dt``).

Intervals are pre-aggregated to one row per key and boundary day, so a window partition has at most one row per
day even for a skewed key. Intervals that are reversed or have a null key or bound are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _boundary_events(intervals: DataFrame, *keys: str) -> DataFrame:
    """Return the number of interval starts and the net change in active intervals per key and day."""
    start_event = F.struct(F.col("beg_dt").alias("day"), F.lit(1).alias("step"))
    end_event = F.struct(F.date_add("end_dt", 1).alias("day"), F.lit(-1).alias("step"))
    return (
        intervals.dropna(subset=keys)
        .filter(F.col("beg_dt") <= F.col("end_dt"))
        .select(*keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, "day")
        .agg(
            F.count_if(F.col("step") > 0).alias("opened"), F.sum("step").alias("change")
        )
    )


def overlap_depth_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Return maximal disjoint ranges (``from_dt``, ``to_dt``) with a constant count of active intervals (``depth``)."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    return (
        _boundary_events(intervals, *keys)
        .filter(F.col("change") != 0)
        .select(
            *keys,
            F.col("day").alias("from_dt"),
            F.date_sub(F.lead("day").over(day_window), 1).alias("to_dt"),
            F.sum("change").over(day_window).alias("depth"),
        )
        .filter(F.col("depth") > 0)
    )


def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent intervals (``beg_dt``, ``end_dt``) and count the inputs ``merged`` into each."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    is_run_start = F.col("depth") == F.col("change")
    return (
        _boundary_events(intervals, *keys)
        .withColumn("depth", F.sum("change").over(day_window))
        .withColumn("run", F.count_if(is_run_start).over(day_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("day").alias("beg_dt"),
            F.date_sub(F.max("day"), 1).alias("end_dt"),
            F.sum("opened").alias("merged"),
        )
        .drop("run")
    )
