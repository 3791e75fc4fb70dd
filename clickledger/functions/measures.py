"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickledger.schemas import GRAND_TOTAL, LONG, TOTAL


def sum_or_zero(amount: str | Column, data_type: DataType = TOTAL) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def sum_counts(count: str | Column) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return sum_or_zero(count, LONG)


def sum_performance_igmb(condition: Column | None = None) -> Column:
    """Sum desktop and mobile merchandise value for performance rows matching ``condition``, treating nulls as 0."""
    total_igmb = F.zeroifnull("igmb_desktop") + F.zeroifnull("igmb_mobile")
    return sum_or_zero(
        total_igmb if condition is None else F.when(condition, total_igmb), GRAND_TOTAL
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the change relative to the absolute value of ``previous``, or null if ``previous`` is 0."""
    return safe_ratio(current - previous, F.abs(previous))
