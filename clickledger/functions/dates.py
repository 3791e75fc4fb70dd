"""Date predicates and conversions. Predicates compare against literals to allow pushdown to the file scan."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.rules import Period

ISO_DATE = "yyyy-MM-dd"


def date_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``F.lit``, this handles sentinel dates before year 1000 and types null as DATE."""
    return F.expr(f"DATE '{day}'" if day else "CAST(NULL AS DATE)")


def in_period(column: str, period: Period) -> Column:
    return F.col(column).between(date_literal(period.first), date_literal(period.last))


def in_any_period(column: str, periods: Iterable[Period]) -> Column:
    return reduce(or_, (in_period(column, period) for period in periods), F.lit(False))


def overlaps_any_period(
    periods: Iterable[Period], start_col: str = "beg_dt", end_col: str = "end_dt"
) -> Column:
    """Match rows whose inclusive range from ``start_col`` to ``end_col`` overlaps any of ``periods``."""
    return reduce(
        or_,
        (
            (F.col(start_col) <= end) & (F.col(end_col) >= start)
            for start, end in periods
        ),
        F.lit(False),
    )


def within_lookback(column: str, as_of: date, days: int) -> Column:
    """Match dates on or after ``as_of`` minus ``days``, including dates after ``as_of``."""
    return F.col(column) >= as_of - timedelta(days)


def week_start(column: str | Column) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(column, F.dayofweek(column) - 1)


def month_number(column: str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202505."""
    return F.year(column) * 100 + F.month(column)


def to_iso(column: str | Column) -> Column:
    return F.date_format(column, ISO_DATE)


def from_iso(column: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return F.when(column.rlike(r"^\d{4}-\d{2}-\d{2}\z"), column.try_cast("date"))


def in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Match ``dates``, where ``None`` matches a null date. Never null, so its negation selects all other rows."""
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    in_list = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return (
        F.col(column).isNull() | in_list
        if None in dates
        else F.col(column).isNotNull() & in_list
    )
