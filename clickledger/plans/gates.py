"""Job control checks: source freshness, whether a run is due, and which quarter to rank."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import date_literal, within_lookback
from clickledger.operators.joins import union_by_name
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import FACT_DATE_COLUMNS

# Maps each weekly report source to its latest-date column in the readiness history.
GATED_SOURCES = {
    "sale_transactions": "sales_dt",
    "earnings": "earnings_dt",
    "affiliate_clicks": "clicks_dt",
}


def latest_date(
    df: DataFrame, as_of: date, rules: Rules = LEGACY, date_col: str = "trans_dt"
) -> DataFrame:
    """Return one row with ``max_dt``, null if the lookback window is empty. Older data is not scanned."""
    return df.filter(within_lookback(date_col, as_of, rules.lookback_days)).agg(
        F.max(date_col).alias("max_dt")
    )


def source_freshness(
    sources: Mapping[str, DataFrame], as_of: date, rules: Rules = LEGACY
) -> DataFrame:
    """Return the latest date, lag and freshness flag of each fact table. A table with no recent rows is stale."""
    latest_dates = union_by_name(
        latest_date(df, as_of, rules, FACT_DATE_COLUMNS[name]).select(
            F.lit(name).alias("source"), "max_dt"
        )
        for name, df in sources.items()
    )
    lag = F.datediff(F.lit(as_of), "max_dt")
    return latest_dates.withColumns({"lag_days": lag, "fresh": _is_fresh(lag, rules)})


def readiness_gate(freshness: DataFrame) -> DataFrame:
    """Add ``ready`` (any source is fresh) and ``ready_strict`` (all are) to the ``source_freshness`` output."""
    readiness = freshness.agg(
        F.collect_list(F.struct(*freshness.columns)).alias("sources"),
        F.bool_or("fresh").alias("ready"),
        F.bool_and("fresh").alias("ready_strict"),
    )
    return readiness.select(F.inline("sources"), "ready", "ready_strict")


def readiness_history(
    sources: Mapping[str, DataFrame], run_period: Period, rules: Rules = LEGACY
) -> DataFrame:
    """Evaluate the readiness gate as of each weekly run from ``run_period.first`` through ``run_period.last``.

    Each source is scanned once. Rows are grouped by the first run they were visible to, and the small set of
    resulting max dates is carried forward to later runs.
    """
    last_run_index = (run_period.last - run_period.first).days // 7
    first_visible_run = F.greatest(
        F.ceil(F.datediff("load_dt", F.lit(run_period.first)) / 7), F.lit(0)
    )
    max_dates = union_by_name(
        sources[name]
        .groupBy(first_visible_run.alias("first_run"))
        .agg(F.max(FACT_DATE_COLUMNS[name]).alias(column))
        for name, column in GATED_SOURCES.items()
    )
    all_runs = max_dates.sparkSession.range(
        0, last_run_index + 1, numPartitions=1
    ).toDF("run")
    carried_forward = max_dates.filter(F.col("first_run") <= last_run_index).withColumn(
        "run", F.explode(F.sequence("first_run", F.lit(last_run_index)))
    )

    lags = {column: F.datediff("as_of", column) for column in GATED_SOURCES.values()}
    freshness_flags = [_is_fresh(lag, rules) for lag in lags.values()]
    return (
        union_by_name([carried_forward, all_runs])
        .withColumn(
            "as_of", F.date_add(F.lit(run_period.first), (F.col("run") * 7).cast("int"))
        )
        .groupBy("as_of")
        .agg(
            *[
                F.max(F.when(lag <= rules.lookback_days, F.col(column))).alias(column)
                for column, lag in lags.items()
            ]
        )
        .withColumns(
            {
                "ready": F.greatest(*freshness_flags),
                "ready_strict": F.least(*freshness_flags),
            }
        )
    )


def _is_fresh(lag: Column, rules: Rules) -> Column:
    return F.coalesce(lag <= rules.max_lag_days, F.lit(False))


def checkpoint_gate(latest: DataFrame, due_dt: date | None) -> DataFrame:
    """Add ``due``, true once ``max_dt`` reaches the checkpoint. With no checkpoint, any recent data makes it true."""
    checkpoint = date_literal(due_dt)
    is_due = F.col("max_dt") >= F.coalesce(checkpoint, "max_dt")
    return latest.withColumns(
        {"due_dt": checkpoint, "due": F.coalesce(is_due, F.lit(False))}
    )


def previous_quarter_days(calendar: DataFrame, day: Column) -> DataFrame:
    """Return the calendar rows of the previous quarter relative to ``day``, a literal or scalar subquery."""
    quarter_id = calendar.filter(F.col("cal_dt") == day).select("qtr_id").scalar()
    return calendar.filter(F.col("qtr_id") == quarter_id - 1)


def previous_quarter(calendar: DataFrame, day: Column) -> DataFrame:
    """Return one row with the previous quarter's bounds, null if the calendar lacks ``day`` or that quarter."""
    return previous_quarter_days(calendar, day).agg(
        F.max("qtr_beg_dt").alias("qtr_beg_dt"), F.max("qtr_end_dt").alias("qtr_end_dt")
    )


def quarter_to_rank(calendar: DataFrame, day: Column) -> Period | None:
    """Collect ``previous_quarter`` as Python dates, so filters on the quarter can be pushed down to the scan."""
    start_date, end_date = previous_quarter(calendar, day).first()
    return Period(start_date, end_date) if start_date else None


class ReportingPeriods(NamedTuple):
    """A run's ``latest`` data date, the previous ``quarter``, and the start dates of the full ``weeks`` since."""

    latest: date
    quarter: Period
    weeks: list[date]


def reporting_periods(
    performance: DataFrame, calendar: DataFrame, as_of: date, rules: Rules = LEGACY
) -> ReportingPeriods | None:
    """Return the reporting periods for a run on ``as_of``.

    Returns ``None`` if there is no recent data, or the calendar lacks the latest date or its previous quarter.
    """
    max_date = latest_date(performance, as_of, rules).first().max_dt
    if (quarter := quarter_to_rank(calendar, date_literal(max_date))) is None:
        return None
    week_start = F.col("retail_week_beg_dt")
    weeks = (
        calendar.filter(
            (week_start > quarter.last) & (F.date_add(week_start, 6) <= max_date)
        )
        .select(week_start)
        .distinct()
    )
    return ReportingPeriods(
        max_date, quarter, sorted(week[0] for week in weeks.collect())
    )


def ranking_is_stale(ranking: DataFrame, quarter_end: Column) -> DataFrame:
    """Return one row with the max ``end_dt``, flagged ``stale`` if the ranking is empty or ends before ``quarter_end``."""
    is_stale = F.col("end_dt").isNull() | (F.col("end_dt") < quarter_end)
    return ranking.agg(F.max("end_dt").alias("end_dt")).withColumn(
        "stale", F.coalesce(is_stale, F.lit(False))
    )


def next_checkpoint(calendar: DataFrame, day: Column) -> DataFrame:
    """Return the end date of the retail week containing ``day + 1``, or no rows if the calendar lacks that date."""
    next_day = calendar.filter(F.col("cal_dt") == F.date_add(day, 1))
    return next_day.select(F.date_add("retail_week_beg_dt", 6).alias("due_dt"))
