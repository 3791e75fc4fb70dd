"""Queries for the quarterly publisher ranking, its scheduling checks and its derived reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from clickledger.plans import gates, ranking
from clickledger.plans.dimensions import current_labels
from clickledger.queries.defaults import AS_OF, LAST_QUARTER, QUARTER_BEFORE_LAST
from clickledger.rules import LEGACY, Period, Rules
from clickledger.sources.warehouse import Warehouse


def _latest_performance_date(
    tables: Warehouse, as_of: date, rules: Rules = LEGACY
) -> Column:
    return gates.latest_date(tables.performance, as_of, rules).scalar()


def top_publishers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Return each program's top 125 publishers for the quarter preceding the latest quarter with data."""
    tables = Warehouse(spark, data_dir)
    quarter = gates.quarter_to_rank(
        tables.calendar, _latest_performance_date(tables, as_of, rules)
    )
    return ranking.get_top_publishers(
        tables.performance, tables.publishers, tables.labels, quarter, rules
    )


def publisher_ranking(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Rank all publishers within each program for the quarter preceding the latest quarter with data."""
    tables = Warehouse(spark, data_dir)
    quarter = gates.quarter_to_rank(
        tables.calendar, _latest_performance_date(tables, as_of, rules)
    )
    return ranking.rank_publishers(
        tables.performance, tables.publishers, tables.labels, quarter, rules
    )


def publisher_ranking_corrected(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank publishers using rows loaded by ``as_of``, counting each publisher once under its latest label."""
    snapshot = Warehouse(spark, data_dir).as_of(as_of)
    quarter = gates.quarter_to_rank(
        snapshot.calendar, _latest_performance_date(snapshot, as_of)
    )
    return ranking.rank_publishers(
        snapshot.performance,
        snapshot.publishers,
        current_labels(snapshot.labels),
        quarter,
    )


def checkpoint_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    due_dt: date | None = date(2025, 5, 10)
) -> DataFrame:
    """Check whether the performance feed has reached the checkpoint date, making the ranking job due."""
    snapshot = Warehouse(spark, data_dir).as_of(as_of)
    return gates.checkpoint_gate(gates.latest_date(snapshot.performance, as_of), due_dt)


def previous_quarter_days(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the calendar rows of the quarter to rank."""
    tables = Warehouse(spark, data_dir)
    return gates.previous_quarter_days(
        tables.calendar, _latest_performance_date(tables, as_of)
    )


def previous_quarter(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the start and end dates of the quarter to rank."""
    tables = Warehouse(spark, data_dir)
    return gates.previous_quarter(
        tables.calendar, _latest_performance_date(tables, as_of)
    )


def ranking_is_stale(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    ranked: Period = QUARTER_BEFORE_LAST
) -> DataFrame:
    """Check whether the ranking for the ``ranked`` period is stale and needs to be rebuilt."""
    tables = Warehouse(spark, data_dir)
    quarter_end = (
        gates.previous_quarter(tables.calendar, _latest_performance_date(tables, as_of))
        .select("qtr_end_dt")
        .scalar()
    )
    totals = ranking.aggregate_publisher_totals(
        ranking.filter_ranking_input(tables.performance, ranked)
    )
    return gates.ranking_is_stale(totals, quarter_end)


def advance_checkpoint(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the next checkpoint after a ranking run that is due on ``as_of``."""
    snapshot = Warehouse(spark, data_dir).as_of(as_of)
    return gates.next_checkpoint(
        snapshot.calendar, _latest_performance_date(snapshot, as_of)
    )


def market_ranking(
    spark: SparkSession, data_dir: str, *, quarter: Period = LAST_QUARTER
) -> DataFrame:
    """Return each market's top publishers. A multi-country market gets one combined ranking."""
    tables = Warehouse(spark, data_dir)
    return ranking.rank_publishers_by_market(
        tables.performance, tables.markets, tables.publishers, quarter
    )


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which publishers entered, stayed in or left each program's top N between quarters."""
    tables = Warehouse(spark, data_dir)
    return ranking.compute_rank_movement(tables.performance, tables.calendar)


def ranking_late_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: Period = LAST_QUARTER,
    frozen_on: date = date(2025, 4, 7)
) -> DataFrame:
    """Compare the top publishers as of ``frozen_on`` with a ranking that includes late-arriving data."""
    return ranking.compute_ranking_late_drift(
        Warehouse(spark, data_dir).performance, quarter, frozen_on
    )


def label_fanout_audit(
    spark: SparkSession, data_dir: str, *, quarter: Period = LAST_QUARTER
) -> DataFrame:
    """Find publishers whose ranking totals are inflated or split by join fan-out from multiple label rows."""
    tables = Warehouse(spark, data_dir)
    return ranking.audit_label_fanout(tables.performance, tables.labels, quarter)


def business_model_rollup(
    spark: SparkSession, data_dir: str, *, quarter: Period = LAST_QUARTER
) -> DataFrame:
    """Roll up merchandise value and active publishers by program, business model and sub-model, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return ranking.rollup_by_business_model(tables.performance, tables.labels, quarter)


def program_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each program is in its largest publishers, per quarter."""
    tables = Warehouse(spark, data_dir)
    return ranking.compute_program_concentration(tables.performance, tables.calendar)
