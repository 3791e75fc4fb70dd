"""Initial backfill of the daily tables, which weekly runs then update incrementally.

History is loaded in batches, oldest first. Each batch overwrites its own dates and checkpoints the last one as the
table's progress, so an interrupted backfill resumes where it left off without duplicating any date.
"""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import date_literal
from clickledger.jobs.steps import StepListener, log_step
from clickledger.operators.joins import union_by_name
from clickledger.plans.daily import publisher_daily_during
from clickledger.plans.sellers import build_b2c_daily_for_periods
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import FACT_DATE_COLUMNS
from clickledger.sources.tables import DatePartitionedTable
from clickledger.sources.warehouse import Warehouse

DATES_PER_STEP = 183


def backfill_publisher_daily(
    warehouse: Warehouse,
    table: DatePartitionedTable,
    rules: Rules = LEGACY,
    dates_per_step: int = DATES_PER_STEP,
    on_step: StepListener = log_step,
) -> None:
    facts = warehouse.facts("sale_transactions", "earnings", "affiliate_clicks")
    for dates in _pending_date_batches(table, facts, dates_per_step):
        df = publisher_daily_during(
            [Period(dates[0], dates[-1])], *facts.values(), rules
        )
        table.replace_dates(df, dates, progress=dates[-1].isoformat())
        on_step("publisher_daily")


def backfill_b2c_daily(
    warehouse: Warehouse,
    table: DatePartitionedTable,
    rules: Rules = LEGACY,
    dates_per_step: int = DATES_PER_STEP,
    on_step: StepListener = log_step,
) -> None:
    sales = warehouse.sales
    for dates in _pending_date_batches(
        table, {"sale_transactions": sales}, dates_per_step
    ):
        df = build_b2c_daily_for_periods(
            [Period(dates[0], dates[-1])],
            sales,
            warehouse.sellers,
            warehouse.segments,
            rules,
        )
        table.replace_dates(df, dates, progress=dates[-1].isoformat())
        on_step("b2c_daily")


def _pending_date_batches(
    table: DatePartitionedTable, facts: Mapping[str, DataFrame], batch_size: int
) -> Iterator[list[date]]:
    """Return batches of business dates not yet loaded. Only distinct dates are collected to the driver."""
    dates_df = union_by_name(
        df.select(F.col(FACT_DATE_COLUMNS[name]).alias("day"))
        for name, df in facts.items()
    ).dropna()
    if loaded_through := table.version().progress:
        dates_df = dates_df.filter(
            F.col("day") > date_literal(date.fromisoformat(loaded_through))
        )
    pending_dates = sorted(row.day for row in dates_df.distinct().collect())
    return (
        pending_dates[start : start + batch_size]
        for start in range(0, len(pending_dates), batch_size)
    )
