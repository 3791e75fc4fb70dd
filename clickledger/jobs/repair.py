"""Repairs dates in the daily publisher table that fall outside the weekly restatement windows.

Missed runs and rows that arrive after their window has passed leave permanently incorrect values. Reconciliation
needs no record of either, because it compares the entire table against the fact tables.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import in_dates
from clickledger.operators.joins import union_by_name
from clickledger.plans.daily import (
    control_totals,
    daily_sources,
    publisher_history,
    source_totals,
)
from clickledger.rules import LEGACY, Rules
from clickledger.session import persisted
from clickledger.sources.tables import DatePartitionedTable
from clickledger.sources.warehouse import Warehouse


def repair_publisher_daily(
    warehouse: Warehouse, table: DatePartitionedTable, rules: Rules = LEGACY
) -> list[date | None]:
    """Atomically overwrite only the dates that differ from a full load, and return those dates.

    Control totals are compared first, which shuffles only aggregates. Matching totals do not guarantee matching
    rows, so the remaining dates are compared row by row across all columns.
    """
    facts = warehouse.sales, warehouse.earnings, warehouse.clicks
    sources = daily_sources(*facts, rules)
    # The expected rows derive from the same cached sources, so both checks and the rebuild scan the facts only once.
    with persisted(*sources):
        actual_df = table.read()
        expected_df = publisher_history(*facts, rules)
        mismatched_dates = find_mismatched_dates(
            actual_df.groupBy("trans_dt").agg(*control_totals()),
            source_totals(*sources),
        )
        needs_row_check = ~in_dates("trans_dt", mismatched_dates)
        mismatched_dates += find_mismatched_dates(
            actual_df.filter(needs_row_check), expected_df.filter(needs_row_check)
        )
        if mismatched_dates:
            table.replace_dates(expected_df, mismatched_dates)
    return sorted(mismatched_dates, key=str)


def find_mismatched_dates(left_df: DataFrame, right_df: DataFrame) -> list[date | None]:
    """Return the dates on which the DataFrames differ, comparing all columns and counting duplicate rows."""
    signed_df = union_by_name(
        [
            left_df.withColumn("balance", F.lit(1)),
            right_df.withColumn("balance", F.lit(-1)),
        ]
    )
    # A single struct grouping key is compared as bytes, whereas separate decimal keys are decoded at every step.
    count_diff_df = signed_df.groupBy(F.struct(*left_df.columns).alias("row")).agg(
        F.sum("balance").alias("balance")
    )
    unmatched_df = count_diff_df.filter("balance <> 0").select("row.trans_dt")
    return sorted((row.trans_dt for row in unmatched_df.distinct().collect()), key=str)
