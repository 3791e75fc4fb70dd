"""Trial runs of the load and export jobs. Each writes to a new workspace and returns the output it reads back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.dates import in_period
from clickledger.functions.measures import sum_or_zero
from clickledger.jobs.extracts import MarketExtractWriter
from clickledger.jobs.incremental import DailySpend, EarningsArchive, CurrentLabelTable
from clickledger.jobs.intake import validate_sales
from clickledger.jobs.reporting import ActivePublishers
from clickledger.operators.joins import union_by_name
from clickledger.plans.daily import publisher_history
from clickledger.plans.quality import OK
from clickledger.plans.ranking import rank_publishers
from clickledger.plans.reports import named_daily_performance
from clickledger.queries.defaults import (
    AS_OF,
    LAST_QUARTER,
    PREVIOUS_RUN,
    QUARTER_BEFORE_LAST,
)
from clickledger.rules import LEGACY, Period
from clickledger.schemas import EARNINGS, PUBLISHER_DAILY, PUBLISHER_RANKING
from clickledger.session import new_workspace_path
from clickledger.sources.formats import PARQUET
from clickledger.sources.tables import DatePartitionedTable, StoredTable
from clickledger.sources.warehouse import Warehouse

CUTOFFS_WITH_RERUN = (date(2025, 4, 28), PREVIOUS_RUN, AS_OF, AS_OF)
LABEL_BATCH_STARTS = (date(2025, 1, 1), date(2025, 4, 1))


def append_new_loads(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[date] = CUTOFFS_WITH_RERUN
) -> DataFrame:
    """Incrementally load the earnings archive up to each cutoff and return it. Reruns are idempotent."""
    archive = EarningsArchive(spark, new_workspace_path(spark, "earnings-archive"))
    for cutoff in cutoffs:
        archive.append_new_loads(Warehouse(spark, data_dir).earnings, cutoff)
    return archive.table.read()


def late_rows_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (PREVIOUS_RUN, AS_OF, AS_OF)
) -> DataFrame:
    """Upsert earnings loaded by each cutoff into daily spend; return it with the last batch's change type per key."""
    daily_spend = DailySpend(spark, new_workspace_path(spark, "daily-spend"))
    for cutoff in cutoffs:
        daily_spend.merge_new_loads(Warehouse(spark, data_dir).earnings, cutoff)
    return daily_spend.read()


def business_model_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_starts: Sequence[date] = LABEL_BATCH_STARTS
) -> DataFrame:
    """Upsert the manually maintained labels in batches by load date and return each publisher's current label."""
    label_table = CurrentLabelTable(spark, new_workspace_path(spark, "label-register"))
    pending_labels = Warehouse(spark, data_dir).labels
    for batch_start in batch_starts:
        label_table.apply(pending_labels.filter(F.col("load_dt") < batch_start))
        pending_labels = pending_labels.filter(F.col("load_dt") >= batch_start)
    label_table.apply(pending_labels)
    return label_table.read()


def sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sales and summarize the clean and quarantined rows per load date and verdict."""
    validated = validate_sales(
        Warehouse(spark, data_dir), new_workspace_path(spark, "validated-sales")
    )
    sales = union_by_name(
        [validated.clean().withColumn("verdict", F.lit(OK)), validated.quarantine()]
    )
    return sales.groupBy("load_dt", "verdict").agg(
        F.count("*").alias("sale_rows"), sum_or_zero("igmb").alias("igmb")
    )


def active_publishers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active publishers per market and week or quarter from stored daily sketches."""
    tables = Warehouse(spark, data_dir)
    active_publishers = ActivePublishers(
        spark, new_workspace_path(spark, "publisher-summaries")
    )
    active_publishers.add_new_loads(tables.clicks)
    return active_publishers.per_period(tables.calendar, tables.markets)


def market_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each market's daily performance metrics with company names to CSV and read them back."""
    tables = Warehouse(spark, data_dir)
    daily_metrics = named_daily_performance(tables.performance, tables.publishers)
    writer = MarketExtractWriter(
        spark, new_workspace_path(spark, "market-csv"), daily_metrics.schema
    )
    writer.publish(daily_metrics, tables.markets)
    return writer.read()


def export_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history of the daily publisher table to one Parquet directory per market and read it back."""
    tables = Warehouse(spark, data_dir)
    writer = MarketExtractWriter(
        spark, new_workspace_path(spark, "market-parquet"), PUBLISHER_DAILY, PARQUET
    )
    writer.publish(
        publisher_history(tables.sales, tables.earnings, tables.clicks), tables.markets
    )
    return writer.read()


def appended_window_earnings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Append each restatement window's earnings to a table without deduplicating, and return its contents."""
    table = StoredTable(spark, new_workspace_path(spark, "window-earnings"), EARNINGS)
    for period in LEGACY.restated_periods(as_of):
        table.append(
            Warehouse(spark, data_dir).earnings.filter(in_period("trans_dt", period))
        )
    return table.read()


def settled_earnings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Write earnings to a date-partitioned table, delete the restated dates and return the remaining rows."""
    table = DatePartitionedTable(
        spark, new_workspace_path(spark, "settled-earnings"), EARNINGS
    )
    table.replace(Warehouse(spark, data_dir).earnings)
    table.delete_dates(LEGACY.restated_dates(as_of))
    return table.read()


def replaced_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    quarters: Sequence[Period] = (QUARTER_BEFORE_LAST, LAST_QUARTER)
) -> DataFrame:
    """Overwrite a table with each quarter's ranking in order and return its final contents."""
    tables = Warehouse(spark, data_dir)
    ranking_table = StoredTable(
        spark, new_workspace_path(spark, "ranking"), PUBLISHER_RANKING
    )
    for quarter in quarters:
        ranking_table.replace(
            rank_publishers(
                tables.performance, tables.publishers, tables.labels, quarter
            )
        )
    return ranking_table.read()
