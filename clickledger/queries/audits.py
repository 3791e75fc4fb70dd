"""Warehouse audits for data quality issues, anomalies and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import gates, lateness, quality, sellers, trends
from clickledger.queries.defaults import AS_OF, PREVIOUS_RUN
from clickledger.rules import Period
from clickledger.sources.warehouse import Warehouse

READINESS_REPLAY_PERIOD = Period(date(2024, 1, 8), date(2025, 6, 2))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table's key columns: row, null and distinct counts, and the most frequent value."""
    return quality.source_profile(Warehouse(spark, data_dir).facts())


def orphan_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers that appear in fact tables but are missing from the account master."""
    tables = Warehouse(spark, data_dir)
    return quality.find_orphan_publishers(
        tables.facts(), tables.publishers, tables.labels
    )


def double_credited_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales credited to multiple publishers, which are double-counted in the daily tables."""
    return quality.find_double_credited_sales(Warehouse(spark, data_dir).sales)


def pair_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct sales that would collide on a key built by concatenating their two IDs."""
    return quality.find_pair_key_collisions(Warehouse(spark, data_dir).sales)


def performance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the performance feed used for ranking against raw affiliate sales."""
    tables = Warehouse(spark, data_dir)
    return quality.reconcile_performance(
        tables.performance, tables.sales, tables.calendar
    )


def legacy_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the legacy rules overstate each program's all-time sales, revenue and business sales."""
    tables = Warehouse(spark, data_dir)
    return quality.compute_legacy_rule_impact(
        tables.sales, tables.sellers, tables.segments
    )


def segment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each seller's overlapping business grade intervals and the sales they duplicate through join fan-out."""
    tables = Warehouse(spark, data_dir)
    return sellers.find_segment_overlaps(tables.segments, tables.sales)


def spend_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a publisher was paid despite referring no sales in the program for four weeks."""
    tables = Warehouse(spark, data_dir)
    return trends.find_spend_without_sales(tables.earnings, tables.sales)


def click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily click spikes relative to each publisher's trailing mean, with rejected click counts."""
    return trends.detect_click_spikes(Warehouse(spark, data_dir).clicks)


def readiness_history(
    spark: SparkSession, data_dir: str, *, runs: Period = READINESS_REPLAY_PERIOD
) -> DataFrame:
    """Replay the readiness gate for past weeks to show how often reports were published with incomplete data."""
    return gates.readiness_history(
        Warehouse(spark, data_dir).facts(*gates.GATED_SOURCES), runs
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table's ingestion lag to check whether the restatement windows are wide enough."""
    return lateness.late_arrival_profile(Warehouse(spark, data_dir).facts())


def restatement_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old_run: date = PREVIOUS_RUN,
    new_run: date = AS_OF
) -> DataFrame:
    """Return the previously published daily metrics that a restatement changes."""
    tables = Warehouse(spark, data_dir)
    return lateness.restatement_changes(
        tables.sales, tables.earnings, tables.clicks, old_run, new_run
    )


def restatement_backlog(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report unprocessed late-arriving sales and when, if ever, a weekly run will process them."""
    return lateness.restatement_backlog(Warehouse(spark, data_dir).sales, as_of)


def late_sales_nowcast(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each recent day's final sales count, including late-arriving rows."""
    return lateness.late_sales_nowcast(Warehouse(spark, data_dir).sales, as_of)
