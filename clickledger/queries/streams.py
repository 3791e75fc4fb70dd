"""Replay the full warehouse history through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.session import new_workspace_path
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming import jobs
from clickledger.streaming.live_table import LiveTable
from clickledger.streaming.replay import replay


def _replay_and_read(
    job: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        job, Warehouse(spark, data_dir), new_workspace_path(spark, "replay")
    ).read()


def stream_publisher_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily publisher table, updated from three streams instead of by weekly restatement."""
    return _replay_and_read(jobs.PublisherDaily, spark, data_dir)


def stream_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts of valid and rejected clicks per day and program."""
    return _replay_and_read(jobs.ClickCounts, spark, data_dir)


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated clicks per day, program and publisher."""
    clicks_df = _replay_and_read(jobs.UniqueClicks, spark, data_dir)
    return clicks_df.groupBy("click_dt", "program_id", "publisher_id").agg(
        F.count("*").alias("unique_clicks")
    )


def stream_b2c_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business sellers' affiliate sales, filtered from the sales stream."""
    return _replay_and_read(jobs.BusinessSales, spark, data_dir)


def stream_spend_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per publisher over four-week windows with a one-week slide."""
    return _replay_and_read(jobs.SlidingSpend, spark, data_dir)


def stream_quarter_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top publishers per program and quarter, updated for late-arriving data and refunds."""
    return _replay_and_read(jobs.QuarterlyTopPublishers, spark, data_dir)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity sessions per publisher, to identify those inactive for more than a week."""
    return _replay_and_read(jobs.ActivitySessions, spark, data_dir)


def stream_sales_click_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales matched to clicks in the trailing week, to detect sales with no matching click."""
    return _replay_and_read(jobs.SalesClickMatch, spark, data_dir)
