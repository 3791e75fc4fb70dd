"""Run the refresh jobs in an isolated workspace to preview what they would write to the production tables."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.dates import date_literal
from clickledger.functions.measures import sum_performance_igmb, sum_counts, sum_or_zero
from clickledger.jobs.backfill import backfill_b2c_daily, backfill_publisher_daily
from clickledger.jobs.quarterly import LEADER_WEEKS, QuarterReports
from clickledger.jobs.ranking import RankingRefresh, RankingStatus, store_sales_feed
from clickledger.jobs.repair import repair_publisher_daily
from clickledger.jobs.reporting import ReportPack
from clickledger.jobs.steps import Stopped, stop_after
from clickledger.jobs.weekly import WeeklyRefresh, WeeklyStatus
from clickledger.operators.joins import union_by_name
from clickledger.plans.daily import control_totals, daily_changes, publisher_history
from clickledger.queries.defaults import AS_OF, LAST_QUARTER, PREVIOUS_RUN
from clickledger.rules import Period, Rules
from clickledger.schemas import GRAIN, GRAND_TOTAL
from clickledger.session import new_workspace_path, run_concurrently
from clickledger.sources.warehouse import Warehouse

CONSECUTIVE_RUN_DATES = (PREVIOUS_RUN, AS_OF)
STALLED_FEED_RUN_DATES = (date(2025, 4, 14), date(2025, 4, 21))
QUARTER_BOUNDARY_RUN_DATES = tuple(
    Period(date(2025, 3, 31), date(2025, 4, 28)).days()[::7]
)
MARKETS_BY_RUN = {date(2024, 7, 1): ("UK", "DE"), date(2025, 2, 10): ("FR", "FRITES")}


def _create_weekly_job(spark: SparkSession, data_dir: str) -> WeeklyRefresh:
    return WeeklyRefresh(
        Warehouse(spark, data_dir), new_workspace_path(spark, "weekly")
    )


def _aggregate_summary_metrics(daily_df: DataFrame, *group_cols: str) -> DataFrame:
    amount_aggs = [
        sum_or_zero(name).alias(name)
        for name in ("igmb_desktop", "igmb_mobile", "spend")
    ]
    return daily_df.groupBy(*group_cols).agg(
        *amount_aggs, sum_counts("click_all").alias("click_all")
    )


def weekly_refresh(
    spark: SparkSession, data_dir: str, *, runs: Sequence[date] = CONSECUTIVE_RUN_DATES
) -> DataFrame:
    """Run the weekly job for each date and return the market extracts aggregated by market and grain."""
    job = _create_weekly_job(spark, data_dir)
    for as_of in runs:
        job.run(as_of)
    return _aggregate_summary_metrics(job.extracts.read(), "market", *GRAIN)


def weekly_refresh_not_ready(
    spark: SparkSession, data_dir: str, *, runs: Sequence[date] = STALLED_FEED_RUN_DATES
) -> DataFrame:
    """Return the readiness status, stored table totals and extract totals after each weekly run."""
    job = _create_weekly_job(spark, data_dir)
    run_summaries = []
    for as_of in runs:
        is_ready = job.run(as_of).status is WeeklyStatus.PUBLISHED
        outputs = {"stored": job.publisher_daily.read(), "extract": job.extracts.read()}
        columns = [date_literal(as_of).alias("as_of"), F.lit(is_ready).alias("ready")]
        for name in outputs:
            in_output = F.col("place") == name
            columns += [
                sum_performance_igmb(in_output).alias(f"{name}_igmb"),
                sum_or_zero(F.when(in_output, F.col("spend")), GRAND_TOTAL).alias(
                    f"{name}_spend"
                ),
                sum_counts(F.when(in_output, F.col("click_all"))).alias(
                    f"{name}_clicks"
                ),
            ]
        run_summaries.append(
            union_by_name(
                df.withColumn("place", F.lit(name)) for name, df in outputs.items()
            ).agg(*columns)
        )
    return union_by_name(run_summaries)


def weekly_refresh_restart(
    spark: SparkSession, data_dir: str, *, runs: Sequence[date] = CONSECUTIVE_RUN_DATES
) -> DataFrame:
    """Interrupt the last run between its two table writes, rerun it and return the daily publisher metrics."""
    warehouse = Warehouse(spark, data_dir)
    workspace = new_workspace_path(spark, "weekly")
    *completed_runs, interrupted_run = runs
    for as_of in completed_runs:
        WeeklyRefresh(warehouse, workspace).run(as_of)
    with suppress(Stopped):
        WeeklyRefresh(warehouse, workspace).run(
            interrupted_run, stop_after("b2c_daily")
        )
    restarted_job = WeeklyRefresh(warehouse, workspace)
    restarted_job.run(interrupted_run)
    return _aggregate_summary_metrics(restarted_job.publisher_daily.read(), *GRAIN)


def b2c_restatement(
    spark: SparkSession, data_dir: str, *, runs: Sequence[date] = CONSECUTIVE_RUN_DATES
) -> DataFrame:
    """Return the daily B2C table after successive weekly restatements."""
    job = _create_weekly_job(spark, data_dir)
    for as_of in runs:
        job.restate_b2c_daily(as_of)
    return job.b2c_daily.read()


def daily_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily publisher table after a full backfill that is interrupted after one step and resumed."""
    job = _create_weekly_job(spark, data_dir)
    with suppress(Stopped):
        backfill_publisher_daily(
            job.warehouse, job.publisher_daily, on_step=stop_after("publisher_daily")
        )
    backfill_publisher_daily(job.warehouse, job.publisher_daily)
    return job.publisher_daily.read()


def b2c_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily B2C table and return its full history."""
    job = _create_weekly_job(spark, data_dir)
    backfill_b2c_daily(job.warehouse, job.b2c_daily)
    return job.b2c_daily.read()


def ranking_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    due_dt: date = date(2025, 5, 3),
) -> DataFrame:
    """Run the ranking job once and return the top publishers per market with the updated checkpoint date."""
    job = RankingRefresh(
        Warehouse(spark, data_dir), new_workspace_path(spark, "ranking")
    )
    job.set_due_date(due_dt)
    job.run(as_of)
    return job.extracts.read().withColumn("due_dt", date_literal(job.due_date()))


def ranking_refresh_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[date] = QUARTER_BOUNDARY_RUN_DATES,
) -> DataFrame:
    """Return the outcome, checkpoint date and ranking summary after each run of the ranking job."""
    warehouse = Warehouse(spark, data_dir)
    workspace = new_workspace_path(spark, "ranking")
    run_summaries = []
    for as_of in runs:
        job = RankingRefresh(warehouse, workspace)
        result = job.run(as_of)
        outcome = result.status if result.published else RankingStatus.NOT_DUE
        run_summaries.append(
            job.ranking.read().agg(
                date_literal(as_of).alias("as_of"),
                date_literal(result.latest_dt).alias("latest_dt"),
                F.lit(outcome.value).alias("outcome"),
                date_literal(result.due_dt).alias("due_dt"),
                F.max("end_dt").alias("end_dt"),
                F.count_distinct("publisher_id").alias("publishers"),
            )
        )
    return union_by_name(run_summaries)


def ranking_from_sales(
    spark: SparkSession, data_dir: str, *, quarter: Period = LAST_QUARTER
) -> DataFrame:
    """Build the ranking from stored daily aggregates of raw sales instead of the performance feed."""
    warehouse = Warehouse(spark, data_dir)
    workspace = new_workspace_path(spark, "ranking")
    job = RankingRefresh(
        warehouse,
        workspace,
        feed=store_sales_feed(warehouse, f"{workspace}/sales_feed"),
    )
    job.rebuild(quarter)
    return job.ranking.read()


def catalog_publication(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[date] = QUARTER_BOUNDARY_RUN_DATES[:2],
) -> DataFrame:
    """Return control totals for the daily publisher table, read through the catalog after each run."""
    warehouse = Warehouse(spark, data_dir)
    workspace = new_workspace_path(spark, "published")
    database = workspace.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workspace}/catalog'")
    jobs = WeeklyRefresh(warehouse, workspace, publish_in=database), RankingRefresh(
        warehouse, workspace, publish_in=database
    )
    snapshots = []
    for as_of in runs:
        run_concurrently(spark, *[partial(job.run, as_of) for job in jobs])
        snapshots.append(
            spark.table(f"{database}.publisher_daily").withColumn(
                "as_of", date_literal(as_of)
            )
        )
    publisher_count = F.count_distinct("publisher_id").alias("publishers")
    return (
        union_by_name(snapshots)
        .groupBy("as_of", "trans_dt", "program_id")
        .agg(publisher_count, *control_totals())
    )


def daily_table_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: date = date(2025, 4, 21),
    as_of: date = AS_OF,
) -> DataFrame:
    """Repair the daily publisher table after an initial load and one weekly run, and return the changes by date."""
    job = _create_weekly_job(spark, data_dir)
    table = job.publisher_daily
    snapshot = job.warehouse.as_of(first_load)
    table.replace(publisher_history(snapshot.sales, snapshot.earnings, snapshot.clicks))
    job.restate_publisher_daily(as_of)
    before_df = table.read()
    repair_publisher_daily(job.warehouse.as_of(as_of), table)
    return daily_changes(before_df, table.read())


def run_date_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Mapping[date, Sequence[str]] = MARKETS_BY_RUN,
) -> DataFrame:
    """Return the top publishers' weekly metrics written by each run for its own quarter and markets."""
    job = QuarterReports(
        Warehouse(spark, data_dir), new_workspace_path(spark, "quarter-reports")
    )
    for as_of, markets in runs.items():
        job.run(as_of, markets)
    return union_by_name(
        job.report(as_of, "leader_weeks").read().select(LEADER_WEEKS.names)
        for as_of in runs
    )


def market_report_pack(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Run both refresh jobs with corrected rules and return the report published for each market's managers."""
    pack = ReportPack(
        Warehouse(spark, data_dir),
        new_workspace_path(spark, "report-pack"),
        Rules(corrected=True),
    )
    run_concurrently(
        spark, lambda: pack.weekly.run(as_of), lambda: pack.ranking.run(as_of)
    )
    pack.publish(as_of)
    return pack.files.read()
