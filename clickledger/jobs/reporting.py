"""Reports built from materialized results, without rescanning the raw fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clickledger.jobs.extracts import MarketExtractWriter
from clickledger.jobs.incremental import get_incremental_rows
from clickledger.jobs.ranking import RankingRefresh
from clickledger.jobs.weekly import WeeklyRefresh, WeeklyStatus
from clickledger.plans.market_report import MARKET_REPORT, market_report
from clickledger.plans.reports import last_full_week
from clickledger.plans.sketches import (
    estimate_active_publishers,
    build_daily_publisher_sketches,
)
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import DATE, INT, LONG, schema
from clickledger.sources.tables import StoredTable
from clickledger.sources.warehouse import Warehouse


class ReportPack:
    """Writes ``report_pack``, one CSV file per market, next to the weekly and ranking tables in ``output_dir``."""

    def __init__(self, warehouse: Warehouse, output_dir: str, rules: Rules = LEGACY):
        self.warehouse = warehouse
        self.rules = rules
        self.weekly = WeeklyRefresh(warehouse, output_dir, rules)
        self.ranking = RankingRefresh(warehouse, output_dir, rules)
        self.files = MarketExtractWriter(
            warehouse.spark,
            f"{output_dir}/{rules.table_name('report_pack')}",
            MARKET_REPORT,
        )

    def publish(self, as_of: date) -> WeeklyStatus:
        """Overwrite the files with the report for the last full week before ``as_of``.

        Nothing is written unless that day's weekly run has passed its freshness check and a ranking exists.
        """
        if not (self.weekly.has_published(as_of) and self.ranking.ranking.folders()):
            return WeeklyStatus.NOT_READY
        report = market_report(
            self.weekly.publisher_daily.read(),
            self.weekly.b2c_daily.read(),
            self.ranking.ranking.read(),
            self.warehouse.markets,
            last_full_week(as_of),
            self.rules,
        )
        # Each market's report is only a few hundred rows, and consumers expect a single sorted file.
        self.files.replace(
            report.repartition("market").sortWithinPartitions(
                "market", "line", "program_id", "rk"
            )
        )
        return WeeklyStatus.PUBLISHED


class ActivePublishers:
    """Compact daily sketches of click data, used to estimate the active publisher count for any market."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = LEGACY):
        self.rules = rules
        columns = schema(
            click_dt=DATE, program_id=INT, click_all=LONG, publishers=BinaryType()
        )
        self.summaries = StoredTable(spark, path, columns)

    def add_new_loads(self, clicks: DataFrame, cutoff: date | None = None) -> None:
        """Append sketches for clicks loaded since the last run, through ``cutoff`` (default: the latest load date).

        The cutoff is committed with the sketches, so reruns are idempotent. Sketches of late-arriving clicks are
        merged with their day's existing sketches at query time.
        """
        cutoff = cutoff or clicks.agg(F.max("load_dt")).first()[0]
        if (
            cutoff
            and (batch_df := get_incremental_rows(clicks, self.summaries, cutoff))
            is not None
        ):
            self.summaries.append(
                build_daily_publisher_sketches(batch_df, self.rules),
                progress=cutoff.isoformat(),
            )

    def per_period(self, calendar: DataFrame, markets: DataFrame) -> DataFrame:
        return estimate_active_publishers(self.summaries.read(), calendar, markets)
