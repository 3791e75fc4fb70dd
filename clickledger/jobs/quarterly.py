"""Quarterly reports for any run date, with reporting periods derived from the data and the calendar."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import date_literal
from clickledger.jobs.extracts import MarketExtractWriter
from clickledger.plans import ranking, reports
from clickledger.plans.dimensions import join_markets
from clickledger.plans.gates import ReportingPeriods, reporting_periods
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import DATE, GRAND_TOTAL, INT, LONG, TEXT, TOTAL, schema
from clickledger.session import run_concurrently
from clickledger.sources.formats import PARQUET
from clickledger.sources.tables import StoredTable
from clickledger.sources.warehouse import Warehouse

LEADER_WEEKS = schema(
    as_of=DATE,
    market=TEXT,
    program_id=INT,
    rk=INT,
    week_beg_dt=DATE,
    publisher_id=LONG,
    company_name=TEXT,
    qtr_beg_dt=DATE,
    qtr_end_dt=DATE,
    click_all=LONG,
    spend=TOTAL,
    igmb=TOTAL,
    irev=TOTAL,
)
REPORTS = {
    "leader_weeks": LEADER_WEEKS,
    "market_ranking": schema(
        market=TEXT,
        rk=INT,
        publisher_id=LONG,
        company_name=TEXT,
        programs=LONG,
        igmb=GRAND_TOTAL,
    ),
    "business_model_rollup": schema(
        level=INT,
        program_id=INT,
        bm=TEXT,
        sub_bm=TEXT,
        igmb=GRAND_TOTAL,
        publishers=LONG,
    ),
    "label_fanout_audit": schema(
        program_id=INT,
        publisher_id=LONG,
        label_rows=LONG,
        labels=LONG,
        true_igmb=GRAND_TOTAL,
        true_rk=INT,
        ranked_igmb=GRAND_TOTAL,
    ),
}


class QuarterReports:
    """Writes the ``REPORTS`` to a separate folder for each run date under ``output_dir``."""

    def __init__(self, warehouse: Warehouse, output_dir: str, rules: Rules = LEGACY):
        self.warehouse = warehouse
        self.output_dir = output_dir
        self.rules = rules

    def report(self, as_of: date, name: str) -> StoredTable:
        """Return a report's output table, partitioned by market if it has a ``market`` column."""
        spark = self.warehouse.spark
        path = f"{self.output_dir}/quarter_reports/{as_of}/{name}"
        columns = REPORTS[name]
        if "market" in columns.names:
            return MarketExtractWriter(spark, path, columns, PARQUET)
        return StoredTable(spark, path, columns)

    def run(
        self, as_of: date | None = None, markets: Collection[str] | None = None
    ) -> ReportingPeriods | None:
        """Overwrite the reports for ``as_of`` (default: today) with those for ``markets`` (default: all).

        Returns the periods covered. If none can be derived from the data and the calendar, nothing is written.
        """
        as_of = as_of or date.today()
        snapshot = self.warehouse.as_of(as_of)
        if periods := reporting_periods(
            snapshot.performance, snapshot.calendar, as_of, self.rules
        ):
            plans = self._plans(snapshot, periods, markets)
            run_concurrently(
                snapshot.spark,
                *[
                    partial(self.report(as_of, name).replace, plans[name])
                    for name in REPORTS
                ],
            )
        return periods

    def _plans(
        self,
        snapshot: Warehouse,
        periods: ReportingPeriods,
        market_names: Collection[str] | None,
    ) -> dict[str, DataFrame]:
        performance = snapshot.performance
        quarter = periods.quarter
        rules = self.rules
        markets = (
            snapshot.markets
            if market_names is None
            else snapshot.markets.filter(F.col("market").isin(list(market_names)))
        )
        leaders = reports.program_leaders(performance, quarter, rules)
        facts = snapshot.sales, snapshot.earnings, snapshot.clicks
        weekly_df = join_markets(
            reports.leader_weeks(
                leaders, snapshot.publishers, *facts, periods.weeks, rules
            ),
            markets,
        )
        dates = {
            "as_of": snapshot.loaded_by,
            "qtr_beg_dt": quarter.first,
            "qtr_end_dt": quarter.last,
        }
        return {
            "leader_weeks": weekly_df.withColumns(
                {name: date_literal(day) for name, day in dates.items()}
            ),
            "market_ranking": ranking.rank_publishers_by_market(
                performance, markets, snapshot.publishers, quarter, rules
            ),
            "business_model_rollup": ranking.rollup_by_business_model(
                performance, snapshot.labels, quarter, rules
            ),
            "label_fanout_audit": ranking.audit_label_fanout(
                performance, snapshot.labels, quarter, rules
            ),
        }
