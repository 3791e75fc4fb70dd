"""Replay historical data into a live table, to backfill it or reconcile it with the batch results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import in_period
from clickledger.operators.joins import union_by_name
from clickledger.rules import LEGACY, Period, Rules
from clickledger.session import run_concurrently
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.feeds import Feeds
from clickledger.streaming.live_table import LiveTable


def replay(
    table_cls: type[LiveTable],
    warehouse: Warehouse,
    path: str,
    num_periods: int = 3,
    rules: Rules = LEGACY,
) -> LiveTable:
    """Replay the table's sources through a new landing zone under ``path``, in load date order.

    The query stops after each load period and resumes from its checkpoint for the next.
    """
    landing_zone = Feeds(warehouse.spark, f"{path}/landing")
    live_table = table_cls(landing_zone, warehouse, path, rules)
    sources = warehouse.facts(*table_cls.sources)
    for period in _split_load_periods(list(sources.values()), num_periods):
        load_filter = in_period("load_dt", period)
        run_concurrently(
            landing_zone.spark,
            *[
                partial(landing_zone.deliver, name, df.filter(load_filter))
                for name, df in sources.items()
            ],
        )
        live_table.catch_up()
    return live_table


def _split_load_periods(sources: list[DataFrame], num_periods: int) -> list[Period]:
    """Split the sources' load date range into at most ``num_periods`` periods of equal length."""
    min_date, max_date = (
        union_by_name(df.select("load_dt") for df in sources)
        .agg(F.min("load_dt"), F.max("load_dt"))
        .first()
    )
    return Period(min_date, max_date).split(num_periods) if min_date else []
