"""Dimension lookups for the calendar, markets and publisher master data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.joins import broadcast_if_small
from clickledger.operators.ranking import first_within


def with_calendar(
    df: DataFrame, calendar: DataFrame, *columns: str, on: str = "trans_dt"
) -> DataFrame:
    """Add calendar columns. Rows whose date is null or outside the calendar are dropped."""
    return df.join(
        broadcast_if_small(calendar.select(F.col("cal_dt").alias(on), *columns)), on
    )


def join_markets(
    df: DataFrame, markets: DataFrame, market_names: Collection[str] | None = None
) -> DataFrame:
    """Join each row to every market mapped to its program. Rows with a null or unmapped program are dropped."""
    if market_names is not None:
        markets = markets.filter(F.col("market").isin(list(market_names)))
    market_programs = broadcast_if_small(
        markets.select("market", "program_id").distinct()
    )
    return df.join(market_programs, "program_id").select("market", *df.columns)


def with_company_name(df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add ``company_name``, null for unknown publishers. Intended for data already aggregated per publisher."""
    return df.join(
        publishers.select("publisher_id", "company_name"), "publisher_id", "left"
    )


def current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label row per publisher, breaking ties by ascending ``bm`` and ``sub_bm``, nulls last."""
    order = [F.desc("load_dt"), F.asc_nulls_last("bm"), F.asc_nulls_last("sub_bm")]
    return first_within(
        labels.filter(F.col("publisher_id").isNotNull()), ["publisher_id"], order
    )
