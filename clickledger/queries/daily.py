"""Daily metrics restated by a weekly run, and the readiness gate that controls their publication."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import daily, gates, sellers
from clickledger.plans.daily import filter_restatement_windows
from clickledger.queries.defaults import AS_OF
from clickledger.rules import CORRECTED, LEGACY, Rules
from clickledger.sources.warehouse import Warehouse

READINESS_CHECK_DATE = date(2025, 3, 17)


def b2c_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Aggregate business sellers' affiliate sales per program, publisher and restated day."""
    tables = Warehouse(spark, data_dir)
    return sellers.build_b2c_daily_for_periods(
        rules.restated_periods(as_of),
        tables.sales,
        tables.sellers,
        tables.segments,
        rules,
    )


def b2c_daily_corrected(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate business sellers' daily sales, counting each sale once even when grade intervals overlap."""
    return b2c_daily(spark, data_dir, as_of=as_of, rules=CORRECTED)


def spend_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Sum earnings per program, publisher and restated day."""
    return daily.spend_daily(
        filter_restatement_windows(Warehouse(spark, data_dir).earnings, as_of, rules)
    )


def clicks_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Count valid clicks per program, publisher and restated day."""
    return daily.clicks_daily(
        filter_restatement_windows(
            Warehouse(spark, data_dir).clicks, as_of, rules, on="click_dt"
        ),
        rules,
    )


def device_sales_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Aggregate desktop and mobile affiliate sales per program, publisher and restated day."""
    return daily.device_sales_daily(
        filter_restatement_windows(Warehouse(spark, data_dir).sales, as_of, rules),
        rules,
    )


def device_sales_daily_corrected(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate desktop and mobile sales with corrected counts."""
    return device_sales_daily(spark, data_dir, as_of=as_of, rules=CORRECTED)


def publisher_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, rules: Rules = LEGACY
) -> DataFrame:
    """Combine click, spend and sales metrics per program, publisher and restated day."""
    tables = Warehouse(spark, data_dir)
    periods = rules.restated_periods(as_of)
    return daily.publisher_daily_during(
        periods, tables.sales, tables.earnings, tables.clicks, rules
    )


def publisher_daily_corrected(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the daily publisher table with corrected revenue, corrected device counts and one row per key."""
    return publisher_daily(spark, data_dir, as_of=as_of, rules=CORRECTED)


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = READINESS_CHECK_DATE
) -> DataFrame:
    """Return the latest date and lag of all four fact tables on ``as_of``."""
    return gates.source_freshness(
        Warehouse(spark, data_dir).as_of(as_of).facts(), as_of
    )


def readiness_gate(
    spark: SparkSession, data_dir: str, *, as_of: date = READINESS_CHECK_DATE
) -> DataFrame:
    """Report source freshness on ``as_of`` and whether the weekly reports were ready to publish."""
    sources = Warehouse(spark, data_dir).as_of(as_of).facts(*gates.GATED_SOURCES)
    return gates.readiness_gate(gates.source_freshness(sources, as_of))


def readiness_gate_corrected(
    spark: SparkSession, data_dir: str, *, as_of: date = READINESS_CHECK_DATE
) -> DataFrame:
    """Evaluate the readiness gate with a single ``ready`` flag that requires every source to be fresh."""
    return (
        readiness_gate(spark, data_dir, as_of=as_of)
        .drop("ready")
        .withColumnRenamed("ready_strict", "ready")
    )
