"""Reports on publishers, sellers, programs and markets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import network, reports, sellers, sketches, trends, value
from clickledger.queries.defaults import AS_OF, LAST_QUARTER
from clickledger.rules import Period
from clickledger.sources.warehouse import Warehouse

WEEKLY_SUNDAYS = tuple(Period(date(2025, 4, 6), date(2025, 5, 4)).days()[::7])
PACING_PERIOD = Period(date(2024, 1, 1), date(2025, 5, 17))


def top_publisher_weekly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: Period = LAST_QUARTER,
    weeks: Sequence[date] = WEEKLY_SUNDAYS
) -> DataFrame:
    """Report clicks, spend, sales and revenue of a quarter's top publishers for each of the given weeks."""
    tables = Warehouse(spark, data_dir)
    top_publishers = reports.program_leaders(tables.performance, quarter)
    return reports.leader_weeks(
        top_publishers,
        tables.publishers,
        tables.sales,
        tables.earnings,
        tables.clicks,
        weeks,
    )


def period_comparison(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare each publisher's last full week with the prior week and the same week a quarter and a year earlier."""
    return reports.period_comparison(
        Warehouse(spark, data_dir).sales, reports.last_full_week(as_of)
    )


def publisher_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate, cost per click and return on spend per publisher, program and quarter."""
    tables = Warehouse(spark, data_dir)
    return reports.publisher_efficiency(
        tables.sales, tables.earnings, tables.clicks, tables.calendar
    )


def device_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desktop and mobile sales per market and retail week."""
    tables = Warehouse(spark, data_dir)
    return reports.device_mix_weekly(tables.sales, tables.calendar, tables.markets)


def quarter_pacing(
    spark: SparkSession, data_dir: str, *, shown: Period = PACING_PERIOD
) -> DataFrame:
    """Compare each program's daily quarter-to-date spend with the same point in the previous quarter."""
    tables = Warehouse(spark, data_dir)
    return reports.quarter_pacing(tables.earnings, tables.calendar, shown)


def quarter_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each program's quarterly merchandise value change into new, lost and retained publisher effects."""
    tables = Warehouse(spark, data_dir)
    return value.compute_quarter_growth_bridge(
        tables.sales, tables.clicks, tables.calendar
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's refunded merchandise value and mean refund lag."""
    return value.reconcile_refunds(Warehouse(spark, data_dir).sales)


def b2c_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business sellers' share of each program's weekly affiliate sales."""
    tables = Warehouse(spark, data_dir)
    return sellers.b2c_share(
        tables.sales, tables.sellers, tables.segments, tables.calendar
    )


def business_seller_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each seller's business grade history into non-overlapping intervals."""
    return sellers.merge_business_seller_intervals(Warehouse(spark, data_dir).segments)


def sales_by_seller_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate affiliate sales by the seller's grade as of the sale date."""
    tables = Warehouse(spark, data_dir)
    return sellers.aggregate_sales_by_seller_segment(
        tables.sales, tables.segments, tables.calendar
    )


def top_sellers_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's top three sellers by affiliate sales."""
    return sellers.get_top_sellers_per_publisher(Warehouse(spark, data_dir).sales)


def trailing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 28-day merchandise value per publisher, program and active day."""
    return trends.compute_trailing_performance(Warehouse(spark, data_dir).performance)


def publisher_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly publisher cohorts based on valid click activity."""
    tables = Warehouse(spark, data_dir)
    return trends.compute_publisher_cohort_retention(tables.clicks, tables.calendar)


def seasonal_publisher_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seasonally adjusted weekly click volume to compare publishers active at different times."""
    tables = Warehouse(spark, data_dir)
    return trends.fit_seasonal_publisher_strength(tables.clicks, tables.calendar)


def similar_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher pairs that have high seller overlap and therefore compete for the same sales."""
    return network.similar_publishers(Warehouse(spark, data_dir).sales)


def publisher_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publisher accounts that likely share an owner."""
    tables = Warehouse(spark, data_dir)
    return network.publisher_families(tables.publishers, tables.sales)


def publisher_seller_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each publisher and seller in the sales referral graph."""
    return network.publisher_seller_influence(Warehouse(spark, data_dir).sales)


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sales, sellers and publishers per quarter and program."""
    tables = Warehouse(spark, data_dir)
    return sketches.estimate_distinct_sales(tables.sales, tables.calendar)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per quarter, program and device class."""
    tables = Warehouse(spark, data_dir)
    return sketches.estimate_sale_quantiles(tables.sales, tables.calendar)


def heavy_click_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers that account for at least 1% of a program's valid clicks, with approximate counts."""
    return sketches.find_click_heavy_hitters(Warehouse(spark, data_dir).clicks)
