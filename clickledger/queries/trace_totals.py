"""Intermediate aggregates for individual measures, for tracing how a reported value was derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import sum_counts
from clickledger.operators.ranking import rank_within
from clickledger.plans import daily, ranking, sellers
from clickledger.queries.daily import clicks_daily, device_sales_daily, spend_daily
from clickledger.queries.defaults import AS_OF
from clickledger.queries.trace_rows import affiliate_sales
from clickledger.schemas import (
    GRAIN,
    PUBLISHER_DAILY,
    SALE_KEY_COLUMNS,
    conform_to_schema,
)
from clickledger.sources.warehouse import Warehouse


def latest_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest business date and latest load date across all sales."""
    return Warehouse(spark, data_dir).sales.agg(
        F.max("trans_dt").alias("trans_dt"), F.max("load_dt").alias("load_dt")
    )


def daily_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum affiliate merchandise value and revenue per day, program and publisher; all-null amounts stay null."""
    return (
        affiliate_sales(spark, data_dir)
        .groupBy(GRAIN)
        .agg(F.sum("igmb").alias("igmb"), F.sum("irev").alias("irev"))
    )


def daily_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct affiliate sales per day, program and publisher, excluding null transaction or item IDs."""
    return (
        affiliate_sales(spark, data_dir)
        .groupBy(GRAIN)
        .agg(F.count_distinct(*SALE_KEY_COLUMNS).alias("trans"))
    )


def spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per day, program and publisher over the full history."""
    return daily.spend_daily(Warehouse(spark, data_dir).earnings)


def click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid clicks per day, program and publisher over the full history."""
    return daily.clicks_daily(Warehouse(spark, data_dir).clicks)


def device_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy daily desktop and mobile sale counts over the full history."""
    return daily.device_sales_daily(Warehouse(spark, data_dir).sales).select(
        *GRAIN, "trans_desktop", "trans_mobile"
    )


def device_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily desktop and mobile merchandise value and revenue over the full history."""
    return daily.device_amounts_daily(Warehouse(spark, data_dir).sales)


def paid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct day, program and publisher combinations that have earnings."""
    return Warehouse(spark, data_dir).earnings.select(GRAIN).distinct()


def b2c_program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the full B2C sales history by program and day. A sale counts once per credited publisher."""
    warehouse = Warehouse(spark, data_dir)
    amount_aggs = [F.sum(name).alias(name) for name in ("igmb", "irev")]
    b2c_df = sellers.b2c_daily(
        warehouse.sales.filter(F.col("trans_dt").isNotNull()),
        warehouse.sellers,
        warehouse.segments,
    )
    return b2c_df.groupBy("program_id", "trans_dt").agg(
        *amount_aggs, sum_counts("trans").alias("trans")
    )


def staged_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    view: str = "staged_spend"
) -> DataFrame:
    """Register restated daily spend as a session-scoped temporary view and return it."""
    spend_daily(spark, data_dir, as_of=as_of).createOrReplaceTempView(view)
    return spark.table(view)


def last_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest performance date per program and publisher."""
    return ranking.aggregate_publisher_totals(
        Warehouse(spark, data_dir).performance
    ).drop("igmb")


def lifetime_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lifetime merchandise value (desktop plus mobile) per program and publisher."""
    return ranking.aggregate_publisher_totals(
        Warehouse(spark, data_dir).performance
    ).drop("end_dt")


def lifetime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by lifetime merchandise value within each program, including unattributed rows."""
    return rank_within(
        lifetime_values(spark, data_dir), ["program_id"], ranking.ranking_order()
    )


def clicks_beside_spend(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Full outer join restated clicks and spend. Rows with a null in any join key remain unmatched."""
    clicks_df = clicks_daily(spark, data_dir, as_of=as_of).withColumnRenamed(
        "click_dt", "trans_dt"
    )
    return _outer_join_on_grain(spend_daily(spark, data_dir, as_of=as_of), clicks_df)


def sales_beside_spend(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Full outer join restated device sales (with legacy revenue) and spend. Null join keys remain unmatched."""
    sales_df = device_sales_daily(spark, data_dir, as_of=as_of).withColumns(
        daily.legacy_revenue()
    )
    return _outer_join_on_grain(sales_df, spend_daily(spark, data_dir, as_of=as_of))


def publisher_daily_by_joins(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the legacy daily publisher table with outer joins to cross-check the standard plan."""
    sales_df = sales_beside_spend(spark, data_dir, as_of=as_of).withColumnRenamed(
        "spend", "spend_beside_sales"
    )
    joined_df = clicks_beside_spend(spark, data_dir, as_of=as_of).join(
        sales_df, GRAIN, "full"
    )
    merged_df = joined_df.withColumn("spend", F.coalesce("spend", "spend_beside_sales"))
    return conform_to_schema(
        merged_df.fillna(0, daily.MEASURES), PUBLISHER_DAILY
    ).distinct()


def last_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's latest click date, falling back to its latest sale date if it has no dated clicks."""
    warehouse = Warehouse(spark, data_dir)
    last_click_df = warehouse.clicks.groupBy(
        F.col("publisher_id").alias("clicker")
    ).agg(F.max("click_dt").alias("click_dt"))
    last_sale_df = warehouse.sales.groupBy("publisher_id").agg(
        F.max("trans_dt").alias("sale_dt")
    )
    return last_click_df.join(
        last_sale_df, F.col("clicker") == F.col("publisher_id"), "full"
    ).select(
        F.coalesce("clicker", "publisher_id").alias("publisher_id"),
        F.coalesce("click_dt", "sale_dt").alias("seen_dt"),
    )


def _outer_join_on_grain(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    joined_df = left_df.join(right_df, GRAIN, "full")
    return joined_df.fillna(
        0, [name for name in joined_df.columns if name not in GRAIN]
    )
