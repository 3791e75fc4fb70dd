"""Row-level queries that apply one rule at a time, for tracing why a report included or excluded a row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import codes
from clickledger.functions.dates import in_period, to_iso, within_lookback
from clickledger.operators.intervals import overlap_depth_intervals
from clickledger.operators.joins import salted_join
from clickledger.plans.daily import filter_restatement_windows
from clickledger.plans.ranking import count_label_rows
from clickledger.plans.sellers import BusinessSellers
from clickledger.queries.defaults import AS_OF, LAST_QUARTER
from clickledger.rules import LEGACY, Period
from clickledger.schemas import GRAIN, SALE_KEY_COLUMNS
from clickledger.sources.warehouse import Warehouse


def input_rows(
    spark: SparkSession, data_dir: str, *, table: str = "sale_transactions"
) -> DataFrame:
    """Read an input table with its declared schema, as the jobs do."""
    return Warehouse(spark, data_dir).table(table)


def clicks_on_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with the grain column names used by the other fact tables."""
    clicks_df = Warehouse(spark, data_dir).clicks
    return clicks_df.select(
        F.col("click_dt").alias("trans_dt"), "program_id", "publisher_id", "click_id"
    )


def affiliate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales from the affiliate channel."""
    return Warehouse(spark, data_dir).sales.filter(codes.is_affiliate_sale(LEGACY))


def attributed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance rows that are attributed to a publisher and therefore eligible for ranking."""
    return Warehouse(spark, data_dir).performance.filter(codes.is_attributed(LEGACY))


def recent_earnings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return earnings in the freshness check's lookback window, including future-dated rows."""
    return Warehouse(spark, data_dir).earnings.filter(
        within_lookback("trans_dt", as_of, LEGACY.lookback_days)
    )


def restated_sales(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return sales from all channels dated within the restatement windows."""
    return filter_restatement_windows(Warehouse(spark, data_dir).sales, as_of)


def quarter_performance(
    spark: SparkSession, data_dir: str, *, quarter: Period = LAST_QUARTER
) -> DataFrame:
    """Return performance rows for a quarter, including its start and end dates."""
    return Warehouse(spark, data_dir).performance.filter(in_period("trans_dt", quarter))


def business_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment rows that classify a seller as a business."""
    return Warehouse(spark, data_dir).segments.filter(codes.is_business_grade(LEGACY))


def sellers_on_other_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers classified by designation instead of segment. Neither rule applies when the site is null."""
    return Warehouse(spark, data_dir).sellers.filter(
        ~F.col("site_id").isin(*LEGACY.segmented_sites)
    )


def sales_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its seller's site and designation, which are null for unknown sellers."""
    warehouse = Warehouse(spark, data_dir)
    return salted_join(
        warehouse.sales,
        warehouse.sellers.withColumnRenamed("user_id", "seller_id"),
        "seller_id",
        "left",
    )


def sales_with_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to the business grades effective on the sale date, with the segment row count per grade."""
    grades_df = overlap_depth_intervals(
        business_grades(spark, data_dir), "seller_id", "segment_cd"
    )
    is_effective = F.col("trans_dt").between(F.col("from_dt"), F.col("to_dt"))
    joined_df = salted_join(
        Warehouse(spark, data_dir).sales, grades_df, "seller_id", "left", is_effective
    )
    return joined_df.drop("from_dt", "to_dt").withColumnRenamed("depth", "segment_rows")


def graded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a business grade effective on the sale date, one row per sale and grade."""
    return sales_with_grades(spark, data_dir).filter(F.col("segment_cd").isNotNull())


def business_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business-seller sale in any channel, with its classification basis and effective grade count."""
    warehouse = Warehouse(spark, data_dir)
    return BusinessSellers.of(warehouse.sellers, warehouse.segments).pick(
        warehouse.sales
    )


def performance_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join performance rows to company names and labels, with the source row count per label."""
    warehouse = Warehouse(spark, data_dir)
    # Combine both dimensions into one lookup so the fact table is shuffled only once.
    lookup_df = warehouse.publishers.join(
        count_label_rows(warehouse.labels), "publisher_id", "full"
    )
    return salted_join(warehouse.performance, lookup_df, "publisher_id", "left")


def sale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device class under which each sale is reported."""
    sales_df = Warehouse(spark, data_dir).sales
    return sales_df.select(
        *SALE_KEY_COLUMNS, "device_type_id", codes.device_class(LEGACY).alias("device")
    )


def sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sale's transaction and item IDs as an unambiguous composite key string."""
    return Warehouse(spark, data_dir).sales.select(
        *SALE_KEY_COLUMNS, codes.sale_key().alias("sale_key")
    )


def labels_as_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels with missing values filled as in the reports."""
    return Warehouse(spark, data_dir).labels.withColumns(
        codes.display_label_columns(LEGACY)
    )


def zero_filled_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance rows with null amounts replaced by 0, as in the ranking."""
    amount_cols = [
        F.zeroifnull(name).alias(name) for name in ("igmb_desktop", "igmb_mobile")
    ]
    return Warehouse(spark, data_dir).performance.select(*GRAIN, *amount_cols)


def earnings_restatement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last run date that can restate each earnings row and the oldest restatable date as of its load."""
    max_age = max(age for _, age in LEGACY.restated_ages)
    return Warehouse(spark, data_dir).earnings.withColumns(
        {
            "open_until_dt": F.date_add("trans_dt", max_age),
            "oldest_open_dt": F.date_sub("load_dt", max_age),
        }
    )


def earnings_with_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earnings with dates formatted as ISO strings, as in the extracts."""
    return Warehouse(spark, data_dir).earnings.withColumns(
        {name: to_iso(name) for name in ("trans_dt", "load_dt")}
    )
