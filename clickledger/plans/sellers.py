"""Business sellers: who they are on a given day, and what they sell through affiliates."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    BY_DESIGNATION,
    business_basis,
    is_affiliate_sale,
    is_attributed,
    is_business_grade,
    is_main_scheme,
)
from clickledger.functions.dates import in_any_period, overlaps_any_period
from clickledger.functions.measures import safe_ratio, sum_counts, sum_or_zero
from clickledger.operators.intervals import overlap_depth_intervals, merge_intervals
from clickledger.operators.joins import SkewedKey
from clickledger.operators.ranking import top_within
from clickledger.plans.dimensions import with_calendar
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import B2C_DAILY, GRAIN, SALE_KEY_COLUMNS, conform_to_schema
from clickledger.session import materialize


class BusinessSellers(NamedTuple):
    """What decides whether a sale is a business seller's.

    ``accounts`` has the sellers that can qualify, with their ``site_id`` and ``basis``. ``graded`` has disjoint
    periods with the number of business grades in force, so joining it to sales never multiplies a row.
    """

    accounts: DataFrame
    graded: DataFrame

    @classmethod
    def of(cls, sellers: DataFrame, segments: DataFrame, rules: Rules = LEGACY) -> Self:
        accounts = sellers.select(
            F.col("user_id").alias("seller_id"),
            "site_id",
            business_basis(rules).alias("basis"),
        )
        return cls(
            accounts.dropna(subset="basis"),
            overlap_depth_intervals(
                segments.filter(is_business_grade(rules)), "seller_id"
            ),
        )

    def classify(self, sales: DataFrame) -> DataFrame:
        """Every sale with ``site_id``, ``basis``, the number of grades that it ``matches`` and ``is_business``."""
        seller = SkewedKey(sales, "seller_id")
        in_force = F.col("trans_dt").between(F.col("from_dt"), F.col("to_dt"))
        joined = seller.join(
            seller.join(sales, self.accounts, "left"), self.graded, "left", in_force
        )
        basis = F.col("basis")
        matches = F.zeroifnull("depth")
        qualifies = basis.isNotNull() & ((basis == BY_DESIGNATION) | (matches > 0))
        return joined.select(
            *sales.columns,
            "site_id",
            basis,
            matches.alias("matches"),
            qualifies.alias("is_business")
        )

    def pick(self, sales: DataFrame) -> DataFrame:
        """Only the business sales."""
        return self.classify(sales).filter("is_business").drop("is_business")


def b2c_daily(
    sales: DataFrame, sellers: DataFrame, segments: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Business sellers' affiliate sales per program, publisher and day.

    The legacy rule adds a sale's amounts once per business grade in force. The count of distinct sales is the
    same under both rules.
    """
    affiliate = sales.filter(is_affiliate_sale(rules)).select(
        *GRAIN, *SALE_KEY_COLUMNS, "seller_id", "igmb", "irev"
    )
    kept = BusinessSellers.of(sellers, segments, rules).pick(affiliate)
    if not rules.corrected:
        kept = kept.withColumns(
            {
                name: F.col(name) * F.greatest("matches", F.lit(1))
                for name in ("igmb", "irev")
            }
        )
    totals = kept.groupBy(GRAIN).agg(
        F.sum("igmb").alias("igmb"),
        F.sum("irev").alias("irev"),
        F.count_distinct(*SALE_KEY_COLUMNS).alias("trans"),
    )
    return conform_to_schema(totals, B2C_DAILY)


def build_b2c_daily_for_periods(
    periods: Sequence[Period],
    sales: DataFrame,
    sellers: DataFrame,
    segments: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """``b2c_daily`` for some periods, reading only their sales and the grades that touch them."""
    return b2c_daily(
        sales.filter(in_any_period("trans_dt", periods)),
        sellers,
        segments.filter(overlaps_any_period(periods)),
        rules,
    )


def b2c_share(
    sales: DataFrame,
    sellers: DataFrame,
    segments: DataFrame,
    calendar: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Business sellers' share of each program's affiliate sales, per retail week."""
    dated = with_calendar(sales, calendar, "retail_week_beg_dt")
    daily = _aggregate_daily_seller_sales(
        dated, rules, "retail_week_beg_dt", "program_id"
    )
    business = F.col("is_business")
    return (
        BusinessSellers.of(sellers, segments, rules)
        .classify(materialize(daily.drop("irev")))
        .groupBy("retail_week_beg_dt", "program_id")
        .agg(
            sum_counts("sale_rows").alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
            sum_counts(F.when(business, F.col("sale_rows"))).alias("b2c_rows"),
            sum_or_zero(F.when(business, F.col("igmb"))).alias("b2c_igmb"),
        )
        .withColumn("b2c_share", safe_ratio(F.col("b2c_igmb"), F.col("igmb")))
    )


def merge_business_seller_intervals(
    segments: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """The unbroken periods in which each seller held some business grade."""
    spells = merge_intervals(segments.filter(is_business_grade(rules)), "seller_id")
    return spells.withColumnRenamed("merged", "segment_rows")


def find_segment_overlaps(
    segments: DataFrame, sales: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Periods with several business grades of one seller in force, and the affiliate sales that fall in them."""
    overlaps = overlap_depth_intervals(
        segments.filter(is_business_grade(rules)), "seller_id"
    ).filter(F.col("depth") >= 2)
    daily = _aggregate_daily_seller_sales(sales, rules).withColumnRenamed(
        "seller_id", "sold_by"
    )
    inside = (F.col("seller_id") == F.col("sold_by")) & F.col("trans_dt").between(
        F.col("from_dt"), F.col("to_dt")
    )
    return (
        overlaps.join(daily, inside, "left")
        .groupBy(overlaps.columns)
        .agg(
            sum_counts("sale_rows").alias("sale_rows"),
            sum_or_zero("igmb").alias("igmb"),
        )
    )


def aggregate_sales_by_seller_segment(
    sales: DataFrame, segments: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Affiliate sales per quarter, program and the main-scheme grade that the seller held on the day.

    Of overlapping grades the most recently begun one applies, then the smallest, so that a sale counts once.
    """
    grades = (
        segments.filter(is_main_scheme(rules) & F.col("segment_cd").isNotNull())
        .groupBy("seller_id", "beg_dt", "segment_cd")
        .agg(F.max("end_dt").alias("end_dt"))
    )
    in_force = F.col("trans_dt").between(F.col("beg_dt"), F.col("end_dt"))
    candidates = SkewedKey(sales, "seller_id").join(
        _aggregate_daily_seller_sales(sales, rules, "program_id"),
        grades,
        "left",
        in_force,
    )

    # One number rather than a struct, so that the choice is made by hashing and not by sorting all the rows.
    precedence = F.unix_date("beg_dt") * F.lit(2**32) - F.col("segment_cd")
    seller_day = candidates.drop("beg_dt", "end_dt", "segment_cd").columns
    graded = candidates.groupBy(seller_day).agg(
        F.max_by("segment_cd", precedence).alias("segment_cd")
    )
    return (
        with_calendar(graded, calendar, "qtr_id")
        .groupBy("qtr_id", "program_id", "segment_cd")
        .agg(
            sum_counts("sale_rows").alias("sale_rows"),
            F.count_distinct("seller_id").alias("sellers"),
            sum_or_zero("igmb").alias("igmb"),
            sum_or_zero("irev").alias("irev"),
        )
    )


def get_top_sellers_per_publisher(
    sales: DataFrame, n: int = 3, rules: Rules = LEGACY
) -> DataFrame:
    """Each publisher's ``n`` largest sellers and their share of its merchandise value."""
    referred = referred_sales(sales, rules).groupBy("publisher_id", "seller_id")
    per_seller = materialize(
        referred.agg(
            sum_or_zero("igmb").alias("igmb"),
            F.count_distinct(*SALE_KEY_COLUMNS).alias("trans"),
        )
    )
    per_publisher = per_seller.groupBy("publisher_id").agg(
        sum_or_zero("igmb").alias("publisher_igmb")
    )
    share = safe_ratio(F.col("igmb"), F.col("publisher_igmb"))
    return (
        top_within(per_seller, ["publisher_id"], [F.desc("igmb"), "seller_id"], n)
        .join(per_publisher, "publisher_id")
        .select(
            "publisher_id",
            "rk",
            "seller_id",
            "igmb",
            "trans",
            share.alias("igmb_share"),
        )
    )


def referred_sales(sales: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Affiliate sales that name both a real publisher and a seller."""
    return sales.filter(
        is_affiliate_sale(rules) & is_attributed(rules) & F.col("seller_id").isNotNull()
    )


def _aggregate_daily_seller_sales(
    sales: DataFrame, rules: Rules, *keys: str
) -> DataFrame:
    """Affiliate sales per seller and day, which leaves even the busiest seller few rows to join."""
    return (
        sales.filter(is_affiliate_sale(rules))
        .groupBy("seller_id", "trans_dt", *keys)
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("igmb").alias("igmb"),
            F.sum("irev").alias("irev"),
        )
    )
