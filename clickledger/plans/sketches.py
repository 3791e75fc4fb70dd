"""Approximate aggregations using mergeable sketches. Fact tables are scanned once and only sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    device_class,
    has_sale_id,
    is_affiliate_sale,
    is_attributed,
    is_valid_click,
)
from clickledger.plans.dimensions import join_markets, with_calendar
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import AMOUNT, SALE_KEY_COLUMNS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Limits the normalized rank error of a quantile to about 0.04%.
QUANTILE_PRECISION = 8192
# Limits the count error of a frequent value to about 0.05% of the row count.
FREQUENT_VALUES_TRACKED = 6000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(column: str | Column) -> Column:
    return F.hll_sketch_agg(column, DISTINCT_PRECISION)


def estimate_distinct_sales(
    sales: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Estimate distinct counts of affiliate sales, sellers and publishers per quarter and program."""
    distinct_cols = {
        "approx_trans": F.when(has_sale_id(), F.xxhash64(*SALE_KEY_COLUMNS)),
        "approx_sellers": F.col("seller_id"),
        "approx_publishers": F.when(is_attributed(rules), F.col("publisher_id")),
    }
    estimates = [
        F.hll_sketch_estimate(_distinct_sketch(column)).alias(name)
        for name, column in distinct_cols.items()
    ]
    return (
        with_calendar(sales.filter(is_affiliate_sale(rules)), calendar, "qtr_id")
        .groupBy("qtr_id", "program_id")
        .agg(F.count("*").alias("sale_rows"), *estimates)
    )


def estimate_sale_quantiles(
    sales: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Estimate quantiles of positive affiliate sale amounts per quarter, program and device class.

    The KLL sketch stores integer cents, so each quantile is an actual sale amount with no precision loss on large
    values.
    """
    group_keys = ["qtr_id", "program_id", "device"]
    quantiles = [
        (
            F.kll_sketch_get_quantile_bigint("cents", F.lit(prob)).cast("decimal(18,0)")
            / 100
        )
        .cast(AMOUNT)
        .alias(name)
        for name, prob in QUANTILES.items()
    ]
    return (
        with_calendar(
            sales.filter(is_affiliate_sale(rules) & (F.col("igmb") > 0)),
            calendar,
            "qtr_id",
        )
        .withColumn("device", device_class(rules))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("sale_rows"),
            F.max("igmb").alias("max_igmb"),
            F.kll_sketch_agg_bigint(
                (F.col("igmb") * 100).cast("long"), QUANTILE_PRECISION
            ).alias("cents"),
        )
        .select(*group_keys, "sale_rows", "max_igmb", *quantiles)
    )


def find_click_heavy_hitters(
    clicks: DataFrame, min_share: float = 0.01, rules: Rules = LEGACY
) -> DataFrame:
    """Find publishers that account for at least ``min_share`` of a program's valid clicks.

    The threshold is 90% of ``min_share``, a margin that exceeds the sketch's error bound. The result may therefore
    include false positives just below ``min_share``.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1.25 / threshold)
    max_items_tracked = max(FREQUENT_VALUES_TRACKED, 40 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("publisher_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        clicks.filter(
            is_valid_click(rules)
            & is_attributed(rules)
            & F.col("program_id").isNotNull()
        )
        .groupBy("program_id")
        .agg(top_k.alias("heaviest"), F.count("*").alias("program_clicks"))
        .select(
            "program_id",
            F.inline("heaviest").alias("publisher_id", "approx_clicks"),
            "program_clicks",
        )
        .filter(F.col("approx_clicks") >= threshold * F.col("program_clicks"))
    )


def build_daily_publisher_sketches(
    clicks: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Count valid attributed clicks and build an HLL sketch of publisher IDs (at most 16 KB) per day and program."""
    return (
        clicks.filter(
            is_valid_click(rules) & is_attributed(rules) & F.col("click_dt").isNotNull()
        )
        .groupBy("click_dt", "program_id")
        .agg(
            F.count("*").alias("click_all"),
            _distinct_sketch("publisher_id").alias("publishers"),
        )
    )


def estimate_active_publishers(
    sketches: DataFrame, calendar: DataFrame, markets: DataFrame
) -> DataFrame:
    """Roll up daily sketches into click totals and estimated distinct publishers per market and week or quarter."""
    sketches_with_periods = with_calendar(
        sketches, calendar, "retail_week_beg_dt", "qtr_beg_dt", on="click_dt"
    )
    return (
        join_markets(sketches_with_periods, markets)
        .withColumnsRenamed({"retail_week_beg_dt": "week", "qtr_beg_dt": "quarter"})
        .unpivot(
            ["market", "click_all", "publishers"],
            ["week", "quarter"],
            "period",
            "period_beg_dt",
        )
        .groupBy("market", "period", "period_beg_dt")
        .agg(
            F.sum("click_all").alias("click_all"),
            F.hll_sketch_estimate(F.hll_union_agg("publishers")).alias(
                "approx_publishers"
            ),
        )
    )
