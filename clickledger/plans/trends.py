"""Time-series analysis of publisher activity.

All window functions run on daily or monthly aggregates to limit skew: even the largest publisher's window
partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    is_affiliate_sale,
    is_attributed,
    is_rejected_click,
    is_valid_click,
)
from clickledger.functions.measures import sum_performance_igmb, sum_counts, sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.plans.dimensions import with_calendar
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import GRAIN
from clickledger.session import materialize


def day_range_window(date_col: str, *partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ``partition_cols`` whose range frames are measured in calendar days."""
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date(date_col))


def compute_trailing_performance(
    performance: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Compute daily, trailing 7-day and trailing 28-day merchandise value per program, publisher and active day."""
    publisher_window = day_range_window("trans_dt", "program_id", "publisher_id")
    window_7d = publisher_window.rangeBetween(-6, 0)
    window_28d = publisher_window.rangeBetween(-27, 0)
    return (
        performance.filter(is_attributed(rules) & F.col("trans_dt").isNotNull())
        .groupBy("program_id", "publisher_id", "trans_dt")
        .agg(sum_performance_igmb().alias("igmb"))
        .withColumns(
            {
                "igmb_7d": F.sum("igmb").over(window_7d),
                "igmb_28d": F.sum("igmb").over(window_28d),
                "active_days_28d": F.count("*").over(window_28d),
            }
        )
    )


def find_spend_without_sales(
    earnings: DataFrame,
    sales: DataFrame,
    min_idle_days: int = 28,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Find days with spend where the publisher's last sale in the program is absent or ``min_idle_days`` or older."""
    sale_dates = sales.filter(is_affiliate_sale(rules)).select(
        *GRAIN, F.col("trans_dt").alias("sale_dt")
    )
    idle_days = F.col("idle_days")
    return (
        union_by_name([earnings.select(*GRAIN, "earning_usd"), sale_dates])
        .filter(
            is_attributed(rules)
            & F.col("trans_dt").isNotNull()
            & F.col("program_id").isNotNull()
        )
        .groupBy(GRAIN)
        .agg(
            sum_or_zero("earning_usd").alias("spend"), F.max("sale_dt").alias("sale_dt")
        )
        .withColumn(
            "last_sale_dt",
            F.max("sale_dt").over(
                day_range_window("trans_dt", "program_id", "publisher_id")
            ),
        )
        .withColumn("idle_days", F.datediff("trans_dt", "last_sale_dt"))
        .filter(
            (F.col("spend") > 0) & (idle_days.isNull() | (idle_days >= min_idle_days))
        )
        .drop("sale_dt")
    )


def detect_click_spikes(
    clicks: DataFrame,
    min_rows: int = 20,
    factor: int = 5,
    prior_days: int = 28,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Find days with at least ``min_rows`` clicks and more than ``factor`` times the publisher's trailing daily mean.

    Clicks are pre-aggregated before repartitioning by publisher, so even the largest publisher contributes only one
    row per day and reason code.
    """
    daily_keys = ["publisher_id", "click_dt"]
    row_count = F.col("count")
    reason = F.col("reason_cd")
    reason_sort_key = F.when(reason != rules.valid_reason, F.struct(-row_count, reason))
    lookback_window = day_range_window("click_dt", "publisher_id").rangeBetween(
        -prior_days, -1
    )
    return (
        clicks.filter(is_attributed(rules) & F.col("click_dt").isNotNull())
        .groupBy(*daily_keys, reason)
        .count()
        # Match the window's partition and sort keys so it shares one shuffle and one sort with the daily aggregation.
        .repartition("publisher_id")
        .groupBy("publisher_id", F.unix_date("click_dt"), "click_dt")
        .agg(
            sum_counts(row_count).alias("click_rows"),
            F.zeroifnull(F.sum(sum_counts(row_count)).over(lookback_window)).alias(
                "prior_rows"
            ),
            sum_counts(F.when(is_rejected_click(rules), row_count)).alias(
                "rejected_rows"
            ),
            F.min_by(reason, reason_sort_key).alias("top_reason_cd"),
        )
        .filter(
            (F.col("click_rows") >= min_rows)
            & (F.col("click_rows") * prior_days > F.col("prior_rows") * factor)
        )
        .select(
            *daily_keys, "click_rows", "prior_rows", "rejected_rows", "top_reason_cd"
        )
    )


def compute_publisher_cohort_retention(
    clicks: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Compute monthly publisher retention, with cohorts defined by the month of the first valid click."""
    valid_clicks = with_calendar(
        clicks.filter(is_valid_click(rules) & is_attributed(rules)),
        calendar,
        on="click_dt",
    )
    cohort_size = F.first("active").over(
        Window.partitionBy("cohort_dt").orderBy("month_no")
    )
    return (
        valid_clicks.groupBy(
            "publisher_id", F.trunc("click_dt", "month").alias("month")
        )
        .count()
        .withColumn(
            "cohort_dt", F.min("month").over(Window.partitionBy("publisher_id"))
        )
        .groupBy(
            "cohort_dt",
            F.months_between("month", "cohort_dt").cast("int").alias("month_no"),
        )
        .agg(F.count("*").alias("active"), F.sum("count").alias("click_all"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
        .select(
            "cohort_dt", "month_no", "active", "cohort_size", "retention", "click_all"
        )
    )


def fit_seasonal_publisher_strength(
    clicks: DataFrame, calendar: DataFrame, iterations: int = 10, rules: Rules = LEGACY
) -> DataFrame:
    """Estimate each publisher's seasonally adjusted weekly click volume.

    Fits clicks = publisher strength x weekly seasonal index by iterative proportional fitting over each publisher's
    span (first to last active week). Publishers with the same span scale identically, so the iterations run on one
    row per span and week. That row count is bounded by the calendar, and the clicks are scanned only once.
    """
    valid_clicks = clicks.filter(is_valid_click(rules) & is_attributed(rules))
    weekly_clicks = materialize(
        with_calendar(valid_clicks, calendar, "retail_week_beg_dt", on="click_dt")
        .groupBy("publisher_id", F.col("retail_week_beg_dt").alias("week"))
        .count()
    )
    span_keys = ["first_week", "last_week"]
    publisher_totals = weekly_clicks.groupBy("publisher_id").agg(
        F.sum("count").alias("click_all"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    exposure = _compute_span_exposure(
        publisher_totals.groupBy(span_keys).agg(
            F.sum("click_all").alias("span_clicks")
        ),
        weekly_clicks.groupBy("week").agg(F.sum("count").alias("week_clicks")),
        iterations,
    )
    return publisher_totals.join(
        F.broadcast(exposure), span_keys
    ).select(  # Broadcasts at most one row per week pair.
        "publisher_id",
        "click_all",
        "span_weeks",
        (F.col("click_all") / F.col("exposure")).alias("strength"),
    )


def _compute_span_exposure(
    span_totals: DataFrame, weekly_totals: DataFrame, iterations: int
) -> DataFrame:
    """Compute each span's week count and exposure (the sum of its seasonal indexes at the final iteration)."""
    all_weeks = weekly_totals.agg(
        F.collect_list(F.struct("week", "week_clicks"))
    ).scalar()
    span_week_grid = (
        span_totals.withColumn("weeks", all_weeks)
        .select(*span_totals.columns, F.inline("weeks"), F.lit(1.0).alias("index"))
        .filter(F.col("week").between(F.col("first_week"), F.col("last_week")))
    )
    span_window = Window.partitionBy("first_week", "last_week")
    week_window = Window.partitionBy("week")
    strength = F.col("span_clicks") / F.sum("index").over(span_window)
    seasonal_index = F.col("week_clicks") / F.sum("strength").over(week_window)
    for _ in range(iterations - 1):
        span_week_grid = span_week_grid.withColumn("strength", strength).withColumn(
            "index", seasonal_index
        )
    return span_week_grid.groupBy("first_week", "last_week").agg(
        F.count("*").alias("span_weeks"), F.sum("index").alias("exposure")
    )
