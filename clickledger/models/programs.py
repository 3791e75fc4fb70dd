"""Program-level models, each fitted by aggregation across all programs at once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.codes import is_affiliate_sale, is_attributed, is_valid_click
from clickledger.functions.measures import safe_ratio, sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.plans.dimensions import with_calendar
from clickledger.rules import LEGACY, Rules

BASELINE_DAYS = 28
LEVEL_HALF_LIFE_WEEKS = 2
# Hyperbolic decay for weekday seasonality: a click has weight 1/2 at this age, 1/3 at twice this age, and so on.
PATTERN_AGE_WEEKS = 26
# Click count at which a program's own weekday seasonality and the pooled seasonality have equal weight.
PATTERN_PRIOR_CLICKS = 2000


def forecast_program_clicks(
    clicks: DataFrame, train_cutoff: date, horizon_days: int = 28, rules: Rules = LEGACY
) -> DataFrame:
    """Forecast each program's daily valid clicks for the ``horizon_days`` after ``train_cutoff``.

    The forecast is a weekly level multiplied by the weekday's share of clicks. Both are estimated from the full
    history, weighted towards recent weeks. Weekday shares of small programs are shrunk towards the pooled shares.
    ``baseline`` (the daily mean of the last four weeks) and ``actual_clicks`` are included for comparison. No data
    after ``train_cutoff`` leaks into the forecast.
    """
    start_date, end_date = (
        F.lit(train_cutoff + timedelta(days)) for days in (1, horizon_days)
    )
    is_eligible = (
        is_valid_click(rules)
        & F.col("program_id").isNotNull()
        & (F.col("click_dt") <= end_date)
    )
    age = F.datediff(F.lit(train_cutoff), "click_dt")
    weekday = F.weekday("click_dt")
    past_clicks = F.when(age >= 0, F.col("count"))
    weeks_ago = F.when(age >= 0, F.floor(age / 7))

    # Every week since a program's first click counts, even those with no rows, so sum weights as a geometric series.
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    weighted = past_clicks / (1 + weeks_ago / PATTERN_AGE_WEEKS)
    programs = (
        clicks.filter(is_eligible)
        .groupBy("program_id", "click_dt")
        .count()
        .groupBy("program_id")
        .agg(
            (
                F.zeroifnull(F.sum(F.when(age < BASELINE_DAYS, past_clicks)))
                / BASELINE_DAYS
            ).alias("baseline"),
            (F.sum(past_clicks * F.pow(decay, weeks_ago)) / total_weight).alias(
                "weekly_level"
            ),
            F.array(
                *[
                    F.zeroifnull(F.sum(F.when(weekday == day, weighted)))
                    for day in range(7)
                ]
            ).alias("by_weekday"),
            F.sum(weighted).alias("all_days"),
            F.map_from_entries(
                F.collect_list(F.when(age < 0, F.struct("click_dt", "count")))
            ).alias("ahead"),
        )
        .dropna(subset="weekly_level")
    )

    weekday_clicks = F.get("by_weekday", weekday)
    by_date = Window.partitionBy("click_dt")
    raw_forecast = F.col("weekly_level") * weekday_clicks / F.col("all_days")
    pooled_share = F.zeroifnull(
        safe_ratio(
            F.sum(raw_forecast).over(by_date), F.sum("weekly_level").over(by_date)
        )
    )
    smoothed_share = (weekday_clicks + PATTERN_PRIOR_CLICKS * pooled_share) / (
        F.col("all_days") + PATTERN_PRIOR_CLICKS
    )
    return programs.withColumn(
        "click_dt", F.explode(F.sequence(start_date, end_date))
    ).select(
        "program_id",
        "click_dt",
        F.zeroifnull(F.try_element_at("ahead", "click_dt")).alias("actual_clicks"),
        "baseline",
        (F.col("weekly_level") * smoothed_share).alias("forecast"),
    )


def fit_spend_response(
    sales: DataFrame, earnings: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Fit a least-squares regression of log merchandise value on log spend for each program.

    Each observation is a publisher quarter. The slope is an elasticity: the percentage change in value associated
    with 1% more spend.
    """
    transactions = union_by_name(
        [sales.filter(is_affiliate_sale(rules)), earnings]
    ).filter(is_attributed(rules) & F.col("program_id").isNotNull())
    observations = (
        with_calendar(transactions, calendar, "qtr_id")
        .groupBy("qtr_id", "program_id", "publisher_id")
        .agg(
            sum_or_zero("earning_usd").alias("spend"), sum_or_zero("igmb").alias("igmb")
        )
        .filter((F.col("spend") > 0) & (F.col("igmb") > 0))
        .select("program_id", F.log("spend").alias("x"), F.log("igmb").alias("y"))
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return observations.groupBy("program_id").agg(
        F.count("*").alias("points"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("elasticity"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r_squared"),
    )
