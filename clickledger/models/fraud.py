"""Score and rank publisher weeks for fraud review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import safe_ratio
from clickledger.models.behaviour import aggregate_publisher_activity
from clickledger.operators.ranking import rank_within
from clickledger.plans.dimensions import with_calendar
from clickledger.rules import LEGACY, Rules
from clickledger.session import materialize

WEEK = "retail_week_beg_dt"

# Each signal is a rate that is suspicious when high: (numerator column, columns summed for the denominator).
FRAUD_SIGNALS = {
    "rejected_clicks": ("rejected_rows", ["click_rows"]),
    "clicks_without_sales": ("valid_clicks", ["valid_clicks", "sale_rows"]),
    "sales_without_clicks": ("sale_rows", ["valid_clicks", "sale_rows"]),
    "refunds": ("refund_rows", ["sale_rows"]),
    "reversed_earnings": ("reversal_rows", ["earning_rows"]),
    "payouts_without_sales": ("payout_rows", ["payout_rows", "sale_rows"]),
}
# Rates also vary among legitimate publishers, so the effective sample size saturates at this many events per week.
CONCLUSIVE_EVENTS = 100


def score_publisher_weeks(
    sales: DataFrame,
    earnings: DataFrame,
    clicks: DataFrame,
    calendar: DataFrame,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Rank publisher weeks by how far their event rates exceed the network-wide rates for the same week.

    Each signal is a one-sided z-score of the publisher's rate against the network's, so a few unusual events
    score low and high volume alone does not raise the score. ``score`` is the L2 norm of the z-scores, and
    ``main_sign`` names the strongest signal, which should be reviewed first.
    """
    sources = [
        with_calendar(df, calendar, WEEK, on=date_col)
        for df, date_col in (
            (sales, "trans_dt"),
            (earnings, "trans_dt"),
            (clicks, "click_dt"),
        )
    ]
    weekly = materialize(
        aggregate_publisher_activity(*sources, rules, WEEK).drop(
            "log_baskets", "log_payouts", "igmb", "irev"
        )
    )
    counts = {
        name: (F.col(event_col), sum(map(F.col, total_cols)))
        for name, (event_col, total_cols) in FRAUD_SIGNALS.items()
    }
    baseline_rates = weekly.groupBy(WEEK).agg(
        *[
            safe_ratio(F.sum(events), F.sum(total)).alias(f"usual_{name}")
            for name, (events, total) in counts.items()
        ]
    )

    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("size"), F.lit(name).alias("sign"))
            for name in FRAUD_SIGNALS
        ]
    )
    output_cols = [
        "publisher_id",
        WEEK,
        "click_rows",
        "rejected_rows",
        "sale_rows",
        "refund_rows",
        "earning_rows",
        "spend",
    ]
    scored = (
        weekly.join(
            F.broadcast(baseline_rates), WEEK
        )  # Safe to broadcast: one row per calendar week
        .withColumns(
            {
                name: _excess_z_score(*counts[name], F.col(f"usual_{name}"))
                for name in FRAUD_SIGNALS
            }
        )
        .withColumn("score", F.sqrt(sum(F.col(name) ** 2 for name in FRAUD_SIGNALS)))
        .select(
            *output_cols,
            "score",
            F.when(F.col("score") > 0, top_signal["sign"]).alias("main_sign"),
        )
    )
    return rank_within(scored, [], [F.desc("score"), "publisher_id", WEEK])


def _excess_z_score(events: Column, total: Column, baseline_rate: Column) -> Column:
    """Return the z-score against ``baseline_rate``, floored at 0. The arcsine transform stabilizes the variance."""
    difference = F.asin(F.sqrt(safe_ratio(events, total))) - F.asin(
        F.sqrt(baseline_rate)
    )
    effective_sample_size = total / (1 + total / CONCLUSIVE_EVENTS)
    return F.greatest(2 * difference * F.sqrt(effective_sample_size), F.lit(0.0))
