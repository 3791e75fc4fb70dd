"""Weekly report for market managers, built from the stored daily tables and publisher ranking."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.dates import in_period, in_any_period
from clickledger.functions.measures import growth_rate, safe_ratio
from clickledger.operators.joins import broadcast_if_small, union_by_name
from clickledger.operators.ranking import first_within
from clickledger.plans.dimensions import join_markets
from clickledger.plans.reports import EARLIER_WEEKS
from clickledger.rules import LEGACY, Period, Rules
from clickledger.schemas import (
    DATE,
    DOUBLE,
    GRAIN,
    GRAND_TOTAL,
    INT,
    LONG,
    TEXT,
    TOTAL,
    conform_to_schema,
    schema,
)
from clickledger.session import materialize

MARKET_REPORT = schema(
    market=TEXT,
    week_beg_dt=DATE,
    line=TEXT,
    program_id=INT,
    rk=INT,
    publisher_id=LONG,
    company_name=TEXT,
    bm=TEXT,
    sub_bm=TEXT,
    ranked_igmb=GRAND_TOTAL,
    click_all=LONG,
    trans=LONG,
    spend=TOTAL,
    igmb=TOTAL,
    igmb_mobile=TOTAL,
    b2c_igmb=TOTAL,
    irev=TOTAL,
    igmb_4_weeks=TOTAL,
    igmb_prev_week=TOTAL,
    igmb_prev_quarter=TOTAL,
    igmb_prev_year=TOTAL,
    wow=DOUBLE,
    qoq=DOUBLE,
    yoy=DOUBLE,
    mobile_share=DOUBLE,
    b2c_share=DOUBLE,
    conversion=DOUBLE,
    return_on_spend=DOUBLE,
)

_LEADER_COLUMNS = [
    "program_id",
    "rk",
    "publisher_id",
    "company_name",
    "bm",
    "sub_bm",
    "ranked_igmb",
]


def market_report(
    daily: DataFrame,
    b2c: DataFrame,
    ranking: DataFrame,
    markets: DataFrame,
    week: Period,
    rules: Rules = LEGACY,
) -> DataFrame:
    """Report metrics for last quarter's top publishers in ``week``, with WoW, QoQ and YoY growth.

    Each market has a 'leader' row per top publisher of its programs, including inactive ones, an 'others' row per
    program for all remaining traffic, and a 'total' row that sums them. Publishers ranked under multiple labels
    are deduplicated to their best rank.

    Legacy tables lack accurate revenue and sale counts, so under legacy rules those metrics and their rates are null.
    """
    join_keys = ["program_id", "publisher_id"]
    top_ranked = (
        ranking.filter(F.col("rk") <= rules.top_n)
        .withColumnRenamed("igmb", "ranked_igmb")
        .select(_LEADER_COLUMNS)
    )
    top_publishers = materialize(first_within(top_ranked, join_keys, ["rk"]))

    metrics = _metric_specs(week)
    per_rank = (
        union_by_name([daily, b2c.select(*GRAIN, F.col("igmb").alias("b2c_igmb"))])
        .filter(
            in_any_period(
                "trans_dt", sorted({period for _, period in metrics.values()})
            )
        )
        .join(
            broadcast_if_small(top_publishers.select(*join_keys, "rk")),
            join_keys,
            "left",
        )
        .groupBy("program_id", "rk")
        .agg(
            *[
                F.sum(F.when(in_period("trans_dt", period), value)).alias(name)
                for name, (value, period) in metrics.items()
            ]
        )
    )
    line_type = (
        F.when(F.grouping("program_id") == 1, "total")
        .when(F.col("rk").isNull(), "others")
        .otherwise("leader")
    )
    report = (
        join_markets(
            top_publishers.join(per_rank, ["program_id", "rk"], "full"),
            markets,
            rules.weekly_markets,
        )
        .groupingSets(
            [["market", *_LEADER_COLUMNS], ["market"]], "market", *_LEADER_COLUMNS
        )
        .agg(
            line_type.alias("line"),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in metrics],
        )
    )
    if not rules.corrected:
        report = report.withColumns(dict.fromkeys(("trans", "irev"), F.lit(None)))
    return conform_to_schema(
        report.withColumns({"week_beg_dt": F.lit(week.first), **_rate_columns()}),
        MARKET_REPORT,
    )


def _metric_specs(week: Period) -> dict[str, tuple[Column, Period]]:
    """Map each metric to the expression and period to sum. The weekly run has just restated all of these periods."""
    all_devices = {
        name: F.col(f"{name}_desktop") + F.col(f"{name}_mobile")
        for name in ("trans", "igmb", "irev")
    }
    weekly_metrics = all_devices | {
        name: F.col(name) for name in ("click_all", "spend", "igmb_mobile", "b2c_igmb")
    }
    return {
        **{name: (value, week) for name, value in weekly_metrics.items()},
        "igmb_4_weeks": (
            all_devices["igmb"],
            Period(week.last - timedelta(27), week.last),
        ),
        **{
            column: (all_devices["igmb"], week.shifted(-days))
            for column, days in EARLIER_WEEKS.values()
        },
    }


def _rate_columns() -> dict[str, Column]:
    igmb = F.col("igmb")
    return {
        **{
            rate: growth_rate(igmb, F.col(column))
            for rate, (column, _) in EARLIER_WEEKS.items()
        },
        "mobile_share": safe_ratio(F.col("igmb_mobile"), igmb),
        "b2c_share": safe_ratio(F.col("b2c_igmb"), igmb),
        "conversion": safe_ratio(F.col("trans"), F.col("click_all")),
        "return_on_spend": safe_ratio(F.col("irev"), F.col("spend")),
    }
