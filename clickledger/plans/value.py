"""Merchandise value analysis: growth decomposition and refund reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import has_sale_id, is_affiliate_sale, is_valid_click
from clickledger.functions.measures import safe_ratio, sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.plans.dimensions import with_calendar
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import DOUBLE, GRAND_TOTAL, SALE_KEY_COLUMNS


def compute_quarter_growth_bridge(
    sales: DataFrame, clicks: DataFrame, calendar: DataFrame, rules: Rules = LEGACY
) -> DataFrame:
    """Decompose each program's quarter-over-quarter change in merchandise value into six additive effects.

    A publisher with sales in only one of the two quarters is classified as new or lost. For retained publishers,
    value = clicks x sales per click x value per sale, and the effects are computed by sequential substitution in that
    order. If a zero count leaves the factors undefined, the change is attributed to 'other'.
    """
    keys = ["qtr_id", "program_id", "publisher_id"]
    grouped_sales = with_calendar(
        sales.filter(is_affiliate_sale(rules)), calendar, "qtr_id"
    ).groupBy(keys)
    grouped_clicks = with_calendar(
        clicks.filter(is_valid_click(rules)), calendar, "qtr_id", on="click_dt"
    ).groupBy(keys)
    metrics = union_by_name(
        [
            grouped_sales.agg(
                F.count("*").alias("rows"),
                F.count_distinct(*SALE_KEY_COLUMNS).alias("trans"),
                sum_or_zero("igmb").alias("igmb"),
            ),
            grouped_clicks.agg(F.count("*").alias("clicks")),
        ]
    )

    # Each publisher's metrics contribute to their own quarter and to the next quarter's prev_* columns.
    metric_sums = [
        F.zeroifnull(F.sum(F.when(F.col("quarters_ago") == lag, F.col(name)))).alias(
            prefix + name
        )
        for lag, prefix in enumerate(["", "prev_"])
        for name in ("rows", "trans", "igmb", "clicks")
    ]
    qoq_metrics = (
        metrics.filter(F.col("program_id").isNotNull())
        .withColumn("quarters_ago", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("qtr_id", F.col("qtr_id") + F.col("quarters_ago"))
        .groupBy(keys)
        .agg(*metric_sums)
    )
    effects = [
        sum_or_zero(amount, DOUBLE).alias(f"{name}_effect")
        for name, amount in _growth_effect_columns().items()
    ]
    in_both_qtrs = ((F.max("rows") > 0) & (F.max("prev_rows") > 0)).alias("in_both")
    totals = [sum_or_zero(name).alias(name) for name in ("prev_igmb", "igmb")]
    return (
        qoq_metrics.groupBy("qtr_id", "program_id")
        .agg(*totals, *effects, in_both_qtrs)
        .filter("in_both")
        .drop("in_both")
    )


def _growth_effect_columns() -> dict[str, Column]:
    igmb = F.col("igmb")
    prev_igmb = F.col("prev_igmb")
    has_sales = F.col("rows") > 0
    has_prev_sales = F.col("prev_rows") > 0
    has_factors = F.least("clicks", "prev_clicks", "trans", "prev_trans") > 0
    traffic_adjusted_igmb = prev_igmb * safe_ratio(
        F.col("clicks"), F.col("prev_clicks")
    )
    conversion_adjusted_igmb = prev_igmb * safe_ratio(
        F.col("trans"), F.col("prev_trans")
    )
    return {
        "new": F.when(has_sales & ~has_prev_sales, igmb - prev_igmb),
        "lost": F.when(has_prev_sales & ~has_sales, igmb - prev_igmb),
        "traffic": F.when(has_factors, traffic_adjusted_igmb - prev_igmb),
        "conversion": F.when(
            has_factors, conversion_adjusted_igmb - traffic_adjusted_igmb
        ),
        "basket": F.when(has_factors, igmb - conversion_adjusted_igmb),
        "other": F.when(has_sales & has_prev_sales & ~has_factors, igmb - prev_igmb),
    }


def reconcile_refunds(sales: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Summarize sales, refunded sales and orphan refunds (no matching purchase) per program and publisher.

    Purchases and refunds are matched in a single aggregation on the sale key. All rows of a sale are attributed to
    the program and publisher of its earliest loaded purchase, or of its earliest loaded refund if it has no purchase.
    ``refund_days`` is the mean number of days between the load dates of the first purchase and the first refund.
    """
    amount = F.col("igmb")
    is_refund = F.col("igmb") < 0
    attribution_keys = ["program_id", "publisher_id"]
    nulls_last_keys = [
        expr
        for name in attribution_keys
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    sale_totals = (
        sales.filter(is_affiliate_sale(rules) & has_sale_id() & (amount != 0))
        .groupBy(SALE_KEY_COLUMNS)
        .agg(
            F.min(F.struct(is_refund, "load_dt", *nulls_last_keys)).alias("first"),
            F.sum(F.when(~is_refund, amount)).alias("bought"),
            F.sum(F.when(is_refund, -amount)).alias("returned"),
            F.datediff(
                *[
                    F.min(F.when(cond, F.col("load_dt")))
                    for cond in (is_refund, ~is_refund)
                ]
            ).alias("days"),
        )
    )
    has_purchase = F.col("bought").isNotNull()
    refund_amt = F.col("returned")
    gross = sum_or_zero("bought", GRAND_TOTAL)
    refunded = sum_or_zero(F.when(has_purchase, refund_amt), GRAND_TOTAL)
    return sale_totals.groupBy(
        [F.col("first")[name].alias(name) for name in attribution_keys]
    ).agg(
        F.count_if(has_purchase).alias("sales"),
        F.count_if(has_purchase & refund_amt.isNotNull()).alias("refunded_sales"),
        F.count_if(~has_purchase).alias("orphan_sales"),
        gross.alias("gross_igmb"),
        refunded.alias("refunded_igmb"),
        sum_or_zero(F.when(~has_purchase, refund_amt), GRAND_TOTAL).alias(
            "orphan_igmb"
        ),
        safe_ratio(refunded, gross).alias("refund_rate"),
        F.avg("days").alias("refund_days"),
    )
