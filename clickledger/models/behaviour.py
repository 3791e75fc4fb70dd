"""Publisher activity aggregates and feature engineering helpers shared by the models."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import (
    is_affiliate_sale,
    is_attributed,
    is_mobile,
    is_rejected_click,
    is_valid_click,
)
from clickledger.operators.joins import union_by_name
from clickledger.rules import Rules


class ModelResult(NamedTuple):
    """A model's predictions and its holdout score, which is ``None`` if there is too little holdout data."""

    predictions: DataFrame
    score: float | None


def aggregate_publisher_activity(
    sales: DataFrame, earnings: DataFrame, clicks: DataFrame, rules: Rules, *keys: str
) -> DataFrame:
    """Aggregate attributed sales, earnings and clicks by publisher and optional ``keys``. Measures are never null."""
    igmb = F.col("igmb")
    earning = F.col("earning_usd")
    sources = [
        (
            sales.filter(is_affiliate_sale(rules)),
            {
                "sale_rows": F.count("*"),
                "mobile_rows": F.count_if(is_mobile(rules)),
                "refund_rows": F.count_if(igmb < 0),
                "basket_rows": F.count_if(igmb > 0),
                "log_baskets": F.sum(F.log(igmb)),
                "igmb": F.sum(igmb),
                "irev": F.sum("irev"),
            },
        ),
        (
            earnings,
            {
                "earning_rows": F.count("*"),
                "reversal_rows": F.count_if(earning < 0),
                "payout_rows": F.count_if(earning > 0),
                "log_payouts": F.sum(F.log(earning)),
                "spend": F.sum(earning),
            },
        ),
        (
            clicks,
            {
                "click_rows": F.count("*"),
                "valid_clicks": F.count_if(is_valid_click(rules)),
                "rejected_rows": F.count_if(is_rejected_click(rules)),
            },
        ),
    ]
    per_source = union_by_name(
        df.filter(is_attributed(rules))
        .groupBy("publisher_id", *keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        for df, measures in sources
    )
    names = [name for _, measures in sources for name in measures]
    return per_source.groupBy("publisher_id", *keys).agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in names]
    )


def smoothed_mean(
    sum_col: str, count_col: str, prior: float, weight: float = 2.0
) -> Column:
    """Return the mean smoothed towards ``prior``, which counts as ``weight`` pseudo-observations."""
    return (F.col(sum_col) + prior * weight) / (F.col(count_col) + weight)


def safe_log(column: str | Column) -> Column:
    """Return ``log1p`` of the column, treating negative and null values as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def feature_vector(*features: Column) -> Column:
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
