"""Predict which active publishers are about to stop sending clicks."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import is_valid_click
from clickledger.functions.dates import in_period
from clickledger.models.behaviour import (
    ModelResult,
    aggregate_publisher_activity,
    feature_vector,
    safe_log,
)
from clickledger.rules import LEGACY, Period, Rules
from clickledger.session import materialize

log = logging.getLogger(__name__)


def predict_lapses(
    sales: DataFrame,
    earnings: DataFrame,
    clicks: DataFrame,
    period: Period,
    horizon_days: int,
    rules: Rules = LEGACY,
) -> ModelResult:
    """Predict the ``risk`` that a publisher with valid clicks in ``period`` has none in the next ``horizon_days``.

    Trains a logistic regression on a snapshot taken ``horizon_days`` earlier, whose labels are all known by the
    end of ``period``. Later data is used only to populate ``lapsed``, the ground truth for evaluating the
    predictions by area under the ROC curve.
    """
    train_cutoff = period.last - timedelta(horizon_days)
    in_lookback = in_period(
        "trans_dt", Period(period.first - timedelta(horizon_days), period.last)
    )
    past_clicks = clicks.filter(F.col("click_dt") <= period.last).withColumnRenamed(
        "click_dt", "trans_dt"
    )
    history = [sales.filter(in_lookback), earnings.filter(in_lookback), past_clicks]
    snapshots = materialize(
        _build_feature_snapshots(
            aggregate_publisher_activity(*history, rules, "trans_dt"),
            [train_cutoff, period.last],
            len(period.days()),
        )
    )
    risks = _with_risk(
        snapshots.filter(F.col("taken_on") == period.last),
        training=snapshots.filter(F.col("taken_on") == train_cutoff),
    )

    horizon = Period(period.last + timedelta(1), period.last + timedelta(horizon_days))
    retained = (
        clicks.filter(is_valid_click(rules) & in_period("click_dt", horizon))
        .groupBy("publisher_id")
        .count()
    )
    predictions = materialize(
        risks.join(retained, "publisher_id", "left").select(
            "publisher_id",
            "recent_clicks",
            F.col("count").isNull().alias("lapsed"),
            "risk",
        )
    )
    auc = _area_under_roc(predictions)
    log.info(
        "area under the ROC curve for lapses from %s to %s: %s",
        horizon.first,
        horizon.last,
        auc,
    )
    return ModelResult(predictions, auc)


def _build_feature_snapshots(
    daily_activity: DataFrame, snapshot_dates: list[date], active_days: int
) -> DataFrame:
    """Build point-in-time features per snapshot date and active publisher. ``label`` is 1 if no valid click follows."""
    age = F.datediff("taken_on", "trans_dt")
    has_clicks = F.col("valid_clicks") > 0
    click_age = F.when(has_clicks & (age >= 0), age)

    def trailing_sum(measure: str, days: int) -> Column:
        return F.sum(F.when(age.between(0, days - 1), F.col(measure)).otherwise(0))

    features = feature_vector(
        F.min(click_age),
        safe_log(F.min(click_age)),
        safe_log(F.max(click_age)),
        safe_log(F.count(click_age)),
        safe_log(F.count_if(click_age < active_days)),
        *[
            safe_log(trailing_sum("valid_clicks", days))
            for days in (7, 14, 28, active_days, 2 * active_days)
        ],
        *[
            safe_log(trailing_sum(measure, active_days))
            for measure in ("sale_rows", "spend", "rejected_rows")
        ],
    )
    return (
        daily_activity.withColumn(
            "taken_on", F.explode(F.array(*map(F.lit, snapshot_dates)))
        )
        .groupBy("publisher_id", "taken_on")
        .agg(
            trailing_sum("valid_clicks", active_days).alias("recent_clicks"),
            (~F.bool_or(has_clicks & (age < 0))).cast("double").alias("label"),
            F.when(trailing_sum("valid_clicks", active_days) > 0, features).alias(
                "features"
            ),
        )
        .filter(F.col("recent_clicks") > 0)
    )


def _with_risk(publishers: DataFrame, training: DataFrame) -> DataFrame:
    n_samples, n_lapses = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_lapses in (0, n_samples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return publishers.withColumn("risk", F.lit((n_lapses + 1) / (n_samples + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    return model.transform(publishers).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    if not predictions.agg(F.bool_or("lapsed") & ~F.bool_and("lapsed")).first()[0]:
        return None
    labelled = predictions.withColumn("label", F.col("lapsed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
