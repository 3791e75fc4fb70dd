"""Predict the business model of unlabelled publishers from the behaviour of labelled ones."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.models.behaviour import (
    ModelResult,
    aggregate_publisher_activity,
    safe_log,
    smoothed_mean,
)
from clickledger.operators.joins import salted_join, union_by_name
from clickledger.plans.dimensions import current_labels
from clickledger.rules import LEGACY, Rules
from clickledger.session import materialize

log = logging.getLogger(__name__)

LABELS_PER_BLOCK = 1024
# Added to every feature's variance, so that a feature with zero within-class variance cannot dominate the scores.
VARIANCE_FLOOR = 1e-4


def classify_business_models(
    labels: DataFrame,
    sales: DataFrame,
    earnings: DataFrame,
    clicks: DataFrame,
    split_date: date,
    rules: Rules = LEGACY,
) -> ModelResult:
    """Predict a business model for every publisher with an affiliate sale, and measure test accuracy.

    Trains a linear discriminant analysis (LDA) classifier on publishers last labelled before ``split_date``
    (``role`` 'train'). Those labelled on or after it ('test') are used only for evaluation, and 'unlabelled' ones
    are the prediction targets. The model is fitted by aggregation and stored as one row per label, so it can
    predict any label in the manually maintained list.
    """
    label_date = F.col("load_dt")
    role = (
        F.when(label_date.isNull(), "unlabelled")
        .when(label_date < split_date, "train")
        .otherwise("test")
    )
    publishers = materialize(
        aggregate_publisher_activity(sales, earnings, clicks, rules)
        .filter(F.col("sale_rows") > 0)
        .join(_get_valid_labels(labels, rules), "publisher_id", "left")
        .select(
            "publisher_id",
            role.alias("role"),
            F.col("bm").alias("known_bm"),
            _build_features().alias("features"),
        )
    )
    predictions = materialize(_predict(publishers))

    is_correct = (F.col("predicted_bm") == F.col("known_bm")).cast("double")
    accuracy = (
        predictions.filter(F.col("role") == "test").agg(F.avg(is_correct)).first()[0]
    )
    log.info("accuracy on the publishers labelled since %s: %s", split_date, accuracy)
    return ModelResult(predictions, accuracy)


def _get_valid_labels(labels: DataFrame, rules: Rules) -> DataFrame:
    normalized = labels.withColumn("bm", F.trim(F.lower("bm")))
    return current_labels(
        normalized.filter(~F.col("bm").isin("", rules.unknown_label.lower()))
    )


def _build_features() -> Column:
    """Build features for device mix, rejection and refund rates, basket size, payout and volumes.

    Volumes are log-scaled, so conversion and commission rates become differences between features.
    """
    return F.array(
        smoothed_mean("mobile_rows", "sale_rows", prior=0.5),
        smoothed_mean("rejected_rows", "click_rows", prior=0.1, weight=10),
        smoothed_mean("refund_rows", "sale_rows", prior=0.02, weight=10),
        smoothed_mean("log_baskets", "basket_rows", prior=3.5, weight=1),
        smoothed_mean("log_payouts", "payout_rows", prior=0.0, weight=1),
        *[
            safe_log(name)
            for name in (
                "valid_clicks",
                "sale_rows",
                "earning_rows",
                "igmb",
                "irev",
                "spend",
            )
        ],
    ).cast("array<double>")


def _predict(publishers: DataFrame) -> DataFrame:
    """Fit the classifier, score each publisher against every block of labels, and select the top-scoring label."""
    group_cols = ["publisher_id", "role", "known_bm"]
    training = publishers.filter(F.col("role") == "train")
    if (first_row := training.first()) is None:
        return publishers.select(
            *group_cols, F.lit(None).cast("string").alias("predicted_bm")
        )
    mean = F.array(
        *[F.avg(F.col("features")[i]) for i in range(len(first_row.features))]
    )
    classes = materialize(
        training.groupBy("known_bm").agg(
            F.count("*").alias("size"), mean.alias("features")
        )
    )

    precision_matrix = np.linalg.inv(_pooled_covariance(training, classes))
    weights = F.transform(
        F.lit(precision_matrix.tolist()), lambda row: _dot(row, F.col("features"))
    )
    bias = F.log("size") - _dot(F.col("weights"), F.col("features")) / 2
    n_blocks = classes.count() // LABELS_PER_BLOCK + 1
    blocks = (
        classes.withColumn("weights", weights)
        .groupBy(F.pmod(F.hash("known_bm"), F.lit(n_blocks)).alias("block"))
        .agg(
            F.collect_list(F.struct("known_bm", "weights", bias.alias("bias"))).alias(
                "labels"
            )
        )
    )

    def score_label(label: Column) -> Column:
        return F.struct(
            _dot(label["weights"], F.col("features")) + label["bias"],
            label["known_bm"].alias("bm"),
        )

    exploded = publishers.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    best_label = F.max(F.array_max(F.transform("labels", score_label)))["bm"]
    return (
        salted_join(exploded, materialize(blocks), "block")
        .groupBy(group_cols)
        .agg(best_label.alias("predicted_bm"))
    )


def _pooled_covariance(training: DataFrame, classes: DataFrame) -> np.ndarray:
    """Compute within-class covariance from feature outer products minus size-weighted outer products of class means."""
    weighted = union_by_name(
        [
            training.withColumn("times", F.lit(1)),
            classes.withColumn("times", -F.col("size")),
        ]
    )
    rows = weighted.select(
        "times", "features", F.posexplode("features").alias("row", "x")
    )
    cells = rows.select(
        "times", "row", "x", F.posexplode("features").alias("column", "y")
    ).groupBy("row", "column")
    weight = F.col("times")
    entries = sorted(
        cells.agg(
            F.sum(weight * F.col("x") * F.col("y")) / F.count_if(weight > 0)
        ).collect()
    )
    n_features = entries[-1].row + 1
    return np.reshape(
        [value for *_, value in entries], (n_features, n_features)
    ) + VARIANCE_FLOOR * np.eye(n_features)


def _dot(vector: Column, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(vector, other, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
