"""Queries that run model training and inference in a single call."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.models.business_models import classify_business_models
from clickledger.models.clusters import cluster_publishers
from clickledger.models.fraud import score_publisher_weeks
from clickledger.models.lapse import predict_lapses
from clickledger.models.programs import fit_spend_response, forecast_program_clicks
from clickledger.models.recommendations import recommend_sellers
from clickledger.queries.defaults import TEST_START_DATE
from clickledger.rules import Period
from clickledger.sources.warehouse import Warehouse

ACTIVE_MONTHS = Period(date(2025, 1, 1), date(2025, 2, 28))


def business_model_classifier(
    spark: SparkSession, data_dir: str, *, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the business model of every publisher with sales and log the accuracy on held-out labels."""
    tables = Warehouse(spark, data_dir)
    return classify_business_models(
        tables.labels, tables.sales, tables.earnings, tables.clicks, test_from
    ).predictions


def publisher_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    active: Period = ACTIVE_MONTHS,
    horizon_days: int = 61
) -> DataFrame:
    """Predict each active publisher's lapse (churn) risk and log how well the scores rank the actual outcomes."""
    tables = Warehouse(spark, data_dir)
    return predict_lapses(
        tables.sales, tables.earnings, tables.clicks, active, horizon_days
    ).predictions


def publisher_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publishers into six behavioural clusters by volume, basket size and mobile share."""
    return cluster_publishers(Warehouse(spark, data_dir).sales)


def program_click_forecast(
    spark: SparkSession, data_dir: str, *, trained_through: date = date(2025, 4, 12)
) -> DataFrame:
    """Forecast each program's daily valid clicks four weeks ahead as a baseline for the weekly metrics."""
    return forecast_program_clicks(Warehouse(spark, data_dir).clicks, trained_through)


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model publishers' quarterly merchandise value as a function of spend, per program."""
    tables = Warehouse(spark, data_dir)
    return fit_spend_response(tables.sales, tables.earnings, tables.calendar)


def seller_recommendations(
    spark: SparkSession, data_dir: str, *, test_from: date = TEST_START_DATE
) -> DataFrame:
    """For each publisher, recommend ten sellers it has not yet referred sales to."""
    return recommend_sellers(Warehouse(spark, data_dir).sales, test_from)


def publisher_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publisher-weeks by an anomaly score based on clicks, rejections, refunds and earnings."""
    tables = Warehouse(spark, data_dir)
    return score_publisher_weeks(
        tables.sales, tables.earnings, tables.clicks, tables.calendar
    )
