"""Tests that the models outperform simple baselines on held-out data, without data leakage."""

import logging
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from clickledger.models import business_models
from clickledger.models.clusters import CLUSTER_FEATURES
from clickledger.queries import predictions
from clickledger.rules import Period
from clickledger.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_same_rows,
    make_click,
    connect_duckdb,
    make_earning,
    fetch_sql_rows,
    label,
    collect_sorted_rows,
    make_sale,
    sample_dir,
)

TRAIN_DATE = date(2025, 1, 15)


@pytest.fixture
def sample():
    return sample_dir("sf0.01")


@pytest.fixture
def altered(sample, tmp_path):
    """Return a factory that copies the sample dataset, overriding tables with the given SQL queries."""

    def build_dataset(**overrides):
        for name in INPUT_SCHEMAS:
            connect_duckdb(sample).execute(
                f"COPY ({overrides.get(name, f'FROM {name}')}) TO '{tmp_path}/{name}.parquet'"
            )
        return str(tmp_path)

    return build_dataset


def get_logged_score(caplog):
    return [
        record.args[-1]
        for record in caplog.records
        if record.name.startswith("clickledger.models")
    ][0]


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, sample, altered, caplog
):
    caplog.set_level(logging.INFO, "clickledger")
    rows = predictions.business_model_classifier(spark, sample).collect()
    train_label_counts = Counter(row.known_bm for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = np.mean([row.predicted_bm == row.known_bm for row in test_rows])
    assert (
        accuracy
        >= np.mean(
            [
                row.known_bm == train_label_counts.most_common(1)[0][0]
                for row in test_rows
            ]
        )
        + 0.15
    )
    assert get_logged_score(caplog) == pytest.approx(accuracy)
    assert {row.predicted_bm for row in rows} <= set(train_label_counts)

    relabel_sql = """
        SELECT * REPLACE (if(load_dt >= '2025-03-01' AND lower(trim(bm)) NOT IN ('', 'unknown'), 'other', bm) AS bm)
        FROM business_models
    """
    relabelled_df = predictions.business_model_classifier(
        spark, altered(business_models=relabel_sql)
    )
    assert collect_sorted_rows(relabelled_df, "publisher_id", "predicted_bm") == sorted(
        (r.publisher_id, r.predicted_bm) for r in rows
    )


def test_classifier_assigns_train_test_and_unlabelled_roles(spark, warehouse):
    tables = warehouse(
        sale_transactions=[
            make_sale(publisher_id=publisher) for publisher in (1, 2, 3, 4, -999, None)
        ]
        + [make_sale(channel_id=2)],
        business_models=[
            *[
                label(1, " Content ", load_dt=TRAIN_DATE),
                label(1, "UNKNOWN"),
                label(1, " "),
            ],
            *[
                label(2, "Content", load_dt=TRAIN_DATE),
                label(2, "Loyalty"),
                label(2, "coupons"),
            ],
            *[label(3, None), label(7, "Loyalty", load_dt=TRAIN_DATE)],
        ],
    )
    assert collect_sorted_rows(
        predictions.business_model_classifier(spark, tables.location)
    ) == [
        (1, "train", "content", "content"),
        (2, "test", "coupons", "content"),
        (3, "unlabelled", None, "content"),
        (4, "unlabelled", None, "content"),
    ]


def test_classifier_handles_edge_case_rows(spark, awkward_dir):
    rows = predictions.business_model_classifier(spark, awkward_dir).collect()
    assert {row.predicted_bm for row in rows} <= {
        row.known_bm for row in rows if row.role == "train"
    }


def test_lapse_outcomes_match_reference_sql(spark, data_dir):
    expected_sql = """
        SELECT publisher_id, count(*) FILTER (click_dt BETWEEN '2025-01-01' AND '2025-02-28') AS recent_clicks,
               count(*) FILTER (click_dt BETWEEN '2025-03-01' AND '2025-04-30') = 0
        FROM ${valid_clicks} WHERE publisher_id <> -999 GROUP BY ALL HAVING recent_clicks > 0
    """
    rows = predictions.publisher_lapse_risk(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert all(0 <= row.risk <= 1 for row in rows)


def test_lapse_risk_meets_auc_threshold_without_leakage(spark, sample, altered, caplog):
    caplog.set_level(logging.INFO, "clickledger")
    rows = predictions.publisher_lapse_risk(spark, sample).collect()
    lapsed_risks, retained_risks = (
        np.array([row.risk for row in rows if row.lapsed == outcome])
        for outcome in (True, False)
    )
    auc = (np.sign(np.subtract.outer(lapsed_risks, retained_risks)).mean() + 1) / 2
    assert auc >= 0.65
    assert get_logged_score(caplog) == pytest.approx(auc, abs=0.005)

    pre_cutoff_dir = altered(
        sale_transactions="FROM sale_transactions WHERE trans_dt < '2025-03-01'",
        earnings="FROM earnings WHERE trans_dt < '2025-03-01'",
        affiliate_clicks="FROM affiliate_clicks WHERE click_dt < '2025-03-01'",
    )
    pre_cutoff_risks = dict(
        collect_sorted_rows(
            predictions.publisher_lapse_risk(spark, pre_cutoff_dir),
            "publisher_id",
            "risk",
        )
    )
    assert pre_cutoff_risks == pytest.approx(
        {row.publisher_id: row.risk for row in rows}, abs=1e-9
    )


def test_lapse_risk_without_any_history(spark, warehouse):
    tables = warehouse(affiliate_clicks=[make_click(click_dt=TRAIN_DATE)])
    assert collect_sorted_rows(
        predictions.publisher_lapse_risk(spark, tables.location)
    ) == [(7, 1, True, 0.5)]


def test_clusters_converge_with_low_inertia(spark, data_dir):
    expected_sql = """
        SELECT publisher_id, ln(count(*)), ln(avg(igmb)), avg(mobile::INT)
        FROM ${keyed_sales} WHERE igmb > 0 AND publisher_id <> -999 GROUP BY ALL
    """
    rows = predictions.publisher_clusters(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(data_dir, expected_sql))

    points, cluster_ids = np.array(
        [[row[name] for name in CLUSTER_FEATURES] for row in rows]
    ), np.array([r.cluster for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), cluster_ids].sum()
        <= 0.45 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("baskets", "kinds"), [([10], 1), ([10, 10, 10], 1), ([10, 10, 900], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, warehouse, baskets, kinds
):
    tables = warehouse(
        sale_transactions=[
            make_sale(publisher_id=publisher, igmb=igmb)
            for publisher, igmb in enumerate(baskets)
        ]
    )
    clusters = [
        row.cluster
        for row in predictions.publisher_clusters(spark, tables.location).collect()
    ]
    assert (len(clusters), len(set(clusters))) == (len(baskets), kinds)


@pytest.mark.parametrize(
    ("size", "allowed"), [("sf0.001", 1.25), ("sf0.01", 1.0), ("sf0.1", 0.8)]
)
def test_forecast_error_relative_to_recent_mean_baseline(spark, size, allowed):
    rows = predictions.program_click_forecast(spark, sample_dir(size)).collect()
    forecast_error, baseline_error = (
        sum(abs(row[name] - row.actual_clicks) for row in rows)
        for name in ("forecast", "baseline")
    )
    assert len(rows) == 28 * len({row.program_id for row in rows})
    assert forecast_error <= allowed * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_clicks_after_cutoff(
    spark, warehouse
):
    cutoff = date(2025, 4, 12)
    train_days = Period(cutoff - timedelta(55), cutoff).days()
    train_clicks = [
        make_click(click_dt=day) for day in train_days for _ in range(day.weekday())
    ]
    holdout_clicks = [
        make_click(click_dt=cutoff + timedelta(1), program_id=program)
        for program in (1, 2)
    ] * 50
    edge_cases = [
        make_click(click_dt=None),
        make_click(click_dt=cutoff, reason_cd=1),
        make_click(click_dt=date(1970, 1, 1), program_id=3),
    ]
    result = predictions.program_click_forecast(
        spark,
        warehouse(affiliate_clicks=train_clicks + holdout_clicks + edge_cases).location,
    )

    forecast_days = Period(cutoff + timedelta(1), cutoff + timedelta(28)).days()
    expected = [
        (1, day, 50 * (day == forecast_days[0]), 3.0, float(day.weekday()))
        for day in forecast_days
    ]
    assert_same_rows(
        result.collect(), expected + [(3, day, 0, 0.0, 0.0) for day in forecast_days]
    )


def test_recommendations_are_complete_and_exclude_known_sellers(spark, data_dir):
    links = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT publisher_id, seller_id, trans_dt < '2025-03-01' FROM ${referred_sales}",
    )
    train_pairs, holdout_pairs = (
        {link[:2] for link in links if link[2] is is_train}
        for is_train in (True, False)
    )
    sellers = {seller for _, seller in train_pairs}
    recommendations = defaultdict(list)
    for publisher, rank, seller, hit in collect_sorted_rows(
        predictions.seller_recommendations(spark, data_dir)
    ):
        recommendations[publisher].append(seller)
        assert rank == len(recommendations[publisher])
        assert seller in sellers and (publisher, seller) not in train_pairs
        assert hit == ((publisher, seller) in holdout_pairs)
    expected_counts = {
        publisher_id: min(10, len(sellers) - n)
        for publisher_id, n in Counter(
            publisher for publisher, _ in train_pairs
        ).items()
    }
    assert {
        publisher_id: len(set(recommendations[publisher_id]))
        for publisher_id in expected_counts
    } == expected_counts
    assert sum(map(len, recommendations.values())) == sum(expected_counts.values())


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample, altered
):
    baseline_hits_sql = """
        WITH known AS (SELECT DISTINCT publisher_id, seller_id FROM ${referred_sales} WHERE trans_dt < '2025-03-01'),
        popularity AS (SELECT seller_id, count(*) AS n FROM known GROUP BY ALL),
        suggested AS (
            SELECT * FROM (FROM (SELECT DISTINCT publisher_id FROM known), popularity)
            ANTI JOIN known USING (publisher_id, seller_id)
            QUALIFY row_number() OVER (PARTITION BY publisher_id ORDER BY n DESC, seller_id) <= 10
        )
        SELECT count(*) FROM suggested
        SEMI JOIN (FROM ${referred_sales} WHERE trans_dt >= '2025-03-01') USING (publisher_id, seller_id)
    """
    rows = collect_sorted_rows(predictions.seller_recommendations(spark, sample))
    assert (
        sum(row[-1] for row in rows)
        > 2 * fetch_sql_rows(sample, baseline_hits_sql)[0][0]
    )

    pre_cutoff_dir = altered(
        sale_transactions="FROM sale_transactions WHERE trans_dt < '2025-03-01' ORDER BY item_id"
    )
    assert collect_sorted_rows(
        predictions.seller_recommendations(spark, pre_cutoff_dir).drop("hit")
    ) == [row[:-1] for row in rows]


def test_recommends_all_remaining_sellers_when_few_are_unseen(spark, warehouse):
    links = (
        [(1, seller) for seller in range(60)]
        + [(2, seller) for seller in range(58)]
        + [(3, 0), (3, None)]
    )
    tables = warehouse(
        sale_transactions=[
            make_sale(trans_dt=TRAIN_DATE, publisher_id=p, seller_id=s)
            for p, s in links
        ]
    )
    result = collect_sorted_rows(
        predictions.seller_recommendations(spark, tables.location),
        "publisher_id",
        "seller_id",
    )
    assert result == [(2, 58), (2, 59)] + [(3, seller) for seller in range(1, 11)]


def test_fraud_scores_rank_injected_anomalies_highest(spark, warehouse):
    def make_publisher_week(
        publisher, clicks=40, rejected=4, sales=8, refunds=0, payouts=8
    ):
        return {
            "affiliate_clicks": [
                make_click(publisher_id=publisher, reason_cd=int(n < rejected))
                for n in range(clicks)
            ],
            "sale_transactions": [
                make_sale(publisher_id=publisher, igmb=-9 if n < refunds else 9)
                for n in range(sales)
            ],
            "earnings": [make_earning(publisher_id=publisher)] * payouts,
        }

    # The fraud cases are synthetic. Publishers 50 (high volume) and 51 (a single rejected click) are benign.
    weeks = [make_publisher_week(publisher) for publisher in (*range(40), -999, None)]
    weeks += [
        make_publisher_week(50, 800, 80, 160, 0, 160),
        make_publisher_week(51, 1, 1, 0, 0, 0),
    ]
    weeks += [
        make_publisher_week(60, clicks=200, rejected=164),
        make_publisher_week(61, refunds=7),
        make_publisher_week(62, payouts=90),
    ]
    tables = warehouse(
        **{name: [row for week in weeks for row in week[name]] for name in weeks[0]}
    )

    ranked_rows = collect_sorted_rows(
        predictions.publisher_fraud_scores(spark, tables.location),
        "rk",
        "publisher_id",
        "main_sign",
    )
    assert [row[0] for row in ranked_rows] == list(range(1, 46))
    assert {row[1:] for row in ranked_rows[:3]} == {
        (60, "rejected_clicks"),
        (61, "refunds"),
        (62, "payouts_without_sales"),
    }


def test_every_publisher_week_gets_a_finite_score(spark, awkward_dir):
    publisher_weeks_sql = """
        SELECT DISTINCT publisher_id, retail_week_beg_dt
        FROM (FROM ${affiliate_sales} UNION ALL BY NAME FROM earnings UNION ALL BY NAME FROM affiliate_clicks)
        JOIN retail_calendar ON cal_dt = coalesce(trans_dt, click_dt)
        WHERE publisher_id <> -999
    """
    rows = predictions.publisher_fraud_scores(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(awkward_dir, publisher_weeks_sql)
    )
    assert np.isfinite([row.score for row in rows]).all()


def test_spend_response_handles_perfect_and_degenerate_fits(spark, warehouse):
    points_by_program = {
        1: [(1, 3), (2, 12), (4, 48)],
        2: [(5, 1), (5, 2)],
        3: [(1, 1), (2, 1)],
    }
    rows = [
        (program, publisher, *point)
        for program, points in points_by_program.items()
        for publisher, point in enumerate(points)
    ]
    tables = warehouse(
        earnings=[
            make_earning(program_id=program, publisher_id=publisher, earning_usd=x)
            for program, publisher, x, _ in rows
        ],
        sale_transactions=[
            make_sale(program_id=program, publisher_id=publisher, igmb=y)
            for program, publisher, _, y in rows
        ],
    )
    expected = [
        (1, 3, 2.0, float(np.log(3)), 1.0),
        (2, 2, None, None, None),
        (3, 2, 0.0, 0.0, None),
    ]
    assert_same_rows(
        predictions.spend_response_fit(spark, tables.location).collect(), expected
    )


@pytest.mark.parametrize("labels_per_block", [1024, 50])
def test_classifier_predicts_every_class_with_high_label_cardinality(
    spark, warehouse, monkeypatch, labels_per_block
):
    monkeypatch.setattr(business_models, "LABELS_PER_BLOCK", labels_per_block)
    class_ids = {publisher: publisher % 120 for publisher in range(360)}
    tables = warehouse(
        sale_transactions=[
            make_sale(publisher_id=publisher, igmb=round(10 * 1.1**class_id, 2))
            for publisher, class_id in class_ids.items()
        ],
        business_models=[
            label(publisher, f"model {class_ids[publisher]}", load_dt=TRAIN_DATE)
            for publisher in range(240)
        ],
    )
    result = predictions.business_model_classifier(spark, tables.location)
    assert collect_sorted_rows(result, "publisher_id", "predicted_bm") == [
        (publisher, f"model {class_id}") for publisher, class_id in class_ids.items()
    ]


def test_forecast_uses_clicks_older_than_one_year(spark, warehouse):
    saturday = date(2025, 4, 12)
    old_monday = date(2024, 1, 1)
    tables = warehouse(
        affiliate_clicks=[make_click(click_dt=saturday)]
        + [make_click(click_dt=old_monday)] * 50
    )
    forecast = dict(
        collect_sorted_rows(
            predictions.program_click_forecast(spark, tables.location),
            "click_dt",
            "forecast",
        )
    )
    assert (
        forecast[date(2025, 4, 14)]
        > forecast[date(2025, 4, 19)]
        > forecast[date(2025, 4, 15)]
        == 0
    )
