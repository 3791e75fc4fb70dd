"""Test that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from clickledger.jobs.reporting import ActivePublishers
from clickledger.plans import sketches
from clickledger.plans.sketches import QUANTILES
from clickledger.queries import loads, reports
from tests.support import make_click, fetch_sql_rows, collect_sorted_rows, sample_dir


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, awkward_dir):
    """Return a dataset directory. The large sample has groups big enough to make the sketches inexact."""
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.1")


def assert_estimates(result_df, exact_rows, num_exact_columns):
    estimates = {
        tuple(row[:num_exact_columns]): row[num_exact_columns:]
        for row in result_df.collect()
    }
    exact_counts = {
        row[:num_exact_columns]: row[num_exact_columns:] for row in exact_rows
    }
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        for estimate, count in zip(estimates[key], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_distinct_sales_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT qtr_id, program_id, count(*),
               count(DISTINCT sale_key), count(DISTINCT seller_id), count(DISTINCT nullif(publisher_id, -999))
        FROM ${keyed_sales} JOIN retail_calendar ON cal_dt = trans_dt
        GROUP BY ALL
    """
    assert_estimates(
        reports.approx_distinct_sales(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
        3,
    )


def test_active_publisher_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT market, period, period_beg_dt, count(*), count(DISTINCT publisher_id)
        FROM (
            SELECT *, unnest(['week', 'quarter']) AS period, unnest([retail_week_beg_dt, qtr_beg_dt]) AS period_beg_dt
            FROM ${valid_clicks} JOIN retail_calendar ON cal_dt = click_dt JOIN ${market_programs} USING (program_id)
            WHERE publisher_id <> -999
        )
        GROUP BY ALL
    """
    assert_estimates(
        loads.active_publishers_rollup(spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
        4,
    )


def test_late_click_sketches_merge_with_existing_sketches(spark, warehouse, output):
    active_publishers = ActivePublishers(spark, output)
    for load_date, publisher_ids in {
        date(2025, 5, 11): (1, 2),
        date(2025, 6, 1): (2, 3),
    }.items():
        clicks = [
            make_click(program_id=4, publisher_id=publisher_id, load_dt=load_date)
            for publisher_id in publisher_ids
        ]
        tables = warehouse(affiliate_clicks=clicks)
        active_publishers.add_new_loads(tables.clicks)
    assert collect_sorted_rows(
        active_publishers.per_period(tables.calendar, tables.markets)
    ) == [
        ("UK", "quarter", date(2025, 4, 1), 4, 3),
        ("UK", "week", date(2025, 5, 4), 4, 3),
    ]


def test_quantile_estimates_are_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT qtr_id, program_id, if(mobile, 'mobile', 'desktop'), list(igmb ORDER BY igmb)
        FROM ${keyed_sales} JOIN retail_calendar ON cal_dt = trans_dt
        WHERE igmb > 0
        GROUP BY ALL
    """
    values_by_group = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, exact_sql)}
    estimates = {
        tuple(row[:3]): row
        for row in reports.approx_sale_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        row, n = estimates[key], len(values)
        assert (row.sale_rows, row.max_igmb) == (n, values[-1])
        assert row.p50 <= row.p90 <= row.p99 <= row.max_igmb
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1) <= quantile * n <= max_rank + (0.002 * n + 1)
            )


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT program_id, publisher_id, count(*), sum(count(*)) OVER (PARTITION BY program_id)
        FROM ${valid_clicks}
        WHERE program_id IS NOT NULL AND publisher_id <> -999
        GROUP BY program_id, publisher_id
    """
    heavy_hitters = {
        tuple(row[:2]): row
        for row in reports.heavy_click_publishers(spark, data_dir).collect()
    }
    for program_id, publisher_id, clicks, program_clicks in fetch_sql_rows(
        data_dir, exact_sql
    ):
        row = heavy_hitters.pop((program_id, publisher_id), None)
        if row is None:
            assert clicks < 0.01 * program_clicks
        else:
            assert clicks >= 0.005 * program_clicks >= abs(row.approx_clicks - clicks)
            assert row.program_clicks == program_clicks
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    clicks = spark.range(400_000).selectExpr(
        "1 AS program_id",
        "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 250 = 1 THEN 2 ELSE id + 10 END AS publisher_id",
        "id AS click_id",
        "0 AS reason_cd",
    )
    [heavy_hitter] = sketches.find_click_heavy_hitters(clicks).collect()
    assert (heavy_hitter.publisher_id, heavy_hitter.program_clicks) == (1, 400_000)
    assert abs(heavy_hitter.approx_clicks - 4000) <= 0.001 * 400_000


def test_error_bounds_hold_when_group_exceeds_sketch_capacity(spark, warehouse):
    n = 2_000_000
    constant_exprs = [
        "DATE '2025-05-10' AS trans_dt",
        "1 AS program_id",
        "6 AS channel_id",
        "1 AS device_type_id",
    ]
    id_exprs = [
        "id AS trans_id",
        "id AS item_id",
        "id % 50000 AS seller_id",
        "id % 3000 AS publisher_id",
    ]
    sales = spark.range(1, n + 1).selectExpr(
        *constant_exprs, *id_exprs, "CAST(id AS DECIMAL(18, 2)) AS igmb"
    )
    calendar = warehouse().calendar

    assert_estimates(
        sketches.estimate_distinct_sales(sales, calendar).drop("qtr_id"),
        [(1, n, n, 50_000, 3000)],
        2,
    )
    [row] = sketches.estimate_sale_quantiles(sales, calendar).collect()
    assert all(
        abs(int(row[name]) - quantile * n) <= 0.002 * n
        for name, quantile in QUANTILES.items()
    )
