"""Test that job outputs are consistent with each other and with the corresponding queries."""

from datetime import date, timedelta

import pytest

from clickledger import Warehouse
from clickledger.jobs.quarterly import REPORTS, QuarterReports
from clickledger.plans.daily import daily_changes, publisher_history
from clickledger.queries import ranking, runs
from tests.support import (
    DEFAULT_DATE,
    make_click,
    make_earning,
    make_performance_row,
    label,
    collect_sorted_rows,
    make_sale,
    sample_dir,
)

QUARTER_END = date(2025, 3, 31)
MONDAY = date(2025, 5, 12)


def test_report_pack_matches_corrected_publisher_ranking(spark):
    data_dir = sample_dir("sf0.01")
    report_df = runs.market_report_pack(spark, data_dir).dropna(subset="rk")
    actual_df = report_df.select("program_id", "rk", "publisher_id", "ranked_igmb")
    top_publishers_df = ranking.publisher_ranking_corrected(spark, data_dir).filter(
        "rk <= 125"
    )
    expected_df = top_publishers_df.join(
        Warehouse(spark, data_dir).markets, "program_id", "left_semi"
    )
    assert collect_sorted_rows(actual_df.distinct()) == collect_sorted_rows(
        expected_df, "program_id", "rk", "publisher_id", "igmb"
    )


def test_changed_key_is_counted_once_regardless_of_which_metrics_differ(warehouse):
    previous_day = DEFAULT_DATE - timedelta(1)
    old = warehouse(
        earnings=[make_earning(), make_earning(publisher_id=9)],
        affiliate_clicks=[
            make_click(publisher_id=9),
            make_click(click_dt=previous_day),
        ],
    )
    new = warehouse(
        sale_transactions=[make_sale(publisher_id=10)],
        earnings=[make_earning(publisher_id=8), make_earning(publisher_id=9)],
        affiliate_clicks=[
            make_click(),
            make_click(publisher_id=9),
            make_click(program_id=None, publisher_id=None),
        ],
    )
    snapshots = [
        publisher_history(tables.sales, tables.earnings, tables.clicks)
        for tables in (old, new)
    ]
    assert sorted(collect_sorted_rows(daily_changes(*snapshots))) == [
        (previous_day, 1, 0, 0, 0, 0, 1, 0),
        (DEFAULT_DATE, 4, 0, 10, 2, 2, 1, 3),
    ]


def test_quarter_reports_are_isolated_by_run_date(warehouse, output):
    first_saturday = date(2025, 4, 12)
    first_monday = date(2025, 4, 14)
    tables = warehouse(
        performance=[
            make_performance_row(trans_dt=day)
            for day in (QUARTER_END, first_saturday, DEFAULT_DATE)
        ],
        affiliate_clicks=[
            make_click(click_dt=first_saturday),
            make_click(click_dt=first_saturday, load_dt=MONDAY),
        ],
        earnings=[make_earning()],
        business_models=[label(7, "Content")] * 2,
    )
    job = QuarterReports(tables, output)
    assert job.run(first_monday, ["ES", "UK"]).weeks == [date(2025, 4, 6)]
    assert len(job.run(MONDAY).weeks) == 5
    assert job.run(date(2025, 9, 1)) is None

    assert collect_sorted_rows(
        job.report(first_monday, "leader_weeks").read(), "market", "click_all", "spend"
    ) == [("ES", 1, 0)]
    later_totals_df = (
        job.report(MONDAY, "leader_weeks")
        .read()
        .groupBy("market")
        .sum("click_all", "spend")
    )
    assert collect_sorted_rows(later_totals_df) == [("ES", 2, 1), ("FRITES", 2, 1)]
    assert [job.report(first_monday, name).read().count() for name in REPORTS] == [
        1,
        1,
        4,
        1,
    ]
