"""Tests for the ranking job's weekly refresh schedule, recovery and downstream report."""

import csv
from datetime import date
from pathlib import Path

import pytest
from clickledger.queries.runs import market_report_pack, ranking_refresh_schedule
from tests.support import (
    assert_matches_sql,
    calendar,
    make_performance_row,
    label,
    collect_sorted_rows,
)

YEAR_END = date(2024, 12, 31)
QUARTER_END = date(2025, 3, 31)
SATURDAY = date(2025, 4, 5)
MONDAY = date(2025, 4, 7)
PERFORMANCE_ROWS = [
    make_performance_row(trans_dt=YEAR_END, publisher_id=1),
    make_performance_row(trans_dt=date(2025, 3, 29), publisher_id=2),
    make_performance_row(
        trans_dt=QUARTER_END, publisher_id=3, program_id=4, load_dt=SATURDAY
    ),
    make_performance_row(trans_dt=SATURDAY),
]


def test_refresh_schedule_handles_quarter_end_and_stale_data(spark, warehouse):
    later_rows = [
        make_performance_row(trans_dt=date(2025, 4, 12)),
        make_performance_row(
            trans_dt=date(2025, 3, 1), publisher_id=4, load_dt=date(2025, 4, 10)
        ),
        make_performance_row(trans_dt=date(2025, 4, 18)),
        make_performance_row(trans_dt=date(2025, 4, 25)),
    ]
    assert collect_sorted_rows(
        ranking_refresh_schedule(
            spark, warehouse(performance=PERFORMANCE_ROWS + later_rows).location
        )
    ) == [
        (QUARTER_END, date(2025, 3, 29), "rebuilt", SATURDAY, YEAR_END, 1),
        (MONDAY, SATURDAY, "rebuilt", date(2025, 4, 12), QUARTER_END, 2),
        (
            date(2025, 4, 14),
            date(2025, 4, 12),
            "kept",
            date(2025, 4, 19),
            QUARTER_END,
            2,
        ),
        (
            date(2025, 4, 21),
            date(2025, 4, 18),
            "not_due",
            date(2025, 4, 19),
            QUARTER_END,
            2,
        ),
        (
            date(2025, 4, 28),
            date(2025, 4, 25),
            "kept",
            date(2025, 4, 26),
            QUARTER_END,
            2,
        ),
    ]


def test_no_run_is_due_without_data(spark, empty_dir):
    assert (
        collect_sorted_rows(ranking_refresh_schedule(spark, empty_dir).drop("as_of"))
        == [(None, "not_due", None, None, 0)] * 5
    )


def test_report_totals_match_raw_facts(spark, data_dir):
    totals = market_report_pack(spark, data_dir).filter("line = 'total'")
    expected_sql = """
        SELECT market, count(click_id) AS click_all, coalesce(sum(COLUMNS(['igmb', 'irev'])), 0),
               coalesce(sum(earning_usd), 0) AS spend
        FROM ${counted_events} JOIN ${market_programs} USING (program_id)
        WHERE trans_dt BETWEEN DATE '2025-05-04' AND DATE '2025-05-10' AND load_dt <= DATE '2025-05-12'
        GROUP BY ALL
    """
    assert_matches_sql(
        totals.select("market", "click_all", "igmb", "irev", "spend"),
        expected_sql,
        data_dir,
    )
