"""Tests for the quarterly ranking rules, scheduling and readiness checks."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clickledger import Rules
from clickledger.plans import gates
from clickledger.plans.ranking import rank_publishers, get_top_publishers
from clickledger.rules import Period
from tests.support import (
    DEFAULT_DATE,
    make_publisher,
    make_click,
    make_earning,
    make_performance_row,
    label,
    collect_sorted_rows,
    make_sale,
)

QUARTER = Period(date(2025, 4, 1), date(2025, 6, 30))
MONDAY = date(2025, 5, 12)


def test_label_join_fan_out_multiplies_totals_or_splits_publisher(warehouse):
    tables = warehouse(
        performance=[
            make_performance_row(publisher_id=publisher, igmb_mobile=None)
            for publisher in (1, 2, 3, -999, None)
        ],
        publishers=[make_publisher(1, "One"), make_publisher(2, "Two")],
        business_models=[
            label(2, "Content"),
            label(2, "Content", "Unknown"),
            label(1, "b"),
            label(1, "C"),
        ],
    )
    assert collect_sorted_rows(
        rank_publishers(tables.performance, tables.publishers, tables.labels, QUARTER)
    ) == [
        (1, 1, "One", "C", "Unknown", DEFAULT_DATE, 10, 2),
        (1, 1, "One", "b", "Unknown", DEFAULT_DATE, 10, 3),
        (1, 2, "Two", "Content", "Unknown", DEFAULT_DATE, 20, 1),
        (1, 3, None, "Unknown", "Unknown", DEFAULT_DATE, 10, 4),
    ]


def test_top_publishers_breaks_ties_by_lowest_id(warehouse):
    rows = [
        make_performance_row(program_id=program, publisher_id=publisher)
        for program in (1, None)
        for publisher in (9, 3, 5)
    ]
    tables = warehouse(performance=rows)
    top_publishers = get_top_publishers(
        tables.performance, tables.publishers, tables.labels, QUARTER, Rules(top_n=2)
    )
    assert collect_sorted_rows(top_publishers, "program_id", "rk", "publisher_id") == [
        (None, 1, 3),
        (None, 2, 5),
        (1, 1, 3),
        (1, 2, 5),
    ]


@pytest.mark.parametrize(
    ("day", "quarter"),
    [
        (date(2025, 1, 1), Period(date(2024, 10, 1), date(2024, 12, 31))),
        (date(2025, 6, 30), Period(date(2025, 1, 1), date(2025, 3, 31))),
        (date(2024, 2, 1), None),
        (date(2030, 1, 1), None),
    ],
)
def test_quarter_to_rank_uses_calendar_table(warehouse, day, quarter):
    assert gates.quarter_to_rank(warehouse().calendar, F.lit(day)) == quarter


@pytest.mark.parametrize(("day", "due"), [(9, 10), (10, 17), (11, 17)])
def test_checkpoint_advances_to_next_saturday(warehouse, day, due):
    assert collect_sorted_rows(
        gates.next_checkpoint(warehouse().calendar, F.lit(date(2025, 5, day)))
    ) == [(date(2025, 5, due),)]


@pytest.mark.parametrize(
    ("lags", "shown", "ready", "ready_strict"),
    [
        ((2, 0, -3), (2, 0, -3), True, True),
        ((3, 2, 4), (3, 2, 4), True, False),
        ((2, 2, 11), (2, 2, None), True, False),
        ((3, 4, 10), (3, 4, 10), False, False),
        ((11, 11, 11), (None, None, None), False, False),
    ],
)
def test_readiness_gate_checks_source_freshness(
    warehouse, lags, shown, ready, ready_strict
):
    sale_date, earning_date, click_date = (MONDAY - timedelta(lag) for lag in lags)
    tables = warehouse(
        sale_transactions=[make_sale(trans_dt=sale_date, channel_id=2)],
        earnings=[make_earning(trans_dt=earning_date), make_earning(trans_dt=None)],
        affiliate_clicks=[make_click(click_dt=click_date, reason_cd=1)],
    )
    result = gates.readiness_gate(
        gates.source_freshness(tables.facts(*gates.GATED_SOURCES), MONDAY)
    )
    expected = [
        (source, lag, ready, ready_strict)
        for source, lag in zip(gates.GATED_SOURCES, shown, strict=True)
    ]
    assert collect_sorted_rows(
        result, "source", "lag_days", "ready", "ready_strict"
    ) == sorted(expected)
