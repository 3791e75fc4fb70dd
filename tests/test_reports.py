"""Boundary tests for reports and audits, using hand-computed results and non-default arguments."""

from datetime import date, timedelta

from clickledger import Rules
from clickledger.plans import gates, lateness, quality, ranking, sellers, trends
from clickledger.rules import Period
from tests.support import (
    DEFAULT_DATE,
    assert_same_rows,
    make_click,
    make_earning,
    make_performance_row,
    make_seller_segment,
    collect_sorted_rows,
    make_sale,
)

MONDAY = date(2025, 5, 12)


def days_ago(days, reference_date=DEFAULT_DATE):
    return reference_date - timedelta(days)


def test_spike_must_exceed_multiple_of_publisher_trailing_baseline(warehouse):
    click_counts = {(1, 2): 2, (1, 0): 3, (2, 2): 2, (2, 3): 2, (3, 0): 2}
    baseline_clicks = [
        make_click(publisher_id=publisher, click_dt=days_ago(age))
        for (publisher, age), n in click_counts.items()
        for _ in range(n)
    ]
    spike_clicks = [
        make_click(publisher_id=2, reason_cd=reason)
        for reason in (0, 0, 0, None, None, 8, 5)
    ]
    spikes = trends.detect_click_spikes(
        warehouse(affiliate_clicks=baseline_clicks + spike_clicks).clicks,
        min_rows=3,
        factor=3,
        prior_days=2,
    )
    assert collect_sorted_rows(spikes) == [(2, DEFAULT_DATE, 7, 2, 4, 5)]


def test_spikes_count_duplicates_and_null_reasons_but_exclude_undated_or_unattributed_clicks(
    warehouse,
):
    prior_clicks = [
        make_click(click_dt=days_ago(age), reason_cd=reason)
        for age in (28, 29)
        for reason in (0, 3, None)
    ]
    spike_clicks = [
        make_click(click_id=None, reason_cd=None),
        make_click(publisher_id=8),
        make_click(publisher_id=8, reason_cd=-1),
    ]
    excluded_clicks = [
        make_click(click_dt=None),
        make_click(publisher_id=None),
        make_click(publisher_id=-999),
    ]
    spikes = trends.detect_click_spikes(
        warehouse(
            affiliate_clicks=prior_clicks + (spike_clicks + excluded_clicks) * 20
        ).clicks
    )
    assert collect_sorted_rows(spikes) == [
        (7, DEFAULT_DATE, 20, 3, 20, None),
        (8, DEFAULT_DATE, 40, 0, 20, -1),
    ]


def test_spend_without_sales_idle_threshold_is_inclusive(warehouse):
    tables = warehouse(
        sale_transactions=[
            make_sale(trans_dt=days_ago(5), igmb=None),
            make_sale(program_id=2),
        ],
        earnings=[make_earning(trans_dt=days_ago(age)) for age in (6, 5, 3, 2)]
        + [make_earning(earning_usd=-1)],
    )
    result = trends.find_spend_without_sales(
        tables.earnings, tables.sales, min_idle_days=3
    )
    assert collect_sorted_rows(result, "trans_dt", "idle_days") == [
        (days_ago(6), None),
        (days_ago(2), 3),
    ]


def test_concentration_at_exactly_eighty_percent_with_even_publisher_count(warehouse):
    values = [50, 30, 15, 5, 0, -9]
    tables = warehouse(
        performance=[
            make_performance_row(publisher_id=publisher, igmb_desktop=value)
            for publisher, value in enumerate(values)
        ]
    )
    result = ranking.compute_program_concentration(
        tables.performance, tables.calendar, Rules(top_n=1)
    )
    assert_same_rows(
        result.drop("qtr_id", "program_id").collect(), [(4, 100, 0.5, 2, 0.365, 15)]
    )


def test_rank_movement_reports_ranks_outside_top_n_and_skips_empty_quarters(warehouse):
    previous_rows = [
        make_performance_row(
            trans_dt=days_ago(90), publisher_id=publisher, igmb_desktop=value
        )
        for publisher, value in ((1, 9), (2, 5))
    ]
    current_rows = [
        make_performance_row(publisher_id=publisher, igmb_desktop=value)
        for publisher, value in ((1, 1), (2, 5), (3, 2))
    ]
    tables = warehouse(
        performance=[
            *previous_rows,
            *current_rows,
            make_performance_row(trans_dt=days_ago(90), program_id=2),
        ]
    )
    result = ranking.compute_rank_movement(
        tables.performance, tables.calendar, Rules(top_n=1)
    )
    assert [
        row[1:] for row in collect_sorted_rows(result.drop("igmb", "prev_igmb"))
    ] == [
        (1, 1, 1, None, "entered"),
        (2, 7, 1, None, "entered"),
        (1, 1, 3, 1, "left"),
        (1, 2, 1, 2, "entered"),
        (2, 7, None, 1, "left"),
    ]


def test_restatement_backlog_when_narrow_windows_skip_dates_between_weekly_runs(
    warehouse,
):
    late_sales = [
        make_sale(trans_dt=days_ago(age, MONDAY), load_dt=MONDAY)
        for age in (1, 4, 8, 9)
    ]
    on_time_sale = make_sale(trans_dt=days_ago(8, MONDAY), load_dt=days_ago(7, MONDAY))
    rules = Rules(restated_ages=((0, 2), (15, 15)))
    backlog = lateness.restatement_backlog(
        warehouse(sale_transactions=[*late_sales, on_time_sale]).sales, MONDAY, rules
    )
    assert collect_sorted_rows(
        backlog, "trans_dt", "waiting_rows", "last_run_dt", "next_run_dt"
    ) == [
        (days_ago(9, MONDAY), 1, days_ago(7, MONDAY), None),
        (days_ago(8, MONDAY), 1, days_ago(7, MONDAY), days_ago(-7, MONDAY)),
        (days_ago(4, MONDAY), 1, None, None),
    ]


def test_nowcast_scales_by_historical_completeness_at_same_lag(warehouse):
    recent_sales = [make_sale(trans_dt=days_ago(age)) for age in (0, 1, 2)]
    historical_sales = [
        make_sale(trans_dt=days_ago(9), load_dt=days_ago(9 - lag))
        for lag in (1, 2, 2, 2, 3)
    ]
    for rows, expected in (
        (recent_sales + historical_sales, [(1.0, 1.0), (0.25, 4.0), (0.0, None)]),
        (recent_sales, [(None, None)] * 3),
    ):
        nowcast = lateness.late_sales_nowcast(
            warehouse(sale_transactions=rows).sales, DEFAULT_DATE, horizon_days=2
        )
        assert [row[-2:] for row in collect_sorted_rows(nowcast)] == expected


def test_readiness_history_matches_point_in_time_gate_results(warehouse):
    tables = warehouse(
        sale_transactions=[
            make_sale(trans_dt=days_ago(16)),
            make_sale(trans_dt=days_ago(8), load_dt=days_ago(6)),
        ],
        earnings=[make_earning(trans_dt=days_ago(9), load_dt=days_ago(20))],
        affiliate_clicks=[make_click(click_dt=days_ago(14))],
    )
    expected = []
    for day in (days_ago(14), days_ago(7), DEFAULT_DATE):
        freshness = gates.source_freshness(
            tables.as_of(day).facts(*gates.GATED_SOURCES), day
        )
        readiness_by_source = {
            row.source: row for row in gates.readiness_gate(freshness).collect()
        }
        expected.append(
            (
                day,
                *[readiness_by_source[name].max_dt for name in gates.GATED_SOURCES],
                *readiness_by_source["earnings"][-2:],
            )
        )
    assert [row[-2:] for row in expected] == [
        (True, True),
        (True, False),
        (False, False),
    ]
    assert (
        collect_sorted_rows(
            gates.readiness_history(tables.facts(), Period(days_ago(14), days_ago(-6)))
        )
        == expected
    )


def test_key_collisions_require_distinct_pairs(warehouse):
    pairs = [
        (1, 111),
        (11, 11),
        (111, 1),
        (111, 1),
        (-1, 23),
        (-12, 3),
        (4, 5),
        (4, 5),
        (45, None),
    ]
    sales = warehouse(
        sale_transactions=[
            make_sale(trans_id=trans_id, item_id=item_id) for trans_id, item_id in pairs
        ]
    ).sales
    assert [
        row[3:] for row in collect_sorted_rows(quality.find_pair_key_collisions(sales))
    ] == [("-123", 2, 2, 20), ("1111", 3, 4, 40)]


def test_double_credited_sales_selects_first_credit_by_load_date(warehouse):
    double_credited = [
        make_sale(publisher_id=publisher, igmb=publisher, load_dt=days_ago(age))
        for publisher, age in ((2, 0), (5, 1), (5, 0), (9, 1))
    ]
    single_publisher_sales = [
        make_sale(trans_id=2, publisher_id=publisher)
        for publisher in (2, 2, -999, None)
    ]
    result = quality.find_double_credited_sales(
        warehouse(sale_transactions=double_credited + single_publisher_sales).sales
    )
    assert collect_sorted_rows(result) == [(1, 1, 3, 4, 5, 21, 11)]


def test_seller_reverts_to_older_segment_when_newer_one_expires(warehouse):
    newer_segments = [
        make_seller_segment(beg_dt=days_ago(3), end_dt=days_ago(end), segment_cd=code)
        for end, code in ((2, 20), (1, 30), (0, None))
    ]
    tables = warehouse(
        sale_transactions=[
            make_sale(trans_dt=days_ago(age), igmb=10**age) for age in range(5)
        ],
        seller_segments=[make_seller_segment(segment_cd=4), *newer_segments],
    )
    result = sellers.aggregate_sales_by_seller_segment(
        tables.sales, tables.segments, tables.calendar
    )
    assert collect_sorted_rows(result, "segment_cd", "igmb") == [
        (4, 10001),
        (20, 1100),
        (30, 10),
    ]
