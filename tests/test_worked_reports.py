"""Test management reports on small datasets against hand-calculated results."""

from datetime import date, timedelta

from clickledger.queries import audits, ranking, reports
from tests.support import (
    DEFAULT_DATE,
    make_publisher,
    assert_same_rows,
    make_click,
    make_earning,
    make_performance_row,
    label,
    collect_sorted_rows,
    make_sale,
)

MARCH = date(2025, 3, 10)
SUNDAY = date(2025, 5, 4)
SECOND_QUARTER = 2025 * 4 + 1


def make_ranking_input_row(publisher_id, igmb, **overrides):
    return make_performance_row(
        **{"trans_dt": MARCH, "publisher_id": publisher_id, "igmb_desktop": igmb}
        | overrides
    )


def test_top_publisher_report_starts_weeks_on_sunday_and_includes_inactive_weeks(
    spark, warehouse
):
    tables = warehouse(
        performance=[make_ranking_input_row(7, 1), make_ranking_input_row(-999, 9)],
        publishers=[make_publisher(7, "Acme")],
        sale_transactions=[
            make_sale(trans_dt=SUNDAY),
            make_sale(igmb=-4),
            make_sale(channel_id=1),
            make_sale(publisher_id=8),
        ],
        earnings=[
            make_earning(trans_dt=SUNDAY - timedelta(1), earning_usd=3),
            make_earning(trans_dt=DEFAULT_DATE + timedelta(1)),
        ],
        affiliate_clicks=[
            make_click(),
            make_click(),
            make_click(click_id=None),
            make_click(reason_cd=2),
            make_click(program_id=2),
        ],
    )
    inactive_weeks = [
        (1, 7, date(2025, 4, day), 1, "Acme", 0, 0, 0, 0, 0) for day in (6, 13, 20)
    ]
    assert collect_sorted_rows(
        reports.top_publisher_weekly_report(spark, tables.location)
    ) == [
        *inactive_weeks,
        (1, 7, date(2025, 4, 27), 1, "Acme", 0, 3, 0, 0, 0),
        (1, 7, SUNDAY, 1, "Acme", 2, 0, 1, 6, 2),
    ]


def test_market_ranking_sums_across_programs(spark, warehouse):
    performance_rows = [
        make_ranking_input_row(7, 6),
        make_ranking_input_row(7, 6, program_id=2),
        make_ranking_input_row(8, 10),
        make_ranking_input_row(9, 99, program_id=5),
    ]
    tables = warehouse(performance=performance_rows)
    assert collect_sorted_rows(
        ranking.market_ranking(spark, tables.location).drop("company_name")
    ) == [
        ("ES", 1, 8, 1, 10),
        ("ES", 2, 7, 1, 6),
        ("FR", 1, 7, 1, 6),
        ("FRITES", 1, 7, 2, 12),
        ("FRITES", 2, 8, 1, 10),
    ]


def test_late_arriving_rows_change_publisher_ranks(spark, warehouse):
    late_rows = [
        make_ranking_input_row(publisher_id, igmb, load_dt=date(2025, 4, 8))
        for publisher_id, igmb in ((8, 6), (9, 1))
    ]
    tables = warehouse(
        performance=[
            make_ranking_input_row(7, 10),
            make_ranking_input_row(8, 5, load_dt=date(2025, 4, 7)),
            *late_rows,
        ]
    )
    assert collect_sorted_rows(
        ranking.ranking_late_drift(spark, tables.location).drop("program_id")
    ) == [
        (7, 1, 2, 10, 10, -1),
        (8, 2, 1, 5, 11, 1),
        (9, None, 3, None, 1, None),
    ]


def test_rollup_counts_each_publisher_once_under_latest_label(spark, warehouse):
    tables = warehouse(
        performance=[
            make_ranking_input_row(7, 10),
            make_ranking_input_row(7, 1, program_id=None),
            make_ranking_input_row(8, 5),
        ],
        business_models=[
            label(7, "Old", load_dt=MARCH),
            label(7, "Content", "Blog"),
            label(8, "Content"),
        ],
    )
    assert collect_sorted_rows(
        ranking.business_model_rollup(spark, tables.location)
    ) == [
        (0, None, None, None, 16, 2),
        (1, None, None, None, 1, 1),
        (1, 1, None, None, 15, 2),
        (2, None, "Content", None, 1, 1),
        (2, 1, "Content", None, 15, 2),
        (3, None, "Content", "Blog", 1, 1),
        (3, 1, "Content", "Blog", 10, 1),
        (3, 1, "Content", "Unknown", 5, 1),
    ]


def test_fanout_audit_distinguishes_duplicate_from_distinct_labels(spark, warehouse):
    tables = warehouse(
        performance=[
            make_ranking_input_row(7, 10),
            make_ranking_input_row(8, 20),
            make_ranking_input_row(9, 5),
        ],
        business_models=[
            *[label(7, model) for model in "AAB"],
            label(8, "A"),
            label(9, None),
            label(9, "Unknown"),
        ],
    )
    audit = ranking.label_fanout_audit(spark, tables.location).drop("program_id")
    assert collect_sorted_rows(audit) == [(7, 3, 2, 10, 2, 30), (9, 2, 1, 5, 3, 10)]


def test_period_growth_handles_positive_negative_and_empty_baselines(spark, warehouse):
    igmb_by_days_ago = {0: 20, 6: 10, 7: 20, 14: 99, 91: -10, 363: 99, -1: 99}
    sales = [
        make_sale(trans_dt=DEFAULT_DATE - timedelta(days_ago), igmb=igmb)
        for days_ago, igmb in igmb_by_days_ago.items()
    ]
    tables = warehouse(sale_transactions=sales)
    assert collect_sorted_rows(reports.period_comparison(spark, tables.location)) == [
        (1, 7, 30, 20, -10, 0, 0.5, 4.0, None)
    ]


def test_efficiency_rates_require_positive_denominator(spark, warehouse):
    tables = warehouse(
        sale_transactions=[
            make_sale(irev=4),
            make_sale(irev=2),
            make_sale(publisher_id=8),
        ],
        earnings=[
            make_earning(earning_usd=2),
            make_earning(publisher_id=8, earning_usd=-1),
        ],
        affiliate_clicks=[make_click()] * 4 + [make_click(reason_cd=1)],
    )
    assert collect_sorted_rows(
        reports.publisher_efficiency(spark, tables.location)
    ) == [
        (SECOND_QUARTER, 1, 7, 4, 1, 2, 6, 0.25, 0.5, 3.0),
        (SECOND_QUARTER, 1, 8, 0, 1, -1, 1, None, None, None),
    ]


def test_cross_device_sale_requires_both_rows_in_same_market(spark, warehouse):
    tables = warehouse(
        sale_transactions=[
            make_sale(device_type_id=None),
            make_sale(program_id=2, device_type_id=3, igmb=30),
        ]
    )
    assert collect_sorted_rows(reports.device_mix_weekly(spark, tables.location)) == [
        ("ES", SUNDAY, 1, 0, 0, 10, 0, 0.0),
        ("FR", SUNDAY, 0, 1, 0, 0, 30, 1.0),
        ("FRITES", SUNDAY, 1, 1, 1, 10, 30, 0.75),
    ]


def test_restatement_changes_only_include_dates_covered_by_both_runs(spark, warehouse):
    published_date = date(2025, 4, 20)
    out_of_window_date = date(2025, 3, 28)
    late_sales = [
        make_sale(trans_dt=day, igmb=5, load_dt=DEFAULT_DATE)
        for day in (published_date, out_of_window_date, DEFAULT_DATE)
    ]
    offsetting_sales = [
        make_sale(
            trans_dt=published_date, publisher_id=8, igmb=igmb, load_dt=DEFAULT_DATE
        )
        for igmb in (5, -5)
    ]
    tables = warehouse(
        sale_transactions=[
            make_sale(trans_dt=published_date),
            *late_sales,
            *offsetting_sales,
        ]
    )
    changes = audits.restatement_changes(spark, tables.location)
    assert collect_sorted_rows(
        changes, "trans_dt", "publisher_id", "old_igmb", "new_igmb"
    ) == [(published_date, 7, 10, 15)]


def test_growth_bridge_effects_sum_to_total_growth(spark, warehouse):
    # Publisher 7 doubles its clicks, triples its sale count and raises its average sale value from 10 to 20.
    growing_publisher_sales = [
        make_sale(trans_dt=MARCH),
        *[make_sale(trans_id=trans_id, igmb=20) for trans_id in (2, 3, 4)],
    ]
    sales_without_clicks = [
        make_sale(trans_dt=MARCH, publisher_id=None, igmb=1),
        make_sale(publisher_id=None, igmb=3),
    ]
    other_sales = [
        make_sale(publisher_id=8, igmb=5),
        make_sale(trans_dt=MARCH, publisher_id=9, igmb=4),
        make_sale(program_id=2),
    ]
    clicks = [
        make_click(click_dt=MARCH),
        make_click(),
        make_click(),
        make_click(publisher_id=9),
    ]
    tables = warehouse(
        sale_transactions=growing_publisher_sales + sales_without_clicks + other_sales,
        affiliate_clicks=clicks,
    )
    bridge = reports.quarter_growth_bridge(spark, tables.location)
    assert_same_rows(
        bridge.collect(),
        [(SECOND_QUARTER, 1, 15, 68, 5.0, -4.0, 10.0, 10.0, 30.0, 2.0)],
    )


def test_refund_is_attributed_to_publisher_of_first_purchase(spark, warehouse):
    refunded_sales = [
        make_sale(),
        make_sale(publisher_id=None),
        make_sale(publisher_id=8, igmb=-15, load_dt=DEFAULT_DATE - timedelta(3)),
    ]
    ignored_sales = [make_sale(trans_id=None), make_sale(trans_id=4, igmb=0)]
    other_sales = [
        make_sale(trans_id=2),
        make_sale(trans_id=3, publisher_id=8, igmb=-2),
        *ignored_sales,
    ]
    assert collect_sorted_rows(
        reports.refund_reconciliation(
            spark, warehouse(sale_transactions=refunded_sales + other_sales).location
        )
    ) == [
        (1, 7, 2, 1, 0, 30, 15, 0, 0.5, -3.0),
        (1, 8, 0, 0, 1, 0, 0, 2, None, None),
    ]
