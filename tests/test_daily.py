"""Test the aggregation rules of the two daily tables on cases small enough to check by hand."""

from datetime import date, timedelta

import pytest

from clickledger import CORRECTED, LEGACY, Rules
from clickledger.plans.daily import (
    device_sales_daily,
    publisher_daily,
    filter_restatement_windows,
)
from clickledger.plans.sellers import b2c_daily
from clickledger.schemas import B2C_DAILY, PUBLISHER_DAILY
from tests.support import (
    DEFAULT_DATE,
    make_click,
    make_earning,
    make_seller_segment,
    collect_sorted_rows,
    make_sale,
    make_seller,
)

AS_OF = date(2025, 5, 12)


@pytest.fixture
def one_day(warehouse):
    return warehouse(
        sale_transactions=[
            make_sale(trans_id=1, item_id=11, igmb=100, irev=10),
            make_sale(trans_id=1, item_id=11, igmb=50, irev=5),
            make_sale(
                trans_id=11,
                item_id=1,
                seller_id=2,
                device_type_id=None,
                igmb=20,
                irev=2,
            ),
            make_sale(
                trans_id=3, item_id=3, seller_id=2, device_type_id=2, igmb=30, irev=3
            ),
            make_sale(
                trans_id=4, item_id=4, seller_id=2, channel_id=2, igmb=999, irev=99
            ),
            make_sale(
                publisher_id=8,
                trans_id=5,
                item_id=5,
                seller_id=3,
                device_type_id=3,
                igmb=40,
                irev=4,
            ),
        ],
        sellers=[
            make_seller(1, site_id=0),
            make_seller(2, site_id=77, designation_id=2),
        ],
        seller_segments=[
            make_seller_segment(end_dt=DEFAULT_DATE),
            make_seller_segment(beg_dt=DEFAULT_DATE, group_cd=41, segment_cd=33),
        ],
        earnings=[
            make_earning(earning_usd=6),
            make_earning(publisher_id=9, earning_usd=None),
            make_earning(publisher_id=None, earning_usd=4),
        ],
        affiliate_clicks=[
            make_click(),
            make_click(click_id=None),
            make_click(reason_cd=1),
            make_click(publisher_id=None),
        ],
    )


def collect_daily_metrics(tables, rules):
    """Return rows of publisher, desktop/mobile count, desktop/mobile value, spend, clicks, desktop/mobile revenue."""
    result = publisher_daily(tables.sales, tables.earnings, tables.clicks, rules)
    assert result.schema.simpleString() == PUBLISHER_DAILY.simpleString()
    return collect_sorted_rows(result.drop("trans_dt", "program_id"))


def test_publisher_daily_with_legacy_rules(one_day):
    assert collect_daily_metrics(one_day, LEGACY) == [
        (None, 0, 0, 0, 0, 0, 1, 0, 0),
        (None, 0, 0, 0, 0, 4, 0, 0, 0),
        (7, 3, 2, 170, 30, 6, 1, 170, 30),
        (8, 1, 1, 0, 40, 0, 0, 0, 40),
        (9, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_publisher_daily_with_corrected_rules(one_day):
    assert collect_daily_metrics(one_day, CORRECTED) == [
        (None, 0, 0, 0, 0, 4, 1, 0, 0),
        (7, 2, 1, 170, 30, 6, 1, 17, 3),
        (8, 0, 1, 0, 40, 0, 0, 0, 4),
        (9, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_legacy_rules_deduplicate_identical_null_key_rows(warehouse):
    tables = warehouse(
        sale_transactions=[make_sale(publisher_id=None, item_id=None, igmb=None)],
        earnings=[
            make_earning(publisher_id=None, earning_usd=amount) for amount in (5, -5)
        ],
        affiliate_clicks=[make_click(publisher_id=None, click_id=None)],
    )
    assert collect_daily_metrics(tables, LEGACY) == [
        (None, 0, 0, 0, 0, 0, 0, 0, 0),
        (None, 0, 1, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("rules", "igmb", "irev"), [(LEGACY, 350, 35), (CORRECTED, 200, 20)]
)
def test_overlapping_segments_inflate_amounts_only_under_legacy_rules(
    one_day, rules, igmb, irev
):
    result = b2c_daily(one_day.sales, one_day.sellers, one_day.segments, rules)
    assert result.schema.simpleString() == B2C_DAILY.simpleString()
    assert collect_sorted_rows(result) == [(1, 7, DEFAULT_DATE, igmb, irev, 3)]


def test_b2c_daily_includes_only_business_sellers(warehouse):
    tables = warehouse(
        sale_transactions=[make_sale(publisher_id=i, seller_id=i) for i in range(1, 8)],
        sellers=[
            make_seller(1, site_id=15),
            make_seller(2, site_id=15, designation_id=2),
            make_seller(3, site_id=3, designation_id=2),
            make_seller(4, site_id=3),
            make_seller(5, site_id=None, designation_id=2),
            make_seller(7, site_id=3, designation_id=2),
        ],
        seller_segments=[make_seller_segment(seller_id=i) for i in (1, 4, 5, 6, 7, 7)]
        + [make_seller_segment(seller_id=2, segment_cd=4)],
    )
    result = b2c_daily(tables.sales, tables.sellers, tables.segments)
    assert collect_sorted_rows(result, "publisher_id", "igmb") == [
        (1, 10),
        (3, 10),
        (7, 20),
    ]


def test_device_sum_is_null_only_when_all_contributions_are_null(warehouse):
    rows = [
        make_sale(igmb=None),
        make_sale(publisher_id=8, igmb=None),
        make_sale(publisher_id=8, igmb=None, device_type_id=2),
    ]
    result = device_sales_daily(warehouse(sale_transactions=rows).sales)
    assert collect_sorted_rows(
        result, "publisher_id", "igmb_desktop", "igmb_mobile"
    ) == [(7, None, 0), (8, 0, 0)]


def test_restatement_window_bounds_are_inclusive(warehouse):
    included_ages = [0, 40, 90, 100, 365, 375]
    excluded_ages = [-1, 41, 89, 101, 364, 376]
    rows = [
        make_earning(trans_dt=AS_OF - timedelta(age), publisher_id=age)
        for age in included_ages + excluded_ages
    ]
    earnings = warehouse(earnings=[*rows, make_earning(trans_dt=None)]).earnings
    assert collect_sorted_rows(
        filter_restatement_windows(earnings, AS_OF), "publisher_id"
    ) == [(age,) for age in included_ages]
    assert collect_sorted_rows(
        filter_restatement_windows(earnings, AS_OF, Rules(restated_ages=((41, 89),))),
        "publisher_id",
    ) == [(41,), (89,)]
    assert len(LEGACY.restated_dates(AS_OF)) == 63


def test_channel_reason_and_device_codes_are_configurable(one_day):
    rules = Rules(
        affiliate_channel=2, valid_reason=1, mobile_devices=(1,), corrected=True
    )
    assert (7, 0, 1, 0, 999, 6, 1, 0, 99) in collect_daily_metrics(one_day, rules)
