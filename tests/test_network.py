"""Tests that compare the iterative reports with brute-force reference implementations."""

import re
from collections import Counter, defaultdict

from clickledger.queries import reports
from tests import brute_force
from tests.support import assert_same_rows, fetch_sql_rows


def test_publisher_families_match_brute_force_components(spark, data_dir):
    groups = defaultdict(set)
    for publisher, name in fetch_sql_rows(
        data_dir, "FROM publishers WHERE publisher_id <> -999"
    ):
        groups[re.sub(" +", " ", (name or "").lower().strip(" ")) or publisher].add(
            publisher
        )
    credited_sales_sql = "SELECT publisher_id, trans_id, item_id FROM ${affiliate_sales} WHERE publisher_id <> -999"
    for publisher, *sale_id in fetch_sql_rows(data_dir, credited_sales_sql):
        groups[publisher if None in sale_id else tuple(sale_id)].add(publisher)

    families = brute_force.components(groups.values())
    sizes = Counter(families.values())
    assert max(sizes.values()) > 2
    expected = [
        (publisher, family, sizes[family]) for publisher, family in families.items()
    ]
    assert_same_rows(reports.publisher_families(spark, data_dir).collect(), expected)


def test_influence_matches_brute_force_page_rank(spark, data_dir):
    links = fetch_sql_rows(
        data_dir, "SELECT publisher_id, seller_id FROM ${referred_sales}"
    )
    edges = Counter(
        (("publisher", publisher), ("seller", seller)) for publisher, seller in links
    )
    expected = [
        (*node, *result) for node, result in brute_force.page_rank(edges, 10).items()
    ]
    assert_same_rows(
        reports.publisher_seller_influence(spark, data_dir).collect(), expected
    )


def test_seasonal_strength_matches_brute_force(spark, data_dir):
    clicks_sql = """
        SELECT publisher_id, retail_week_beg_dt
        FROM ${valid_clicks} JOIN retail_calendar ON cal_dt = click_dt
        WHERE publisher_id <> -999
    """
    expected = brute_force.seasonal_strengths(fetch_sql_rows(data_dir, clicks_sql), 10)
    assert_same_rows(
        reports.seasonal_publisher_strength(spark, data_dir).collect(), expected
    )
