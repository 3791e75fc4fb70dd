"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from clickledger import Warehouse
from clickledger.plans import sellers
from clickledger.queries import audits, daily, ranking, reports
from tests.support import make_earning, get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def part(scan, field_name):
    return re.search(rf"{field_name}: (\[.*?\]|struct<.*>)", scan)[1]


def test_publisher_daily_scans_each_source_once_without_joins(spark, awkward_dir):
    plan = get_final_plan(daily.publisher_daily(spark, awkward_dir))
    for table in ("sale_transactions", "earnings", "affiliate_clicks"):
        [scan] = find_file_scans(plan, table)
        assert all(
            day in part(scan, "PushedFilters")
            for day in ("2025-04-02", "2025-02-01", "2024-05-02")
        )
        assert not re.search("load_dt|seller_id", part(scan, "ReadSchema"))
    assert not re.search("Join|Expand|SortAggregate", plan)


def test_b2c_daily_shuffles_sales_once_for_both_seller_lookups(spark, awkward_dir):
    plan = get_final_plan(daily.b2c_daily(spark, awkward_dir))
    [sales_scan], [segments_scan] = find_file_scans(
        plan, "sale_transactions"
    ), find_file_scans(plan, "seller_segments")
    assert "EqualTo(channel_id,6)" in part(sales_scan, "PushedFilters")
    assert "GreaterThanOrEqual(end_dt,2024-05-02)" in part(
        segments_scan, "PushedFilters"
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(seller_id\S+ _seller_id_salt", plan)
        )
        == 1
    )
    assert "Broadcast" not in plan


def test_top_publishers_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(ranking.top_publishers(spark, awkward_dir))
    [scan] = find_file_scans(plan, "performance")
    assert "GreaterThanOrEqual(trans_dt,2025-01-01)" in part(scan, "PushedFilters")
    assert re.search(r"WindowGroupLimit .* 125, Partial", plan)
    assert "Broadcast" not in plan


def test_date_partitioned_table_uses_partition_pruning(spark, warehouse, output):
    earnings = warehouse(
        earnings=[make_earning(), make_earning(trans_dt=date(2025, 3, 1))]
    ).earnings
    earnings.write.partitionBy("trans_dt").parquet(f"{output}/earnings.parquet")
    result = daily.spend_daily(spark, output)
    [scan] = find_file_scans(get_final_plan(result), "earnings")
    assert "2025-04-02" in part(scan, "PartitionFilters")
    assert result.count() == 1
    assert collect_sorted_rows(
        Warehouse(spark, output).earnings
    ) == collect_sorted_rows(earnings)


@pytest.mark.parametrize(
    "query",
    [audits.click_spikes, audits.double_credited_sales, reports.refund_reconciliation],
)
def test_query_uses_single_scan_and_partial_aggregation_without_joins(
    spark, awkward_dir, query
):
    plan = get_final_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_click_spikes_shares_shuffle_and_sort_between_daily_totals_and_window(
    spark, awkward_dir
):
    plan = get_final_plan(audits.click_spikes(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 1


def test_sales_are_aggregated_before_seller_join(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(sellers, "materialize", lambda df: df)
    plan = get_final_plan(reports.b2c_share(spark, awkward_dir))
    [scan] = find_file_scans(plan, "sale_transactions")
    assert (
        "partial_sum"
        in plan.partition(scan)[0].rpartition("Exchange hashpartitioning")[2]
    )
