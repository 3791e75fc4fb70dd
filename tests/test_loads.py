"""Test that incremental loads are exactly-once across crashes and retries, and that ingestion loses no rows."""

from datetime import date

import pytest

from clickledger.jobs.incremental import DailySpend, EarningsArchive, CurrentLabelTable
from clickledger.jobs.intake import RowCountMismatch, load_sales_extract, validate_sales
from clickledger.jobs.reporting import ActivePublishers
from clickledger.jobs.steps import Stopped
from tests.support import (
    DEFAULT_DATE,
    make_publisher,
    make_click,
    make_earning,
    label,
    collect_sorted_rows,
    make_sale,
    make_seller,
)

FIRST = date(2025, 5, 5)
SECOND = date(2025, 5, 12)
OLD, OLDER = date(2024, 3, 2), date(2024, 3, 1)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_append_is_idempotent_after_crash(
    spark, warehouse, output, crash_at_commit, after
):
    earnings = warehouse(
        earnings=[
            make_earning(load_dt=day)
            for day in (FIRST, SECOND, SECOND, date(2025, 5, 13))
        ]
    ).earnings
    EarningsArchive(spark, output).append_new_loads(earnings, FIRST)
    crash_at_commit(output, after)
    with pytest.raises(Stopped):
        EarningsArchive(spark, output).append_new_loads(earnings, SECOND)
    archive = EarningsArchive(spark, output)
    for cutoff in (SECOND, FIRST, SECOND):
        archive.append_new_loads(earnings, cutoff)
    assert collect_sorted_rows(archive.table.read(), "batch_dt") == [
        (FIRST,),
        (SECOND,),
        (SECOND,),
    ]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, output, crash_at_commit, after
):
    existing_rows = [
        make_earning(trans_dt=day, publisher_id=None, load_dt=FIRST)
        for day in (None, OLDER, OLD)
    ]
    new_rows = [
        make_earning(trans_dt=None, publisher_id=None, earning_usd=2, load_dt=SECOND),
        make_earning(trans_dt=OLD, earning_usd=None, load_dt=SECOND),
    ]
    earnings = warehouse(earnings=existing_rows + new_rows).earnings
    spend = DailySpend(spark, output)
    spend.merge_new_loads(earnings, FIRST)
    initial_partitions = set(spend.table.folders())
    crash_at_commit(output, after)
    with pytest.raises(Stopped):
        spend.merge_new_loads(earnings, SECOND)
    spend.merge_new_loads(earnings, SECOND)

    assert collect_sorted_rows(spend.read().drop("program_id")) == [
        (None, None, 3, 2, "updated"),
        (OLDER, None, 1, 1, "kept"),
        (OLD, None, 1, 1, "kept"),
        (OLD, 7, 0, 1, "inserted"),
    ]
    assert [path[-10:] for path in initial_partitions & set(spend.table.folders())] == [
        str(OLDER)
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_label_upserts_are_independent_of_batch_order(spark, warehouse, output, order):
    batches = [
        [label(1, "New"), label(2, None), label(3, ""), label(None, "Nobody")],
        [label(1, "Earlier", load_dt=OLD), label(2, "Zoo"), label(4, None)],
    ]
    label_table = CurrentLabelTable(spark, output)
    for batch_index in order:
        label_table.apply(warehouse(business_models=batches[batch_index]).labels)
    assert collect_sorted_rows(label_table.read(), "publisher_id", "bm") == [
        (1, "New"),
        (2, "Zoo"),
        (3, ""),
        (4, "Unknown"),
    ]


def test_validation_reports_first_failed_check_per_sale(warehouse, output):
    invalid_cases = [
        ("bad_date", make_sale(trans_dt=date(1970, 1, 1), program_id=None)),
        ("no_program", make_sale(program_id=None, publisher_id=None)),
        ("bad_publisher", make_sale(publisher_id=8, seller_id=None)),
        ("bad_publisher", make_sale(publisher_id=None)),
        ("bad_seller", make_sale(seller_id=2, item_id=None)),
        ("no_sale_id", make_sale(trans_id=None, igmb=None)),
        ("no_amount", make_sale(irev=None)),
    ]
    invalid_rows = [row | {"channel_id": i} for i, (_, row) in enumerate(invalid_cases)]
    tables = warehouse(
        sale_transactions=[
            *invalid_rows,
            make_sale(igmb=-1),
            make_sale(publisher_id=-999),
            make_sale(publisher_id=-999),
        ],
        publishers=[make_publisher(7, None)],
        sellers=[make_seller(1), make_seller(2, site_id=None)],
    )
    result = validate_sales(tables, output)
    assert collect_sorted_rows(result.clean(), "publisher_id") == [
        (-999,),
        (-999,),
        (7,),
    ]
    assert collect_sorted_rows(result.quarantine(), "channel_id", "verdict") == list(
        enumerate(reason for reason, _ in invalid_cases)
    )


def test_row_count_mismatch_preserves_previous_table_version(warehouse, output):
    result = validate_sales(warehouse(sale_transactions=[make_sale()]), output)
    duplicate_seller_tables = warehouse(
        sale_transactions=[make_sale()],
        publishers=[make_publisher(7, None)],
        sellers=[make_seller(1)] * 2,
    )
    with pytest.raises(RowCountMismatch):
        validate_sales(duplicate_seller_tables, output)
    assert (result.clean().count(), result.quarantine().count()) == (0, 1)


def test_active_publishers_load_is_idempotent(spark, warehouse, output):
    tables = warehouse(
        affiliate_clicks=[
            make_click(load_dt=FIRST),
            make_click(publisher_id=8, load_dt=SECOND),
        ]
    )
    for cutoff in (FIRST, FIRST, None, None, SECOND):
        ActivePublishers(spark, output).add_new_loads(tables.clicks, cutoff)
    result = ActivePublishers(spark, output).per_period(tables.calendar, tables.markets)
    assert set(collect_sorted_rows(result, "click_all", "approx_publishers")) == {
        (2, 2)
    }


def test_record_with_invalid_date_is_quarantined(spark, tmp_path, output):
    # The second line is corrupted on purpose.
    lines = [
        "2025-05-10|1|7|1|1|1|6||10.00|1.00|2025-05-10",
        "2025-02-30|1|8|1|1|1|6||10.00|1.00|2025-05-10",
    ]
    (tmp_path / "sales.txt").write_text("\n".join(lines))
    result = load_sales_extract(spark, str(tmp_path / "sales.txt"), output)
    assert collect_sorted_rows(result.clean()) == [
        (DEFAULT_DATE, 1, 7, 1, 1, 1, 6, None, 10, 1, DEFAULT_DATE)
    ]
    assert collect_sorted_rows(result.quarantine()) == [
        (None, 1, 8, 1, 1, 1, 6, None, 10, 1, DEFAULT_DATE, lines[1])
    ]
