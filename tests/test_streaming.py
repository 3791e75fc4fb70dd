"""Test that streaming results are independent of arrival order, batching and query restarts."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickledger import Warehouse
from clickledger.queries.definitions import load_sql_definition
from clickledger.streaming import jobs
from clickledger.streaming.feeds import Feeds
from tests.support import (
    DEFAULT_DATE,
    assert_matches_sql,
    make_click,
    make_earning,
    make_performance_row,
    collect_sorted_rows,
    make_sale,
)

UNIQUE_CLICKS_SQL = """
    SELECT DISTINCT click_dt, program_id, publisher_id, click_id FROM ${valid_clicks} WHERE click_dt IS NOT NULL
"""
EXPECTED_SQL_BY_JOB = {
    jobs.ClickCounts: load_sql_definition("stream_clicks_daily"),
    jobs.UniqueClicks: UNIQUE_CLICKS_SQL,
    jobs.BusinessSales: load_sql_definition("stream_b2c_sales"),
    jobs.SlidingSpend: load_sql_definition("stream_spend_sliding"),
    jobs.QuarterlyTopPublishers: load_sql_definition("stream_quarter_leaders"),
    jobs.ActivitySessions: load_sql_definition("stream_activity_spells"),
    jobs.SalesClickMatch: load_sql_definition("stream_sales_click_match"),
    jobs.PublisherDaily: load_sql_definition("stream_publisher_daily"),
}


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, str(tmp_path / "landing"))


@pytest.fixture
def after_delivery(feeds, warehouse, output):
    """Return a helper that writes rows to the landing zone, runs a new job instance and reads its output."""

    def deliver_and_run(job_cls, **rows_by_table):
        tables = warehouse(**rows_by_table)
        for name in job_cls.sources:
            feeds.deliver(name, tables.table(name))
        job = job_cls(feeds, tables, output)
        job.catch_up()
        return job.read()

    return deliver_and_run


@pytest.mark.parametrize("job", jobs.LIVE_TABLES.values())
def test_results_match_sql_after_out_of_order_data_and_crashes(
    spark, awkward_dir, feeds, output, crash_at_commit, settings, job
):
    settings(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    tables = Warehouse(spark, awkward_dir)
    for bucket, crash_after_commit in enumerate([True, False]):
        for name in job.sources:
            feeds.deliver(
                name,
                tables.table(name).filter(
                    F.pmod(F.hash("load_dt"), F.lit(2)) == bucket
                ),
            )
        crash_at_commit(output, crash_after_commit)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(feeds, tables, output).catch_up()
        job(feeds, tables, output).catch_up()
    assert_matches_sql(
        job(feeds, tables, output).read(), EXPECTED_SQL_BY_JOB[job], awkward_dir
    )


def test_late_click_merges_two_sessions(after_delivery):
    first, middle, last = (DEFAULT_DATE - timedelta(days) for days in (14, 7, 0))
    separate_sessions = after_delivery(
        jobs.ActivitySessions,
        affiliate_clicks=[make_click(click_dt=first), make_click(click_dt=last)],
    )
    assert collect_sorted_rows(separate_sessions) == [
        (7, first, first, 1),
        (7, last, last, 1),
    ]
    early = first - timedelta(8)
    merged_sessions = after_delivery(
        jobs.ActivitySessions,
        affiliate_clicks=[make_click(click_dt=middle), make_click(click_dt=early)],
    )
    assert collect_sorted_rows(merged_sessions) == [
        (7, early, early, 1),
        (7, first, last, 3),
    ]


def test_refund_promotes_publisher_from_below_rank_cutoff(after_delivery):
    performance_rows = [
        make_performance_row(publisher_id=i, igmb_desktop=1000 - i)
        for i in range(1, 127)
    ]
    assert collect_sorted_rows(
        after_delivery(jobs.QuarterlyTopPublishers, performance=performance_rows),
        "rk",
        "publisher_id",
    )[-1] == (125, 125)
    top_publishers = after_delivery(
        jobs.QuarterlyTopPublishers,
        performance=[make_performance_row(publisher_id=1, igmb_desktop=-999)],
    )
    assert collect_sorted_rows(top_publishers, "rk", "publisher_id", "igmb")[-1] == (
        125,
        126,
        874,
    )


def test_batch_recomputes_only_affected_rankings_after_crash(
    after_delivery, feeds, warehouse, output, crash_at_commit
):
    initial_rows = [
        make_performance_row(),
        make_performance_row(program_id=2),
        make_performance_row(trans_dt=date(2024, 1, 1)),
    ]
    after_delivery(jobs.QuarterlyTopPublishers, performance=initial_rows)
    crash_at_commit(f"{output}/lists")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        after_delivery(
            jobs.QuarterlyTopPublishers,
            performance=[make_performance_row(program_id=2)],
        )
    job = jobs.QuarterlyTopPublishers(feeds, warehouse(), output)
    job.catch_up()
    assert collect_sorted_rows(job.read(), "program_id", "igmb") == [
        (1, 10),
        (1, 10),
        (2, 20),
    ]
    for table in (job.table.revisions, job.lists.revisions):
        assert collect_sorted_rows(
            table.read_folders(table.newest_folders()), "program_id"
        ) == [(2,)]


def test_late_click_matches_previously_processed_sales(after_delivery):
    click_date = date(2025, 5, 1)
    sales = [make_sale(trans_dt=click_date + timedelta(days)) for days in (-1, 0, 6, 7)]
    assert (
        collect_sorted_rows(
            after_delivery(jobs.SalesClickMatch, sale_transactions=sales),
            "recent_clicks",
        )
        == [(0,)] * 4
    )
    matched_df = after_delivery(
        jobs.SalesClickMatch, affiliate_clicks=[make_click(click_dt=click_date)]
    )
    assert [row[-2:] for row in collect_sorted_rows(matched_df)] == [
        (0, None),
        (1, click_date),
        (1, click_date),
        (0, None),
    ]


def test_sale_split_across_batches_is_counted_once(after_delivery):
    after_delivery(jobs.PublisherDaily, sale_transactions=[make_sale(igmb=10)])
    result_df = after_delivery(
        jobs.PublisherDaily,
        sale_transactions=[make_sale(igmb=-4), make_sale(device_type_id=2)],
    )
    assert collect_sorted_rows(
        result_df, "trans_desktop", "trans_mobile", "igmb_desktop"
    ) == [(1, 1, 6)]


def test_restore_without_checkpoint_fails_instead_of_double_counting(
    after_delivery, feeds, warehouse, output, tmp_path
):
    for _ in range(2):
        after_delivery(jobs.SlidingSpend, earnings=[make_earning()])
    shutil.copytree(f"{output}/table", tmp_path / "restored" / "table")
    restored_job = jobs.SlidingSpend(feeds, warehouse(), str(tmp_path / "restored"))
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        restored_job.catch_up()
    assert collect_sorted_rows(restored_job.read(), "spend") == [(2,)] * 4


def test_running_query_commits_each_batch_and_preserves_session_config(
    spark, feeds, warehouse, output
):
    tables = warehouse(affiliate_clicks=[make_click()])
    job = jobs.ClickCounts(feeds, tables, output)
    feeds.deliver("affiliate_clicks", tables.clicks)
    conf_before = spark.conf.getAll
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "click_all") == [(1,)]
        feeds.deliver("affiliate_clicks", tables.clicks)
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "click_all") == [(2,)]
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == conf_before
