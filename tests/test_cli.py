"""Test the CLI contract that schedulers rely on: exit codes and single-line JSON output."""

import json
import shutil
import uuid
from datetime import date

import pytest

from clickledger import Warehouse
from clickledger.cli import EXIT_NOT_READY, main
from clickledger.jobs.reporting import ReportPack
from clickledger.queries.catalog import QUERIES
from clickledger.schemas import INPUT_SCHEMAS
from tests.support import (
    calendar,
    make_click,
    make_earning,
    make_performance_row,
    label,
    collect_sorted_rows,
    make_sale,
    write_table,
)


@pytest.fixture
def run(warehouse, output, capsys):
    tables = warehouse(
        sale_transactions=[make_sale()],
        earnings=[make_earning()],
        performance=[
            make_performance_row(),
            make_performance_row(trans_dt=date(2025, 3, 31)),
            make_performance_row(trans_dt=date(2025, 6, 1)),
        ],
        business_models=[label(7, "Content")],
        retail_calendar=calendar(last=date(2025, 5, 31)),
    )

    def run_cli(*args):
        code = main([*args, "--input", tables.location, "--output", output])
        return code, json.loads(capsys.readouterr().out)

    return run_cli


def parse_market_partitions(paths):
    return [path.rpartition("=")[2] for path in paths]


def test_weekly_pipeline_from_backfill_to_report(run):
    assert run("report-pack", "--as-of", "2025-05-12") == (
        EXIT_NOT_READY,
        {"status": "not_ready", "reports": []},
    )
    assert run("backfill") == (0, {"loaded_through": "2025-05-10"})
    code, weekly = run("weekly", "--as-of", "2025-05-12")
    assert (code, weekly["status"], parse_market_partitions(weekly["extracts"])) == (
        0,
        "published",
        ["ES", "FRITES"],
    )
    code, ranking = run("ranking", "--as-of", "2025-05-12")
    assert (code, ranking["status"], ranking["due_dt"]) == (0, "rebuilt", "2025-05-17")
    code, report_pack = run("report-pack", "--as-of", "2025-05-12")
    assert (code, parse_market_partitions(report_pack["reports"])) == (
        0,
        ["ES", "FRITES"],
    )


@pytest.mark.parametrize(
    ("job", "as_of", "code", "status"),
    [
        ("weekly", "2025-05-13", EXIT_NOT_READY, "not_ready"),
        ("ranking", "2025-05-01", EXIT_NOT_READY, "not_due"),
        ("ranking", "2025-06-02", 1, "calendar_gap"),
    ],
)
def test_exit_code_distinguishes_not_ready_from_failure(run, job, as_of, code, status):
    exit_code, result = run(job, "--as-of", as_of)
    assert (exit_code, result["status"], result["extracts"]) == (code, status, [])


def test_load_commands_report_cutoff_and_row_counts(run):
    assert run("absorb", "--as-of", "2025-05-12") == (0, {"cutoff": "2025-05-12"})
    assert run("intake") == (0, {"clean_rows": 0, "quarantined_rows": 1})


def test_stream_processes_backlog_in_batches_and_resumes_from_checkpoint(run, tmp_path):
    landing_dir = tmp_path / "landing"
    for file_ids in ([0], [1, 2]):
        for file_id in file_ids:
            write_table(
                landing_dir / "affiliate_clicks" / f"{file_id}.parquet",
                "affiliate_clicks",
                [make_click()],
            )
        result = run(
            "stream",
            "click_counts",
            "--landing",
            str(landing_dir),
            "--batch-bytes",
            "1",
        )
        assert result == (0, {"last_batch": str(file_ids[-1])})


def test_query_writes_result(spark, run, output):
    assert run("query", "spend_daily", "--as-of", "2025-05-12") == (
        0,
        {"result": output},
    )
    assert collect_sorted_rows(spark.read.parquet(output), "publisher_id", "spend") == [
        (7, 1)
    ]


def test_query_accepts_as_of_only_when_supported(spark, run, output):
    with pytest.raises(SystemExit):
        run("query", "source_profile", "--as-of", "2025-05-09")
    run("query", "spend_daily", "--as-of", "2025-05-09")
    assert spark.read.parquet(output).isEmpty()


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_derives_quarter_and_weeks_from_run_date(
    spark, warehouse, output, capsys
):
    rows = [
        make_performance_row(trans_dt=date(2024, 6, 30)),
        make_performance_row(trans_dt=date(2024, 7, 20), publisher_id=8),
    ]
    tables = warehouse(performance=rows)
    command = [
        "query",
        "top_publisher_weekly_report",
        "--input",
        tables.location,
        "--output",
        output,
    ]
    assert main([*command, "--as-of", "2024-09-02"]) == EXIT_NOT_READY
    assert main([*command, "--as-of", "2024-07-22"]) == 0
    report_df = spark.read.parquet(output)
    assert collect_sorted_rows(report_df, "publisher_id", "week_beg_dt") == [
        (7, date(2024, 7, 7)),
        (7, date(2024, 7, 14)),
    ]


def test_markets_option_filters_output(run):
    assert parse_market_partitions(
        run("weekly", "--as-of", "2025-05-12", "--markets", "FRITES", "UK")[1][
            "extracts"
        ]
    ) == ["FRITES"]
    code, reports = run("quarter-reports", "--as-of", "2025-05-12", "--markets", "ES")
    assert (
        code,
        reports["quarter"],
        parse_market_partitions(reports["leader_weeks"]),
    ) == (0, ["2025-01-01", "2025-03-31"], ["ES"])
    assert run("repair", "--as-of", "2025-05-12") == (0, {"rebuilt_dates": []})


def test_job_outputs_match_for_jdbc_and_file_sources(spark, awkward_dir, tmp_path):
    file_warehouse = Warehouse(spark, awkward_dir)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, schema in INPUT_SCHEMAS.items():
        file_warehouse.table(name).toDF(*map(str.upper, schema.names)).write.jdbc(
            url, name
        )
    (tmp_path / "options.json").write_text('{"fetchsize": "100"}')
    jdbc_args = [
        "--jdbc-url",
        url,
        "--jdbc-options",
        str(tmp_path / "options.json"),
        "--slices",
        "3",
    ]
    sources = [[awkward_dir], ["app", *jdbc_args]]

    results = []
    for i, source in enumerate(sources):
        for job in ("weekly", "ranking"):
            assert (
                main(
                    [
                        job,
                        "--as-of",
                        "2025-05-12",
                        "--output",
                        f"{tmp_path}/{i}",
                        "--input",
                        *source,
                    ]
                )
                == 0
            )
        report_pack = ReportPack(file_warehouse, f"{tmp_path}/{i}")
        weekly = report_pack.weekly
        ranking = report_pack.ranking
        tables = [weekly.b2c_daily, weekly.publisher_daily, weekly.extracts]
        tables += [ranking.ranking, ranking.extracts, ranking.checkpoint]
        results.append([collect_sorted_rows(table.read()) for table in tables])
    assert all(results[0]) and results[0] == results[1]
