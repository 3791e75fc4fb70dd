"""Tests for stored tables, file formats and warehouse readers."""

import csv
import uuid
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from clickledger.jobs.extracts import MarketExtractWriter
from clickledger.plans.daily import publisher_daily_during
from clickledger.schemas import DATE, EARNINGS, INT, LONG, TEXT, schema
from clickledger.sources.delimited import read_extract, write_extract
from clickledger.sources.folders import Folder
from clickledger.sources.tables import DatePartitionedTable, KeyedTable, StoredTable
from clickledger.sources.warehouse import CatalogWarehouse, Warehouse
from tests.awkward import EDGE_CASE_NAMES
from tests.support import (
    DEFAULT_DATE,
    make_earning,
    get_file_mtimes,
    collect_sorted_rows,
    write_table,
)

NOTES_SCHEMA = schema(trans_dt=DATE, note=TEXT)
MON, TUE, WED = (DEFAULT_DATE + timedelta(n) for n in (2, 3, 4))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES_SCHEMA).coalesce(1)


def test_append_keeps_duplicates_and_resolves_columns_by_name(spark, output, notes):
    table = StoredTable(spark, output, NOTES_SCHEMA)
    assert table.read().collect() == []
    table.append(notes((MON, "a")), progress="first")
    mtimes_before = get_file_mtimes(output)
    table.append(notes((MON, "a")).select("note", "trans_dt"))
    assert collect_sorted_rows(table.read()) == [(MON, "a"), (MON, "a")]
    assert table.version().progress == "first"
    assert mtimes_before.items() <= get_file_mtimes(output).items()


def test_self_overwrite_preserves_reader_snapshot(spark, output, notes):
    table = StoredTable(spark, output, NOTES_SCHEMA)
    table.replace(notes((MON, "a")))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(table.read().withColumn("note", F.upper("note")))
    assert collect_sorted_rows(table.read()) == [(MON, "A")]
    assert collect_sorted_rows(snapshot_df) == [(MON, "a")]
    assert table.superseded_folders() == old_folders


def test_failed_write_leaves_table_unchanged(spark, output, notes):
    table = StoredTable(spark, output, NOTES_SCHEMA)
    table.replace(notes((MON, "a")))
    failing_expr = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise(
        "b"
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            spark.range(8).select(
                F.lit(TUE).alias("trans_dt"), failing_expr.alias("note")
            )
        )
    assert collect_sorted_rows(table.read()) == [(MON, "a")]


def test_version_file_cannot_be_overwritten(spark, output):
    folder = Folder(spark, output)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.names() == ["1.json"]
    assert folder.read_text("1.json") == "first"


def test_replace_dates_clears_partitions_without_new_rows_and_preserves_files(
    spark, output, notes
):
    table = DatePartitionedTable(spark, output, NOTES_SCHEMA)
    table.replace(notes((None, "old"), (MON, "old"), (TUE, "old"), (WED, "old")))
    mtimes_before = get_file_mtimes(output)
    for _ in range(2):
        table.replace_dates(
            notes((None, "new"), (MON, "new"), (MON, "new"), (WED, "new")), [MON, TUE]
        )
        assert collect_sorted_rows(table.read()) == [
            (None, "old"),
            (MON, "new"),
            (MON, "new"),
            (WED, "old"),
        ]
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    superseded_df = spark.read.option("basePath", f"{output}/data").parquet(
        *table.superseded_folders()
    )
    assert collect_sorted_rows(superseded_df, "trans_dt", "note") == [
        (MON, "new"),
        (MON, "new"),
        (MON, "old"),
        (TUE, "old"),
    ]


def test_null_dates_use_separate_partition(spark, output, notes):
    table = DatePartitionedTable(spark, output, NOTES_SCHEMA)
    table.replace(notes((None, "old"), (MON, "old"), (TUE, "old")))
    table.replace_dates(notes((None, "new")), [None])
    table.replace_dates(notes(), [TUE])
    assert collect_sorted_rows(table.read_dates([None, TUE])) == [(None, "new")]
    table.delete_dates([None, MON])
    assert table.read().collect() == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, output):
    date_expr = F.when(F.col("id") % 2 == 0, MON).otherwise(
        F.date_add(F.lit(WED), (F.col("id") % 40).cast("int"))
    )
    table = DatePartitionedTable(spark, output, NOTES_SCHEMA)
    table.replace(
        spark.range(0, 8000, numPartitions=16).select(
            date_expr.alias("trans_dt"), F.lit("same").alias("note")
        )
    )
    assert len(table.read_dates([MON]).inputFiles()) >= 3
    assert len(table.read().inputFiles()) <= 21 + 8


def test_large_write_splits_skewed_partition(spark, output, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"})
    date_expr = F.when(F.col("id") % 1000 == 0, TUE).otherwise(MON)
    table = DatePartitionedTable(spark, output, NOTES_SCHEMA)
    table.replace(
        spark.range(2_000_000).select(
            date_expr.alias("trans_dt"), F.col("id").cast("string").alias("note")
        )
    )
    assert len(table.read_dates([MON]).inputFiles()) >= 3
    assert len(table.read_dates([TUE]).inputFiles()) == 1


def test_upserts_keep_one_row_per_key_across_compactions(spark, output, notes):
    table = KeyedTable(spark, output, NOTES_SCHEMA, ["trans_dt"], max_revisions=2)
    expected = {}
    for changes in [
        {None: "a", MON: "a", WED: "a"},
        {MON: None},
        {None: "c", TUE: "c"},
        {TUE: "d"},
        {},
    ]:
        table.upsert(notes(*changes.items()))
        expected |= changes
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.version().folders) <= 2


def test_additive_upserts_accumulate_across_compactions(spark, output):
    table_schema = schema(publisher_id=LONG, clicks=LONG)
    table = KeyedTable(
        spark, output, table_schema, ["publisher_id"], additive=True, max_revisions=2
    )
    for i in range(1, 5):
        table.upsert(spark.createDataFrame([(None, i), (i, 1)], table_schema))
    assert collect_sorted_rows(table.read()) == [
        (None, 10),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_repeated_upserts_do_not_rewrite_unaffected_partitions(spark, output):
    table = KeyedTable(
        spark,
        output,
        schema(id=LONG, clicks=LONG),
        ["id"],
        additive=True,
        part=F.col("id") % 10,
    )
    df = spark.range(0, 1000, numPartitions=1).withColumn("clicks", F.lit(1))
    table.upsert(df)
    unaffected_folders = {
        folder for folder in table.version().folders if not folder.endswith("=3")
    }
    for _ in range(40):
        table.upsert(df.filter("id = 3"))
        assert (
            unaffected_folders <= set(table.version().folders)
            and len(table.version().folders) <= 9 + table.max_revisions
        )
    assert collect_sorted_rows(table.read()) == [
        (i, 41 if i == 3 else 1) for i in range(1000)
    ]
    assert collect_sorted_rows(table.read_changed_groups(["id"])) == [(3, 41)]


def test_compaction_limits_folder_count_for_small_appends(spark, output):
    table = StoredTable(spark, output, schema(id=LONG))
    for i in range(66):
        table.append_folding(spark.range(i, i + 1, numPartitions=1))
        assert len(table.version().folders) <= 14
    assert len(table.version().folders) == 3
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(66)]


def test_catalog_view_exposes_only_current_version(spark, output, notes):
    table = DatePartitionedTable(
        spark, output, NOTES_SCHEMA, view="default.current_notes"
    )
    table.refresh_view()
    assert spark.table(table.view).collect() == []
    table.replace(notes((None, "old"), (MON, "old"), (TUE, "old")))
    snapshot_df = spark.table(table.view)
    table.replace_dates(notes((MON, "new")), [MON, TUE])
    assert collect_sorted_rows(spark.newSession().table(table.view)) == [
        (None, "old"),
        (MON, "new"),
    ]
    assert collect_sorted_rows(snapshot_df) == [
        (None, "old"),
        (MON, "old"),
        (TUE, "old"),
    ]


def test_csv_extracts_preserve_special_characters(spark, warehouse, output):
    extract_schema = schema(
        program_id=INT, publisher_id=LONG, company_name=TEXT, trans_dt=DATE
    )
    rows = [
        (4, i, name, DEFAULT_DATE if i % 2 else None)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    writer = MarketExtractWriter(spark, output, extract_schema)
    writer.publish(
        spark.createDataFrame(rows, extract_schema).coalesce(1), warehouse().markets
    )
    assert collect_sorted_rows(writer.read()) == [("UK", *row) for row in rows]

    [folder] = writer.folders()
    with next(Path(folder).glob("*.csv")).open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == extract_schema.names
    assert [record[2:] for record in records] == [
        [name or "", str(day or "")] for _, _, name, day in rows
    ]


def test_market_names_round_trip_through_partition_paths(spark, warehouse, output):
    names = ["", " FR", "007", "7", "_x", "a b/c=d%20", "null", "*[x]{y}"]
    tables = warehouse(
        earnings=[make_earning()],
        markets=[{"market": name, "program_id": 1} for name in names],
    )
    writer = MarketExtractWriter(spark, output, EARNINGS)
    writer.publish(tables.earnings, tables.markets)
    assert collect_sorted_rows(writer.read(), "market") == [
        (name,) for name in sorted(names)
    ]


def test_publish_removes_markets_with_no_remaining_rows(spark, warehouse, output):
    tables = warehouse(
        earnings=[make_earning(program_id=program_id) for program_id in (1, 4, 9, None)]
    )
    writer = MarketExtractWriter(spark, output, EARNINGS)
    writer.publish(tables.earnings, tables.markets)
    assert collect_sorted_rows(writer.read(), "market", "program_id") == [
        ("ES", 1),
        ("FRITES", 1),
        ("UK", 4),
    ]
    writer.publish(tables.earnings, tables.markets, only=["ES", "FR"])
    assert collect_sorted_rows(writer.read(), "market", "program_id") == [("ES", 1)]


def test_delimited_extracts_round_trip(spark, awkward_dir, output):
    earnings = Warehouse(spark, awkward_dir).earnings
    write_extract(earnings, output)
    assert collect_sorted_rows(read_extract(spark, output, EARNINGS)) == [
        (*row, None) for row in collect_sorted_rows(earnings)
    ]


def test_malformed_records_keep_raw_line_and_valid_fields(spark, tmp_path):
    # These malformed records are synthetic test data.
    malformed_records = {
        "2025-02-30|1|1|5.00|2025-05-10": (None, 1, 1, 5, DEFAULT_DATE),
        "2025-5-1|1|2|5.00|2025-05-10": (None, 1, 2, 5, DEFAULT_DATE),
        "2025-05-10 junk|1|3|5.00|2025-05-10": (None, 1, 3, 5, DEFAULT_DATE),
        "2025-05-10|one|4|5.00|2025-05-10": (DEFAULT_DATE, None, 4, 5, DEFAULT_DATE),
        "2025-05-10|1|99999999999999999999|5.00|2025-05-10": (
            DEFAULT_DATE,
            1,
            None,
            5,
            DEFAULT_DATE,
        ),
        "2025-05-10|1|6": (DEFAULT_DATE, 1, 6, None, None),
        "2025-05-10|1|7|5.00|2025-05-10|extra": (DEFAULT_DATE, 1, 7, 5, DEFAULT_DATE),
    }
    (tmp_path / "extract.txt").write_text(
        "\n".join([*malformed_records, "||8|-0.01|2025-05-10"])
    )
    parsed_records = {
        row.raw_line: tuple(row)[:-1]
        for row in read_extract(spark, str(tmp_path), EARNINGS).collect()
    }
    assert parsed_records == malformed_records | {
        None: (None, None, 8, Decimal("-0.01"), DEFAULT_DATE)
    }


def test_warehouse_snapshot_ignores_files_added_after_first_read(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    write_table(
        tmp_path / "earnings.parquet" / "first.parquet", "earnings", [make_earning()]
    )
    snapshot = tables.as_of(MON)
    assert snapshot.earnings.count() == 1
    write_table(
        tmp_path / "earnings.parquet" / "second.parquet", "earnings", [make_earning()]
    )
    assert (snapshot.earnings.count(), tables.as_of(MON).earnings.count()) == (1, 2)


def test_reads_tables_from_catalog(spark, warehouse):
    file_warehouse = warehouse(earnings=[make_earning(), make_earning(load_dt=WED)])
    file_warehouse.earnings.select(*reversed(EARNINGS.names)).write.saveAsTable(
        "default.earnings"
    )
    assert collect_sorted_rows(
        CatalogWarehouse(spark, "default").as_of(MON).earnings
    ) == [(DEFAULT_DATE, 1, 7, 1, DEFAULT_DATE)]
