"""Incrementally loaded tables. Applying a batch is idempotent.

Jobs that track a cutoff (high-water mark) commit it atomically with the data, so an interruption cannot leave
the two out of sync.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.codes import display_label_columns
from clickledger.functions.measures import sum_or_zero
from clickledger.operators.joins import union_by_name
from clickledger.plans.dimensions import current_labels
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import (
    DATE,
    EARNINGS,
    GRAIN,
    INPUT_SCHEMAS,
    INT,
    LONG,
    TOTAL,
    schema,
)
from clickledger.sources.tables import DatePartitionedTable, KeyedTable, StoredTable

DAILY_SPEND = schema(
    trans_dt=DATE,
    program_id=INT,
    publisher_id=LONG,
    spend=TOTAL,
    earning_rows=LONG,
    inserted_dt=DATE,
    updated_dt=DATE,
)


def get_last_cutoff(table: StoredTable) -> date | None:
    progress = table.version().progress
    return date.fromisoformat(progress) if progress else None


def get_incremental_rows(
    df: DataFrame, table: StoredTable, cutoff: date
) -> DataFrame | None:
    """Return rows loaded after the table's last cutoff and through ``cutoff``, or ``None`` if it is up to date."""
    last_cutoff = get_last_cutoff(table)
    loaded_df = df.filter(F.col("load_dt") <= cutoff)
    if last_cutoff is None:
        return loaded_df
    return (
        loaded_df.filter(F.col("load_dt") > last_cutoff)
        if last_cutoff < cutoff
        else None
    )


class EarningsArchive:
    """Append-only archive of raw earnings rows, each tagged with its batch's cutoff (``batch_dt``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, schema(EARNINGS, batch_dt=DATE))

    def append_new_loads(self, earnings: DataFrame, cutoff: date) -> None:
        batch_df = get_incremental_rows(earnings, self.table, cutoff)
        if batch_df is not None:
            self.table.append(
                batch_df.withColumn("batch_dt", F.lit(cutoff)),
                progress=cutoff.isoformat(),
            )


class DailySpend:
    """Spend per day, program and publisher. Unlike the restatement windows, handles late-arriving rows of any age."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(spark, path, DAILY_SPEND)

    def merge_new_loads(self, earnings: DataFrame, cutoff: date) -> None:
        """Merge newly loaded rows into the per-key totals. Only affected dates are read and rewritten."""
        batch_df = get_incremental_rows(earnings, self.table, cutoff)
        if batch_df is None:
            return
        affected_dates = [
            row.trans_dt for row in batch_df.select("trans_dt").distinct().collect()
        ]
        updates_df = batch_df.select(
            *GRAIN,
            F.col("earning_usd").alias("spend"),
            F.lit(1).alias("earning_rows"),
            F.lit(cutoff).alias("inserted_dt"),
            F.lit(cutoff).alias("updated_dt"),
        )
        merged_df = (
            union_by_name([self.table.read_dates(affected_dates), updates_df])
            .groupBy(GRAIN)
            .agg(
                sum_or_zero("spend").alias("spend"),
                F.sum("earning_rows").alias("earning_rows"),
                F.min("inserted_dt").alias("inserted_dt"),
                F.max("updated_dt").alias("updated_dt"),
            )
        )
        self.table.replace_dates(merged_df, affected_dates, progress=cutoff.isoformat())

    def read(self) -> DataFrame:
        """Read the table with an ``action`` column showing how the latest merge affected each key."""
        last_cutoff = F.lit(get_last_cutoff(self.table))
        action = F.when(F.col("inserted_dt") == last_cutoff, "inserted").when(
            F.col("updated_dt") == last_cutoff, "updated"
        )
        return self.table.read().select(
            *GRAIN, "spend", "earning_rows", action.otherwise("kept").alias("action")
        )


class CurrentLabelTable:
    """The current business model of each publisher. Tolerates out-of-order and duplicate updates."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = LEGACY):
        self.rules = rules
        self.table = KeyedTable(
            spark, path, INPUT_SCHEMAS["business_models"], ["publisher_id"]
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Combine the updates with their publishers' existing rows and upsert each publisher's current label."""
        existing_df = self.table.read().join(
            updates_df.select("publisher_id").distinct(), "publisher_id", "left_semi"
        )
        self.table.upsert(current_labels(union_by_name([existing_df, updates_df])))

    def read(self) -> DataFrame:
        """Read the table, filling in missing labels. They are stored as nulls because later tie-breaks rely on that."""
        return self.table.read().withColumns(display_label_columns(self.rules))
