"""Read the input tables with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.schemas import FACT_DATE_COLUMNS, INPUT_SCHEMAS, conform_to_schema
from clickledger.sources.database import Database

# Columns used to range-partition JDBC reads of the dimension tables.
_JDBC_PARTITION_COLUMNS = {
    "sellers": "user_id",
    "seller_segments": "seller_id",
    "publishers": "publisher_id",
    "business_models": "publisher_id",
    "retail_calendar": "cal_dt",
    "markets": "program_id",
}


@dataclass(frozen=True)
class Warehouse:
    """The input tables in ``location``, each a Parquet file or folder named ``<table>.parquet``.

    Folders may be partitioned by any of the table's columns; date filters then prune whole partitions.
    """

    spark: SparkSession
    location: str
    loaded_by: date | None = None
    _snapshot: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def as_of(self, run_date: date) -> Self:
        """Return a point-in-time view of the warehouse that excludes fact rows loaded after ``run_date``.

        Each table's files are listed once, on first use, so the whole run reads a consistent snapshot.
        """
        return replace(self, loaded_by=run_date)

    def table(self, name: str) -> DataFrame:
        if self.loaded_by is None:
            return self._scan(name)
        if name not in self._snapshot:
            df = self._scan(name)
            self._snapshot[name] = (
                df.filter(F.col("load_dt") <= self.loaded_by)
                if name in FACT_DATE_COLUMNS
                else df
            )
        return self._snapshot[name]

    def facts(self, *names: str) -> dict[str, DataFrame]:
        """Return the given fact tables (all four by default), keyed by name."""
        return {name: self.table(name) for name in names or FACT_DATE_COLUMNS}

    def _scan(self, name: str) -> DataFrame:
        table_schema = INPUT_SCHEMAS[name]
        return (
            self.spark.read.schema(table_schema)
            .parquet(f"{self.location}/{name}.parquet")
            .selectExpr(table_schema.names)
        )

    @property
    def sales(self) -> DataFrame:
        return self.table("sale_transactions")

    @property
    def earnings(self) -> DataFrame:
        return self.table("earnings")

    @property
    def clicks(self) -> DataFrame:
        return self.table("affiliate_clicks")

    @property
    def performance(self) -> DataFrame:
        return self.table("performance")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def segments(self) -> DataFrame:
        return self.table("seller_segments")

    @property
    def publishers(self) -> DataFrame:
        return self.table("publishers")

    @property
    def labels(self) -> DataFrame:
        return self.table("business_models")

    @property
    def calendar(self) -> DataFrame:
        return self.table("retail_calendar")

    @property
    def markets(self) -> DataFrame:
        return self.table("markets")


class CatalogWarehouse(Warehouse):
    """A warehouse backed by the catalog database named by ``location``."""

    def _scan(self, name: str) -> DataFrame:
        return conform_to_schema(
            self.spark.table(f"{self.location}.{name}"), INPUT_SCHEMAS[name]
        )


@dataclass(frozen=True, kw_only=True)
class DatabaseWarehouse(Warehouse):
    """A warehouse backed by the SQL schema ``location``, with each table read in up to ``slices`` JDBC partitions.

    Where the database uses different names, ``relations`` maps a table to a view or aliased subquery.
    """

    database: Database
    relations: Mapping[str, str] = field(default_factory=dict)
    slices: int = 8

    def _scan(self, name: str) -> DataFrame:
        relation = self.relations.get(name, f"{self.location}.{name}")
        if name in _JDBC_PARTITION_COLUMNS:
            return self.database.read(
                self.spark,
                relation,
                INPUT_SCHEMAS[name],
                _JDBC_PARTITION_COLUMNS[name],
                self.slices,
            )
        return self.database.read_by_day(
            self.spark, relation, INPUT_SCHEMAS[name], "load_dt", self.slices
        )
