"""Sales ingestion and validation: valid rows go to a clean table and invalid rows are quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.plans.quality import OK, with_verdict
from clickledger.rules import LEGACY, Rules
from clickledger.schemas import SALE_TRANSACTIONS, TEXT, schema
from clickledger.sources.delimited import read_extract
from clickledger.sources.tables import StoredTable
from clickledger.sources.warehouse import Warehouse


class RowCountMismatch(RuntimeError):
    """Raised when the clean and quarantined row counts do not sum to the input row count."""


class IngestionOutput:
    """A clean table and a quarantine table with additional error columns.

    The two are separate partitions, written in one pass and replaced atomically, so they always reflect
    the same input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        error_columns: StructType,
    ):
        self.columns = columns
        self._areas = StoredTable(
            spark, path, schema(columns, error_columns, area=TEXT), partition_by="area"
        )

    def replace(
        self, df: DataFrame, is_clean: Column, expected_rows: int | None = None
    ) -> None:
        """Overwrite both tables. If ``expected_rows`` is set, commit only when the written row count matches."""

        def check_row_count(written_df: DataFrame) -> None:
            if (
                expected_rows is not None
                and (actual_rows := written_df.count()) != expected_rows
            ):
                raise RowCountMismatch(
                    f"{expected_rows} rows came in but {actual_rows} were written"
                )

        area = F.when(is_clean, "clean").otherwise("quarantine")
        self._areas.replace(df.withColumn("area", area), check=check_row_count)

    def clean(self) -> DataFrame:
        return (
            self._areas.read()
            .filter(F.col("area") == "clean")
            .select(self.columns.names)
        )

    def quarantine(self) -> DataFrame:
        return self._areas.read().filter(F.col("area") == "quarantine").drop("area")


def validate_sales(
    warehouse: Warehouse, path: str, rules: Rules = LEGACY
) -> IngestionOutput:
    """Quarantine sales that reports would silently drop or misattribute, recording the reason in ``verdict``."""
    output = IngestionOutput(
        warehouse.spark, path, SALE_TRANSACTIONS, schema(verdict=TEXT)
    )
    sales = warehouse.sales
    validated_df = with_verdict(
        sales, warehouse.calendar, warehouse.publishers, warehouse.sellers, rules
    )
    output.replace(validated_df, F.col("verdict") == OK, expected_rows=sales.count())
    return output


def load_sales_extract(
    spark: SparkSession, extract_dir: str, path: str
) -> IngestionOutput:
    """Load a delimited sales extract. Malformed lines are quarantined with their original text in ``raw_line``."""
    output = IngestionOutput(spark, path, SALE_TRANSACTIONS, schema(raw_line=TEXT))
    output.replace(
        read_extract(spark, extract_dir, SALE_TRANSACTIONS), F.col("raw_line").isNull()
    )
    return output
