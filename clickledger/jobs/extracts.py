"""Per-market extract files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger.plans.dimensions import join_markets
from clickledger.schemas import TEXT, schema
from clickledger.sources.formats import CSV, FileFormat
from clickledger.sources.tables import StoredTable


class MarketExtractWriter(StoredTable):
    """Writes extracts partitioned by market. Tasks write in parallel so a large market does not cause a straggler."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        file_format: FileFormat = CSV,
    ):
        if "market" not in columns.names:
            columns = schema(schema(market=TEXT), columns)
        super().__init__(spark, path, columns, "market", file_format)

    def read(self) -> DataFrame:
        # Partition paths do not distinguish an empty string from null, and market is never null.
        return super().read().fillna({"market": ""})

    def publish(
        self,
        df: DataFrame,
        markets: DataFrame,
        only: Collection[str] | None = None,
        progress: str | None = None,
    ) -> None:
        """Write the rows for each market's programs, atomically replacing all previous extracts."""
        self.replace(join_markets(df, markets, only), progress)
