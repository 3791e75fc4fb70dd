"""File-based streaming sources for the fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickledger.schemas import INPUT_SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class Feeds:
    """A landing zone for incoming Parquet files, with one folder per fact table.

    ``max_bytes_per_batch`` limits the micro-batch size so that a backlog is not processed all at once.
    """

    spark: SparkSession
    landing_dir: str
    max_bytes_per_batch: int | None = None

    def stream(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(f"{self.landing_dir}/{table}")

    def deliver(self, table: str, df: DataFrame) -> None:
        conform_to_schema(df, INPUT_SCHEMAS[table]).write.mode("append").parquet(
            f"{self.landing_dir}/{table}"
        )
