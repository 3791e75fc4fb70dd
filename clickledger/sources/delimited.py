"""Delimited text extracts of fact data from upstream systems: one line per row, no header, nulls as empty fields."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clickledger.functions.dates import ISO_DATE, from_iso
from clickledger.schemas import DATE

DELIMITER = "|"


def write_extract(df: DataFrame, path: str, delimiter: str = DELIMITER) -> None:
    """Write IDs, codes, amounts and ISO dates as delimited text to a new directory."""
    df.write.csv(path, sep=delimiter, dateFormat=ISO_DATE)


def read_extract(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = DELIMITER
) -> DataFrame:
    """Parse each line using ``schema``, preserving the original text of malformed records in ``raw_line``.

    A record is malformed if it has an unparseable field or the wrong field count. Its valid fields are kept and
    the rest are null, so an invalid date is never coerced to a nearby valid one.
    """
    lines_df = spark.read.text(path).withColumn(
        "fields", F.split("value", re.escape(delimiter))
    )
    raw_cols = {
        field.name: F.nullif(F.get("fields", index), F.lit(""))
        for index, field in enumerate(schema)
    }
    parsed_df = lines_df.withColumns(
        {
            field.name: _parse_field(raw_cols[field.name], field.dataType)
            for field in schema
        }
    )

    is_malformed = F.size("fields") != len(schema)
    for name, raw_col in raw_cols.items():
        is_malformed |= raw_col.isNotNull() & F.col(name).isNull()
    return parsed_df.select(
        *schema.names, F.when(is_malformed, F.col("value")).alias("raw_line")
    )


def _parse_field(raw_col: Column, data_type: DataType) -> Column:
    return from_iso(raw_col) if data_type == DATE else raw_col.try_cast(data_type)
