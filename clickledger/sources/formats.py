"""Output file formats, with the read and write options needed for a lossless round trip."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader

from clickledger.functions.dates import ISO_DATE


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: dict[str, str | bool] = field(default_factory=dict)
    read_options: dict[str, str | bool] = field(default_factory=dict)

    def save(self, rows: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write ``rows`` to ``path``, failing if the path already exists."""
        rows.write.save(path, self.name, "errorifexists", partition_by, **self.options)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.load(paths, self.name, **self.options, **self.read_options)


PARQUET = FileFormat("parquet")

# Spreadsheet-compatible: UTF-8 with a header and doubled quotes. Null is an empty field and an empty string is "".
CSV = FileFormat(
    "csv",
    options={
        "header": True,
        "encoding": "UTF-8",
        "dateFormat": ISO_DATE,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Spark reads "" as null by default, so set nullValue to a sentinel that never appears in the data.
    read_options={"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex},
)
