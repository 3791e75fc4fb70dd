"""Read-only arrays that are built per shard by tasks and memory-mapped on every executor.

The files are copied from the shared folder to each executor's disk once. The executor's Python workers share the
mapped pages, which are loaded only on access.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import new_workspace_path
from clickledger.sources.folders import Folder

Arrays = dict[str, pa.Array]


def serialize(shard: int, **arrays) -> bytes:
    """Serialize arrays of any lengths to the Arrow IPC stream format, which supports zero-copy reads."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns, metadata={"shard": str(shard)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize(source: bytes | pa.NativeFile) -> tuple[int, Arrays]:
    batch = pa.ipc.open_stream(source).read_next_batch()
    return int(batch.schema.metadata[b"shard"]), {
        name: batch[name].values for name in batch.schema.names
    }


@dataclass(frozen=True)
class MappedShards:
    """Shard file names, which executors resolve through ``SparkFiles``."""

    files: tuple[str, ...]

    @classmethod
    def distribute(cls, shards: DataFrame) -> Self:
        """Distribute each row's serialized ``content``. The caller must check that it all fits an executor's disk."""
        spark = shards.sparkSession
        folder = Folder(spark, new_workspace_path(spark, "shards"))
        # The text writer preserves raw bytes on any file system; readers stop before the trailing newline.
        shards.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(folder.path, "none")
        files = tuple(folder.names())
        for name in files:
            spark.sparkContext.addFile(folder.uri(name))
        return cls(files)

    def open(self) -> dict[int, Arrays]:
        """Return the memory-mapped arrays of each non-empty shard. Call this from within a task."""
        return _memory_map_shards(self.files)


@lru_cache(maxsize=4)
def _memory_map_shards(files: tuple[str, ...]) -> dict[int, Arrays]:
    paths = map(SparkFiles.get, files)
    return dict(
        deserialize(pa.memory_map(path)) for path in paths if os.path.getsize(path)
    )
