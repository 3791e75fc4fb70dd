"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import clickledger
from clickledger.llm.arrays import lengths_to_offsets, run_offsets, run_starts
from clickledger.operators.joins import estimated_bytes
from clickledger.session import apply_defaults, new_workspace_path
from clickledger.sources.folders import Folder

# Target text size per chunk, which keeps intermediate arrays small. A single longer text is never split.
CHUNK_BYTES = 512 * 1024

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]]

_BATCH_OVERHEAD_BYTES = 1024
_shipped_to = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and make this library importable on executors."""
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * CHUNK_BYTES)}
    )
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package once per application, unless it was loaded from an archive that executors already have."""
    sc = spark.sparkContext
    package_dir = Path(clickledger.__file__).parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_workspace_path(spark, "library"))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    sc.addPyFile(folder.uri(name))
    _shipped_to.add(sc)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def chunk_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, end in pairwise(
        run_offsets(run_starts(byte_offsets // CHUNK_BYTES)).tolist()
    ):
        yield slice(start, end)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Mapping],
    schema: pa.Schema,
    text_col: str | Column,
    *extra_cols: str | Column,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``func`` to ``df``, replacing any with the same name.

    ``func`` receives a chunk of texts as bytes, followed by the matching rows of ``extra_cols`` as Arrow arrays.
    All other columns stay in the JVM.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for chunk in chunk_slices(texts):
                values = func(
                    to_utf8_bytes(texts[chunk]),
                    *[array[chunk] for array in extra_arrays],
                )
                yield pa.RecordBatch.from_pydict(values, schema).to_struct_array()

    inputs = [
        F.col(column) if isinstance(column, str) else column
        for column in (text_col, *extra_cols)
    ]
    inputs[0] = inputs[0].cast("string")
    result = compute_udf(
        F.struct(*[column.alias(f"input_{i}") for i, column in enumerate(inputs)])
    )
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(df: DataFrame, func: BatchFunction, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield mappings of column name to values."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for values in func(batches):
            buffer.append(pa.RecordBatch.from_pydict(values, schema))
            buffered_bytes += buffer[-1].nbytes + _BATCH_OVERHEAD_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: BatchFunction,
    schema: pa.Schema,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per group of integer ``keys``, streaming its rows in sort order."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            is_group_start = np.logical_or.reduce(
                [run_starts(array) for array in key_arrays]
            )
            for start, end in pairwise(run_offsets(is_group_start).tolist()):
                yield [array[start] for array in key_arrays], batch.slice(
                    start, end - start
                )

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(batch for _, batch in group)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def map_tables(
    groups: GroupedData | PandasCogroupedOps,
    func: Callable[..., pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group or cogroup as Arrow tables. The caller must bound the group size."""
    # Spark inspects the parameter count, and would mistake a method's ``self`` for a grouping key parameter.
    wrapper = (
        (lambda table: func(table))
        if isinstance(groups, GroupedData)
        else (lambda left, right: func(left, right))
    )
    return groups.applyInArrow(wrapper, from_arrow_schema(schema))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is small and has fewer files than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < cores
        and CHUNK_BYTES < estimated_bytes(df) < cores * 16 * CHUNK_BYTES
    ):
        return df.repartition(cores)
    return df
