"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "clickledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark, get_local_mode_defaults(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings targeting one task per core; on small data Spark defaults to hundreds or just one."""
    if not is_local_mode(spark):
        return {}
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": num_cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle, and return the results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for runs with no explicit output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, to truncate lineage and survive executor loss.

    Parquet is preferred over a checkpoint: it is compressed, supports column pruning, and gives the optimizer
    accurate size statistics instead of estimates that compound across iterations.
    """
    path = new_workspace_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(*frames: DataFrame) -> Iterator[None]:
    """Persist the DataFrames within the block so each is computed once and reused across query plans.

    Data is cached on executor disks, so it need not fit in memory, and is unpersisted on exit.
    """
    try:
        for df in frames:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in frames:
            df.unpersist()
