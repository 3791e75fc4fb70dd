"""Base classes for tables maintained by a streaming query with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum, auto
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from clickledger.rules import LEGACY, Rules
from clickledger.schemas import schema
from clickledger.session import apply_defaults, get_local_mode_defaults
from clickledger.sources.tables import KeyedTable, StoredTable
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.feeds import Feeds

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class WriteMode(Enum):
    """How a micro-batch is written to the target table."""

    APPEND = auto()
    OVERWRITE_KEYS = auto()
    ADD_TO_KEYS = auto()


class LiveTable(ABC):
    """A table built from facts in ``landing_zone`` and dimensions in ``warehouse``, stored and checkpointed at ``path``.

    Subclasses define ``sources``, the output schema (``columns``), the write mode (``effect``) and, for upserts,
    ``keys``. Each batch ID is committed atomically with its rows, which makes replays idempotent.
    """

    sources: ClassVar[tuple[str, ...]]
    columns: ClassVar[StructType]
    effect: ClassVar[WriteMode]
    keys: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        landing_zone: Feeds,
        warehouse: Warehouse,
        path: str,
        rules: Rules = LEGACY,
    ):
        self.feeds = landing_zone
        self.warehouse = warehouse
        self.path = path
        self.rules = rules
        if self.keys:
            additive = self.effect is WriteMode.ADD_TO_KEYS
            self.table = KeyedTable(
                landing_zone.spark,
                f"{path}/table",
                self.columns,
                self.keys,
                additive,
                part=self.part(),
            )
            self._store = self.table.upsert
        else:
            self.table = StoredTable(landing_zone.spark, f"{path}/table", self.columns)
            self._store = self.table.append_folding

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one input stream per source."""

    def part(self) -> Column | None:
        """Return a keyed table's partition expression. A batch's cost depends only on the partitions it affects."""
        return None

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        """Apply per-batch transformations that are stateless or unsupported in a streaming query."""
        return batch_df

    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch."""
        return self.table.read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every``. If omitted, process available data and stop."""
        stream = self.plan(*map(self.feeds.stream, self.sources))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .trigger(**trigger)
        )
        with _apply_stream_defaults(self.feeds.spark):
            return writer.start(checkpointLocation=f"{self.path}/progress")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = int(self.table.version().progress or -1)
        if batch_id == last_committed_id + 1:
            self._store(self.finish_batch(batch_df), progress=str(batch_id))
        elif batch_id == last_committed_id:
            # Already committed before a restart. The batch must still be evaluated so the query commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the table and the saved progress under {self.path} do not belong together"
            )


class LiveLeaderboard(LiveTable):
    """A live table of keyed totals, plus a short list of ``entries`` derived from them for each ``group``.

    Each micro-batch upserts the totals, then recomputes the lists for the affected groups only. If the job fails
    between the two commits, the replayed batch skips the totals and updates the lists.
    """

    group: ClassVar[tuple[str, ...]]
    entries: ClassVar[StructType]

    def __init__(
        self,
        landing_zone: Feeds,
        warehouse: Warehouse,
        path: str,
        rules: Rules = LEGACY,
    ):
        super().__init__(landing_zone, warehouse, path, rules)
        lists_schema = schema(
            StructType([self.columns[name] for name in self.group]),
            entries=ArrayType(self.entries),
        )
        self.lists = KeyedTable(
            landing_zone.spark,
            f"{path}/lists",
            lists_schema,
            self.group,
            part=self.part(),
        )

    @abstractmethod
    def derive(self, totals: DataFrame) -> DataFrame:
        """Compute the entries for each group in ``totals``, which contains every row of those groups."""

    def read(self) -> DataFrame:
        return self.lists.read().select(*self.group, F.inline("entries"))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._apply(batch_df, batch_id)
        if self.lists.version().progress != str(batch_id):
            grouped = self.derive(self.table.read_changed_groups(self.group)).groupBy(
                *self.group
            )
            self.lists.upsert(
                grouped.agg(
                    F.collect_list(F.struct(*self.entries.names)).alias("entries")
                ),
                str(batch_id),
            )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the config when it starts."""
    with _QUERY_START_LOCK:
        added_keys = apply_defaults(
            spark, _ROCKSDB_STATE_SETTINGS | get_local_mode_defaults(spark)
        )
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)
