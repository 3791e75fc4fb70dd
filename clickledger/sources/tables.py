"""Output tables with atomic commits, backed only by a file system.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves an incomplete table. Here every
write goes to a new folder under ``data/`` and is committed by a small manifest under ``versions/`` that lists the
table's current folders. Readers get snapshot isolation, and nothing is ever deleted: ``superseded_folders`` lists
the folders that an external cleanup job may expire. Each table supports one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.functions.dates import in_dates
from clickledger.operators.joins import (
    broadcast_if_small,
    estimated_bytes,
    deterministic_row_hash,
)
from clickledger.schemas import LONG, conform_to_schema, schema
from clickledger.session import materialize, get_shuffle_partitions
from clickledger.sources.folders import Folder
from clickledger.sources.formats import PARQUET, FileFormat

SMALL_WRITE_BYTES = 16 * 1024 * 1024
COMPACTION_THRESHOLD = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Commit = Callable[[], None]


class TableVersion(NamedTuple):
    """A table snapshot. ``progress`` is the writer's progress marker, committed atomically with the data."""

    number: int
    folders: list[str]
    progress: str | None


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


class StoredTable:
    """A versioned table at ``path``, initially empty and optionally partitioned by ``partition_by``.

    For Parquet tables, ``view`` optionally names a catalog view that is refreshed after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        view: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = partition_by
        self.file_format = file_format
        self.view = view
        self._versions = Folder(spark, f"{path}/versions")
        self._known: TableVersion | None = None

    def version(self) -> TableVersion:
        # Streams add a version per micro-batch, so only list the manifests when the cached version is missing or stale.
        if self._known is None or self._versions.has(
            _version_file_name(self._known.number + 1)
        ):
            file_names = self._versions.names()
            self._known = self._stored_version(
                int(file_names[-1].removesuffix(".json")) if file_names else 0
            )
        return self._known

    def newest_folders(self) -> list[str]:
        """Return the folders added by the latest commit."""
        current = self.version()
        return sorted(
            set(current.folders) - set(self._stored_version(current.number - 1).folders)
        )

    def folders(self) -> list[str]:
        """Return the current version's data paths, for tools that read the files directly."""
        return self._paths(self.version().folders)

    def superseded_folders(self) -> list[str]:
        """Return the paths of replaced data and uncommitted writes. Safe to delete while no job is using the table."""
        current = set(self.version().folders)
        active_writes = {folder.partition("/")[0] for folder in current}
        unreferenced = (
            set(Folder(self.spark, f"{self.path}/data").names()) - active_writes
        )
        replaced = {
            folder
            for write_dir in active_writes - current
            for folder in self._partitions_of(write_dir)
        } - current
        return self._paths(sorted(unreferenced | replaced))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.version().folders)

    def append(
        self,
        df: DataFrame,
        progress: str | None = None,
        in_place_of: Collection[str] = (),
    ) -> None:
        """Append ``df`` without deduplicating or rewriting data. The same commit drops the ``in_place_of`` folders."""
        base, replaced = self.version(), set(in_place_of)
        self._publish(
            base,
            [folder for folder in base.folders if folder not in replaced]
            + self._write(df),
            progress,
        )

    def append_folding(self, df: DataFrame, progress: str | None = None) -> None:
        """Append with tiered compaction, so the folder count grows logarithmically over many small appends.

        Every 8th append is compacted with the previous seven, every 64th also with the seven compacted folders
        before those, and so on.
        """
        base = self.version()
        counter = base.number + 1
        num_retained = len(base.folders)
        while counter % COMPACTION_THRESHOLD == 0:
            counter = counter // COMPACTION_THRESHOLD
            num_retained = max(num_retained - (COMPACTION_THRESHOLD - 1), 0)
        to_compact = base.folders[num_retained:]
        self.append(
            conform_to_schema(df, self.columns).unionByName(
                self.read_folders(to_compact)
            ),
            progress,
            in_place_of=to_compact,
        )

    def replace(
        self,
        df: DataFrame,
        progress: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from this table.

        ``check`` validates the staged data before the commit. If it raises, the table is unchanged.
        """
        base, folders = self.version(), self._write(df)
        if check:
            check(self.read_folders(folders))
        self._publish(base, folders, progress)

    def refresh_view(self) -> None:
        """Create or update the catalog view. Also repairs a view left stale by a job that failed after a commit."""
        if self.view:
            command = "ALTER" if self.spark.catalog.tableExists(self.view) else "CREATE"
            self.spark.sql(f"{command} VIEW {self.view} AS {self._current_rows_sql()}")

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders, named as in a version manifest."""
        if not folders:
            empty_df = (
                self.spark.range(0)
                .selectExpr([f"NULL AS {name}" for name in self.columns.names])
                .limit(0)
            )
            return conform_to_schema(empty_df, self.columns)
        reader = self.spark.read.schema(self.columns).option(
            "basePath", f"{self.path}/data"
        )
        return self.file_format.load(reader, self._paths(folders)).select(
            self.columns.names
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        self.file_format.save(
            conform_to_schema(df, self.columns),
            f"{self.path}/data/{write_dir}",
            self.partition_by,
        )
        return self._partitions_of(write_dir) if self.partition_by else [write_dir]

    def _stored_version(self, version_number: int) -> TableVersion:
        if version_number < 1:
            return TableVersion(0, [], None)
        return TableVersion(
            **json.loads(self._versions.read_text(_version_file_name(version_number)))
        )

    def _current_rows_sql(self) -> str:
        """Build the current snapshot's SQL. Folder names are partition values, so the filter prunes stale folders."""
        folders = self.version().folders
        select_list = ", ".join(
            f"CAST({field.name if folders else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.columns
        )
        if not folders:
            return f"SELECT {select_list} WHERE false"
        partition_cols = filter(None, ("write", self.partition_by))
        path_exprs = [
            f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in partition_cols
        ]
        folder_list = ", ".join(f"'{folder}'" for folder in folders)
        data_path = f"{self.path}/data".replace("`", "``")
        return f"SELECT {select_list} FROM parquet.`{data_path}` WHERE concat_ws('/', {', '.join(path_exprs)}) IN ({folder_list})"

    def _partitions_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _publish(
        self, base: TableVersion, folders: list[str], progress: str | None
    ) -> None:
        version = TableVersion(
            base.number + 1, folders, base.progress if progress is None else progress
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(version._asdict())
        )
        self._known = version
        self.refresh_view()


class DatePartitionedTable(StoredTable):
    """A table partitioned by date, so individual dates can be overwritten without rewriting the others."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        date_column: str = "trans_dt",
        view: str | None = None,
    ):
        super().__init__(spark, path, columns, partition_by=date_column, view=view)

    def read_dates(self, dates: Collection[date | None]) -> DataFrame:
        """Read the partitions for ``dates``. ``None`` selects the null partition."""
        return self.read_folders(self._split(self.version(), dates)[0])

    def delete_dates(self, dates: Collection[date | None]) -> None:
        base = self.version()
        self._publish(base, self._split(base, dates)[1], None)

    def replace_dates(
        self, df: DataFrame, dates: Collection[date | None], progress: str | None = None
    ) -> None:
        """Overwrite the partitions for ``dates``, clearing any with no rows in ``df``. Other dates are ignored."""
        self.prepare_dates(df, dates, progress)()

    def prepare_dates(
        self, df: DataFrame, dates: Collection[date | None], progress: str | None = None
    ) -> Commit:
        """Stage the files for ``replace_dates`` and return a callback that commits them."""
        date_filter = in_dates(self.partition_by, dates)
        base = self.version()
        return partial(
            self._publish,
            base,
            self._split(base, dates)[1] + self._write(df.filter(date_filter)),
            progress,
        )

    def _split(
        self, version: TableVersion, dates: Collection[date | None]
    ) -> tuple[list[str], list[str]]:
        """Split the version's folders into those matching ``dates`` and the rest."""
        partition_names = {
            f"{self.partition_by}={day or _NULL_PARTITION}" for day in dates
        }
        matching = [
            folder
            for folder in version.folders
            if folder.rpartition("/")[2] in partition_names
        ]
        return matching, sorted(set(version.folders) - set(matching))

    def _write(self, df: DataFrame) -> list[str]:
        # Both strategies write one file per low-volume date and split high-volume dates across tasks. Rebalancing
        # avoids a sampling pass, but would coalesce a small write into a single task that writes every file.
        if estimated_bytes(df) > SMALL_WRITE_BYTES:
            return super()._write(df.hint("rebalance", self.partition_by))
        return super()._write(
            df.repartitionByRange(
                get_shuffle_partitions(self.spark),
                self.partition_by,
                deterministic_row_hash(df),
            )
        )


class KeyedTable:
    """A merge-on-read table with one row per key and null-safe key matching.

    An upsert overwrites an existing key's values or, in an ``additive`` table, increments them. It writes only the
    changed keys, partitioned by the integer expression ``part``, and readers merge each partition's revisions. It
    also compacts any affected partition that has reached ``max_revisions``. No other partition is read or rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        additive: bool = False,
        max_revisions: int = COMPACTION_THRESHOLD,
        part: Column | None = None,
    ):
        self.columns = columns
        self.keys = list(keys)
        self.additive = additive
        self.max_revisions = max_revisions
        self.part = F.lit(0) if part is None else F.zeroifnull(part)
        self.revisions = StoredTable(
            spark, path, schema(columns, revision=LONG, part=LONG), partition_by="part"
        )

    def version(self) -> TableVersion:
        return self.revisions.version()

    def read(self) -> DataFrame:
        return self._read(self._folders_by_part().values())

    def read_changed_groups(self, group_cols: Sequence[str]) -> DataFrame:
        """Read all rows of the groups affected by the latest upsert. A group must not span partitions."""
        latest_folders = self.revisions.newest_folders()
        by_partition = self._folders_by_part()
        changes = self.revisions.read_folders(latest_folders).filter(
            F.col("revision") == self.version().number
        )
        changed_groups = broadcast_if_small(
            materialize(
                changes.select(F.struct(*group_cols).alias("changed")).distinct()
            )
        )
        df = self._read(
            [by_partition[_parse_partition_id(folder)] for folder in latest_folders]
        )
        return df.join(
            changed_groups, F.struct(*group_cols) == F.col("changed"), "left_semi"
        )

    def upsert(self, df: DataFrame, progress: str | None = None) -> None:
        """Insert or update the rows in ``df``, which must be unique by key."""
        revision = F.lit(self.version().number + 1)
        changes = conform_to_schema(df, self.columns).withColumns(
            {"revision": revision, "part": self.part}
        )
        by_partition = self._folders_by_part()
        compactable = {
            partition: folders
            for partition, folders in by_partition.items()
            if len(folders) >= self.max_revisions
        }
        to_compact = []
        if compactable:
            changes = materialize(changes)
            affected_partitions = changes.select("part").distinct().collect()
            to_compact = [
                folder
                for (partition,) in affected_partitions
                for folder in compactable.get(partition, [])
            ]
        if to_compact:
            changes = self._merged(
                changes.unionByName(self.revisions.read_folders(to_compact))
            )
        self.revisions.append(
            changes.hint("rebalance", "part"), progress, in_place_of=to_compact
        )

    def _folders_by_part(self) -> dict[int, list[str]]:
        by_partition = defaultdict(list)
        for folder in self.version().folders:
            by_partition[_parse_partition_id(folder)].append(folder)
        return by_partition

    def _read(self, partitions: Collection[list[str]]) -> DataFrame:
        """Read partitions and merge their revisions. Single-revision partitions skip the merge to avoid a shuffle."""
        compacted = self.revisions.read_folders(
            [folders[0] for folders in partitions if len(folders) == 1]
        )
        unmerged = self.revisions.read_folders(
            [folder for folders in partitions if len(folders) > 1 for folder in folders]
        )
        return conform_to_schema(compacted, self.columns).unionByName(
            conform_to_schema(self._merged(unmerged), self.columns)
        )

    def _merged(self, revisions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.columns.names if name not in self.keys]
        agg_exprs = [
            (F.sum(name) if self.additive else F.max_by(name, "revision")).alias(name)
            for name in value_cols
        ]
        return revisions.groupBy(*self.keys, "part").agg(
            F.max("revision").alias("revision"), *agg_exprs
        )


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def find_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the ``superseded_folders`` of every table at or below ``path``."""
    subfolders = Folder(spark, path).subfolders()
    if "versions" in subfolders:
        return StoredTable(spark, path, schema()).superseded_folders()
    return [
        folder
        for name in subfolders
        for folder in find_superseded_folders(spark, f"{path}/{name}")
    ]
