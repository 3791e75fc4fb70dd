"""Small-file I/O and directory listings on any Hadoop file system configured in Spark."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those that Spark treats as hidden."""
        return self._visible(self._entries())

    def subfolders(self) -> list[str]:
        return self._visible(entry for entry in self._entries() if entry.isDirectory())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def uri(self, name: str) -> str:
        """Return the entry's fully qualified URI."""
        return self._fs.makeQualified(self._entry(name)).toUri().toString()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _entries(self) -> Iterable:
        return self._fs.listStatus(self._path) if self._fs.exists(self._path) else []

    @staticmethod
    def _visible(entries: Iterable) -> list[str]:
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
