"""Storage-agnostic path handling built on the Hadoop FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros


class SharedPath:
    """A file or folder on a Hadoop-compatible file system. ``str(path)`` is the fully qualified path."""

    def __init__(self, spark: SparkSession, address: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(address))
        self._spark = spark
        self._storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(path)
        self._address = self._path.toString()

    def __str__(self) -> str:
        return self._address

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._address.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The percent-encoded URI, for readers other than Spark."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self._storage.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._storage.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._storage.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists() or not self._storage.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target}")

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._storage.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted on application exit."""
        folder = TemporaryFolder(self._spark, f"{self}/{prefix}-{uuid4().hex}")
        folder.make_folder()
        self._storage.deleteOnExit(folder._path)
        return folder


class TemporaryFolder(SharedPath):
    """A temporary folder owned by this application, and the only kind of path it ever deletes."""

    def discard(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)


def list_data_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list each data file's ``path``, ``length`` and ``modified`` (microseconds) without opening it."""
    files_df = spark.read.load(
        list(folders), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def iter_file_relations(df: DataFrame) -> Iterator[JavaObject]:
    """Yield each ``HadoopFsRelation`` in the analyzed plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield leaf.relation()


def as_pattern(address: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", address)
