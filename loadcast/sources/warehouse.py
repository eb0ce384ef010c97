"""Versioned reads of the tables in a warehouse folder.

An unversioned folder stores each table as ``<name>.parquet``. Jobs never modify these files. They
write new ones and then add a numbered manifest to ``_versions/`` with every table's location, so
a job's output folder can be read, or passed to the next job, just like an unversioned one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from loadcast.functions.values import as_column
from loadcast.operators.merge import get_latest_changes, replace_rows, union_all
from loadcast.sources.buckets import read_buckets
from loadcast.sources.paths import SharedPath, list_data_files
from loadcast.sources.tables import Table

# Suffix of the mark that records which version a stream reads its static tables from.
BASELINE_MARK = ".baseline"

_VERSIONS_DIR = "_versions"
_PARQUET_SUFFIX = ".parquet"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the stored files or has a different type."""


@dataclass(frozen=True)
class Location:
    """A table's base data folders and subsequent change sets, oldest first.

    A bucketed copy of another table has one folder and records its source's fingerprint in ``derived_from``.
    """

    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int = 0
    derived_from: list[str] = field(default_factory=list)

    @property
    def all_folders(self) -> list[str]:
        """All base data and change set folders."""
        return self.folders + self.changes

    @property
    def delivered(self) -> list[str]:
        """The original unversioned file or folder, if it is still part of the table."""
        return [folder for folder in self.folders if folder.endswith(_PARQUET_SUFFIX)]

    @property
    def written(self) -> list[str]:
        """The folders written by jobs, excluding change sets."""
        return [
            folder for folder in self.folders if not folder.endswith(_PARQUET_SUFFIX)
        ]

    def renamed(self, rename: Callable[[str], str]) -> Location:
        """Return a copy with ``rename`` applied to every folder path."""
        return replace(
            self,
            folders=list(map(rename, self.folders)),
            changes=list(map(rename, self.changes)),
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the base data with the table's declared schema and apply the change sets."""
        if self.buckets:
            return read_buckets(spark, table, self.folders[0], self.buckets)
        # Read the original input separately, because it may have partition columns in its subfolder names.
        reader = spark.read.schema(table.schema)
        dfs = [
            reader.parquet(*paths).select(table.columns)
            for paths in (self.delivered, self.written)
            if paths
        ]
        base_df = union_all(dfs) if dfs else table.empty(spark)
        return (
            replace_rows(base_df, self.read_changes(spark, table), table.key)
            if self.changes
            else base_df
        )

    def read_changes(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return the latest rows for each key in the change sets."""
        return get_latest_changes(
            [
                spark.read.schema(table.schema).parquet(folder)
                for folder in self.changes
            ],
            table.key,
        )


@dataclass(frozen=True)
class Version:
    """A published snapshot of a warehouse folder. ``marks`` tracks the progress of loads and streams."""

    number: int = 0
    job: str = ""
    tables: dict[str, Location] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, root: SharedPath, number: int | None = None) -> Version:
        """Load the given version, or by default the latest, which is version 0 if nothing has been published."""
        if number is None:
            manifest_names = [
                name
                for name in (root / _VERSIONS_DIR).names()
                if name.endswith(".json")
            ]
            number = max(
                (int(name.removesuffix(".json")) for name in manifest_names), default=0
            )
        if number == 0:
            return cls()
        manifest = json.loads(_manifest_path(root, number).read())
        version = cls(
            **{
                **manifest,
                "tables": {
                    name: Location(**entry)
                    for name, entry in manifest["tables"].items()
                },
            }
        )
        return version._rebased("./", f"{root}/")

    def save(self, root: SharedPath) -> None:
        """Write the manifest that makes this version current. Fails if the version number already exists.

        Paths under ``root`` are stored as relative paths, so that the folder can be moved or copied.
        """
        manifest = asdict(self._rebased(f"{root}/", "./"))
        _manifest_path(root, self.number).create(
            json.dumps(manifest, indent=2).encode()
        )

    def _rebased(self, old_prefix: str, new_prefix: str) -> Version:
        def rebase(folder: str) -> str:
            return (
                new_prefix + folder.removeprefix(old_prefix)
                if folder.startswith(old_prefix)
                else folder
            )

        return replace(
            self,
            tables={
                name: location.renamed(rebase) for name, location in self.tables.items()
            },
        )


def _manifest_path(root: SharedPath, number: int) -> SharedPath:
    return root / f"{_VERSIONS_DIR}/{number:08d}.json"


class Warehouse:
    """A view of a folder's tables, pinned to one version and unaffected by later releases."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.root = SharedPath(spark, folder)
        self.version = Version.load(self.root, version)
        self._listed: dict[Table, DataFrame] = {}

    @property
    def folder(self) -> str:
        """The fully qualified path of the warehouse folder."""
        return str(self.root)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The DataFrame is memoized so files are listed only once."""
        if table not in self._listed:
            self._listed.setdefault(table, self.locate(table).read(self.spark, table))
        return self._listed[table]

    def read_as_spelled(self, table: Table) -> DataFrame:
        """Read the table without normalizing strings. Same as :meth:`read` here, as this class matches them exactly."""
        return self.read(table)

    def match_key(self, column: Column | str) -> Column:
        """Convert an external string column to a join key comparable with the values from :meth:`read`."""
        return as_column(column)

    def locate(self, table: Table) -> Location:
        """Return the table's published location, falling back to its unversioned path."""
        return self.version.tables.get(table.name) or Location([self.plain_path(table)])

    def plain_path(self, table: Table) -> str:
        """Return the table's unversioned ``<name>.parquet`` path."""
        return f"{self.root}/{table.name}{_PARQUET_SUFFIX}"

    def locations(self) -> dict[str, Location]:
        """Return the location of every existing table, keyed by name."""
        unversioned = {
            name.removesuffix(_PARQUET_SUFFIX): Location([f"{self.root}/{name}"])
            for name in self.root.names()
            if name.endswith(_PARQUET_SUFFIX)
        }
        return unversioned | self.version.tables

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse."""
        return (
            table.name in self.version.tables
            or SharedPath(self.spark, self.plain_path(table)).exists()
        )

    def fingerprint(self, tables: Sequence[Table]) -> list[str]:
        """Return a fingerprint that changes when any file of these tables is added, removed or rewritten."""
        folders = [
            folder
            for table in tables
            if self.has(table)
            for folder in self.locate(table).all_folders
        ]
        if not folders:
            return []
        digest = bit_xor(xxhash64("path", "length", "modified"))
        return [
            *folders,
            str(list_data_files(self.spark, folders).agg(digest).first()[0]),
        ]

    def check_schema(self, table: Table, exact_types: bool = True) -> None:
        """Validate the files against the declared schema, since a missing column would silently read as null."""
        for folder in self.locate(table).folders:
            actual_types = dict(self.spark.read.parquet(folder).dtypes)
            mismatches = [
                f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
                for name, dtype in table.types.items()
                if name not in actual_types
                or (exact_types and actual_types[name] != dtype)
            ]
            if mismatches:
                raise SchemaMismatchError(
                    f"{table.name} in {folder}: {'; '.join(mismatches)}"
                )
