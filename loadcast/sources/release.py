"""Atomic multi-table writes, with support for resuming interrupted jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from loadcast.sources.buckets import write_buckets, write_buckets_without_shuffle
from loadcast.sources.paths import SharedPath
from loadcast.sources.scratch import create_scratch_folder, scratch_scope
from loadcast.sources.tables import Table
from loadcast.sources.warehouse import Location, Version, Warehouse

# Limits on how many change sets a reader applies and how many folders it lists. Exceeding the
# first compacts change sets with each other; exceeding the second compacts appended folders.
MAX_CHANGE_SETS = 16
MAX_APPENDED_FOLDERS = 1024

_log = logging.getLogger(__name__)


class StaleSourceError(RuntimeError):
    """Raised when a job's source tables are older than those in its output folder."""


class Release:
    """The next version of an output folder: the source's tables, with some of them rewritten.

    Every write is staged in a new folder and is invisible to readers until :meth:`publish`.
    ``output`` may be the source's own folder. If it is ``None``, the release is a dry run in a
    scratch folder.

    ``resume_key`` must cover every input that the written rows depend on. A retry with the same
    key reuses the tables that an earlier attempt completed instead of recomputing them.
    """

    def __init__(
        self,
        source: Warehouse,
        output: str | None,
        job: str,
        resume_key: Sequence[object] | None = None,
    ):
        self.source = source
        self.spark = source.spark
        self.root = (
            SharedPath(self.spark, output)
            if output
            else create_scratch_folder(self.spark, job)
        )
        self._job = job
        self._resumes = resume_key is not None
        self._run = (
            f"{job}-{sha256(repr(resume_key).encode()).hexdigest()[:16]}"
            if self._resumes
            else job
        )
        in_place = str(self.root) == source.folder
        self._previous = source.version if in_place else Version.load(self.root)
        self._inherited = self._previous.tables | source.locations()
        self._written: dict[str, Location] = {}
        self.marks: dict[str, int] = {}

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        keeping: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` plus the existing folders in ``keeping``, and read it back.

        ``partition_by`` names an extra column of ``df`` to partition the output by.
        """
        folder = self._finished(table) or self._write(table, df, partition_by)
        if partition_by:
            folders = [
                f"{folder}/{name}"
                for name in folder.names()
                if name.startswith(f"{partition_by}=")
            ]
        else:
            folders = [str(folder)]
        return self._assign(table, Location([*keeping, *folders]))

    def compute(self, table: Table, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`replace`, but skip the expensive ``build_df`` call if an earlier attempt wrote the table."""
        if completed_folder := self._finished(table):
            return self._assign(table, Location([str(completed_folder)]))
        with scratch_scope():
            return self.replace(table, build_df())

    def compute_bucketed(
        self, table: Table, build_df: Callable[[], DataFrame], buckets: int
    ) -> DataFrame:
        """Like :meth:`compute`, but preserve the input's bucketing. The resume key must include ``buckets``."""
        if not (folder := self._finished(table)):
            folder = self._new_folder(table)
            with scratch_scope():
                write_buckets_without_shuffle(build_df(), table, str(folder), buckets)
            _log.info("%s wrote %s", self._job, folder)
        return self._assign(table, Location([str(folder)], buckets=buckets))

    def replace_bucketed(
        self, table: Table, df: DataFrame, buckets: int, derived_from: list[str]
    ) -> None:
        """Overwrite the table with ``df`` in hash buckets, recording the fingerprint of its source."""
        folder = str(self._new_folder(table))
        write_buckets(df, table, folder, buckets)
        self._written[table.name] = Location(
            [folder], buckets=buckets, derived_from=derived_from
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without a key, and read back only the appended rows."""
        if table.key:
            raise ValueError(
                f"appending could repeat a key of {table.name}; upsert instead"
            )
        new_folder = str(self._write(table, df))
        folders = [*self._locate(table).folders, new_folder]
        if len(folders) > MAX_APPENDED_FOLDERS:
            folders = self._merge_newest(
                table, folders, lambda paths: Location(paths).read(self.spark, table)
            )
        self._written[table.name] = Location(folders)
        return Location([new_folder]).read(self.spark, table)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and read back only the upserted rows.

        Base files are never rewritten (merge-on-read), so a small batch stays cheap on a large table.
        """
        location = self._locate(table)
        new_folder = str(self._write(table, df))
        changes = [*location.changes, new_folder]
        if len(changes) > MAX_CHANGE_SETS:
            changes = self._merge_newest(
                table,
                changes,
                lambda paths: Location([], paths).read_changes(self.spark, table),
            )
        self._written[table.name] = Location(location.folders, changes)
        return Location([new_folder]).read(self.spark, table)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this release's staged writes."""
        return self._locate(table).read(self.spark, table)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._written[table.name] = Location()

    def attach(self, table: Table, folder: str) -> None:
        """Point the table at a ``folder`` populated by an external writer, such as a streaming sink."""
        self._written[table.name] = Location([folder])

    def show_source(self) -> None:
        """Publish the source's tables as a new output folder's first version, so it is readable while the job runs."""
        if self._previous.number == 0:
            self._previous = Version(1, "open", self._inherited)
            self._previous.save(self.root)

    @property
    def number(self) -> int:
        """The version number that this release will be published as."""
        return self._previous.number + 1

    def publish(self, marks: Mapping[str, int] | None = None) -> Warehouse:
        """Atomically commit all staged tables and progress marks.

        Fails if another job published concurrently, or if the source's copy of a table would
        overwrite one that an earlier job wrote to the output folder.
        """
        tables = self._inherited | self._written
        reverted = [
            name
            for name, location in self._previous.tables.items()
            if name not in self._written
            and tables[name] != location
            and self._is_own(location)
        ]
        if reverted:
            raise StaleSourceError(
                f"{self._job} would undo {sorted(reverted)} in {self.root}; read that folder instead"
            )
        Version(
            self.number,
            self._job,
            tables,
            {**self._previous.marks, **self.marks, **(marks or {})},
        ).save(self.root)
        _log.info(
            "%s published %s as version %d of %s",
            self._job,
            sorted(self._written),
            self.number,
            self.root,
        )
        return Warehouse(self.spark, str(self.root), self.number)

    def _locate(self, table: Table) -> Location:
        return (self._inherited | self._written).get(table.name, Location())

    def _assign(self, table: Table, location: Location) -> DataFrame:
        self._written[table.name] = location
        return self.read(table)

    def _is_own(self, location: Location) -> bool:
        return any(
            folder.startswith(f"{self.root}/") for folder in location.all_folders
        )

    def _merge_newest(
        self, table: Table, folders: list[str], read: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        """Compact the newer half of the folders, adding older ones while each is no larger than the running total."""
        sizes = [SharedPath(self.spark, folder).size() for folder in folders]
        start = len(folders) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return [*folders[:start], str(self._write(table, read(folders[start:])))]

    def _new_folder(self, table: Table) -> SharedPath:
        return self.root / f"{table.name}/{self._run}-{uuid4().hex[:12]}"

    def _write(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> SharedPath:
        folder = self._new_folder(table)
        partition_cols = [partition_by] if partition_by else []
        table.conform(df, *partition_cols).write.partitionBy(*partition_cols).parquet(
            str(folder)
        )
        _log.info("%s wrote %s", self._job, folder)
        return folder

    def _finished(self, table: Table) -> SharedPath | None:
        """Return the folder where an earlier attempt of this run successfully wrote the table, if any."""
        if not self._resumes:
            return None
        table_root = self.root / table.name
        for attempt in (
            table_root / name
            for name in table_root.names()
            if name.startswith(self._run)
        ):
            if (attempt / "_SUCCESS").exists():
                _log.info(
                    "%s takes over %s from an earlier attempt", self._job, attempt
                )
                return attempt
        return None


def publish_table(
    source: Warehouse, output: str | None, job: str, table: Table, df: DataFrame
) -> DataFrame:
    """Overwrite and publish a single table, then read it back."""
    release = Release(source, output, job)
    release.replace(table, df)
    return release.publish().read(table)
