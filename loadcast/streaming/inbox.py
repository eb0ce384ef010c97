"""Streaming file source backed by a landing folder or a stored table."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators.merge import union_all
from loadcast.operators.sizes import input_bytes
from loadcast.sources.paths import SharedPath, as_pattern
from loadcast.sources.tables import Table
from loadcast.sources.warehouse import Warehouse

BACKLOG_BATCHES = 3

_EXPECTED_NAME = re.compile(r"^[._]|=|\.parquet$")
_MIN_STATE_PARTITIONS = 4
_BYTES_PER_STATE_PARTITION = 4 << 20


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files, with micro-batch size and state partition settings.

    Partition discovery works as in a batch read, so any subfolders must be named ``column=value``
    and at least one must contain a file when the stream starts. ``appended`` is a glob of additional
    folders. ``state_partitions`` is fixed when the stream first starts and defaults to the
    session's number of shuffle partitions.
    """

    folder: str
    files_per_batch: int = 1000
    state_partitions: int | None = None
    appended: str | None = None

    @classmethod
    def of_table(cls, warehouse: Warehouse, table: Table) -> Inbox:
        """Create an inbox that reads a table's delivered and appended files in place, in several micro-batches."""
        df = warehouse.read(table)
        location = warehouse.locate(table)
        source_path = SharedPath(
            warehouse.spark, (location.delivered or [warehouse.plain_path(table)])[0]
        )
        n_partitions = max(
            _MIN_STATE_PARTITIONS,
            math.ceil(input_bytes(df) / _BYTES_PER_STATE_PARTITION),
        )
        return cls(
            # Spark can only stream from a single file if the path is a glob.
            folder=(
                str(source_path)
                if source_path.is_folder()
                else _build_path_glob([str(source_path)])
            ),
            files_per_batch=max(
                1,
                min(
                    math.ceil(len(df.inputFiles()) / BACKLOG_BATCHES),
                    cls.files_per_batch,
                ),
            ),
            state_partitions=min(
                n_partitions,
                int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")),
            ),
            appended=_build_path_glob(
                location.written or [f"{warehouse.folder}/{table.name}/none"]
            ),
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the table's declared schema."""
        root = SharedPath(spark, self.folder)
        if any(
            (root / name).is_folder()
            for name in root.names()
            if not _EXPECTED_NAME.search(name)
        ):
            raise ValueError(
                f"{root} has subfolders that are no partitions, whose files would be passed over"
            )
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        reader = spark.readStream.schema(table.schema).options(**options)
        return union_all(
            reader.parquet(path).select(table.columns)
            for path in (self.folder, self.appended)
            if path
        )


def _build_path_glob(uris: list[str]) -> str:
    """Build a glob that matches exactly the given URIs, which must be on the same file system."""
    scheme, host, *_ = urlsplit(uris[0])
    root = f"{scheme}://{host}/" if host else f"{scheme}:/"
    if not all(uri.startswith(root) for uri in uris):
        raise ValueError(
            f"the appended folders of a streamed table must all be in {root}"
        )
    return (
        root + "{" + ",".join(as_pattern(uri.removeprefix(root)) for uri in uris) + "}"
    )
