"""Base classes for streams: the file source, append and merge sinks, and checkpoint recovery."""

from abc import ABC, abstractmethod
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadcast.rules import DEFAULT_RUN_TIME
from loadcast.session import overridden
from loadcast.sources.release import Release
from loadcast.sources.scratch import scratch_scope
from loadcast.sources.tables import ENROLLMENTS, Table
from loadcast.sources.warehouse import BASELINE_MARK, Warehouse
from loadcast.streaming.inbox import Inbox

# State store defaults, used unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class TableStream(ABC):
    """Streams incoming files of the ``source`` table into the ``target`` table of an output folder.

    Static tables are read from :attr:`baseline`, the warehouse snapshot from when the stream was first
    initialized in that folder. Restarting with the same folder resumes from the last completed batch.
    """

    name: ClassVar[str]
    source: ClassVar[Table] = ENROLLMENTS
    target: ClassVar[Table]

    def __init__(
        self,
        warehouse: Warehouse,
        output: str | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
    ):
        self.spark = warehouse.spark
        self._books = warehouse
        self.run_time = run_time
        self.baseline = self._open(warehouse, output)
        self._home = self.baseline.root / f"_streams/{self.name}"

    def prepare(self, release: Release) -> None:
        """Initialize the stream's tables. By default, create an empty target."""
        release.clear(self.target)

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the streaming source DataFrame."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the transformed rows."""

    def result(self) -> DataFrame:
        """Read the target table as of the last completed batch."""
        return Warehouse(self.spark, self.baseline.folder).read(self.target)

    def start(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(self.transform(inbox.read(self.spark, self.source))).trigger(
            **trigger
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        if inbox.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(inbox.state_partitions)
        # A query copies the session config at startup, so a temporary override is enough.
        with overridden(self.spark, settings):
            return writer.start(checkpointLocation=f"{self._home}/checkpoint")

    def catch_up(self, inbox: str | None = None) -> DataFrame:
        """Process new files from ``inbox``, or from the stored source table if omitted, and return the target."""
        self.start(Inbox(inbox) if inbox else self._stored_source()).awaitTermination()
        return self.result()

    def _stored_source(self) -> Inbox:
        """Return an inbox for the stored source table, failing if it was rewritten since the last run.

        Spark tracks processed files by name, so it would ingest the rows of a rewritten table again.
        """
        folders = self._books.locate(self.source).folders
        source_log = self._home / "sources"
        log_entries = [name for name in source_log.names() if name.isdigit()]
        logged_folders = (
            (source_log / log_entries[-1]).read().decode().splitlines()
            if log_entries
            else []
        )
        if folders[: len(logged_folders)] != logged_folders:
            raise RuntimeError(
                f"{self.source.name} was rewritten since {self.name} last ran; give it a new output"
            )
        if folders != logged_folders:
            (source_log / f"{len(folders):08d}").create("\n".join(folders).encode())
        return Inbox.of_table(self._books, self.source)

    def _open(self, warehouse: Warehouse, output: str | None) -> Warehouse:
        mark_key = self.name + BASELINE_MARK
        if output and (
            version := Warehouse(self.spark, output).version.marks.get(mark_key)
        ):
            return Warehouse(self.spark, output, version)
        release = Release(warehouse, output, self.name)
        self.prepare(release)
        return release.publish({mark_key: release.number})


class AppendStream(TableStream):
    """An append-only stream that relies on Spark's file sink for exactly-once writes."""

    def prepare(self, release: Release) -> None:
        release.attach(self.target, self._sink_folder(str(release.root)))

    def sink(self, df: DataFrame) -> DataStreamWriter:
        folder = self._sink_folder(self.baseline.folder)
        return (
            self.target.conform(df).writeStream.format("parquet").option("path", folder)
        )

    def _sink_folder(self, output: str) -> str:
        return f"{output}/{self.target.name}/{self.name}"


class MergeStream(TableStream):
    """A stream that merges each micro-batch into tables, published with the batch ID to make replays idempotent."""

    def merge(self, batch_df: DataFrame, release: Release) -> None:
        """Write one micro-batch of transformed rows. By default, upsert them into the target."""
        release.upsert(self.target, batch_df)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        warehouse = Warehouse(self.spark, self.baseline.folder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal warehouse
            warehouse = self._publish_batch(warehouse, batch_df, batch_id)

        return df.writeStream.outputMode("update").foreachBatch(process_batch)

    def _publish_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> Warehouse:
        mark_key = f"{self.name}.batch"
        last_published_id = warehouse.version.marks.get(mark_key, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"the checkpoint in {self._home} is behind the published batch {last_published_id}"
            )
        if batch_id == last_published_id:
            # Already published just before the query stopped. Replay it only to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return warehouse
        release = Release(warehouse, warehouse.folder, self.name)
        with scratch_scope():
            self.merge(batch_df, release)
        return release.publish({mark_key: batch_id})
