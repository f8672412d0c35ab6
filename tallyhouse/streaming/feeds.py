"""Streaming file sources and a foreachBatch sink for their micro-batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.sources.export_files import parse_records
from tallyhouse.sources.schema import Table
from tallyhouse.sources.storage import (
    create_once,
    glob_names,
    exists,
    glob_literal,
    resolve_path,
)
from tallyhouse.sources.versions import Snapshot, open_snapshot, unversioned_path
from tallyhouse.streaming.deliveries import DeliveryLog, PollingQuery

BYTES_PER_BATCH = 64 * 2**30


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an unversioned ``table`` in ``folder`` as a file stream, using its declared schema."""
    if table.name in open_snapshot(spark, folder).tables:
        raise ValueError(
            f"{table.name} has versions; use Destination.after_each_version."
        )
    # The file stream source only accepts a single-file table if its path is a glob pattern.
    pattern = unversioned_path(folder, f"{{{table.name}}}")
    return (
        _create_stream_reader(spark, bytes_per_batch)
        .schema(table.schema)
        .parquet(pattern)
    )


def read_snapshot_stream(
    snapshot: Snapshot,
    table: Table,
    target: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream ``table`` up to the snapshot's version, for a catch-up query writing to ``target``.

    Only committed parts are read. If parts the stream already tracks have since been compacted or
    bucketed, it keeps using the originals. Raises ``ValueError`` if those were deleted or the
    table was replaced, since the results would then have duplicate, missing or stale rows.
    """
    spark = snapshot.spark
    tracking_dir = f"{target}/_followed/{table.name}"
    is_unversioned = table.name not in snapshot.tables
    tracked_parts = set(glob_names(spark, tracking_dir, "[^.]*"))
    locations = (
        snapshot.locations(table.name)
        if is_unversioned
        else _resolve_parts_to_resume(snapshot, table, tracked_parts)
    )
    parts = [location.rpartition("/")[2] for location in locations]
    if not tracked_parts.issubset(parts):
        raise ValueError(
            f"{table.name} was replaced, so its streams need a new target."
        )
    for part in set(parts) - tracked_parts:
        create_once(spark, f"{tracking_dir}/{part}", "")
    if is_unversioned:
        return read_table_stream(spark, snapshot.folder, table, bytes_per_batch)
    pattern = (
        f"{glob_literal(snapshot.folder)}/tables/{table.name}/{{{','.join(parts)}}}"
    )
    return (
        _create_stream_reader(spark, bytes_per_batch)
        .schema(table.schema)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class ExportFeed:
    """A ``stream`` and a ``records`` function that converts each micro-batch to export records.

    By default, batches are parsed as rows of the ``export_lines`` table.
    """

    stream: DataFrame
    records: Callable[[DataFrame], DataFrame] = parse_records
    look: Callable[[], None] | None = None
    """Polls for new input, for sources where Spark does not discover it automatically."""


def read_export_stream(
    spark: SparkSession,
    export_folder: str,
    target: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> ExportFeed:
    """Stream the files in an export folder. Files must be fully written when they appear.

    A file is never split across batches. Discovered files are logged under ``target``.
    """
    delivery_log = DeliveryLog(
        spark, export_folder, f"{target}/deliveries", bytes_per_batch
    )
    return ExportFeed(delivery_log.stream(), delivery_log.records, delivery_log.look)


@dataclass(frozen=True)
class Destination:
    """The folder for streaming output tables and checkpoints, plus the trigger interval.

    Without an ``interval`` such as ``"1 minute"``, a query processes all available data and stops.
    When restarted with the same name and folder, it resumes from its checkpoint.
    """

    folder: str
    interval: str | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        poll: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch`` with the new or updated rows of each micro-batch, at least once.

        ``poll`` is called immediately, then once per interval while the query is running.
        """
        if poll:
            poll()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )
        if not (poll and self.interval):
            return query
        jvm_trigger = stream.sparkSession._jvm.org.apache.spark.sql.streaming.Trigger
        return PollingQuery(
            query, poll, jvm_trigger.ProcessingTime(self.interval).intervalMs() / 1000
        )

    def after_each_version(
        self,
        spark: SparkSession,
        folder: str,
        job: Callable[[SparkSession, str, str], object],
    ) -> StreamingQuery:
        """Run a streaming ``job`` whenever a new version of the database is published.

        Each run reads only the newly appended parts and joins them to that version's tables.
        """
        manifests = _create_stream_reader(spark, BYTES_PER_BATCH).text(
            f"{glob_literal(folder)}/versions"
        )
        name = f"versions_for_{job.__name__}"
        return self.start(name, manifests, lambda *_: job(spark, folder, self.folder))

    def write(self, rows: DataFrame, subfolder: str) -> None:
        """Write ``rows`` to ``subfolder`` as Parquet, overwriting any previous attempt."""
        rows.write.parquet(f"{self.folder}/{subfolder}", mode="overwrite")
        self._written.add(subfolder)

    def expire(self, spark: SparkSession, subfolders: Iterable[str]) -> None:
        """Delete the given ``subfolders``, skipping any that this instance did not write."""
        for subfolder in self._written.intersection(subfolders):
            file_system, path = resolve_path(spark, f"{self.folder}/{subfolder}")
            file_system.delete(path, True)
            self._written.remove(subfolder)


def _resolve_parts_to_resume(
    snapshot: Snapshot, table: Table, tracked_parts: set[str]
) -> list[str]:
    """Return the parts that continue ``tracked_parts``, or the current parts if any are missing."""
    entry = snapshot.tables[table.name]
    parts = entry.parts_continuing(
        [f"tables/{table.name}/{name}" for name in tracked_parts]
    )
    if all(
        exists(snapshot.spark, snapshot.path(part))
        for part in parts.difference(entry.parts)
    ):
        return sorted(parts)
    return list(entry.parts)


def _create_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Create a reader that splits a backlog into bounded batches and never skips old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
