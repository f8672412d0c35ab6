"""Stream the files that arrive in an export folder, regardless of their names.

Spark's file source skips some names and fails on others, so this module lists the folder itself
and records new files in numbered *deliveries*: small, immutable file manifests. The stream
consumes one manifest per micro-batch, and each batch reads the files in its manifest. A replayed
batch therefore reads the same files, and no file appears in two batches.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.export_files import parse_text_records
from tallyhouse.sources.export_names import ExportFile, ExportFolder
from tallyhouse.sources.storage import create_once, glob_literal, make_folder

MAX_FILES_PER_DELIVERY = 10_000

_FILE_LISTING_SCHEMA = "name string, size bigint, compression string"
_MIN_POLL_SECONDS = 0.2


class DeliveryLog:
    """A log, stored in ``folder``, of the files that have arrived in ``export_folder``.

    Multiple streams may share one log. Files are deduplicated by name, so each is delivered once.
    """

    def __init__(
        self, spark: SparkSession, export_folder: str, folder: str, max_bytes: int
    ):
        self._spark = spark
        self._folder = folder
        self._max_bytes = max_bytes
        self._export = ExportFolder(spark, export_folder)
        self._looking = Lock()
        make_folder(spark, folder)
        self._recall()

    def look(self) -> None:
        """Record the files that have arrived since the last poll."""
        with self._looking:
            while not self._record(self._export.names()):
                self._recall()

    def stream(self) -> DataFrame:
        """Return a stream with one micro-batch per delivery and one row per file."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return reader.json(
            glob_literal(self._folder), _FILE_LISTING_SCHEMA, mode="FAILFAST"
        )

    def records(self, batch_df: DataFrame) -> DataFrame:
        """Read and parse the files listed in one micro-batch of ``stream``."""
        return parse_text_records(
            self._export.read([ExportFile(*row) for row in batch_df.collect()])
        )

    def _recall(self) -> None:
        """Reload the log. As with Spark's file source, all seen file names are held on the driver."""
        log_df = self._spark.read.json(
            glob_literal(self._folder), _FILE_LISTING_SCHEMA, mode="FAILFAST"
        )
        self._count = len(log_df.inputFiles())
        name_rows = log_df.select("name").collect() if self._count else []
        self._known = {row.name for row in name_rows}

    def _record(self, all_names: set[str]) -> bool:
        """Log new files. Return False if another stream claimed the delivery number and may have logged them."""
        for files in _batch_files(
            self._export.files(all_names - self._known, all_names), self._max_bytes
        ):
            json_lines = "".join(json.dumps(asdict(file)) + "\n" for file in files)
            if not create_once(
                self._spark, f"{self._folder}/{self._count:010d}.json", json_lines
            ):
                return False
            self._count += 1
            self._known.update(file.name for file in files)
        self._known |= all_names
        return True


class PollingQuery(StreamingQuery):
    """A streaming query that calls ``poll`` every ``poll_interval`` seconds until it terminates.

    A polling error stops the query and is raised in the same way as a query failure.
    """

    def __init__(
        self, query: StreamingQuery, poll: Callable[[], None], poll_interval: float
    ):
        super().__init__(query._jsq)
        self._look, self._failure = poll, None
        Thread(
            target=self._watch,
            args=[max(poll_interval, _MIN_POLL_SECONDS)],
            daemon=True,
        ).start()

    def processAllAvailable(self) -> None:
        self._raise_failure()
        self._look()
        super().processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        self._raise_failure()
        return terminated

    def exception(self) -> Exception | None:
        return self._failure or super().exception()

    def _watch(self, poll_interval: float) -> None:
        try:
            while not super().awaitTermination(poll_interval):
                self._look()
        except Exception as error:
            self._failure = error
            self.stop()

    def _raise_failure(self) -> None:
        if self._failure:
            raise self._failure


def _batch_files(
    files: Sequence[ExportFile], max_bytes: int
) -> Iterator[list[ExportFile]]:
    """Yield batches limited by file count and ``max_bytes``. An oversized file gets its own batch."""
    batch, batch_bytes = [], 0
    for file in files:
        if batch and (
            batch_bytes + file.size > max_bytes or len(batch) == MAX_FILES_PER_DELIVERY
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size
    if batch:
        yield batch
