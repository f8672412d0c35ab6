"""A Parquet table updated incrementally by micro-batches, with exactly-once semantics."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.lookups import get_last_per_key
from tallyhouse.sources.storage import is_complete
from tallyhouse.streaming.feeds import Destination

MergeFunction = Callable[[DataFrame], DataFrame]

_MAX_BATCHES = 10**10


@dataclass(frozen=True)
class RunningTable:
    """A merge-on-read table in which each folder holds a *run* of consecutive batches.

    Most batches write only their own rows. A batch that completes ``fan_in`` runs of equal length
    compacts them into one longer run instead. Write amplification and the number of folders per
    read therefore both grow logarithmically with the number of batches. Folder paths are computed
    from batch IDs, never found by directory listing.

    A replayed batch overwrites its folder and partially written folders are never read, so a
    failure at any point neither loses nor duplicates rows. Compacted folders are retained for
    ``fan_in`` more batches for in-flight readers, then deleted unless they predate a restart.

    ``fold`` merges the rows of consecutive runs, each tagged with its last ``batch_id``. Without
    it, the table is append-only. Files are sorted by the ``sort_by`` column so that filters on it
    can skip most Parquet pages. ``fan_in`` cannot be changed once a table has been written.
    """

    name: str
    schema: str
    fold: MergeFunction | None = None
    fan_in: int = 8
    sort_by: str | None = None

    def add(self, df: DataFrame, sink: Destination, batch_id: int) -> None:
        """Write one batch. The rows of ``df`` must already be merged within the batch."""
        spark = df.sparkSession
        runs_to_compact = self._merged_by(batch_id)
        if self._stored_batches(spark, sink.folder) < batch_id:
            raise RuntimeError(
                f"{sink.folder}/{self.name} lacks batches before {batch_id}."
            )
        if runs_to_compact:
            df = self._scan(spark, sink.folder, runs_to_compact).unionByName(
                self._tagged(df, batch_id)
            )
            df = self.fold(df) if self.fold else df
        if self.sort_by:
            df = (
                df.sort(self.sort_by)
                if runs_to_compact
                else df.sortWithinPartitions(self.sort_by)
            )
        run = range(
            runs_to_compact[0].start if runs_to_compact else batch_id, batch_id + 1
        )
        sink.write(self._tagged(df, batch_id), self._subfolder(run))
        if batch_id >= self.fan_in:
            sink.expire(
                spark, map(self._subfolder, self._merged_by(batch_id - self.fan_in))
            )

    def read(
        self, spark: SparkSession, target: str, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` one of the last ``fan_in`` batches."""
        num_batches = self._stored_batches(spark, target) if before is None else before
        runs = list(self._runs(0, num_batches))
        df = self._scan(spark, target, runs)
        return (self.fold(df) if self.fold and len(runs) > 1 else df).select(
            self._columns
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _run_lengths(self) -> list[int]:
        """The powers of ``fan_in``, largest first."""
        powers = (self.fan_in**n for n in reversed(range(_MAX_BATCHES.bit_length())))
        return [length for length in powers if length <= _MAX_BATCHES]

    def _runs(self, start: int, stop: int) -> Iterator[range]:
        """Yield the fewest runs that cover the batch IDs in ``[start, stop)``."""
        for length in self._run_lengths:
            while start + length <= stop:
                yield range(start, start + length)
                start += length

    def _merged_by(self, batch_id: int) -> list[range]:
        """Return the earlier runs that this batch compacts into its own folder."""
        length = next(
            length for length in self._run_lengths if (batch_id + 1) % length == 0
        )
        return list(self._runs(batch_id + 1 - length, batch_id))

    def _stored_batches(self, spark: SparkSession, target: str) -> int:
        count = 0
        for length in self._run_lengths:
            while is_complete(
                spark, f"{target}/{self._subfolder(range(count, count + length))}"
            ):
                count += length
        return count

    def _subfolder(self, run: range) -> str:
        return f"{self.name}/{run[0]:010d}-{run[-1]:010d}"

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(*self._columns, lit(batch_id).cast("bigint").alias("batch_id"))

    def _scan(self, spark: SparkSession, target: str, runs: list[range]) -> DataFrame:
        paths = [f"{target}/{self._subfolder(run)}" for run in runs]
        return spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*paths)


def latest_per_key(*keys: str) -> MergeFunction:
    """Return a merge function for upserts that keeps each key's row from the latest batch."""
    return lambda df: get_last_per_key(df, keys, ["batch_id"])


def sum_per_key(*keys: str) -> MergeFunction:
    """Return a merge function for running totals that sums each measure by key across batches."""

    def sum_measures(df: DataFrame) -> DataFrame:
        measures = [
            column for column in df.columns if column not in (*keys, "batch_id")
        ]
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in measures)
        )

    return sum_measures
