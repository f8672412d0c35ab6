"""Shuffle integer tables in compressed hash buckets, using a few bytes per entry.

A *table* is an ``int64`` array of shape ``(n_columns, n_entries)``. ``table[0]`` holds the keys.

Each table is partitioned into at most ``fan_out`` packed rows. If there are more buckets than
that, entries are routed through several shuffle stages, each narrowing the bucket range. The row
count therefore scales with the number of entries rather than the number of buckets or partitions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.llm.arrays import Batches, mix64, iter_rows, find_run_starts

FAN_OUT = 512
SCHEMA = "bucket long, packed binary"

_MAX_VALUES_PER_BATCH = 2**21


def coalesce_arrays(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into larger batches, flushing at a size threshold to bound memory."""
    pending, size = [], 0
    for table in tables:
        pending.append(table)
        size += table.size
        if size >= _MAX_VALUES_PER_BATCH:
            combined = np.concatenate(pending, axis=-1)
            pending = []
            size = 0
            yield combined
    if size:
        yield np.concatenate(pending, axis=-1)


@dataclass(frozen=True)
class BucketRouter:
    """Routes each entry to one of ``n_buckets`` buckets by the hash of its key."""

    n_buckets: int
    fan_out: int = FAN_OUT

    def deal(self, table: np.ndarray) -> pa.RecordBatch:
        """Partition ``table`` into first-stage ``SCHEMA`` rows, the input to ``relay``."""
        return self._deal(table, self._spans[0])

    def relay(self, packed_df: DataFrame, n_columns: int) -> DataFrame:
        """Shuffle until each row holds one ``bucket``. Negative buckets pass through unchanged."""
        for span in self._spans[:-1]:
            salt = pmod(xxhash64("packed"), lit(span))
            shuffled_df = packed_df.repartition("bucket", salt).sortWithinPartitions(
                "bucket"
            )
            packed_df = shuffled_df.mapInArrow(
                self._hop(span // self.fan_out, n_columns), SCHEMA
            )
        return packed_df

    @property
    def _spans(self) -> list[int]:
        """The number of buckets that a row covers after each stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _hop(self, span: int, n_columns: int):
        def rebucket(batches: Batches) -> Batches:
            for bucket, rows in groupby(iter_rows(batches), itemgetter(0)):
                if bucket < 0:
                    yield from (
                        pa.record_batch({"bucket": [b], "packed": [p]}) for b, p in rows
                    )
                else:
                    tables = coalesce_arrays(
                        unpack(packed, n_columns) for _, packed in rows
                    )
                    yield from (self._deal(table, span) for table in tables)

        return rebucket

    def _deal(self, table: np.ndarray, span: int) -> pa.RecordBatch:
        order = np.argsort(table[0])
        buckets = (
            mix64(table[0, order].view(np.uint64)) % np.uint64(self.n_buckets)
        ).view(np.int64)
        buckets -= buckets % span
        bucket_order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        order, buckets = order[bucket_order], buckets[bucket_order]
        starts = find_run_starts(buckets)
        packed = [
            pack(table.take(indices, axis=1)) for indices in np.split(order, starts)[1:]
        ]
        return pa.record_batch(
            {"bucket": buckets[starts], "packed": pa.array(packed, pa.binary())}
        )


def pack(table: np.ndarray) -> bytes:
    """Delta-encode the keys and byte-shuffle to produce runs of zeros, then compress with zstd."""
    table = np.array(table, "<i8", order="C")
    table[0, 1:] = np.diff(table[0])
    return zstandard.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes, n_columns: int) -> np.ndarray:
    """Decompress and decode a table serialized by ``pack``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    table = np.stack(byte_planes, axis=1).view("<i8").reshape(n_columns, -1)
    table[0] = np.cumsum(table[0])
    return table
