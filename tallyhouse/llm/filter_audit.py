"""Audit how filters overlap and how their order affects the removals attributed to each.

For any order, a document's outcome is determined by its *mask*: a bitmask of the filters it fails.
The audit therefore stores only one counter per corpus group (``part``) and mask, and updates the
counters incrementally by streaming the corpus files.

All filters are stateless except the duplicate filter, which fails a document if a smaller
``doc_id`` has the same text. That id may arrive in a later file, so the stream's keyed state holds
the smallest id for each text, along with its counts. When a smaller id arrives, the earlier mask
is *retracted* from its group's counters and counted again with the duplicate bit set.

A null text or part is treated as empty, and long texts are not truncated. Rows with the same id and
text are not duplicates of each other, and each is counted. Null ids sort last. Null labels are
ignored, and a document is good or toxic if any of its labels said so at ingestion time. Other
columns are not read, regardless of their names. Empty input returns an empty result.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations
from math import ceil, factorial
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    nvl2,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.llm.frames import (
    doc_id_nulls_last,
    checkpoint_to_storage,
    text_or_empty,
    with_settings,
    split_words,
)
from tallyhouse.llm.text_counts import text_counts
from tallyhouse.sources.storage import glob_names, glob_literal
from tallyhouse.streaming.feeds import Destination
from tallyhouse.streaming.running_table import RunningTable, sum_per_key

MAX_FILTERS = 7
# Python is called once per state key, so texts are bucketed into keys by digest. The state is
# sized for TEXTS_PER_KEY and rebuilt once the corpus outgrows MAX_TEXTS_PER_KEY.
TEXTS_PER_KEY = 1024
MAX_TEXTS_PER_KEY = 32 * TEXTS_PER_KEY

COUNTERS = RunningTable(
    "counters",
    "part string, mask int, n_docs long, n_good long, n_toxic long",
    sum_per_key("part", "mask"),
)

_CELL_COLUMNS = {"part": "string", "mask": "int", "good": "boolean", "toxic": "boolean"}
_ENTRY_COLUMNS = {"digest": "string", "holder": "long", **_CELL_COLUMNS, "n": "long"}
# Sentinel digest for known duplicates, which need no state.
_RESOLVED_SENTINEL = ""
_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Keep state loaded only for running tasks, not for every partition an executor has processed.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Texts are buffered off-heap in Arrow batches when their counts are computed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class Filters:
    """The filters to audit, each identified by a single letter."""

    failures: Mapping[str, str]
    """Each filter's failure condition, as a SQL predicate over ``text``, the ``words`` array and
    the ``COUNT_FIELDS`` of ``text_counts``. Words and counts are only computed if referenced."""
    copies: str
    """The name of the duplicate filter, which fails a document if a smaller id has its text."""

    def __post_init__(self):
        if (
            len(set(self.names)) != len("".join(self.names))
            or len(self.names) > MAX_FILTERS
        ):
            raise ValueError(
                f"Name up to {MAX_FILTERS} filters, each by a letter of its own."
            )

    @property
    def names(self) -> list[str]:
        """Filter names in mask order, least significant bit first."""
        return [*self.failures, self.copies]


def count_masks(
    docs_path: str,
    labels: DataFrame,
    filters: Filters,
    folder: str,
    part: str = "lang",
    batches: int = 4,
) -> DataFrame:
    """Ingest new files from the Parquet table at ``docs_path`` and return the ``COUNTERS`` table.

    State is persisted in ``folder``, so later calls read only new files. Each micro-batch reads
    up to ``1 / batches`` of all files. The query can be interrupted without losing counts.
    """
    spark = labels.sparkSession
    docs = spark.read.parquet(glob_literal(docs_path))
    config_json = json.dumps([filters.failures, part]).encode()
    destination, n_keys = _resolve_state_folder(
        spark, f"{folder}/{sha256(config_json).hexdigest()[:16]}", docs
    )

    evaluated_df = _evaluate_filters(
        _read_document_stream(docs, docs_path, batches), filters, part
    )
    labelled_df = _join_labels(evaluated_df, labels).select(
        "digest", doc_id_nulls_last("holder"), *_CELL_COLUMNS
    )
    entries = labelled_df.mapInPandas(
        _deduplicate_within_batches, _build_schema_ddl(_ENTRY_COLUMNS)
    )
    salt = when(col("digest") == _RESOLVED_SENTINEL, col("holder"))
    keyed_df = entries.withColumn("key", pmod(xxhash64("digest", salt), lit(n_keys)))
    deltas = keyed_df.groupBy("key").applyInPandasWithState(
        _update_smallest_ids,
        _build_schema_ddl({**_CELL_COLUMNS, "originals": "long", "copies": "long"}),
        _build_schema_ddl(
            {name: f"array<{data_type}>" for name, data_type in _ENTRY_COLUMNS.items()}
        ),
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        COUNTERS.add(
            _compute_counter_deltas(batch, 1 << len(filters.failures)),
            destination,
            batch_id,
        )

    with with_settings(spark, _STREAMING_CONF):
        query = destination.start(COUNTERS.name, deltas, write_batch)
    query.awaitTermination()
    return COUNTERS.read(spark, destination.folder).where("n_docs > 0")


def compute_filter_interactions(
    counters: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``kept`` counts documents remaining after the step, and ``removed`` those dropped by it.
    ``redundant`` counts those that fail its filter but were dropped earlier, and ``unique_fails``
    those that fail only its filter. ``good_lost`` and ``toxic_lost`` count ``removed`` documents
    with each label. ``shapley`` is the filter's ``removed`` summed over all orders.
    """
    current_bit = col("own")
    earlier_bits = col("earlier")

    def sum_matching(
        count_field: str, checked_bits: Column, failed_bits: Column | int
    ) -> Column:
        """Sum ``count_field`` over cells where ``mask & checked_bits`` equals ``failed_bits``."""
        cells = F.filter(
            "cells", lambda cell: cell["mask"].bitwiseAND(checked_bits) == failed_bits
        )
        return aggregate(
            cells[count_field], lit(0).cast("long"), lambda acc, x: acc + x
        )

    # Among the filters a document fails, each comes first in the same number of permutations.
    n_removals = expr(
        f"n_docs * ({factorial(len(filter_names))} div greatest(bit_count(mask), 1))"
    )
    cell = struct("mask", "n_docs", "n_good", "n_toxic", n_removals.alias("n_removals"))
    cells_by_part = counters.groupBy("part").agg(collect_list(cell).alias("cells"))
    applied_bits = earlier_bits.bitwiseOR(current_bit)
    metrics = {
        "kept": sum_matching("n_docs", applied_bits, 0),
        "removed": sum_matching("n_docs", applied_bits, current_bit),
        "redundant": sum_matching("n_docs", current_bit, current_bit)
        - sum_matching("n_docs", applied_bits, current_bit),
        "unique_fails": sum_matching("n_docs", lit(-1), current_bit),
        "good_lost": sum_matching("n_good", applied_bits, current_bit),
        "toxic_lost": sum_matching("n_toxic", applied_bits, current_bit),
        "shapley": sum_matching("n_removals", current_bit, current_bit),
    }
    steps = cells_by_part.select(
        "part", "cells", inline(_build_permutation_steps(filter_names))
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def _build_permutation_steps(filter_names: Sequence[str]) -> Column:
    """Build all steps of all permutations, with the ``own`` and ``earlier`` filter bits of each."""
    bits = {name: 1 << index for index, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:index])),
        }
        for order in permutations(filter_names)
        for index, name in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return from_json(lit(json.dumps(steps)), schema)


def _resolve_state_folder(
    spark: SparkSession, folder: str, docs: DataFrame
) -> tuple[Destination, int]:
    """Return the state destination and its key count, which is fixed and names the folder."""
    n_docs = docs.count()
    state_folders = glob_names(spark, folder, "keys-*")
    n_keys = max((int(name.removeprefix("keys-")) for name in state_folders), default=0)
    if n_docs >= n_keys * MAX_TEXTS_PER_KEY:
        n_keys = n_docs // TEXTS_PER_KEY + 1
    return Destination(f"{folder}/keys-{n_keys}"), n_keys


def _read_document_stream(docs: DataFrame, docs_path: str, batches: int) -> DataFrame:
    files, (parent, _, name) = docs.inputFiles(), docs_path.rstrip("/").rpartition("/")
    reader = docs.sparkSession.readStream.schema(docs.schema).options(
        maxFilesPerTrigger=max(ceil(len(files) / batches), 1), maxFileAge="36500d"
    )
    # The streaming file source only accepts a single-file table if its path is a glob pattern.
    if [unquote(file.rpartition("/")[2]) for file in files] == [name]:
        return reader.parquet(f"{glob_literal(parent)}/{{{glob_literal(name)}}}")
    return reader.parquet(glob_literal(docs_path))


def _evaluate_filters(docs: DataFrame, filters: Filters, part: str) -> DataFrame:
    """Return ``doc_id``, ``part``, the text ``digest`` and ``mask`` without the duplicate bit."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        text_or_empty().alias("text"),
    )
    predicates = enumerate(filters.failures.values())
    mask = sum(
        (when(expr(sql), 1 << bit).otherwise(0) for bit, sql in predicates), lit(0)
    )
    digest = substring(sha2("text", 256), 1, 32)
    features = texts.withColumns(
        {"words": split_words(texts.text), "counts": text_counts(texts.text)}
    )
    flattened_df = features.select("*", "counts.*")
    return flattened_df.select(
        "doc_id", "part", digest.alias("digest"), mask.alias("mask")
    )


def _join_labels(evaluated_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join the label flags. Null ids match no labels and are salted to avoid skew."""
    flags = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    flags_by_doc = labels.groupBy(
        col("doc_id").cast("long"), lit("").alias("salt")
    ).agg(*(bool_or(flag).alias(name) for name, flag in flags.items()))
    salted_df = evaluated_df.withColumn("salt", nvl2("doc_id", lit(""), "digest"))
    return salted_df.join(
        checkpoint_to_storage(flags_by_doc), ["doc_id", "salt"], "left"
    ).fillna(False)


def _deduplicate_within_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate batches so only a text's smallest id reaches its state key, avoiding skew."""
    for rows in batches:
        rows.loc[~_has_min_id_per_digest(rows), ["digest", "holder"]] = (
            _RESOLVED_SENTINEL,
            rows["holder"].min(),
        )
        yield rows.groupby(list(rows), sort=False).size().reset_index(name="n")


def _update_smallest_ids(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state and yield ``originals`` and ``copies`` deltas; retractions are negative."""
    state_rows = (
        pd.DataFrame(dict(zip(_ENTRY_COLUMNS, state.get))) if state.exists else None
    )
    for new_rows in arrivals:
        rows = pd.concat(
            [state_rows, new_rows[list(_ENTRY_COLUMNS)]], ignore_index=True
        )
        was_canonical = rows.index < len(rows) - len(new_rows)
        is_canonical = _has_min_id_per_digest(rows) & (
            rows["digest"] != _RESOLVED_SENTINEL
        )
        n = rows["n"]
        deltas = rows[list(_CELL_COLUMNS)].assign(
            originals=n * is_canonical - n * was_canonical, copies=n * ~is_canonical
        )
        yield deltas[~(was_canonical & is_canonical)]
        state_rows = rows[is_canonical]
        if not state_rows["digest"].is_unique:
            state_rows = state_rows.groupby(list(_ENTRY_COLUMNS)[:-1], as_index=False)[
                "n"
            ].sum()
    # Skip empty state because empty lists lose their element types when serialized.
    if len(state_rows):
        state.update(tuple(state_rows[name].tolist() for name in _ENTRY_COLUMNS))


def _has_min_id_per_digest(rows: pd.DataFrame) -> pd.Series:
    return rows["holder"] == rows.groupby("digest", sort=False)["holder"].transform(
        "min"
    )


def _compute_counter_deltas(deltas: DataFrame, duplicate_bit: int) -> DataFrame:
    unpivoted = expr(
        f"stack(2, mask, originals, mask | {duplicate_bit}, copies) AS (mask, n)"
    )
    count_conditions = {
        "n_docs": lit(True),
        "n_good": col("good"),
        "n_toxic": col("toxic"),
    }
    sums = [
        F.sum(col("n") * flag.cast("long")).alias(name)
        for name, flag in count_conditions.items()
    ]
    return (
        deltas.select("part", "good", "toxic", unpivoted)
        .groupBy("part", "mask")
        .agg(*sums)
    )


def _build_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
