"""Deduplicate repeated substrings across documents using Aho-Corasick automata.

A word is removed if it falls in a *window* (a word n-gram) that also starts at an earlier position:
in a smaller ``doc_id``, or earlier in the same document. Windows are evaluated on the original text.

1. A window can only repeat if its anchor (minimizer) occurs at least twice, so the shuffle carries
   one row per run of windows with the same anchor instead of one row per window.
2. Candidate windows are counted to confirm which ones repeat. Adjacent windows that always co-occur
   are merged, so every repeated window belongs to exactly one *phrase*.
3. The phrases are compiled into Aho-Corasick automata, in shards of bounded size.
4. All documents are scanned with the automata. A phrase's first window determines its shard, so
   each document span is routed only to the shard that could match it. A skewed shard, such as one
   with a passage found in most documents, is replicated across several tasks.
5. Every occurrence of a phrase except the first is removed.

The automata match on text, so hash collisions never cause a word to be removed incorrectly. A
64-bit hash collision between two repeated windows could leave one of them in place.

Null text has no words, and long texts are not truncated. Rows with the same id are treated as one
document, so duplicate rows are not deduplicated against each other. Rows with a null id are treated
as one document that sorts last. Other columns are ignored, regardless of name. Empty input returns
no rows.
"""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Batches,
    RaggedArray,
    slice_by_weight,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    iter_text_blocks,
)
from tallyhouse.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    doc_id_nulls_last,
    join_null_safe,
    select_keyed_texts,
    checkpoint_to_storage,
    checkpoint_and_clean_up,
)
from tallyhouse.llm.word_windows import WordBlock, span_coverage_mask
from tallyhouse.operators.lookups import join_lookup

WINDOW_WORDS = 20
SHARD_BYTES = 2**18

# Target bytes scanned per task, as a multiple of the shard size.
_SCAN_FACTOR = 16
# Content-defined chunking splits identical passages at the same boundaries. A new piece starts
# every 128 windows on average, and each piece has at most 2**8 windows.
_CUT_EVERY = 128
_PIECE_BITS = 8
_WORDS_PER_BATCH = 2**18


def remove_repeated_substrings(
    docs: DataFrame, size: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words`` and removed spans.

    Remaining words are joined by single spaces. ``removed`` lists the zero-based word ``start`` and
    ``n_words`` of each removed span, and ``n_removed`` is their total length. ``size`` is the window
    length in words. ``shard_bytes`` affects performance only, never the result.
    """
    texts = select_keyed_texts(docs)

    def find_duplicate_spans() -> DataFrame:
        runs = _find_shared_runs(texts, size)
        matches = checkpoint_to_storage(
            _locate(texts, runs, _build_phrases(texts, runs, size), size, shard_bytes)
        )
        position = struct(doc_id_nulls_last("holder"), "start")
        first_occurrences = matches.groupBy("phrase").agg(
            F.min(position).alias("first")
        )
        duplicates = join_lookup(matches, first_occurrences, "phrase").where(
            position > col("first")
        )
        return _collect_entries_by_row(duplicates, "start", "n_words")

    spans = checkpoint_and_clean_up(docs.sparkSession, find_duplicate_spans)
    return _remove_marked_spans(join_null_safe(texts, spans, ROW_KEY, "left"), size)


def extract_repeated_phrases(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return the ``phrase`` id, ``text``, ``n_words`` and ``n_occurrences`` of repeated phrases.

    The last two columns are the ``anchor`` and hash (``opening``) of the phrase's first window.
    """
    texts = select_keyed_texts(docs)
    return _build_phrases(texts, _find_shared_runs(texts, size), size)


def find_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``doc_id``, ``phrase``, ``start`` and ``n_words`` of each phrase occurrence.

    ``phrases`` is the output of ``extract_repeated_phrases``. It may come from other documents, as
    long as it was built with the same ``size``.
    """
    texts = select_keyed_texts(docs)
    return _locate(texts, _runs(texts, size), phrases, size, shard_bytes).drop(
        "text_hash"
    )


def _runs(texts: DataFrame, size: int) -> DataFrame:
    """Return the row key, ``start`` and ``n_windows`` of each run of windows sharing an ``anchor``.

    ``repeats`` is true if the anchor occurs more than once within the run, as in periodic text.
    """

    def explode_runs(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            windows = words.windows()
            rows = windows.rows
            anchors = words.anchors(windows.values)
            run_starts = find_run_starts(rows, anchors)
            counts = np.diff(run_starts, append=len(rows))
            yield _prepend_row_keys(
                block,
                rows[run_starts],
                anchor=anchors[run_starts],
                start=(run_starts - windows.offsets[rows[run_starts]]).astype(np.int32),
                n_windows=counts.astype(np.int32),
                repeats=words.holds_twice(
                    windows.values[run_starts], counts, anchors[run_starts]
                ),
            )

    schema = f"{ROW_KEY_SCHEMA}, anchor long, start int, n_windows int, repeats boolean"
    return texts.mapInArrow(explode_runs, schema)


def _find_shared_runs(texts: DataFrame, size: int) -> DataFrame:
    """Return the runs whose anchor occurs at least twice across the corpus."""

    def compute() -> DataFrame:
        runs = checkpoint_to_storage(_runs(texts, size))
        is_shared = (count("*") > 1) | bool_or("repeats")
        shared_anchors = checkpoint_to_storage(
            runs.groupBy("anchor").agg(is_shared.alias("shared")).where("shared")
        )
        return runs.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")

    return checkpoint_and_clean_up(texts.sparkSession, compute)


def _build_phrases(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    def compute() -> DataFrame:
        distinct_pieces = (
            _split_into_pieces(texts, runs, size)
            .groupBy("text")
            .agg(count("*").alias("copies"))
        )
        pieces = checkpoint_to_storage(
            distinct_pieces.withColumn("piece", monotonically_increasing_id())
        )
        return _merge_windows(
            pieces.join(
                checkpoint_to_storage(_find_repeated_windows(pieces, size)), "piece"
            ),
            size,
        )

    return checkpoint_and_clean_up(texts.sparkSession, compute)


def _split_into_pieces(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Split the ``text`` covered by ``runs`` into pieces, with each window in exactly one piece."""

    def split_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            rows, (starts, counts) = _flatten_entries(block)
            is_shared = span_coverage_mask(
                words.offsets[rows] + starts, counts, words.offsets[-1]
            )
            windows = np.flatnonzero(is_shared)
            is_boundary = (np.diff(windows, prepend=-2) > 1) | (
                words.hashes(windows) % _CUT_EVERY == 0
            )
            is_boundary |= np.isin(windows, words.offsets)
            since_boundary = expand_ranges(
                0, np.diff(np.flatnonzero(is_boundary), append=len(windows))
            ).values
            piece_starts = np.flatnonzero(since_boundary % 2**_PIECE_BITS == 0)
            lengths = np.diff(piece_starts, append=len(windows)) + size - 1
            for batch_slice in slice_by_weight(lengths, _WORDS_PER_BATCH):
                pieces = words.join(
                    expand_ranges(
                        windows[piece_starts[batch_slice]], lengths[batch_slice]
                    )
                )
                yield pa.record_batch({"text": pieces})

    texts_with_runs = join_null_safe(
        texts,
        checkpoint_to_storage(_collect_entries_by_row(runs, "start", "n_windows")),
        ROW_KEY,
        "inner",
    )
    return texts_with_runs.select("text", "entries").mapInArrow(
        split_batches, "text string"
    )


def _find_repeated_windows(pieces: DataFrame, size: int) -> DataFrame:
    """Collect each repeated window into the ``entries`` of the first ``piece`` that contains it.

    An entry holds the window's offset in the piece, its occurrence count, and whether it is always
    followed by the same window.
    """

    def explode_windows(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            windows = words.windows()
            rows, hashes = windows.rows, words.hashes(windows.values)
            next_hashes = np.roll(hashes, -1)
            next_hashes[windows.offsets[1:] - 1] = 0
            piece_ids, copies = (
                block[name].to_numpy()[rows] for name in ("piece", "copies")
            )
            positions = (piece_ids << _PIECE_BITS) + expand_ranges(
                0, windows.lengths
            ).values
            yield pa.record_batch(
                [hashes, next_hashes, positions, copies], column_names
            )

    column_names = ["window", "following", "place", "copies"]
    window_counts = (
        pieces.mapInArrow(
            explode_windows, ", ".join(f"{name} long" for name in column_names)
        )
        .groupBy("window")
        .agg(
            F.min("place").alias("place"),
            F.sum("copies").alias("count"),
            (F.min("following") == F.max("following")).alias("is_bound"),
        )
    )
    entry = struct(col("place") % 2**_PIECE_BITS, "count", "is_bound")
    piece_id = shiftright("place", _PIECE_BITS).alias("piece")
    return (
        window_counts.where("count > 1")
        .groupBy(piece_id)
        .agg(collect_list(entry).alias("entries"))
    )


def _merge_windows(pieces: DataFrame, size: int) -> DataFrame:
    """Merge adjacent windows into a phrase if one always follows the other and their counts match."""

    def merge_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            rows, entries = _flatten_entries(block)
            order = np.lexsort([entries[0], rows])
            offsets, counts, has_unique_successor = (field[order] for field in entries)
            windows = words.offsets[rows] + offsets
            continues_phrase = (
                has_unique_successor[:-1]
                & (np.diff(offsets) == 1)
                & (np.diff(counts) == 0)
            )
            phrase_starts = np.flatnonzero(
                np.append(True, ~continues_phrase | (np.diff(rows) > 0))
            )
            lengths = np.diff(phrase_starts, append=len(windows)) + size - 1
            piece_ids = block["piece"].to_numpy()[rows[phrase_starts]]
            columns = {
                "phrase": (piece_ids << _PIECE_BITS) + offsets[phrase_starts],
                "text": words.join(expand_ranges(windows[phrase_starts], lengths)),
                "n_words": lengths.astype(np.int32),
                "n_occurrences": counts[phrase_starts],
                "anchor": words.anchors(windows[phrase_starts]),
                "opening": words.hashes(windows[phrase_starts]),
            }
            yield pa.record_batch(columns)

    schema = "phrase long, text string, n_words int, n_occurrences long, anchor long, opening long"
    return pieces.mapInArrow(merge_batches, schema)


def _locate(
    texts: DataFrame, runs: DataFrame, phrases: DataFrame, size: int, shard_bytes: int
) -> DataFrame:
    """Return the row key, ``phrase``, ``start`` and ``n_words`` of each match starting in ``runs``.

    Phrases are sharded by anchor. If a skewed anchor (``is_crowded``) would exceed the shard size,
    its phrases are sharded by the hash of their first window instead.
    """
    n_bytes = F.sum(octet_length("text"))
    n_shards = (phrases.agg(n_bytes).first()[0] or 0) // shard_bytes + 1
    anchor_stats = checkpoint_to_storage(
        phrases.groupBy("anchor").agg(
            F.max("n_words").alias("reach"), (n_bytes > shard_bytes).alias("is_crowded")
        )
    )
    shard = pmod(xxhash64("route"), lit(n_shards))
    shard_and_salt = {"shard": shard, "draw": xxhash64(monotonically_increasing_id())}
    spans = checkpoint_to_storage(
        _extract_candidate_spans(
            texts, runs.join(anchor_stats, "anchor"), size
        ).withColumns(shard_and_salt)
    )

    n_tasks = ceil(n_bytes / (_SCAN_FACTOR * shard_bytes)).alias("n_tasks")
    tasks_per_shard = checkpoint_to_storage(spans.groupBy("shard").agg(n_tasks))
    routing_key = when(col("is_crowded"), col("opening")).otherwise(col("anchor"))
    patterns = (
        phrases.join(anchor_stats.where("is_crowded"), "anchor", "left")
        .withColumn("route", routing_key)
        .select(shard.alias("shard"), "phrase", "text", "n_words")
        .join(tasks_per_shard, "shard")
        .withColumn("task", explode(sequence(lit(0).cast("long"), col("n_tasks") - 1)))
    )
    salted_spans = spans.join(tasks_per_shard, "shard").withColumn(
        "task", pmod("draw", "n_tasks")
    )
    patterns, salted_spans = (
        df.drop("n_tasks", "route", "draw") for df in (patterns, salted_spans)
    )
    cogrouped = patterns.groupBy("shard", "task").cogroup(
        salted_spans.groupBy("shard", "task")
    )
    schema = f"{ROW_KEY_SCHEMA}, phrase long, start int, n_words int"
    return cogrouped.applyInArrow(_scan, schema)


def _extract_candidate_spans(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Extract the ``text`` from each run's ``start`` to the furthest possible end of a match."""

    def extract_spans(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            rows, (starts, counts, routing_keys, max_lengths, is_skewed) = (
                _flatten_entries(block)
            )
            # Route each window of a skewed anchor separately.
            window_offsets = expand_ranges(0, np.where(is_skewed, counts, 1))
            counts = np.where(is_skewed, 1, counts)
            rows, starts, counts, routing_keys, max_lengths, is_skewed = (
                field[window_offsets.rows]
                for field in (
                    rows,
                    starts,
                    counts,
                    routing_keys,
                    max_lengths,
                    is_skewed,
                )
            )
            starts = starts + window_offsets.values
            first_windows = words.offsets[rows] + starts
            if is_skewed.any():
                routing_keys[is_skewed] = words.hashes(first_windows[is_skewed])
            lengths = np.minimum(
                counts - 1 + max_lengths, words.offsets[rows + 1] - first_windows
            )
            for batch_slice in slice_by_weight(lengths, _WORDS_PER_BATCH):
                yield _prepend_row_keys(
                    block,
                    rows[batch_slice],
                    route=routing_keys[batch_slice],
                    start=starts[batch_slice].astype(np.int32),
                    n_windows=counts[batch_slice],
                    text=words.join(
                        expand_ranges(first_windows[batch_slice], lengths[batch_slice])
                    ),
                )

    runs_by_row = checkpoint_to_storage(
        _collect_entries_by_row(
            runs, "start", "n_windows", "anchor", "reach", "is_crowded"
        )
    )
    schema = f"{ROW_KEY_SCHEMA}, route long, start int, n_windows int, text string"
    return join_null_safe(texts, runs_by_row, ROW_KEY, "inner").mapInArrow(
        extract_spans, schema
    )


def _scan(patterns: pa.Table, stretches: pa.Table) -> pa.Table:
    """Build one shard's automaton and scan its concatenated spans, one character per byte.

    Phrases are padded with spaces to match whole words only, and spans are separated by newlines.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_index, phrase in enumerate(
        patterns["text"].cast(pa.binary()).to_numpy()
    ):
        automaton.add_word(f" {phrase.decode('latin-1')} ", pattern_index)
    automaton.make_automaton()
    text = b" \n ".join([b"", *stretches["text"].cast(pa.binary()).to_numpy(), b""])
    matches = automaton.iter(text.decode("latin-1")) if len(patterns) else []
    ends, pattern_indices = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )

    text_bytes = np.frombuffer(text, np.uint8)
    spaces, newlines = (np.flatnonzero(text_bytes == ord(char)) for char in " \n")
    rows = np.searchsorted(newlines, ends) - 1
    lengths = patterns["n_words"].to_numpy()[pattern_indices]
    word_offsets = (
        np.searchsorted(spaces, ends)
        - np.searchsorted(spaces, newlines)[rows]
        - lengths
    )
    # Skip matches that start past this span's windows; the span that owns that window reports them.
    in_span = np.flatnonzero(word_offsets < stretches["n_windows"].to_numpy()[rows])
    return _prepend_row_keys(
        stretches,
        rows[in_span],
        phrase=patterns["phrase"].to_numpy()[pattern_indices[in_span]],
        start=(
            stretches["start"].to_numpy()[rows[in_span]] + word_offsets[in_span]
        ).astype(np.int32),
        n_words=lengths[in_span],
    )


def _remove_marked_spans(texts_with_spans: DataFrame, size: int) -> DataFrame:
    def remove_spans(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = WordBlock(block["text"], size)
            rows, (starts, lengths) = _flatten_entries(block)
            is_removed = span_coverage_mask(
                words.offsets[rows] + starts, lengths, words.offsets[-1]
            )
            retained, removed = np.flatnonzero(~is_removed), np.flatnonzero(is_removed)
            retained, removed = (
                RaggedArray(indices, np.searchsorted(indices, words.offsets))
                for indices in (retained, removed)
            )
            rows = removed.rows
            run_starts = find_run_starts(rows, removed.values - np.arange(len(rows)))
            starts = removed.values[run_starts] - words.offsets[rows[run_starts]]
            lengths = np.diff(run_starts, append=len(rows))
            removed_spans = pa.StructArray.from_arrays(
                [starts, lengths], ["start", "n_words"]
            )
            columns = {
                "doc_id": block["doc_id"],
                "text": words.join(retained),
                "n_words": np.diff(words.offsets),
                "n_removed": removed.lengths,
                "removed": RaggedArray(
                    removed_spans, np.searchsorted(run_starts, removed.offsets)
                ).to_arrow(),
            }
            yield pa.record_batch(columns)

    spans_type = "array<struct<start: long, n_words: long>>"
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, removed {spans_type}"
    )
    return texts_with_spans.mapInArrow(remove_spans, schema)


def _collect_entries_by_row(df: DataFrame, *fields: str) -> DataFrame:
    """Collect the distinct ``entries`` for each row key. There is at most one entry per word."""
    return df.groupBy(ROW_KEY).agg(collect_set(struct(*fields)).alias("entries"))


def _flatten_entries(block: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten the block's ``entries`` into parent row indices and one array per struct field."""
    entries = block["entries"]
    rows = np.repeat(
        np.arange(len(entries)), entries.value_lengths().fill_null(0).to_numpy()
    )
    return rows, [
        field.to_numpy(zero_copy_only=False) for field in entries.flatten().flatten()
    ]


def _prepend_row_keys(
    block: pa.RecordBatch | pa.Table, rows: np.ndarray, **columns: object
):
    """Select the row key columns for the given ``rows`` of ``block`` and append ``columns``."""
    result = block.select(ROW_KEY).take(rows)
    for name, values in columns.items():
        result = result.append_column(name, pa.array(values))
    return result
