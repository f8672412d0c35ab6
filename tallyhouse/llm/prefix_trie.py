"""Build a trie of shared conversation prefixes and compute the savings from prefix caching.

A *node* is a distinct prefix of turns, and its *members* are the conversations with that prefix.
It is keyed by its depth and its *owner*, the member with the smallest id.

Conversations are split into blocks of a fixed number of turns, and a block's digest covers all
turns up to its end. Conversations are first grouped by these digests. Sibling blocks diverge
mid-block only if they start with the same turn, so only those are exploded into individual turns.
Every other block is a chain of nodes with the same members and is kept as a single *segment*.

Subtree totals are computed without traversing the trie. Each conversation owns a suffix of its
path and reuses the rest. A subtree's savings are what its members reuse at or below its root, and
its leaves are those its members own. The number of shuffles is therefore independent of depth.

Turns are ordered by ``turn``, nulls first, with ties broken by the MD5 digest of their content.
Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are
compared by digest without truncation. Rows with a null ``conv_id`` are ignored, as are extra
columns, regardless of name. Empty input produces an empty trie.
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import Batches, iter_rows
from tallyhouse.llm.frames import (
    use_low_resource_conf,
    checkpoint_to_storage,
    checkpoint_and_clean_up,
    text_or_empty,
)
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.ordered import Scan, SortedGroups, row_number, running_total

BLOCK_TURNS = 4
NODE_KEY = ["conv_id", "depth"]

_HASH_COLUMNS = ("high", "low")
# Member ids are concatenated in chunks of at most 2**12 neighbouring ids.
_RUN_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """Result of ``build_trie``. Subtree metrics include the subtree's root."""

    nodes: DataFrame
    """One row per node: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` and ``n_children``,
    plus its subtree's leaf count (``n_leaves``) and code points saved by caching
    (``saved_tokens``). A node's last turn is turn number ``depth`` of ``conv_id``."""
    ends: DataFrame
    """One row per conversation (``member``): the ``conv_id`` and ``depth`` of its terminal node."""


def build_trie(
    turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> Trie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``members`` may list additional ``conv_id`` values, which have no turns and end at the root.
    ``block_turns`` affects performance only, not the result.
    """
    blocks = checkpoint_and_clean_up(
        turns.sparkSession, lambda: _build_blocks(turns, members, block_turns)
    )
    member_aggs = [F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")]
    links = checkpoint_to_storage(
        _link_segments(checkpoint_to_storage(_build_segments(blocks, member_aggs)))
    )
    conversations = checkpoint_to_storage(_summarize_conversations(blocks, links))

    subtree_aggs = [F.sum(name).alias(name) for name in ("n_leaves", "reused")]
    owner_agg = min_by("owner_reused", "conv_id").alias("owner_reused")
    blocks_with_stats = blocks.join(conversations, "conv_id").withColumn(
        "owner_reused", col("reused")
    )
    segments = _build_segments(
        blocks_with_stats, [*member_aggs, *subtree_aggs, owner_agg]
    )
    nodes = _expand_to_nodes(
        segments.join(links.select("digest", "parent_conv_id", "n_children"), "digest")
    )

    terminal_digests = conversations.select(
        col("conv_id").alias("member"), col("end").alias("digest")
    )
    return Trie(
        nodes, terminal_digests.join(links, "digest").select("member", *NODE_KEY)
    )


def hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per terminal node from the sorted, comma-separated ids ending there.

    Chunks of ids are concatenated in parallel. Hashing is sequential, so a single task then
    streams each node's chunks in order, one at a time.
    """
    ids = concat_ws(",", sort_array(collect_list("member")).cast("array<string>"))
    chunks = ends.groupBy(*NODE_KEY, shiftright("member", _RUN_BITS).alias("run")).agg(
        ids
    )

    def hash_node(node_key: tuple, node_chunks) -> tuple:
        hasher = sha256(next(node_chunks)[-1].encode())
        for chunk in node_chunks:
            hasher.update(b"," + chunk[-1].encode())
        return *node_key, hasher.hexdigest()

    def hash_partition(batches: Batches) -> Batches:
        digests = (
            hash_node(*group) for group in groupby(iter_rows(batches), itemgetter(0, 1))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), [*NODE_KEY, "ends_sha256"]
            )

    sorted_chunks = chunks.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "run")
    return sorted_chunks.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )


def _build_blocks(
    turns: DataFrame, members: DataFrame | None, block_turns: int
) -> DataFrame:
    """Group each conversation's ``steps`` into blocks. The root is a one-step block at depth 0."""
    steps = checkpoint_to_storage(_build_steps(turns))
    block_idx = expr(f"(step.depth - 1) div {block_turns}")
    sorted_steps = sort_array(collect_list("step")).alias("steps")
    blocks = steps.groupBy("conv_id", block_idx).agg(sorted_steps)
    ids = steps.where("step.depth = 1").select("conv_id")
    if members is not None:
        ids = ids.union(members.select(col("conv_id").cast("long")).dropna()).distinct()
    zero = lit(0).cast("long")
    root = array(
        _step_struct(
            zero,
            zero,
            zero,
            [zero] * len(_HASH_COLUMNS),
            [zero - 1] * len(_HASH_COLUMNS),
        )
    )
    all_blocks = blocks.select("conv_id", "steps").union(ids.select("conv_id", root))
    return all_blocks.withColumn("n_convs", lit(1))


def _build_steps(turns: DataFrame) -> DataFrame:
    """Convert each turn to a ``step`` struct, distributing long conversations across tasks.

    A prefix's digest is the XOR of the 128-bit hashes of its turns, each hashed with its depth.
    """
    role = coalesce("role", lit(""))
    contents = turns.where(isnotnull("conv_id")).select(
        col("conv_id").cast("long"),
        "turn",
        unhex(md5(concat_ws(":", length(role), role, text_or_empty()))).alias(
            "content"
        ),
        length(text_or_empty()).cast("long").alias("chars"),
        monotonically_increasing_id().alias("row"),
    )
    turn_hashes = [xxhash64(lit(name), "depth", "content") for name in _HASH_COLUMNS]
    with use_low_resource_conf(turns.sparkSession):
        sorted_turns = SortedGroups.of(
            contents, ["conv_id"], ["turn", "content", "row"]
        )
    numbered = sorted_turns.scan(
        depth=row_number(), through=running_total(col("chars"))
    )
    hashed = numbered.scan(
        **{name: _running_xor(value) for name, value in zip(_HASH_COLUMNS, turn_hashes)}
    ).rows
    digest = list(map(col, _HASH_COLUMNS))
    parent = [
        prefix_hash.bitwiseXOR(turn_hash)
        for prefix_hash, turn_hash in zip(digest, turn_hashes)
    ]
    end_offset = col("through")
    step = _step_struct(
        col("depth"), end_offset - col("chars"), end_offset, digest, parent
    )
    return hashed.select("conv_id", step.alias("step"))


def _step_struct(
    depth: Column,
    start_offset: Column,
    end_offset: Column,
    digest: list[Column],
    parent: list[Column],
) -> Column:
    """Build the struct for one node on a conversation's path. Offsets are in code points."""

    def hash_struct(values: list[Column]) -> Column:
        return struct(
            *(value.alias(name) for name, value in zip(_HASH_COLUMNS, values))
        )

    fields = [depth, start_offset, end_offset, hash_struct(digest), hash_struct(parent)]
    names = ["depth", "before", "through", "digest", "parent"]
    return struct(*(field.alias(name) for field, name in zip(fields, names)))


def _running_xor(value: Column) -> Scan:
    def cumulative_xor(values: Column, window: WindowSpec, offset: int) -> Column:
        return bit_xor(values).over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )

    return Scan(
        summary=bit_xor(value),
        carry=lambda summary, slice_window: cumulative_xor(summary, slice_window, -1),
        finish=lambda carry, row_window: cumulative_xor(
            value, row_window, 0
        ).bitwiseXOR(zeroifnull(carry)),
    )


def _build_segments(blocks: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    """Build chains of ``steps`` with the same members, keyed by the last step's ``digest``.

    ``agg_exprs`` aggregate the members. They are applied twice, so each must be aliased to its
    input column's name.
    """

    def aggregate_by_steps(df: DataFrame, steps: Column) -> DataFrame:
        digest = element_at(steps, -1)["digest"].alias("digest")
        return df.groupBy(digest, steps.alias("steps")).agg(*agg_exprs)

    grouped = checkpoint_to_storage(
        aggregate_by_steps(blocks, col("steps")).withColumn(
            "opening", expr("steps[0].digest")
        )
    )
    branches = (
        grouped.groupBy("opening")
        .agg(count("*").alias("siblings"))
        .where("siblings > 1")
    )
    non_diverging = join_lookup(grouped, branches, "opening", "left_anti").drop(
        "opening"
    )
    diverging = join_lookup(grouped, branches, "opening", "left_semi")
    exploded = diverging.withColumn("step", explode("steps"))
    return non_diverging.unionByName(aggregate_by_steps(exploded, array("step")))


def _link_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's owner, last ``depth``, ``chars``, ``parent_conv_id`` and ``n_children``."""
    first = col("steps")[0]
    last = element_at("steps", -1)
    summaries = segments.select(
        "digest",
        "conv_id",
        last["depth"].alias("depth"),
        (last["through"] - first["before"]).alias("chars"),
        first["parent"].alias("parent"),
    )
    owners = summaries.select("digest", "conv_id").toDF("parent", "parent_conv_id")
    child_counts = summaries.groupBy("parent").count().toDF("digest", "n_children")
    linked = summaries.join(child_counts, "digest", "left").join(
        owners, "parent", "left"
    )
    return linked.fillna({"n_children": 0}).drop("parent")


def _summarize_conversations(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Return each conversation's ``end`` digest, ``reused`` code points and owned leaf count."""
    last_steps = blocks.select("conv_id", element_at("steps", -1).alias("step"))
    terminal_steps = last_steps.groupBy("conv_id").agg(F.max("step").alias("last"))
    owner_stats = links.groupBy("conv_id").agg(
        F.sum("chars").alias("chars"),
        count_if(col("n_children") == 0).alias("n_leaves"),
    )
    return terminal_steps.join(owner_stats, "conv_id", "left").select(
        "conv_id",
        col("last.digest").alias("end"),
        (col("last.through") - zeroifnull("chars")).alias("reused"),
        zeroifnull("n_leaves").alias("n_leaves"),
    )


def _expand_to_nodes(segments: DataFrame) -> DataFrame:
    """Explode segments into nodes, which share an owner and, except for the last, have one child."""
    steps = segments.select("*", posexplode("steps").alias("place", "step"))
    is_first = col("place") == 0
    is_last = col("step.digest") == col("digest")
    parent = when(is_first, col("parent_conv_id")).otherwise(col("conv_id"))
    # All members except the owner reuse this node. Exclude ancestor savings from the subtree total.
    ancestor_savings = (col("n_convs") - 1) * col("step.before")
    return steps.select(
        "conv_id",
        "step.depth",
        parent.alias("parent_conv_id"),
        "n_convs",
        when(is_last, col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (col("reused") - col("owner_reused") - ancestor_savings).alias("saved_tokens"),
    )
