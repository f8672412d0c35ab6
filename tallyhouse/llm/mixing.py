"""Mix sources according to target weights, with a cap on the number of epochs per source.

*Water-filling* allocates a word budget across the sources by weight. A source whose allocation
would exceed ``max_epochs`` times its size is clamped to that cap, and the excess is redistributed
until all targets are feasible. Each document is then included once per full epoch of its source.
For the remaining fractional epoch, documents are sampled in seeded order while they fit, followed
by the one closest in size to the remaining budget. Documents are never truncated.

Null is treated as a regular source. A source without a positive weight gets no budget. Documents
with no words, including null texts, have size 0 and are never sampled. Long texts count in full.
Rows with the same source, id and text are adjacent in the seeded order and are sampled individually
like any other rows. Other columns pass through, regardless of name. Empty input produces no rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    carry,
    join_null_safe,
    checkpoint_to_storage,
    text_or_empty,
    split_words,
)
from tallyhouse.operators.ordered import SortedGroups, add_sequential_ids, row_number
from tallyhouse.operators.reshaping import compute_once

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""

# Sampling hashes are split into 2**12 range buckets, so only one bucket per source needs sorting.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights, budget and sampling settings for a mix."""

    weights: WeightFunction
    budget: float = 1.0
    """The size of the mix, as a multiple of the total corpus size."""
    max_epochs: int = 4
    seed: int = 0


def weights_by_name(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), weights[name]) for name in weights
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_sequential_ids(
            sources, [col("source").asc_nulls_last()], "place", after=-1
        )
        weight_index = (col("place") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit(list(weights)), weight_index)
        ).drop("place")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, the word counts ``size``, ``source_size``, ``target`` and ``taken``,
    then ``source`` and the number of ``copies``. ``target`` applies to the row's whole source.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    planned = _with_copy_counts(doc_sizes, doc_sizes, config, lit(0))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    wrapped_rows = carry(docs, "source", "text", _sampling_hash(config.seed))
    sized_rows = compute_once(wrapped_rows, size=_size()).drop("text")
    row_hash = xxhash64(col("row").cast("string"))
    planned = _with_copy_counts(
        sized_rows, _compute_doc_sizes(docs, config), config, row_hash
    )
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return planned.select("row", repeats).select("row.*")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    Each water-filling iteration raises the words per unit of weight and collects only four
    aggregates to the driver.
    """
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (size * max_epochs).cast("double")
    words_per_weight, prev_n_clamped = 0.0, None
    while True:
        is_clamped = weight * words_per_weight > cap
        total_words, clamped_words, unclamped_weight, n_clamped = sources.agg(
            F.sum(size),
            F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, weight)),
            count_if(is_clamped),
        ).first()
        if not unclamped_weight or n_clamped == prev_n_clamped:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight, (budget * total_words - clamped_words) / unclamped_weight
        )
        prev_n_clamped = n_clamped


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and fractional epoch sampling plan."""
    sources = checkpoint_to_storage(
        config.weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
    )
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    sources = allocate_targets(sources, config.budget, config.max_epochs).withColumn(
        "epochs", epochs
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    candidates = doc_sizes.where("size > 0").select("source", "size", "draw")
    fractional_plans = _plan_fractional_epoch(
        candidates, sources.select("source", remaining_budget.alias("room"))
    )
    return checkpoint_to_storage(_join_on_source(sources, fractional_plans, "left"))


def _plan_fractional_epoch(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's sampling cutoff and the document that best fills the remaining budget.

    ``stop`` is the first sampling hash that overflows the budget (``room``), and ``filler`` is the
    hash of the best-fitting document. Duplicate rows share a hash, so ``spare`` is the number of
    rows at the cutoff that still fit.
    """
    bucketed = candidates.withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    cutoff_buckets = _find_first_overflow(
        _join_on_source(_sum_sizes(bucketed, "bucket"), budgets), "bucket"
    )
    cutoff_bucket_rows = join_null_safe(
        bucketed, cutoff_buckets, ["source", "bucket"], "inner"
    )
    first_overflows = _find_first_overflow(
        _sum_sizes(cutoff_bucket_rows, "draw", "size", "room"), "draw"
    )
    n_fitting = floor(col("room") / col("size"))
    remaining_budget = col("room") % col("size")
    cutoffs = first_overflows.select("source", "draw", n_fitting, remaining_budget)
    cutoffs = checkpoint_to_storage(cutoffs.toDF("source", "stop", "spare", "room"))
    filler_candidates = _join_on_source(candidates, cutoffs).where(
        "draw >= stop AND size < 2 * room"
    )
    best_fit = min_by("draw", struct(F.abs(col("size") - col("room")), "draw"))
    return _join_on_source(
        cutoffs,
        filler_candidates.groupBy("source").agg(best_fit.alias("filler")),
        "left",
    )


def _sum_sizes(candidates: DataFrame, *keys: str) -> DataFrame:
    return candidates.groupBy("source", *keys).agg(F.sum("size").alias("total"))


def _find_first_overflow(totals: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row by ``order_col`` whose running total exceeds ``room``.

    In the result, ``room`` is the budget remaining before that row.
    """
    preceding_total = F.sum("total").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("total")
    remaining_budgets = totals.withColumn("room", col("room") - preceding_total)
    return remaining_budgets.where("room >= 0 AND room < total").drop("total")


def _with_copy_counts(
    rows: DataFrame, doc_sizes: DataFrame, config: MixConfig, tie_breaker: Column
) -> DataFrame:
    """Add a ``copies`` column with the number of times each row appears in the mix.

    Among rows that share a cutoff or filler hash, ``quota`` rows get an extra copy. Row numbers
    are computed only if a group exceeds its quota.
    """
    source_plans = _plan_sources(doc_sizes, config)

    def with_quota(sized_rows: DataFrame) -> DataFrame:
        quota = expr("if(draw = stop, spare, 0) + if(draw = filler, 1, 0)")
        return _join_on_source(sized_rows, source_plans, "left").withColumns(
            {"quota": quota, "nth": lit(1)}
        )

    planned = with_quota(rows)
    group_counts = (
        with_quota(doc_sizes)
        .where("quota > 0")
        .groupBy("source", "draw", "quota")
        .count()
    )
    if not group_counts.where("count > quota").isEmpty():
        order_cols = {
            "tie_break": tie_breaker,
            "arrival": monotonically_increasing_id(),
        }
        tied_rows = planned.where("quota > 0").drop("nth").withColumns(order_cols)
        tied_rows = tied_rows.withColumn("group", xxhash64("source", "draw"))
        numbered = (
            SortedGroups.of(tied_rows, ["group"], list(order_cols))
            .scan(nth=row_number())
            .rows
        )
        planned = planned.where("quota = 0").union(numbered.select(planned.columns))
    copies = expr("if(size > 0, epochs + if(draw < stop OR nth <= quota, 1, 0), 0)")
    return planned.withColumn("copies", copies)


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return checkpoint_to_storage(
        docs.select(
            "doc_id", "source", _size().alias("size"), _sampling_hash(config.seed)
        )
    )


def _join_on_source(
    rows: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_null_safe(rows, per_source, ["source"], how)


def _size() -> Column:
    return F.size(split_words(text_or_empty())).cast("long")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")
