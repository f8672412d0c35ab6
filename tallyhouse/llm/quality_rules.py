"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Two base rules always hold. Every other rule has a *signal* between 0 and 1 and rejects what lies
above a cutoff, which is chosen per stratum in the manner of Angelopoulos et al., "Learn then
Test" (2021). A third of the labelled documents propose sets of cutoffs. The other two thirds are
the holdout on which an exact binomial test certifies them. With the stated confidence, no stratum
loses more than ``max_false_rejection`` of the good documents that pass the base rules, provided
that the labels are a random sample. Only built-in functions are used.

A null text has no words and fails the base rules. Null is a stratum like any other. A stratum
with too few labels to certify anything gets no cutoffs. Null labels are ignored, and a document
is good if any of its labels says so. Repeated rows are judged alike and count as one label.
Of sets of cutoffs that tie, the one with the fewest rules wins, and then the first by name. Long
texts count whole. Other columns are not read, whatever their names. An empty table gives no rows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    expr,
    get,
    lead,
    least,
    length,
    lit,
    log,
    ltrim,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    WORD_PATTERN,
    join_null_safe,
    let,
    checkpoint_to_storage,
    text_or_empty,
)
from tallyhouse.operators.reshaping import compute_once

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]+"

SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

# White space that is anything but one space.
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Captures the window that starts at a word, and moves on by one word.
_NEXT_WINDOW_PATTERN = rf"\G(?=({'[^ ]+ ' * REPEAT_WINDOW}))[^ ]+ "

_GRID_SIZE = 1000
# How many bad documents a proposed cutoff must catch for each good one that it costs.
_PENALTIES = (2, 16, 128)


@dataclass(frozen=True)
class CalibrationGuarantee:
    """What the chosen cutoffs promise, for all strata at once."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def compute_quality_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Per row: ``doc_id``, the counts that rules read, ``base_failed`` and the ``stratum``.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words
    that lie in a window of ``REPEAT_WINDOW`` words which occurs more than once.
    """
    texts = docs.select(
        "doc_id", col(stratum).alias("stratum"), text_or_empty().alias("text")
    )
    text = col("text")
    spaced = col("spaced")
    lines = col("lines")
    split = compute_once(
        texts,
        spaced=ltrim(
            regexp_replace(concat(text, lit(" ")), _IRREGULAR_SPACE_PATTERN, " ")
        ),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    word_chars = length(replace(spaced, lit(" ")))
    counts = {
        "n_words": length(spaced) - word_chars,
        "word_chars": word_chars,
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(spaced),
        "n_lines": size(lines),
    }
    counted = split.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationGuarantee = CalibrationGuarantee(),
    signals: Mapping[str, str] = SIGNALS,
) -> DataFrame:
    """The certified ``cutoffs`` of each ``stratum``, with their record on the holdout.

    ``labels`` has a ``doc_id`` and a ``quality``, which is 1 for good documents. At each price,
    rules are added one by one, so the rejected sets are nested and are tested as a fixed
    sequence. Bonferroni's correction covers the prices and strata. Of all certified sets, the
    one is chosen that rejects the most bad documents net of good ones.
    """
    verdicts = (
        labels.groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
        .dropna()
    )
    held_out = (pmod(xxhash64("doc_id"), lit(3)) > 0).alias("held_out")
    labelled = measured.where(~col("base_failed")).join(verdicts, "doc_id").distinct()
    labelled = checkpoint_to_storage(
        labelled.select("stratum", "good", held_out, _signal_map(signals))
    )
    sequences = len(_PENALTIES) * max(labelled.select("stratum").distinct().count(), 1)

    proposals = _propose_cutoffs(labelled.where("NOT held_out")).hint("rebalance")
    good = col("good")
    rejected = size(_failed_rules(col("signals"))) > 0
    trials = (
        join_null_safe(labelled.where("held_out"), proposals, ["stratum"], "inner")
        .groupBy("stratum", "cutoffs")
        .agg(
            count_if(good).alias("n_good"),
            count_if(good & rejected).alias("good_rejected"),
            count_if(~good & rejected).alias("bad_rejected"),
        )
    )
    p_value = binomial_cdf(
        col("good_rejected"), col("n_good"), guarantee.max_false_rejection
    )
    level = (1 - guarantee.confidence) / sequences
    certified = compute_once(trials, p_value=p_value).where(col("p_value") <= level)
    net_loss = col("good_rejected") - col("bad_rejected")
    best_first = Window.partitionBy("stratum").orderBy(
        net_loss, size("cutoffs"), "cutoffs"
    )
    ranked = certified.withColumn("place", row_number().over(best_first))
    return ranked.where("place = 1").drop("place")


def apply_cutoffs(
    measured: DataFrame, calibration: DataFrame, signals: Mapping[str, str] = SIGNALS
) -> DataFrame:
    """Add the ``broken_rules`` of each measured row, and whether it is ``kept``."""
    cutoffs = calibration.select("stratum", "cutoffs").hint("rebalance")
    broken = coalesce(
        _failed_rules(_signal_map(signals)), array().cast("array<string>")
    )
    judged = join_null_safe(measured, cutoffs, ["stratum"], "left")
    kept = ~col("base_failed") & (size("broken_rules") == 0)
    return (
        judged.withColumn("broken_rules", broken)
        .withColumn("kept", kept)
        .drop("cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    guarantee: CalibrationGuarantee = CalibrationGuarantee(),
) -> DataFrame:
    """Measure ``docs`` once, calibrate on the labelled ones and judge them all."""
    measured = checkpoint_to_storage(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(
        measured, checkpoint_to_storage(calibrate_cutoffs(measured, labels, guarantee))
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most ``successes``. Terms are kept as logarithms, lest they vanish."""

    def state(log_term: Column, earlier: Column) -> Column:
        return struct(log_term.alias("log_term"), earlier.alias("total"))

    def add_term(so_far: Column, count: Column) -> Column:
        step = log((trials - count) / (count + 1)) + math.log(rate / (1 - rate))
        return state(
            so_far["log_term"] + step, so_far["total"] + exp(so_far["log_term"])
        )

    counts = sequence(lit(0).cast("long"), successes)
    return aggregate(counts, state(trials * math.log1p(-rate), lit(0.0)), add_term)[
        "total"
    ]


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Per stratum and price, the best cutoff of the best rule, of the best two rules, and so on."""
    histogram = (
        labelled.select("stratum", "good", explode("signals").alias("rule", "signal"))
        .dropna(subset="signal")
        .groupBy("stratum", "rule", ceil(col("signal") * _GRID_SIZE).alias("step"))
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    downwards = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    # Halfway to the next lower signal seen, which leaves a margin on both sides.
    cutoff = (col("step") - 1 + lead("step").over(downwards)) / (2 * _GRID_SIZE)
    rejected = {name: F.sum(name).over(downwards) for name in ("good", "bad")}
    loss = (col("price") * col("good") - col("bad")).alias("loss")
    best_cutoffs = (
        histogram.withColumns({"cutoff": cutoff, **rejected})
        .dropna(subset="cutoff")
        .withColumn("price", explode(lit(list(_PENALTIES))))
        .groupBy("stratum", "price", "rule")
        .agg(
            F.min(struct(loss, "good", struct("rule", "cutoff").alias("limit"))).alias(
                "best"
            )
        )
        .where("best.loss < 0")
    )
    by_merit = sort_array(collect_list("best"))["limit"].alias("limits")
    prefixes = transform("limits", lambda _, place: F.slice("limits", 1, place + 1))
    sequences = best_cutoffs.groupBy("stratum", "price").agg(by_merit)
    return sequences.select("stratum", explode(prefixes).alias("cutoffs")).distinct()


def _signal_map(signals: Mapping[str, str]) -> Column:
    values = [expr(signal).cast("double") for signal in signals.values()]
    return map_from_arrays(lit(list(signals)), array(*values)).alias("signals")


def _failed_rules(values: Column) -> Column:
    return F.filter("cutoffs", lambda limit: values[limit["rule"]] > limit["cutoff"])[
        "rule"
    ]


def _count_repeated_words(spaced: Column) -> Column:
    """``spaced`` has one space after each word. Its windows are sorted only if some are equal."""

    def count(windows: Column) -> Column:
        placed = transform(
            windows, lambda text, at: struct(text.alias("text"), at.alias("at"))
        )
        starts = sort_array(let(sort_array(placed), with_twin)["at"])
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(let(starts, covered))

    def with_twin(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["text"].isin(
                *(get(ordered, place + side)["text"] for side in (-1, 1))
            )

        return F.filter(ordered, has_twin)

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, until_next), lit(0), lambda sum_, n: sum_ + n
        )

    return let(regexp_extract_all(spaced, lit(_NEXT_WINDOW_PATTERN), 1), count)
