"""Label web pages by their visible text, with a classifier that is fitted to labelled documents.

The classifier is naive Bayes over a few *traits* of a text, each cut into steps. It has a fixed
number of weights and becomes one column expression, so only built-in functions are used.

A page without ``html`` was not fetched and gets no label. Long pages are read whole. A null text
counts as empty. A tie counts as good, and so does every page unless both labels occur.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    sqrt,
    when,
)

from tallyhouse.llm.frames import text_or_empty, split_words
from tallyhouse.operators.reshaping import compute_once

NUM_BINS = 32

# Each trait is a share, whose steps grow finer towards 0.
FEATURE_EXPRESSIONS = (
    "1 / (size(words) + 1)",
    "size(words) / (length(text) + 1)",
    "sqrt(size(words)) / (size(array_distinct(words)) + 1)",
    "regexp_count(text, '[A-Z]') / (length(text) + 1)",
    "regexp_count(text, '[0-9]') / (length(text) + 1)",
    "regexp_count(text, '[#*$%&|<>!]') / (length(text) + 1)",
)

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class TextClassifier:
    """The log odds of a good text, and what each step of each trait adds to them."""

    prior: float
    weights: list[list[float]]

    def classify(self, texts: DataFrame) -> DataFrame:
        """Replace the column ``text`` by ``good``. No other column may be called ``words``."""
        terms = (
            get(lit(weights), step)
            for weights, step in zip(self.weights, _bin_features())
        )
        good = when(isnotnull("text"), sum(terms, lit(self.prior)) >= 0)
        return _with_words(texts).withColumn("good", good).drop("text", "words")


def fit_classifier(examples: DataFrame) -> TextClassifier:
    """Fit to rows with a ``text`` and a boolean ``good``. Only the counts per step are fetched."""
    texts = examples.dropna(subset="good").select("good", text_or_empty().alias("text"))
    steps = _with_words(texts).select("good", posexplode(array(*_bin_features())))
    counts = Counter(
        {row[:3]: row[3] for row in steps.groupBy(steps.columns).count().collect()}
    )
    n_good, n_bad = (
        sum(counts[good, 0, step] for step in range(NUM_BINS)) for good in (True, False)
    )
    if not (n_good and n_bad):
        return TextClassifier(0.0, [])

    def weight(trait: int, step: int) -> float:
        """Both shares get the same addition, so a step that nobody has seen weighs nothing."""
        extra = 1 / (n_good + n_bad)
        in_good = counts[True, trait, step] / n_good
        in_bad = counts[False, trait, step] / n_bad
        return math.log((in_good + extra) / (in_bad + extra))

    weights = [
        [weight(trait, step) for step in range(NUM_BINS)]
        for trait in range(len(FEATURE_EXPRESSIONS))
    ]
    return TextClassifier(math.log(n_good / n_bad), weights)


def label_pages(pages: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Each page's ``url``, and whether the visible text of its ``html`` is ``good``."""
    visible = regexp_replace(
        regexp_replace("html", _MARKUP_PATTERN, " "), r"\s{2,}", " "
    )
    return classifier.classify(
        compute_once(pages.select("url", "html"), text=visible).drop("html")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return compute_once(texts, words=split_words(col("text")))


def _bin_features() -> list[Column]:
    return [
        least((NUM_BINS * sqrt(expr(sql))).cast("int"), lit(NUM_BINS - 1))
        for sql in FEATURE_EXPRESSIONS
    ]
