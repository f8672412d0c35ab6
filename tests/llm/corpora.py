"""Small synthetic test corpora, including deliberately noisy and edge-case texts."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_dataframe

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row digest key place kept keep_id size copies text_hash ids host verdict stratum count "
    "first part shard target weight draw score"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du é ñu ßa".split()
_LEXICON = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_LEXICON) + 1)]


def make_prose(seed: int, words: int = 80, words_per_line: int = 12) -> str:
    """Generate Zipf-distributed words, split into lines that end in a full stop."""
    sampled_words = random.Random(seed).choices(_LEXICON, _ZIPF_WEIGHTS, k=words)
    return "\n".join(
        " ".join(sampled_words[i : i + words_per_line]) + "."
        for i in range(0, words, words_per_line)
    )


def make_noisy_text(seed: int, words: int = 80) -> str:
    """Generate low-quality text with excess symbols, all caps or menu-style pipe separators."""
    clean_words = make_prose(seed, words).split()
    return [
        "### ".join(clean_words),
        "!! ".join(clean_words).upper(),
        " | ".join(clean_words),
    ][seed % 3]


def mutate_text(text: str, seed: int, edits: int) -> str:
    """Return ``text`` with random words replaced, deleted or duplicated."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[rng.choice(_LEXICON[:5])], [], [words[i]] * 2])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, make_prose(1)),
    (2, make_prose(1)),
    (3, make_prose(1).replace(" ", " \t ").replace("\n", "\r\n")),
    (4, make_prose(1).upper()),
    (5, None),
    (6, ""),
    (7, " \n\t\x0b\x0c\r"),
    (8, "one"),
    (9, "ONE  "),
    (10, "two words"),
    (11, "no\u00a0break\u2003spaces\x1cor\x85separators\u2028here, nul\x00too"),
    (
        12,
        "He'll say: 'it's 42\u00bd \u6f22\u5b57 \U0001f642\U0001f642'  \n\n <|endoftext|>  we've",
    ),
    (13, make_prose(13, words=30_000)),
    (14, mutate_text(make_prose(13, words=30_000), 14, edits=40)),
    (15, "x" * 20_000),
    (16, "again " * 5_000),
    (17, make_prose(17)),
    (17, make_prose(17)),
    (17, make_prose(18)),
    (None, make_prose(1)),
    (None, make_prose(19)),
    (None, make_prose(19)),
    (None, None),
    (-(2**63), make_prose(20)),
    (2**62, make_prose(20)),
]


def make_corpus(
    spark: SparkSession, values: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``.

    It has three partitions, and additional columns whose names conflict with the operators' own.
    """
    df = make_dataframe(
        spark,
        "doc_id long, text string" + (extra_schema and f", {extra_schema}"),
        values,
    )
    conflicting_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.repartition(3).withColumns(
        {**conflicting_columns, "a.b": create_map(lit(1), lit(2))}
    )


def make_label_table(spark: SparkSession, values: Iterable[Sequence]) -> DataFrame:
    return make_dataframe(spark, "doc_id long, quality int", values)


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
