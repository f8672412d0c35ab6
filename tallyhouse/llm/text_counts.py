"""Compute exact word and uppercase letter counts over full texts, for use in filters.

Counts are computed on Arrow buffers because a regular expression would allocate objects per word.
Words are split on ASCII whitespace and compared by value rather than by hash. Only A to Z count as
uppercase. Null text is treated as empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import iter_text_blocks

COUNT_FIELDS = ["n_words", "n_distinct_words", "n_capitals"]


def text_counts(text: Column) -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of ``text``."""
    return arrow_udf(_count_batch, ", ".join(f"{name} long" for name in COUNT_FIELDS))(
        text
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    blocks = iter_text_blocks([pa.record_batch({"text": texts.fill_null("")})])
    return pa.concat_arrays([_count_block(block["text"]) for block in blocks])


def _count_block(texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()[is_word]
    # Sorting only reorders words within each text, so ``rows`` stays aligned.
    is_first = np.diff(np.sort(rows << 32 | word_ids), prepend=-1) > 0
    word_counts = [
        np.bincount(indices, minlength=len(texts)) for indices in (rows, rows[is_first])
    ]
    uppercase_counts = pc.count_substring_regex(texts, "[A-Z]").cast(pa.int64())
    return pa.StructArray.from_arrays([*word_counts, uppercase_counts], COUNT_FIELDS)
