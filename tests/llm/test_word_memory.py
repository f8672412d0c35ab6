"""Tests that the word cache avoids recomputation without changing results."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.word_memory import WordCache

WORDS = st.sampled_from([b"a", b"a\0", b"b" * 40, b"c" * 65]) | st.binary(
    min_size=1, max_size=20
)


def mirrored(word: bytes) -> bytes:
    return word[::-1] * (len(word) % 3)


def make_word_cache(capacity: int, cache_misses: list[bytes]):
    def compute_values(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(mirrored, words.to_pylist()), pa.binary())

    cache = WordCache(compute_values, capacity)
    return lambda words: cache(pa.array(words, pa.binary())).to_pylist()


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 6), st.lists(st.lists(WORDS, max_size=30), max_size=6))
def test_collisions_and_full_cache_do_not_change_results(capacity, blocks):
    lookup = make_word_cache(capacity, [])
    for words in blocks * 2:
        assert lookup(words) == list(map(mirrored, words))


def test_recomputes_only_long_words_and_words_beyond_capacity():
    cache_misses, long_word = [], b"x" * 65
    lookup = make_word_cache(2, cache_misses)
    for _ in range(2):
        lookup([long_word, b"one", b"two", b"three"])
    assert cache_misses == [long_word, b"one", b"two", b"three", long_word, b"three"]
