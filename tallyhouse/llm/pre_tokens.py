"""Vectorized pre-tokenization of text batches for byte-level BPE.

Token boundaries match ``PATTERN``. They depend on the class of each character and its
neighbours, so array operations can find them much faster than a regular expression.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import RaggedArray, to_binary_array, to_bytes_and_offsets

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_CLASSES = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}


def build_character_classes(match_chars: Callable[[str, str], str]) -> bytes:
    """Build a lookup table from code point to character class.

    Regex engines support different Unicode versions, so matching is delegated to the target engine:
    ``match_chars(pattern, text)`` must return the characters of ``text`` in the class ``pattern``.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    classes = np.full(0x110000, _OTHER, np.uint8)
    for class_id, pattern in _CLASSES.items():
        classes[_code_points(match_chars(pattern, all_chars))] = class_id
    return classes.tobytes()


def split(texts: pa.Array, classes: bytes) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct pre-tokens as bytes, and each text as indices into that dictionary."""
    data, offsets = to_bytes_and_offsets(texts)
    boundaries = np.flatnonzero(_find_boundaries(data, offsets, classes))
    tokens = to_binary_array(data, boundaries).dictionary_encode()
    return tokens.dictionary, RaggedArray(
        tokens.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def _find_boundaries(data: bytes, offsets: np.ndarray, classes: bytes) -> np.ndarray:
    """Return a boolean mask marking the first byte of each pre-token and the end of the data."""
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = _classify_bytes(data, classes)
    is_space = byte_classes == _SPACE
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    # A run of one character class forms a pre-token, including an optional leading space.
    is_boundary[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
        byte_values[:-1] != ord(" ")
    )
    # Split before the last character of a whitespace run, unless the run ends the text.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= is_last_space & (byte_values[:-1] < 0x80)
    multibyte = np.flatnonzero(is_last_space & (byte_values[:-1] >= 0x80))
    is_boundary[
        np.where(byte_values[multibyte - 1] >= 0xC0, multibyte - 1, multibyte - 2)
    ] = True
    apostrophes = np.flatnonzero((byte_values == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[byte_values[matches + i] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _classify_bytes(data: bytes, classes: bytes) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(bytearray(data).translate(classes[:256]), np.uint8)
    multibyte = np.flatnonzero(byte_values >= 0x80)
    code_points = _code_points(
        byte_values[multibyte].tobytes().decode(errors="surrogateescape")
    )
    # A byte that is not valid UTF-8 decodes to a surrogate.
    widths = np.where(
        code_points >> 11 == 0xD800 >> 11,
        1,
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    byte_classes[multibyte] = np.repeat(
        np.frombuffer(classes, np.uint8)[code_points], widths
    )
    return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
