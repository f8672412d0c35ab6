"""Column expressions for whitespace normalization and name parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    contains,
    get,
    lit,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_if_padded(text: Column) -> Column:
    """Apply ``strip`` with a fast path, for stored values that are rarely padded.

    Trimming scans the whole string. Checking the first and last bytes is several times faster.
    """
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_unpadded = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_unpadded, text).otherwise(strip(text))


def single_spaced(text: Column | str) -> Column:
    """Trim ``text`` and collapse each run of whitespace into a single space."""
    return regexp_replace(strip(text), f"[{WHITESPACE}]+", " ")


def has_multiple_words(name: Column | str) -> Column:
    """Check whether a single-spaced name can be split into a first and a last name."""
    return contains(name, lit(" "))


def first_word(name: Column | str) -> Column:
    """Return the first word of a single-spaced name."""
    return substring_index(name, " ", 1)


def later_words(name: Column | str) -> Column:
    """Return the text after the first word of a single-spaced name, or null if there is none."""
    return get(split(name, " ", 2), 1)


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, without normalizing either."""
    return concat(first, lit(" "), last)


def replace_with_spaces(text: Column | str, characters: str) -> Column:
    """Replace each of ``characters`` with one space."""
    return translate(text, characters, " " * len(characters))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
