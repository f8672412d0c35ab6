"""Clean and classify SQL stored in string columns, without executing it."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, when

from tallyhouse.functions.text import strip

CODE_FENCE = "```"

# Statements that change data or schema.
WRITE_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "MERGE",
    "CREATE",
    "DROP",
    "ALTER",
    "TRUNCATE",
)

# Comments and quoted spans. Unterminated ones extend to the end of the string.
_COMMENT_OR_QUOTED_PATTERN = (
    r"""(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'[^']*'?|"[^"]*"?|`[^`]*`?"""
)

# All keywords that can start a query in Spark's grammar.
_QUERY_START_PATTERN = "SELECT|WITH|FROM|VALUES|TABLE|MAP|REDUCE"
# Functions and keywords that depend on the current time, session state or randomness.
_NONDETERMINISTIC_PATTERN = (
    r"now|today|yesterday|tomorrow|curdate|current_\w+|localtimestamp|unix_timestamp|"
    r"user|session_user|rand|randn|random|randstr|uniform|uuid|shuffle|tablesample"
)


def is_fenced(reply: Column) -> Column:
    """Return whether a model reply starts with a Markdown code fence, or false if it is null."""
    return coalesce(strip(reply).startswith(CODE_FENCE), lit(False))


def unfence(reply: Column) -> Column:
    """Strip outer whitespace and any enclosing code fence and its ``sql`` tag from a reply."""
    trimmed = strip(reply)
    fence_body = strip(btrim(trimmed, lit("`")))
    untagged = strip(regexp_replace(fence_body, r"(?i)\Asql", ""))
    return when(is_fenced(reply), untagged).otherwise(trimmed)


def extract_sql(text: Column, from_model: Column) -> Column:
    """Return the SQL to run, stripping code fences from model replies and leaving user SQL as is."""
    return when(from_model, unfence(text)).otherwise(text)


def precheck_rejection_reason(sql: Column) -> Column:
    """Return a rejection reason if the SQL is blank or clearly does not start as a query.

    A null result defers validation to the parser.
    """
    has_invalid_start = sql.rlike(rf"(?iu)\A\s*+(?!{_QUERY_START_PATTERN})[a-z`]")
    return when(sql.isNull() | (strip(sql) == ""), "There is no SQL text.").when(
        has_invalid_start, "Not a single read-only query: it does not begin as one."
    )


def may_be_nondeterministic(sql: Column) -> Column:
    """Return whether the SQL mentions anything that could vary its result on unchanged tables."""
    return sql.rlike(rf"(?i)\b(?:{_NONDETERMINISTIC_PATTERN})\b")


def verdict(sql: Column) -> Column:
    """Classify SQL lexically as ``empty``, ``several``, ``writes``, ``query`` or ``other``.

    Comments and quoted spans are ignored, and syntax is not validated.
    """
    code = regexp_replace(sql, _COMMENT_OR_QUOTED_PATTERN, " ")
    return (
        when(code.isNull() | ~code.rlike(r"\w"), "empty")
        .when(code.rlike(r"\A[^;]*+;\W*+\w"), "several")
        .when(code.rlike(rf"(?i)(?<!\w)(?:{'|'.join(WRITE_KEYWORDS)})(?!\w)"), "writes")
        .when(code.rlike(r"(?i)\A\W*+(?:SELECT|WITH)(?!\w)"), "query")
        .otherwise("other")
    )
