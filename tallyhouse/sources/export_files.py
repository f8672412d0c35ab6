"""Read and write raw exports: UTF-8 text files with a header and one tab-separated record per line.

Fields are not quoted. Lines are trimmed before splitting, so an empty leading field shifts the
others left and empty trailing fields are dropped, which rules out Spark's CSV reader. The last six
fields are parallel ``;``-separated lists with one entry per purchase.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from tallyhouse.functions.text import strip_if_padded
from tallyhouse.operators.ordered import row_in_partition
from tallyhouse.operators.reshaping import compute_once
from tallyhouse.sources.database import open_database
from tallyhouse.sources.export_names import ExportFolder, original_name
from tallyhouse.sources.schema import EXPORT_LINES
from tallyhouse.sources.storage import glob_names, materialize

FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = ";"

# Record fields, in positional order.
CUSTOMER_FIELDS = ("name", "address", "city", "country", "region")
LIST_FIELDS = (
    "products",
    "categories",
    "descriptions",
    "prices",
    "quantities",
    "dates",
)
FIELDS = CUSTOMER_FIELDS + LIST_FIELDS

RECORD_ORDER = ("file_name", "line_no")
EXPORT_ORDER = (*RECORD_ORDER, "item_no")

# Covers about 130 TB of input. Up to this limit, line numbering never shuffles the text.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_COLUMNS = ["file_path", "split_start"]
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.txt|_SUCCESS|_temporary")


def read_records(spark: SparkSession, export_folder: str) -> DataFrame:
    """Parse a folder of export files into one row per record, with its file and line number.

    The text is scanned once. Later steps read only the fields they need from a columnar copy.
    """
    return parse_text_records(ExportFolder(spark, export_folder).read_all())


def read_lines(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read raw lines from a folder of export files, using the ``export_lines`` schema."""
    return _add_line_numbers(
        _with_split_metadata(ExportFolder(spark, export_folder).read_all())
    )


def read_landed_records(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Read the ``export_lines`` table in ``folder`` and parse it with ``parse_records``."""
    return parse_records(open_database(spark, folder)[EXPORT_LINES], *keep)


def parse_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse numbered lines, dropping headers and passing through the ``keep`` columns."""
    return _split_fields(lines.where(col("line_no") > 1), [*RECORD_ORDER, *keep])


def parse_text_records(text: DataFrame) -> DataFrame:
    """Parse and number the lines of complete files read directly from Spark's text source."""
    parsed = _split_fields(_with_split_metadata(text), _SPLIT_COLUMNS)
    return _add_line_numbers(parsed).where(col("line_no") > 1)


def write_export_files(lines: DataFrame, export_folder: str) -> None:
    """Overwrite ``export_folder`` with one file per partition of ``line_text``, each with a header.

    Raises ValueError if the folder holds anything but a previous export, as Spark would delete it.
    """
    for name in glob_names(lines.sparkSession, export_folder):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise ValueError(
                f"{export_folder} holds {name}, which is not part of an export."
            )
    header = FIELD_SEPARATOR.join(FIELDS)
    header_prefix = when(row_in_partition() == 0, header + "\n").otherwise("")
    # Spark writes a file for the first partition even if it is empty, so make it header-only.
    header_df = lines.sparkSession.range(1, numPartitions=1).select(lit(header))
    (
        header_df.union(lines.select(concat(header_prefix, "line_text")))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .text(export_folder, compression="none", lineSep="\n")
    )


def _with_split_metadata(text: DataFrame) -> DataFrame:
    """Add the source file path and input split offset to each line."""
    return text.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _split_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    fields = split(strip_if_padded(col("line_text")), FIELD_SEPARATOR)
    return compute_once(lines, fields=fields).select(
        *keep,
        size("fields").cast("bigint").alias("field_count"),
        *(
            strip_if_padded(get("fields", i)).alias(name)
            for i, name in enumerate(FIELDS)
        ),
    )


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Replace ``split_start`` with ``line_no`` without moving a whole file into one task.

    Each input split is read sequentially, so an increasing id orders the lines within it.
    The offset from that id to the line number is computed from one summary row per split.
    """
    indexed = materialize(df.withColumn("counter", monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = materialize(
        indexed.groupBy(_SPLIT_COLUMNS)
        .agg(count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .withColumn("file_name", original_name(col("file_path")))
        .withColumn("shift", cumulative_lines - col("last_counter"))
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    return indexed.join(offsets, _SPLIT_COLUMNS).select(
        "file_name",
        (col("counter") + col("shift")).alias("line_no"),
        *(column for column in df.columns if column not in _SPLIT_COLUMNS),
    )
