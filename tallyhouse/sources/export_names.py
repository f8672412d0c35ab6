"""Read the files of an export folder in place, regardless of their names.

Spark skips names that start with ``_`` or ``.`` or end in ``._COPYING_``, cannot open names with
a colon, and infers the compression codec from the extension. Affected files are read through an
*alias*: a safe name that a Hadoop mount table (ViewFs) maps to the original file. Tasks open and
split aliased files as usual, on any Hadoop-compatible file system, and no data is copied.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import glob_literal, list_names, resolve_raw_path

_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[][{}*?\\:]|\._COPYING_$")
_CHECKSUM_FILE_PATTERN = re.compile(r"\..+\.crc")
# Extensions that Spark decompresses, mapped to their magic bytes.
_COMPRESSION_SIGNATURES = {
    "bz2": b"BZh",
    "deflate": (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
    "gz": b"\x1f\x8b",
    "gzip": b"\x1f\x8b",
    "lz4": b"\x00",
    "snappy": b"\x00",
    "zst": b"\x28\xb5\x2f\xfd",
    "zstd": b"\x28\xb5\x2f\xfd",
}

_VIEWFS_PREFIX = "viewfs://tallyhouse-export-"
# An alias consists of a prefix, the percent-encoded name, and an extension matching the content.
_ALIAS_PATTERN = r"/file-(?<name>[^/]+)\.\w+$"
# Bypass checksums: Hadoop's default local file system cannot build the checksum path for some names.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "recursiveFileLookup": True,
}


@dataclass(frozen=True)
class ExportFile:
    """An export file's name, size, and detected compression format (as an extension)."""

    name: str
    size: int
    compression: str | None

    @property
    def needs_alias(self) -> bool:
        return (
            bool(_UNSAFE_NAME_PATTERN.search(self.name))
            or _compression_extension(self.name) != self.compression
        )


class ExportFolder:
    """Reader for the files directly under ``folder``. The driver only reads their first four bytes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._store, self._root = resolve_raw_path(spark, folder)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        if not self._store.isDirectory(self._root):
            raise FileNotFoundError(f"There is no folder {folder}.")

    def names(self) -> set[str]:
        """Return the names of all entries, including hidden ones."""
        return set(list_names(self._spark, self._folder))

    def files(
        self, names: Collection[str], all_names: Collection[str]
    ) -> list[ExportFile]:
        """Return file metadata for ``names``, skipping Spark's write markers and checksum files.

        ``all_names`` is the full listing. Raises on a subfolder, since its files would not be read.
        """
        written_by_spark = any(name.startswith("part-") for name in all_names)

        def get_file_metadata(name: str) -> ExportFile | None:
            if name == "_SUCCESS" and written_by_spark:
                return None
            status = self._store.getFileStatus(self._path(name))
            if status.isDirectory():
                return None if name == "_temporary" else self._refuse(name)
            if (
                _CHECKSUM_FILE_PATTERN.fullmatch(name)
                and self._first_bytes(name) == b"crc\x00"
            ):
                return None
            return ExportFile(name, status.getLen(), self._compression(name))

        return [
            file
            for file in run_concurrently(self._spark, get_file_metadata, sorted(names))
            if file
        ]

    def read(self, files: Sequence[ExportFile]) -> DataFrame:
        """Read ``files`` with Spark's text source, one row per line."""
        reader, mount_uri = self._spark.read.options(**_STRICT_READ_OPTIONS), None
        if any(file.needs_alias for file in files):
            mount_uri, options = self._mount()
            reader = reader.options(**options)
        paths = [
            (
                f"{mount_uri}/file-{quote(file.name, safe='')}.{file.compression or 'txt'}"
                if file.needs_alias
                else glob_literal(f"{self._folder}/{file.name}")
            )
            for file in files
        ]
        return reader.text(paths, lineSep="\n")

    def read_all(self) -> DataFrame:
        """Read the lines of all files. Only unsafe or compressed file names trigger per-file checks."""
        names = self.names()
        if any(
            _UNSAFE_NAME_PATTERN.search(name) or _compression_extension(name)
            for name in names
        ):
            return self.read(self.files(names, names))
        lines_df = self._spark.read.options(**_STRICT_READ_OPTIONS).text(
            glob_literal(self._folder), lineSep="\n"
        )
        if skipped_names := names.difference(
            unquote(f.rpartition("/")[2]) for f in lines_df.inputFiles()
        ):
            self._refuse(min(skipped_names))
        return lines_df

    def _mount(self) -> tuple[str, dict]:
        """Configure a ViewFs mount table with a single regex rule covering all files in the folder.

        The rule is set in the session config because Spark lowercases reader options.
        """
        target = self._store.resolvePath(self._root).toUri()
        uri = target.toString().rstrip("/").replace("$", "%24")
        mount_uri = _VIEWFS_PREFIX + sha256(uri.encode()).hexdigest()[:32]
        mount_table = mount_uri.removeprefix("viewfs://")
        self._spark.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.linkRegex.^{_ALIAS_PATTERN}",
            f"{uri}/$name",
        )
        return mount_uri, _NO_CHECKSUM_OPTIONS if target.getScheme() == "file" else {}

    def _compression(self, name: str) -> str | None:
        extension = _compression_extension(name)
        if extension and self._first_bytes(name).startswith(
            _COMPRESSION_SIGNATURES[extension]
        ):
            return extension
        return None

    def _first_bytes(self, name: str) -> bytes:
        stream = self._store.open(self._path(name))
        try:
            return bytes(stream.readNBytes(4))
        finally:
            stream.close()

    def _path(self, name: str):
        return self._new_path(f"{self._folder}/{name}")

    def _refuse(self, name: str) -> None:
        raise ValueError(f"{self._folder} holds {name}, which is not a readable file.")


def original_name(file_path: Column) -> Column:
    """Extract an export file's original name from its percent-encoded path or alias path."""
    name_from_alias = url_decode(
        url_decode(regexp_extract(file_path, _ALIAS_PATTERN, 1))
    )
    basename = replace(substring_index(file_path, "/", -1), lit("+"), lit("%2B"))
    return when(file_path.startswith(_VIEWFS_PREFIX), name_from_alias).otherwise(
        url_decode(basename)
    )


def _compression_extension(name: str) -> str | None:
    _, dot, extension = name.lower().rpartition(".")
    return extension if dot and extension in _COMPRESSION_SIGNATURES else None
