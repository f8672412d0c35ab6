"""Shared storage for intermediate results, and path handling on any Hadoop file system.

All data written to truncate lineage goes to the folder configured in
``spark.checkpoint.dir``, so results survive executor loss.
"""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For text-heavy tables, which are much larger with Spark's default codec.
TEXT_CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    if scope := _scope.get():
        return f"{scope}/{uuid.uuid4().hex}"
    folder = f"{shared_folder(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block on exit.

    Intended for long-running applications such as streams. Only this scope's folder is deleted.
    """
    folder = scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = resolve_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in shared storage and read them back, truncating lineage.

    Unlike a checkpoint, the copy is compressed and columnar, and gives Spark accurate size
    statistics for join planning. ``compression`` overrides the session's codec.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def output_folder(spark: SparkSession, target: str | None, *inputs: str) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a scratch folder.

    Raises if the target equals or contains one of ``inputs``, since overwriting it would destroy
    data that is still being read.
    """
    if target is None:
        return scratch_folder(spark)
    for source in inputs:
        if _qualify_path(spark, source).startswith(_qualify_path(spark, target)):
            raise ValueError(
                f"The target {target} holds the input {source}; choose another."
            )
    return target


def is_same_folder(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths refer to the same folder once fully qualified."""
    return _qualify_path(spark, left) == _qualify_path(spark, right)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to ``folder`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)


def create_once(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file. If it already exists, leave it unchanged and return False.

    Writes a hidden temporary file and then renames it. Only one concurrent writer succeeds,
    provided the file system atomically rejects a rename onto an existing file, as HDFS does.
    """
    file_system, final_path = resolve_raw_path(spark, location)
    _, temp_path = resolve_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if file_system.getUri().getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing file.
            os.link(
                *(
                    file_system.pathToFile(path).getPath()
                    for path in (temp_path, final_path)
                )
            )
        elif file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise (FileExistsError if file_system.exists(final_path) else OSError)(
                f"Cannot create {location}"
            )
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_path, False)
    return True


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = resolve_raw_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``, recursively."""
    file_system, path = resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names directly under ``folder``, including hidden ones and those with colons."""
    file_system, path = resolve_raw_path(spark, folder)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Join the paths in the JVM to avoid one Py4J round trip per array element.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return f",{joined_paths[1:-1]}".split(f",{_qualify_path(spark, folder)}")[1:]


def glob_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List file and folder names directly under ``folder`` that match a glob ``pattern``."""
    return [path.getName() for path in _glob(spark, folder, pattern)]


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for ``location``, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_raw_path(spark: SparkSession, location: str):
    """Like ``resolve_path``, but bypass the local checksum layer, which hides or rejects some names."""
    file_system, path = resolve_path(spark, location)
    if file_system.getUri().getScheme() == "file":
        file_system = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
        file_system.initialize(file_system.getUri(), spark._jsc.hadoopConfiguration())
    return file_system, path


def glob_literal(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    file_system, glob_path = resolve_path(spark, f"{glob_literal(folder)}/{pattern}")
    return [status.getPath() for status in file_system.globStatus(glob_path) or []]


def _qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/") + "/"
