"""Shared storage utilities: scratch directories, checkpointing and file system operations.

Paths go through the Hadoop FileSystem API, so they may be local, HDFS or object store URIs.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class StorageUsage(NamedTuple):
    """File count and total size in bytes of a file or directory tree."""

    files: int
    size: int


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="streamgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory in shared storage that is deleted when the application exits."""
    folder = f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a job's output directory, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).format(file_format).load(folder)


def list_data_files(
    spark: SparkSession, location: str, schema: StructType | str
) -> list[str]:
    """Return the URIs of the Parquet files currently in the table at ``location``."""
    return _jvm_array_to_strings(
        spark, read_folder(spark, location, schema)._jdf.inputFiles()
    )


def read_files(
    spark: SparkSession, location: str, uris: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read a subset of a table's files, given URIs from :func:`list_data_files`."""
    reader = spark.read.schema(schema)
    if not is_file(spark, location):
        reader = reader.option("basePath", location)
    return reader.parquet(
        *(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in uris)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def is_on_local_disk(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is on the local file system."""
    fs, _ = _get_filesystem_and_path(spark, location)
    return fs.getUri().getScheme() == "file"


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a URI that PyArrow can resolve from any executor."""
    return qualified_uri(spark, location).replace("s3a://", "s3://", 1)


def get_storage_usage(spark: SparkSession, location: str) -> StorageUsage:
    """Count the files and bytes at ``location``, returning zeros if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return StorageUsage(0, 0)
    summary = fs.getContentSummary(path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    paths = _jvm_array_to_strings(
        spark, _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(entry.split("/")[-depth:]) for entry in paths)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, location: str, epoch_ms: int) -> None:
    """Set a file's modification time, which determines its processing order in a file stream."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.setTimes(path, epoch_ms, -1)
    if fs.getFileStatus(path).getModificationTime() != epoch_ms:
        raise OSError(f"the file system of {location} does not keep modification times")


def new_staging_path(folder: str) -> str:
    """Return a unique, hidden staging path under the parent of ``folder`` for :func:`publish`."""
    return f"{folder.rsplit('/', 1)[0]}/_pending/{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, folder: str) -> None:
    """Commit a staged directory with a single rename so readers never see partial output."""
    fs, source = _get_filesystem_and_path(spark, staging_path)
    _, target = _get_filesystem_and_path(spark, folder)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not publish {folder}")


def write_whole(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Atomically write ``rows`` to a new directory."""
    staging_path = new_staging_path(folder)
    rows.write.format(file_format).save(staging_path)
    publish(rows.sparkSession, staging_path, folder)


class RotatingFolderWriter:
    """Writes new directories and retains only the latest ``keep``.

    Only directories written by this instance are deleted, so output of earlier runs is preserved.
    """

    def __init__(self, keep: int):
        self._keep = keep
        self._written: list[str] = []

    def write(self, rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
        """Write with :func:`write_whole`, then delete the oldest directory if over the limit."""
        write_whole(rows, folder, file_format)
        self._written.append(folder)
        if len(self._written) > self._keep:
            fs, path = _get_filesystem_and_path(rows.sparkSession, self._written.pop(0))
            fs.delete(path, True)


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for ``rows`` with its own staging directory.

    Appends share a staging directory by default, so one could commit files left by a crashed job.
    A random attempt ID isolates this write.
    """
    attempt_id = uuid.uuid4().int % 2**31
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _jvm_array_to_strings(spark: SparkSession, array) -> list[str]:
    """Convert a JVM array to strings, joining in the JVM to avoid a Py4J call per element."""
    return spark._jvm.scala.Predef.genericWrapArray(array).mkString("\n").splitlines()


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_hadoop_class(spark, "fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
