"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Write option that skips the _SUCCESS marker, for outputs whose completion is tracked elsewhere.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match by name, without fetching the other matches from the JVM."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    sorted_matches = file_system.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the recursive size of a folder, or 0 if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small UTF-8 file atomically by writing a hidden temporary file and renaming it.

    Raises `FileExistsError` if the file already exists, unless `replace` is set.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not replace:
        move(spark, temp_path.toString(), path)
        return
    # Only Hadoop's `FileContext` can overwrite an existing file on rename.
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    file_system, destination = _resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application ends."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    path = make_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
