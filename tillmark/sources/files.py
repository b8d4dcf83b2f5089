"""Path and small-file utilities for any Hadoop file system the session is configured to use."""

import os
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, resolving local symlinks."""
    file_system, hadoop_path = resolve_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    if qualified_path.startswith("file:"):
        return "file:" + os.path.realpath(qualified_path.removeprefix("file:"))
    return qualified_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entry names, or a file's own name. Returns [] if `path` does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a table's files are added, removed or replaced."""
    file_system, hadoop_path = resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a UTF-8 file, or None. Supports compressed files."""
    file_system, hadoop_path = resolve_path(spark, path)
    codec_factory_class = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_class(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), None
        )
    finally:
        reader.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to a UTF-8 file, overwriting any existing file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{line}\n", "utf-8"))
    finally:
        stream.close()


def is_within(path: str, folder: str) -> bool:
    """Return whether `path` equals or is nested under `folder`. Both must be fully qualified."""
    return join(path, "").startswith(join(folder, ""))


def validate_no_overlap(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise ValueError if an output path equals, contains or is nested under an input path.

    Spark reads lazily, so overwriting such an output would destroy the input before it is read.
    """
    sources = [qualify_path(spark, path) for path in inputs]
    for output in outputs:
        target = qualify_path(spark, output)
        for source in sources:
            if is_within(source, target) or is_within(target, source):
                raise ValueError(f"refusing to write {output} over the input {source}")


def _get_java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, name)
