"""File and directory helpers for any Hadoop-compatible file system. None of them delete files."""

from __future__ import annotations

import functools
import json
import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's ``Path`` class and configuration.

    Cached because the lookup takes more JVM calls than most file operations.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, escaped URI that is portable across libraries and machines."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a directory with at least one non-hidden entry."""
    return is_file(spark, path) or bool(matching(spark, f"{path}/[!_.]*"))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM, because fetching them individually takes several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. If the target exists, leave it unchanged and raise ``FileExistsError``."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def publish_folder(spark: SparkSession, path: str, fill: Callable[[str], None]) -> None:
    """Publish a directory atomically: ``fill`` writes a hidden staging directory, which is then moved to ``path``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_unfinished-{uuid.uuid4().hex}"
    )
    fill(staging_path)
    move_folder(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as model weights, into memory."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. It must not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def get_or_create_json(spark: SparkSession, path: str, value: Any) -> Any:
    """Return the JSON value stored under ``path``, writing ``value`` first if the path does not exist."""
    if not exists(spark, path):
        publish_folder(
            spark, path, lambda folder: write_json(spark, f"{folder}/value.json", value)
        )
    return read_json(spark, f"{path}/value.json")
