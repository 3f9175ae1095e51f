"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_MAX_CONCURRENT_MOVES = 8


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, usable from any session."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents, in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def list_entries(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """List the relative paths visible to Spark ``depth`` levels below a folder. Return [] if the folder is missing."""
    file_system, location = resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    statuses_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    for _ in range(depth):
        location = statuses_to_paths(file_system.listStatus(location))
    path_parts = (path.toString().split("/")[-depth:] for path in location)
    return sorted(
        "/".join(parts)
        for parts in path_parts
        if not any(part.startswith(("_", ".")) for part in parts)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move_within(
    spark: SparkSession, folder: str, moves: Iterable[Sequence[str]]
) -> None:
    """Rename (source, target) pairs relative to a folder, in any order. A missing source counts as already moved."""
    file_system = resolve_hadoop_path(spark, folder)[0]
    path_class = getattr(spark._jvm, _PATH_CLASS)

    def move(path_pair: Sequence[str]) -> None:
        source, target = (path_class(f"{folder}/{path}") for path in path_pair)
        file_system.mkdirs(target.getParent())
        with suppress(Py4JJavaError):
            if file_system.rename(source, target):
                return
        if file_system.exists(source):
            raise OSError(f"cannot rename {source} to {target}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move, moves))
