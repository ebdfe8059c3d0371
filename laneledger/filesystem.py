"""Directory listing and basic file operations for any file system Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from laneledger.errors import OutputError


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like ``resolve_path``, but bypass checksum files, which do not support colons in names."""
    file_system, hadoop_path = resolve_path(spark, path)
    checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
    if is_instance_of(spark.sparkContext._gateway, file_system, checksum_fs_class):
        return file_system.getRawFileSystem(), hadoop_path
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """List file and subdirectory names, non-recursively. A missing directory gives ``[]``."""
    return _list_directory(spark, directory)[0]


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the files directly under ``directory``, including hidden files."""
    return [
        name
        for name, status in zip(*_list_directory(spark, directory))
        if status.isFile()
    ]


def walk_files(spark: SparkSession, directory: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield (relative path, size, modification time) for files under ``directory``."""
    for name, status in zip(*_list_directory(spark, directory)):
        if status.isFile():
            yield name, status.getLen(), status.getModificationTime()
        else:
            for relative_path, size, mtime in walk_files(spark, f"{directory}/{name}"):
                yield f"{name}/{relative_path}", size, mtime


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern under ``directory``."""
    file_system, glob_path = resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return _get_entry_paths(spark, file_system.globStatus(glob_path))


def touch(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file and its parent directories. Fails if the file already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system, creating the target's parent directories."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OutputError(f"{source} could not be moved to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, bypassing checksum files so that any file name is supported."""
    copy_args = (
        *resolve_path_without_checksums(spark, source),
        *resolve_path_without_checksums(spark, target),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark readers would treat as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_directory(
    spark: SparkSession, directory: str
) -> tuple[list[str], list[JavaObject]]:
    file_system, path = resolve_path(spark, directory)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return [
        full_path.rpartition("/")[2] for full_path in _get_entry_paths(spark, statuses)
    ], statuses


def _get_entry_paths(
    spark: SparkSession, statuses: list[JavaObject] | None
) -> list[str]:
    """Return the path of each ``FileStatus``, fetched in bulk to avoid a JVM call per entry."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")
