"""Hadoop FileSystem helpers that work the same on local paths, HDFS and object stores."""

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_HIDDEN_NAME = re.compile(r"\..*|_[^=]*")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, so it is independent of the default file system and directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literally(path: str) -> str:
    """Escape glob characters, so Spark readers do not treat ``2024 [copy]`` as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names directly in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if not folders_only or entry.isDirectory()
    )


def data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the relative path, size and modification time of each file that a scan would read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def walk_files(status, relative_path: str) -> Iterator[tuple[str, int, int]]:
        if status.isFile():
            yield relative_path, status.getLen(), status.getModificationTime()
            return
        for entry in fs.listStatus(status.getPath()):
            if not _HIDDEN_NAME.fullmatch(name := entry.getPath().getName()):
                yield from walk_files(entry, f"{relative_path}/{name}")

    return walk_files(fs.getFileStatus(hadoop_path), "")


def fingerprint_marker(
    spark: SparkSession, inputs: Iterable[str], settings: object = None
) -> str:
    """Build a marker name by hashing ``settings`` and the current file metadata of ``inputs``.

    A job computes the name before reading and writes the marker after its output. If a later run
    computes the same name, the output is up to date.
    """
    manifest = json.dumps(
        [[sorted(data_files(spark, path)) for path in inputs], settings]
    )
    return f"_ORIGIN_{hashlib.sha256(manifest.encode()).hexdigest()[:16]}"


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in ``folder``. Readers skip it if its name starts with ``_``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def is_write_complete(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> bool:
    """Return whether ``folder`` contains ``marker``, which indicates a completed write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    return fs.exists(hadoop_path)
