"""Small-file I/O and directory listings on the session's configured Hadoop file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def iter_child_names(
    spark: SparkSession, path: str, folders_only: bool = False
) -> Iterator[str]:
    """Lazily yield the names in a directory that are visible to Spark's readers. For a file, yield its own name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    children = fs.listStatusIterator(hadoop_path)
    while children.hasNext():
        child = children.next()
        name = child.getPath().getName()
        if not name.startswith(("_", ".")) and (
            not folders_only or child.isDirectory()
        ):
            yield name


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. `target` must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory within or across file systems. `target` must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if fs.exists(target_path) or not file_util.copy(
        *_resolve_hadoop_path(spark, source), fs, target_path, False, False, hadoop_conf
    ):
        raise OSError(f"Could not copy {source} to {target}")


def sibling_path(spark: SparkSession, path: str, pattern: str) -> str:
    """Return a path in the same directory as `path`, named by formatting `pattern` with its base name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return (
        f"{hadoop_path.getParent().toString()}/{pattern.format(hadoop_path.getName())}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would use for `path`, for libraries that open files directly."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, creating parent directories as needed.

    The content goes to a hidden temporary file in the same directory, which is then renamed to `path`, so readers never
    see a partial write.
    """
    fs, target_path = _resolve_without_checksum(spark, path)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(f"{path} is a folder")
    temp_path = _resolve_hadoop_path(
        spark, sibling_path(spark, path, f".{{}}.{uuid.uuid4().hex}.draft")
    )[1]
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
        stream.hsync()
    finally:
        stream.close()
    _replace(spark, fs, temp_path, target_path)


def _resolve_without_checksum(spark: SparkSession, path: str):
    """Resolve `path`, bypassing Hadoop's local checksum file because two files can't be replaced atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    is_checksum_fs = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if is_checksum_fs else fs, hadoop_path


def _replace(spark: SparkSession, fs, temp_path, target_path) -> None:
    """Replace `target_path` with `temp_path`. A plain rename overwrites on POSIX, but HDFS requires `OVERWRITE`."""
    if not fs.rename(temp_path, target_path):
        fs_package = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, options
        )


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the content of a small file, or None if it does not exist."""
    fs, hadoop_path = _resolve_without_checksum(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small UTF-8 file, or None if it does not exist."""
    content = read_bytes(spark, path)
    return None if content is None else content.decode(errors="replace")


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(document, indent=indent, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, returning None if it is missing or invalid."""
    try:
        text = read_text(spark, path)
        return None if text is None else json.loads(text)
    except json.JSONDecodeError as error:
        log.warning("Ignoring %s, which is not valid JSON: %s", path, error)
        return None
