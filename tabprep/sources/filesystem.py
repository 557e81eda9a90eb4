"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    filesystem, hadoop_path = resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def mark_managed_output(spark: SparkSession, path: str) -> None:
    """Mark a directory as managed by tabprep and therefore safe to overwrite.

    Raises:
        FileExistsError: If the path already holds unmanaged data. This prevents data loss from a mistyped path.
    """
    marker = _get_marker_path(path)
    if exists(spark, marker):
        return
    filesystem, hadoop_path = resolve_path(spark, path)
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(
            f"refusing to replace {path}, which tabprep did not write"
        )
    write_json(spark, marker, {})


def archive_output(spark: SparkSession, path: str, archive_dir: str) -> None:
    """Move a managed output directory into ``archive_dir`` under a unique name. No-op for any other path."""
    if exists(spark, _get_marker_path(path)) and exists(spark, path):
        filesystem, source = resolve_path(spark, path)
        _, target = resolve_path(
            spark, f"{archive_dir}/{source.getName()}-{uuid.uuid4().hex}"
        )
        if not (
            filesystem.mkdirs(target.getParent()) and filesystem.rename(source, target)
        ):
            raise OSError(f"could not set {path} aside")


def _get_marker_path(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.tabprep"


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=2, ensure_ascii=False).encode()
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    require_path(spark, path)
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
