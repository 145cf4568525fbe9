"""Helpers for listing directories and reading and writing small JSON files on any file system Spark supports."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, preserving the scheme of URIs such as ``s3a://bucket/``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, with a scheme and no relative segments, so that paths can be compared."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move_contents(spark: SparkSession, folder: str, target: str) -> None:
    """Move the contents of ``folder`` into the ``target`` directory, creating it if needed."""
    (file_system, source), (_, destination) = resolve_hadoop_path(
        spark, folder
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination)
    for status in file_system.listStatus(source):
        path = status.getPath()
        if not file_system.rename(path, destination.suffix(f"/{path.getName()}")):
            raise OSError(f"{path} could not be moved to {target}.")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a report or a ledger entry."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read the JSON document at ``path``. Return None if it is missing or was truncated by an interrupted run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
