"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def numbered_path(folder: str, number: int) -> str:
    return f"{folder}/{number:010d}.json"


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest file number in a directory, or 0 if there are no numbered files.

    Uses exponential search to avoid listing the directory, so files must be named by
    ``numbered_path`` and numbered from 1 without gaps.
    """
    last_number, step = 0, 1
    while exists(spark, numbered_path(folder, last_number + step)):
        last_number, step = last_number + step, 2 * step
    while step := step // 2:
        if exists(spark, numbered_path(folder, last_number + step)):
            last_number += step
    return last_number


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, destination = _locate(spark, new_path)
    if file_system.exists(destination):
        raise FileExistsError(f"{new_path} was written by another run")
    if not file_system.rename(_locate(spark, path)[1], destination):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    create(spark, path, json.dumps(value, indent=1, default=str).encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    file_system, hadoop_path = _locate(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename(spark, temp_path, path)
