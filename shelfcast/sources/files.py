"""Utilities for small files and folders on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

# Snappy, Spark's default, does not compress hexadecimal ids. Zstandard halves their size.
PARQUET_CODEC = "zstd"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_children(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names of `folder`, or an empty list if it does not exist."""
    return sorted(
        child.getPath().getName()
        for child in _list_children(spark, folder)
        if child.isDirectory()
    )


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small human-readable text file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}")


class OwnedFolder:
    """A folder that this run creates and can therefore safely delete. Nothing else is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)


class CommitLog:
    """Atomically updated state, stored as sequentially numbered JSON files. The latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict | None:
        version = self._last_number()
        return read_json(self._spark, self._entry(version)) if version else None

    def record(self, state: dict) -> None:
        write_json(self._spark, self._entry(self._last_number() + 1), state)

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

    def _last_number(self) -> int:
        # Versions are contiguous, so the file count only overshoots when interrupted runs leave temporary files.
        version = len(_list_children(self._spark, self._folder))
        while version and not exists(self._spark, self._entry(version)):
            version -= 1
        return version
