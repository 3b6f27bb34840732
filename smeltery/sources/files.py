"""Utilities for folders and small files on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class WriteResult:
    """The output folder of a completed Parquet write and the metrics observed during it."""

    spark: SparkSession
    folder: str
    schema: StructType
    count: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from the output folder."""
        return self.spark.read.schema(self.schema).parquet(self.folder)


class TemporaryFolder:
    """A uniquely named folder, created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.location = f"{parent.rstrip('/')}/smeltery-{purpose}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        if self._file_system.exists(self._path):
            raise FileExistsError(self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def write_parquet(
    rows: DataFrame,
    folder: str,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
    **metrics: Column,
) -> WriteResult:
    """Write Parquet to a folder that must not exist yet, computing the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    save(
        rows.observe(observation, F.count("*").alias("count"), *aggregates).write,
        folder,
    )
    observed_metrics = dict(observation.get)
    return WriteResult(
        rows.sparkSession,
        folder,
        rows.schema,
        observed_metrics.pop("count"),
        observed_metrics,
    )


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Resolve a relative location against the working directory. Absolute locations are returned unchanged."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return location if path.isAbsolute() else file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that other processes can resolve without Spark's configuration."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the entries that ``list_matching`` would return, without fetching their names."""
    return len(_glob(spark, pattern))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file)


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Encode text as UTF-8 and write it atomically with ``publish``."""
    publish(spark, file, text.encode())


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
