"""Spark session setup, shared scratch storage, and helpers for running actions concurrently."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.sources import files

# Environment variable that sets the scratch folder for local runs without ``spark.checkpoint.dir``.
LOCAL_SCRATCH = "SMELTERY_LOCAL_SCRATCH"

# Python workers hold several copies of each batch, and that memory is outside the executor heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"

# JSON allows duplicate keys (the last value wins), but Spark's variant parser rejects them by default.
DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A cycle compiles more classes than the default cache size of 100, and the next cycle reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    ARROW_BATCH_SETTING: ARROW_BATCH_BYTES,
    DUPLICATE_JSON_KEYS_SETTING: "true",
}

# Called as ``stage(rows, purpose, **metrics)`` to write rows to scratch storage and collect aggregate metrics.
Stage = Callable[..., files.WriteResult]

_PACKAGE_ARCHIVE = "smeltery-package.zip"
_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session for the jobs. Sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in an externally created session. Only entry points call this."""
    spark.conf.set(DUPLICATE_JSON_KEYS_SETTING, "true")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the library's Arrow batch size to an externally created session, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so Python tasks can import it without installing it."""
    with _package_lock:
        if any(
            file.endswith(_PACKAGE_ARCHIVE) for file in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        location = f"{create_scratch_folder(spark, 'package')}/{_PACKAGE_ARCHIVE}"
        files.publish(spark, location, buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, location))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that all executors can access. It is deleted when the application exits."""
    return files.TemporaryFolder(spark, _get_scratch_root(spark), purpose).location


def materialize(rows: DataFrame, purpose: str, **metrics: Column) -> files.WriteResult:
    """Evaluate ``rows`` once and write the result to shared scratch storage, where it survives executor loss."""
    return files.write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", **metrics
    )


@contextmanager
def staged(
    rows: DataFrame, purpose: str, **metrics: Column
) -> Iterator[files.WriteResult]:
    """Materialize ``rows`` and delete the files on exit, so long-running jobs do not accumulate scratch data."""
    folder = files.TemporaryFolder(
        rows.sparkSession, _get_scratch_root(rows.sparkSession), purpose
    )
    try:
        yield files.write_parquet(rows, f"{folder.location}/rows", **metrics)
    finally:
        folder.remove()


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose staged tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows, purpose, **metrics: stack.enter_context(
            staged(rows, purpose, **metrics)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block, preserving partitioning. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action concurrently with the block, so stragglers in either do not leave the cluster idle.

    On exit, wait for the action to finish and propagate any exception it raised.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ExitStack() as stack:
        futures = [stack.enter_context(meanwhile(spark, action)) for action in actions]
    return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local" and (
        folder := os.environ.get(LOCAL_SCRATCH)
    ):
        return folder
    raise RuntimeError(
        f"Set spark.checkpoint.dir to a folder that all executors share, or locally {LOCAL_SCRATCH}."
    )
