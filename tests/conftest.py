from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smeltery.operators import skew
from smeltery.session import build_session
from smeltery.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import Record, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tests are short, so they run faster with the JVM's C1 JIT compiler than with the optimizing C2 compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Use a time zone with daylight saving to catch timestamp arithmetic that depends on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        SETTINGS | {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))},
    )
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[Record]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    awkward: dict[str, list[Record]], tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")
