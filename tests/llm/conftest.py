from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def spark(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions, since each task has Python call overhead even on tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
