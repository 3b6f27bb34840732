"""Archive of raw feed responses, stored as JSON Lines partitioned by day, with bodies unchanged.

The feed has no cursor and cannot be replayed, so this is the only record of its responses. Spark cannot read JSON
strings over 20 million characters, so a very long ``body`` overflows into chunks stored in ``body_rest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sequence, transform, when

from smeltery.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, day_of
from smeltery.schemas import CYCLE, RESPONSES, Table

CHUNK_LENGTH = 5_000_000


def archive_responses(
    responses: DataFrame, folder: str, table: Table = RESPONSES
) -> None:
    """Append responses to the archive. Archiving a response twice is safe because consumers deduplicate."""
    body, length = col("body"), lit(CHUNK_LENGTH)
    extra_chunks = transform(
        sequence(length + 1, F.length(body), length),
        lambda start: body.substr(start, length),
    )
    archive_df = (
        responses.select(*table.columns, day_of(CYCLE).alias("cycle_day"))
        .withColumn("body_rest", when(F.length(body) > length, extra_chunks))
        .withColumn("body", body.substr(1, CHUNK_LENGTH))
    )
    archive_df.write.mode("append").partitionBy("cycle_day").options(
        **MICROSECOND_TIMESTAMP_OPTIONS
    ).json(folder)


def read_archive(
    spark: SparkSession, folder: str, table: Table = RESPONSES
) -> DataFrame:
    """Read archived responses and reassemble their bodies. Filter on ``cycle_day`` to prune partitions."""
    reader = spark.read.schema(
        table.plus(body_rest="array<string>", cycle_day="date").ddl
    )
    archive_df = reader.options(mode="FAILFAST", **MICROSECOND_TIMESTAMP_OPTIONS).json(
        folder
    )
    return archive_df.withColumn(
        "body", concat("body", concat_ws("", "body_rest"))
    ).drop("body_rest")
