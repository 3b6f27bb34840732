"""Match timestamps to the intervals that contain them, without a range join.

Intervals can overlap and have any length, so a range join's output could approach the Cartesian product.
Instead, a sweep-line pass numbers the segments between consecutive endpoints and counts the open intervals.
As in a segment tree, each interval is then split into aligned blocks of 1, 2, 4, ... segments, at most two
per level, and each segment joins only to the block that contains it at each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, explode, expr, lit, sequence

from smeltery.operators.ordered import sum_before, with_running_measures
from smeltery.operators.skew import lookup_join
from smeltery.session import materialize


def find_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(id, at, covering, best)`` for each ``(id, at)`` row in ``points``.

    ``intervals`` has columns ``(id, start, end, choice)`` with inclusive bounds and ``start <= end``.
    ``covering`` is the number of intervals containing the point, and ``best`` is their minimum ``choice``,
    or null if there are none. Results are computed once per distinct timestamp.
    """
    delta = col("opens")
    endpoints = intervals.selectExpr(
        "id", "stack(2, start, 1, choice, end, -1, NULL) AS (at, opens, choice)"
    )
    query_points = points.select("at").distinct().withColumn("opens", lit(0))
    events = materialize(
        endpoints.unionByName(query_points, allowMissingColumns=True), "events"
    )
    running_counts = {
        "covering": sum_before(delta),
        "segment": sum_before(F.abs(delta)),
    }
    sweep = materialize(
        with_running_measures(events, [], ["at", -delta, "id"], **running_counts),
        "segments",
    ).rows
    spans = (
        sweep.filter(delta != 0)
        .groupBy("id")
        .agg(
            (F.min("segment") + 1).alias("first"),
            F.max("segment").alias("last"),
            any_value("choice", True).alias("choice"),
        )
    )
    point_segments = sweep.filter(delta == 0).select("at", "covering", "segment")
    best_choices = _best_per_segment(
        point_segments.filter("covering > 0").select("segment").distinct(), spans
    )
    coverage = lookup_join(
        point_segments, best_choices, ["segment"], "at", events.count, "left"
    ).drop("segment")
    return lookup_join(points, coverage, ["at"], "id", events.count)


def _best_per_segment(segments: DataFrame, spans: DataFrame) -> DataFrame:
    length = col("last") - col("first") + 1
    # Of the blocks low..high within a span, only the first and last can have a sibling outside the span.
    blocks = (
        spans.withColumn("level", _explode_levels(length))
        .selectExpr(
            "level",
            "choice",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(last + 1, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "level", "choice", "stack(2, low, 1, high, 0) AS (block, unpaired_parity)"
        )
        .filter("block % 2 = unpaired_parity")
        .groupBy("level", "block")
        .agg(F.min("choice").alias("choice"))
    )
    return (
        segments.withColumn("longest", spans.agg(F.max(length)).scalar())
        .select("segment", _explode_levels(col("longest")).alias("level"))
        .withColumn("block", expr("shiftright(segment, level)"))
        .join(blocks, ["level", "block"])
        .groupBy("segment")
        .agg(F.min("choice").alias("best"))
    )


def _explode_levels(length: Column) -> Column:
    """Generate one row containing the exponent of each power of two up to ``length``."""
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))
