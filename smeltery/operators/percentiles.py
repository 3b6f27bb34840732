"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from smeltery.operators.ordered import sum_after, sum_before, with_running_measures
from smeltery.session import materialize


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null value count ``n`` and one column per entry in ``percentiles``.

    Uses the nearest-rank method without interpolation: percentile ``p`` is the value at rank
    ``ceil(p * n / 100)`` in ascending order. ``weight`` names an optional frequency column. Unlike the
    built-in ``percentile``, this never holds a group's values in memory.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*by, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("equal")
    )
    freq = col("equal")
    ranked_df = with_running_measures(
        materialize(counts_df, "values"),
        by,
        [value_col],
        below=sum_before(freq),
        above=sum_after(freq),
    )
    cumulative_count = col("below") + freq
    total_count = cumulative_count + col("above")
    return ranked_df.groupBy(*by).agg(
        F.sum(freq).alias("n"),
        *(
            F.min(
                when(cumulative_count * 100 >= total_count * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
