"""Additive aggregates of Gold rows, used to compute every KPI.

Unlike means and rates, totals can be added and subtracted. This lets one scan serve several groupings,
and lets a stored summary be updated incrementally from just the rows that a merge changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from smeltery.functions.numbers import safe_mean, percentage
from smeltery.operators.merge import BEFORE_IMAGE, CHANGE_TYPE, to_change_feed
from smeltery.schemas import CONTACTS, DURATION, GOLD, SUCCESS, Table

MEASURE_COLUMNS = (SUCCESS, CONTACTS, DURATION)

# Maps each total to its SQL type and its aggregate expression over Gold rows.
_TOTAL_AGGREGATES = {
    "jobs": ("bigint", "count(*)"),
    "successes": ("bigint", f"count_if({SUCCESS})"),
    "contacts": ("bigint", f"sum({CONTACTS})"),
    "jobs_with_contacts": ("bigint", f"count({CONTACTS})"),
    "minutes": ("decimal(20,2)", f"sum({DURATION})"),
    "jobs_with_minutes": ("bigint", f"count({DURATION})"),
}


def define_totals_table(name: str, by: Sequence[str]) -> Table:
    """Define a table that stores the output of ``totals_by`` for the given Gold columns."""
    group_cols = {column: GOLD.columns[column] for column in by}
    return Table(
        name,
        group_cols
        | {total: sql_type for total, (sql_type, _) in _TOTAL_AGGREGATES.items()},
        key=tuple(by),
    )


def job_totals() -> list[Column]:
    """Return the aggregate expressions that compute totals from Gold rows."""
    return [
        expr(f"{aggregate} AS {total}")
        for total, (_, aggregate) in _TOTAL_AGGREGATES.items()
    ]


def sum_totals(sign: str = "1") -> list[Column]:
    """Return expressions that roll up existing totals, weighting each row by the SQL expression ``sign``."""
    return [
        expr(f"sum({sign} * {total})").cast(sql_type).alias(total)
        for total, (sql_type, _) in _TOTAL_AGGREGATES.items()
    ]


def totals_by(gold_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate Gold rows into one row of totals per group."""
    return gold_df.groupBy(*by).agg(*job_totals())


def apply_changes_to_totals(
    totals_df: DataFrame, changes_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Apply a change set to the totals and add ``jobs_change``. Groups with no remaining jobs are dropped."""
    change_feed_df = to_change_feed(changes_df, [*by, *MEASURE_COLUMNS])
    sign = f"if({CHANGE_TYPE} = '{BEFORE_IMAGE}', -1, 1)"
    jobs_change = expr(
        f"sum(if({CHANGE_TYPE} IS NULL, 0, {sign} * jobs)) AS jobs_change"
    )
    return (
        totals_by(change_feed_df, [*by, CHANGE_TYPE])
        .unionByName(totals_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*sum_totals(sign), jobs_change)
        .filter("jobs > 0")
    )


def total_contacts() -> Column:
    """Return the total number of contacts, or null if no job has a contact count."""
    return when(col("jobs_with_contacts") > 0, col("contacts")).alias("total_contatos")


def mean_minutes() -> Column:
    """Return the mean duration in minutes, or null if no job has a duration."""
    return safe_mean(col("minutes"), col("jobs_with_minutes")).alias(
        "tempo_medio_minutos"
    )


def success_rate() -> Column:
    """Return the percentage of jobs that succeeded."""
    return percentage(col("successes"), col("jobs")).alias("taxa_sucesso")
