"""Key-based merge operations that return change sets.

A merge returns only the rows to insert or update. The caller can write them to the warehouse or a
database, publish them as a change feed, or apply them to a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from smeltery.schemas import KEY

ACTION = "merge_action"
INSERTED = "inserted"
UPDATED_ROW = "updated"
REPAIRED = "repaired"
UNCHANGED = "unchanged"

CHANGE_TYPE = "change_type"
INSERT_IMAGE = "insert"
BEFORE_IMAGE = "update_before"
AFTER_IMAGE = "update_after"


def incoming(column: str) -> Column:
    """Reference a column on the source side of the merge."""
    return col(f"incoming.{column}")


def stored(column: str) -> Column:
    """Reference a column on the target side of the merge."""
    return col(f"stored.{column}")


def join_on_key(source: DataFrame, target: DataFrame, how: str) -> DataFrame:
    """Join ``source`` and ``target`` on the job key, aliased as ``incoming`` and ``stored``."""
    return source.alias("incoming").join(
        target.alias("stored"), incoming(KEY) == stored(KEY), how
    )


def kept(*columns: str) -> dict[str, Column]:
    """Return assignments that preserve the columns' stored values."""
    return {column: stored(column) for column in columns}


def overwrite_if(condition: Column, *columns: str) -> dict[str, Column]:
    """Return assignments that use the incoming values, including nulls, only where ``condition`` is true."""
    return {
        column: when(condition, incoming(column)).otherwise(stored(column))
        for column in columns
    }


def is_new_key() -> Column:
    """Return whether the incoming key has no match in the target table."""
    return stored(KEY).isNull()


def change_metadata_columns(update_label: str = UPDATED_ROW) -> list[Column]:
    """Return the change set metadata columns: ``merge_action`` and ``previous``, the row before the update."""
    action = when(is_new_key(), INSERTED).otherwise(update_label)
    return [action.alias(ACTION), struct("stored.*").alias("previous")]


def compute_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    update_when: Column,
    computed: Mapping[str, Column] | None = None,
    on_update: Mapping[str, Column] | None = None,
    update_label: str = UPDATED_ROW,
) -> DataFrame:
    """Return the change set for upserting ``source`` into ``target``. Keys must be unique in both.

    New keys are inserted, and existing keys are updated if ``update_when`` is true. Column values come from
    ``computed``, falling back to the incoming row. For updates, ``on_update`` takes precedence over both.
    """
    values = {column: incoming(column) for column in target.columns} | dict(
        computed or {}
    )
    for column, value in (on_update or {}).items():
        values[column] = when(is_new_key(), values[column]).otherwise(value)
    return (
        join_on_key(source, target, "left")
        .filter(is_new_key() | update_when)
        .select(
            *(value.alias(column) for column, value in values.items()),
            *change_metadata_columns(update_label),
        )
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Apply a change set to ``target`` and return the merged table."""
    unchanged = target.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.select(target.columns).unionByName(changes.select(target.columns))


def prune_previous_columns(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prune the ``previous`` struct to ``columns``. Caching would otherwise read and store all of its fields."""
    previous = struct(*(col("previous")[column].alias(column) for column in columns))
    return changes.withColumn("previous", previous)


def to_change_feed(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert a change set to a CDC feed with one row per insert, and before and after images per update."""
    after = [col(column) for column in columns]
    before = [col("previous")[column].alias(column) for column in columns]

    def build_image(change_type: str, values: list[Column]) -> Column:
        return struct(lit(change_type).alias(CHANGE_TYPE), *values)

    images = when(
        col(ACTION) == INSERTED, array(build_image(INSERT_IMAGE, after))
    ).otherwise(
        array(build_image(BEFORE_IMAGE, before), build_image(AFTER_IMAGE, after))
    )
    return changes.select(inline(images))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given sort order."""
    return top_per_key(df, keys, order, limit=1, rank="_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column named by ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles only a few rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)
