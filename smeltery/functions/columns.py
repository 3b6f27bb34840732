"""Helpers for adding columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    tmp_col = unique_column_name("fields", df)
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
