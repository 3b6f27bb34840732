"""Strict JSON parsing and type-checked extraction using variant columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from smeltery.functions.times import MICROSECOND_TIMESTAMP_OPTIONS

# JSON types keyed by the prefix of the type that ``schema_of_variant`` reports. All other types are numbers.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

# Target SQL type -> the type that ``schema_of_variant`` must report for the cast to be allowed.
_REPORTED_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash as a sentinel, which must then parse as the second element. Objects with duplicate keys are parsed
    only in a session configured by ``allow_duplicate_json_keys`` or ``build_session``.
    """
    text, pair = col(input_col), col(output_col)
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = text.rlike(r"\A\s*\{") & (
        try_variant_get(pair, "$[1]", "bigint") == sentinel
    )
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, when(is_valid, get_variant(pair, "$[0]"))
    )


def to_json_text(value: Column) -> Column:
    """Serialize a struct to JSON, preserving null fields and microsecond timestamp precision."""
    return to_json(
        value, {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def get_variant(document: Column, path: str) -> Column:
    """Extract the value at a path such as ``$.meta.page`` as a variant, or null if the path is missing."""
    return try_variant_get(document, path, "variant")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = create_map(
        *(lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_map, prefix), lit("number"))


def get_scalar(document: Column, path: str, sql_type: str) -> Column:
    """Extract the value at ``path`` and convert it to ``sql_type`` with ``strict_cast``."""
    return strict_cast(get_variant(document, path), sql_type)


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a variant to string, boolean, int or bigint, returning null on a JSON type mismatch or overflow.

    For example, ``"5"`` and ``5.0`` are not accepted as integers, and ``5`` is not accepted as a string.
    """
    return when(
        schema_of_variant(value) == _REPORTED_TYPES[sql_type], value.try_cast(sql_type)
    )
