"""Convert raw feed records to typed jobs: field extraction, alias resolution and validation.

Fields are first extracted as text: strings are unquoted, missing or null fields become null, and other
values become compact JSON. Validation then casts them and lists every rejection reason for each record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    expr,
    from_json,
    json_object_keys,
    length,
    lit,
    struct,
    when,
)

from smeltery.functions.barriers import evaluate_once, evaluate_fields_once
from smeltery.functions.text import concat_matching_labels, lower_ascii
from smeltery.functions.times import parse_time
from smeltery.functions.variants import strict_cast
from smeltery.operators.responses import EXACT, RECORD_FIELDS, flatten_pages
from smeltery.schemas import (
    ALIASES,
    CONTACTS,
    CREATED,
    KEY,
    NAME,
    STATUS,
    TYPE,
    UPDATED,
    WORKSPACE,
)

# Maximum lengths of Bronze's string columns, in code points.
MAX_LENGTHS = {WORKSPACE: 255, NAME: 500, TYPE: 50, STATUS: 50}

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_ZERO_OR_FALSE = ["0", "-0", "0.0", "-0.0", "false"]


def validate_without_aliases(responses: DataFrame) -> DataFrame:
    """Validate all records without resolving aliases, matching the insert-only loader."""
    return validate_records(extract_raw_fields(flatten_pages(responses)))


def validate_with_aliases(responses: DataFrame) -> DataFrame:
    """Resolve aliases and validate all records. Only rejected records retain their JSON."""
    validated_df = validate_records(
        normalize_aliases(flatten_pages(responses)).drop("aliases_used")
    )
    return validated_df.withColumn("record_json", when(~is_valid(), col("record_json")))


def is_json_object() -> Column:
    """Check whether a record is a JSON object, as required for a job."""
    return col("json_kind") == "object"


def is_valid() -> Column:
    """Check whether a validated record has no errors."""
    return col("reasons") == ""


def extract_text_fields(json_object: Column, field_names: Iterable[str]) -> Column:
    """Extract each named JSON field as a string column."""
    return evaluate_fields_once(_parse_json_fields(json_object, field_names, "string"))


def contacts_or_zero(json_object: Column, contacts: Column) -> Column:
    """Return the contact count as a string, defaulting to 0 if missing. An explicit null stays null."""
    is_missing = ~array_contains(json_object_keys(json_object), CONTACTS)
    return coalesce(contacts, when(is_missing, "0"))


def with_raw_id(records_df: DataFrame) -> DataFrame:
    """Add the unmodified job id as ``raw_id`` before ``record_json``. It is null unless sent as a string."""
    string_id = strict_cast(col("typed")[KEY], "string")
    raw_id = when(
        string_id.isNotNull(), coalesce(col(EXACT)["texts"][KEY], string_id)
    ).alias("raw_id")
    typed_df = records_df.withColumn("typed", _parse_variant_fields([KEY]))
    return typed_df.select(
        *records_df.drop("record_json", EXACT).columns, raw_id, "record_json"
    )


def extract_raw_fields(records_df: DataFrame) -> DataFrame:
    """Add the eight job fields as strings, ignoring aliases."""
    fields_df = _with_field_texts(records_df).drop(*ALIASES.values())
    return fields_df.withColumn(
        CONTACTS, contacts_or_zero(_object_json(), col(CONTACTS))
    )


def normalize_aliases(records_df: DataFrame) -> DataFrame:
    """Add the eight job fields as strings, and count those populated from an alias in ``aliases_used``.

    A field that is missing, null, empty, numeric 0 or false falls back to its alias, regardless of the alias's value.
    """
    fields_df = _with_field_texts(records_df)
    # 0 and "0" are indistinguishable as text, so reparse the few records with such values as variants.
    is_ambiguous = arrays_overlap(array(*ALIASES), lit(_ZERO_OR_FALSE))
    unset_flags = [
        expr(
            f"(coalesce({field}, '') = '' OR to_json(typed.{field}) IN ('0', 'false')) IS TRUE"
        ).alias(field)
        for field in ALIASES
    ]
    resolved_cols = {
        field: expr(f"if(unset.{field}, {alias}, {field})")
        for field, alias in ALIASES.items()
    }
    alias_count_sql = " + ".join(
        f"int(unset.{field} AND {alias} IS NOT NULL)"
        for field, alias in ALIASES.items()
    )
    return (
        fields_df.withColumn(
            "typed", when(is_ambiguous, _parse_variant_fields(ALIASES))
        )
        .withColumn("unset", struct(*unset_flags))
        .withColumns({**resolved_cols, "aliases_used": expr(alias_count_sql)})
        .drop("typed", "unset", *ALIASES.values())
    )


def validate_records(fields_df: DataFrame) -> DataFrame:
    """Cast the job fields and add ``reasons``, which lists all validation errors or is an empty string."""
    key, contacts = col(KEY), col(CONTACTS)
    conversions = {
        KEY: when(key.rlike(_UUID), key).when(
            key.rlike(f"(?i){_UUID}"), lower_ascii(key)
        ),
        CONTACTS: when(contacts.rlike(_INTEGER), contacts.try_cast("int")),
        CREATED: parse_time(col(CREATED)),
        UPDATED: parse_time(col(UPDATED)),
    }
    typed_cols = {field: col(f"typed.{field}") for field in conversions}

    def exceeds_max_length(field: str) -> Column:
        return length(field) > MAX_LENGTHS[field]

    def is_unparseable(field: str) -> Column:
        return col(field).isNotNull() & typed_cols[field].isNull()

    errors = concat_matching_labels(
        {
            "bad_id": typed_cols[KEY].isNull(),
            "bad_workspace": col(WORKSPACE).isNull() | exceeds_max_length(WORKSPACE),
            "long_name": exceeds_max_length(NAME),
            "bad_count": is_unparseable(CONTACTS),
            "long_type": exceeds_max_length(TYPE),
            "long_status": exceeds_max_length(STATUS),
            "bad_created": is_unparseable(CREATED),
            "bad_updated": is_unparseable(UPDATED),
        }
    )
    typed_struct = struct(*(value.alias(field) for field, value in conversions.items()))
    return (
        fields_df.withColumn("typed", evaluate_once(typed_struct))
        .withColumns(
            {
                **typed_cols,
                "reasons": when(is_json_object(), errors).otherwise("not_object"),
            }
        )
        .drop("typed")
    )


def _with_field_texts(records_df: DataFrame) -> DataFrame:
    text_fields = coalesce(
        col(EXACT)["texts"],
        _parse_json_fields(col("record_json"), RECORD_FIELDS, "string"),
    )
    return records_df.select("*", evaluate_fields_once(text_fields))


def _object_json() -> Column:
    """Return JSON that Spark can parse to determine which job fields are present and their types."""
    return coalesce(col(EXACT)["outline"], col("record_json"))


def _parse_variant_fields(field_names: Iterable[str]) -> Column:
    return _parse_json_fields(_object_json(), field_names, "variant")


def _parse_json_fields(
    json_object: Column, field_names: Iterable[str], sql_type: str
) -> Column:
    return from_json(
        json_object, ", ".join(f"{name} {sql_type}" for name in field_names)
    )
