"""Parse raw feed responses into envelopes and records.

A body is normally ``{"meta": {...}, "data": [...]}``. A response is valid (``good``) if its status is 200 and its
body is exactly one JSON object whose ``data`` is an array. The *records* are the elements of the valid
responses' arrays.

Spark parses every body once, during the scan. The few that it rejects or might alter fall back to a lossless
Python parser, so an edge-case record never causes its page to be dropped or its value to change.
"""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    rank,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from smeltery.functions.barriers import evaluate_once
from smeltery.functions.exact_json import JsonValue, build_json_object
from smeltery.functions.numbers import is_true
from smeltery.operators.skew import can_broadcast
from smeltery.schemas import ALIASES, CYCLE, JOB_FIELDS, META_FIELDS
from smeltery.session import materialize, distribute_package

HTTP_OK = 200
HTTP_THROTTLED = 429
HTTP_SERVER_ERROR = 500

# A struct containing ``meta`` (variant fields), ``retry_after`` (a variant) and ``data`` (the JSON text of
# each element). A field is null if it is missing or has an unexpected type.
ENVELOPE = "envelope"

# Per-record fallback parser output that Spark might fail to parse itself: ``texts`` (job fields and aliases as
# strings), ``outline`` (an object with a short placeholder for each of those) and ``kinds`` (every field's JSON type).
EXACT = "exact"

RECORD_FIELDS = (*JOB_FIELDS, *ALIASES.values())

_PAGING_SCHEMA = f"meta: struct<{', '.join(f'{name}: variant' for name in META_FIELDS)}>, retry_after: variant"
_EXACT_TYPE = (
    f"struct<kind: string, texts: struct<{', '.join(f'{name}: string' for name in RECORD_FIELDS)}>, "
    "outline: string, kinds: map<string, string>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Matches numbers with an exponent, and decimals with more digits than a double is guaranteed to preserve.
_PRECISION_LOSS_PATTERN = (
    r"[:,\[]\s*+-?+(?=[0-9])(?:[0-9.]++[eE]|(?=[0-9.]{17})[0-9]++\.)"
)


def deduplicate_responses(responses: DataFrame, for_join: bool = False) -> DataFrame:
    """Deduplicate by ``response_id``, shuffling only duplicated responses if their ids can be broadcast.

    Isolating duplicates takes three scans. Set ``for_join`` when a join on the id will shuffle all responses anyway:
    they are then scanned once and deduplicated before and after that shuffle. Rows with a null id are not duplicates.
    """
    if for_join:
        tiebreaker = when(col("response_id").isNotNull(), monotonically_increasing_id())
        duplicate_rank = rank().over(
            Window.partitionBy("response_id").orderBy(tiebreaker)
        )
        return (
            responses.withColumn("_copy", duplicate_rank)
            .where("_copy = 1")
            .drop("_copy")
        )
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().where("count > 1").drop("count"),
        "repeated",
    )
    if not can_broadcast(duplicate_ids.count):
        return responses.dropDuplicates(["response_id"])
    unique_df, duplicates_df = (
        responses.join(broadcast(duplicate_ids.rows), "response_id", how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["response_id"]))


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add ``ENVELOPE`` (null unless the body is one well-formed JSON object) and the per-record ``EXACT`` data."""
    distribute_package(responses.sparkSession)
    body = col("body")
    native_envelope = col("usual")
    reparsed = col("reread")
    exact_envelope = col("paging").withField("data", reparsed["data"])
    return (
        responses.withColumn("sealed", evaluate_once(_parse_with_sentinel(body)))
        .withColumn("usual", evaluate_once(_envelope_if_lossless(col("sealed"), body)))
        .withColumn("reread", _reparse_exact(when(native_envelope.isNull(), body)))
        .withColumn(
            "paging",
            evaluate_once(from_json(reparsed["paging"], f"struct<{_PAGING_SCHEMA}>")),
        )
        .withColumns(
            {
                ENVELOPE: coalesce(native_envelope, exact_envelope),
                EXACT: reparsed["records"],
            }
        )
        .drop("sealed", "usual", "reread", "paging")
    )


def is_answer() -> Column:
    """Check for HTTP 200 with a body of exactly one JSON object. Requires the ``ENVELOPE`` column."""
    return is_true(col("http_status") == HTTP_OK) & col(ENVELOPE).isNotNull()


def summarize_responses(responses: DataFrame, **envelope_cols: Column) -> DataFrame:
    """Return one row per distinct response with ``good``, ``record_count`` and the requested columns.

    Deduplication runs after parsing to avoid shuffling response bodies.
    """
    record_count = when(
        col("http_status") == HTTP_OK, array_size(col(ENVELOPE)["data"])
    )
    parsed_df = with_envelope(responses).withColumns(
        {"record_count": record_count, **envelope_cols}
    )
    return (
        parsed_df.drop("body", ENVELOPE, EXACT)
        .dropDuplicates(["response_id"])
        .withColumns(
            {
                "good": col("record_count").isNotNull(),
                "record_count": zeroifnull("record_count"),
            }
        )
    )


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its position in the page, JSON type, text and ``EXACT`` data.

    This does not shuffle, so duplicate responses produce duplicate records. The loaders tolerate that;
    other callers should apply ``deduplicate_responses`` first.
    """
    pages_df = with_envelope(responses.where(col("http_status") == HTTP_OK))
    request_cols = ["pull_id", CYCLE, "page"]
    elements = arrays_zip(
        col(ENVELOPE)["data"].alias("json"), coalesce(EXACT, array()).alias(EXACT)
    )
    return pages_df.select(
        "response_id", *request_cols, posexplode(elements).alias("pos", "record")
    ).select(
        "response_id",
        "pos",
        *request_cols,
        coalesce(f"record.{EXACT}.kind", lit("object")).alias("json_kind"),
        col("record.json").alias("record_json"),
        f"record.{EXACT}",
    )


def remove_records_at(body: Column, positions: Column) -> Column:
    """Remove the ``data`` elements at ``positions`` from a valid body, preserving other values. Null stays null."""

    def remove_records(body_json: str | None, indices: list[int] | None) -> str | None:
        if body_json is None:
            return None
        members = JsonValue.parse_object(body_json).members()
        to_remove = set(indices)
        retained = (
            element.compact
            for i, element in enumerate(members["data"].elements())
            if i not in to_remove
        )
        return build_json_object(
            {name: value.compact for name, value in members.items()}
            | {"data": f"[{','.join(retained)}]"}
        )

    @arrow_udf("string")
    def remove_records_udf(bodies: pa.Array, index_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_records, bodies.to_pylist(), index_lists.to_pylist()),
            pa.string(),
        )

    return remove_records_udf(body, positions)


def _parse_with_sentinel(body: Column) -> Column:
    """Parse the body in an array with its hash appended as a sentinel, to detect trailing text that Spark ignores."""
    sentinel = xxhash64(body).cast("string")
    wrapped_json = concat(
        lit('{"sealed_body":['), body, lit(',{"seal":'), sentinel, lit("}]}")
    )
    schema = f"sealed_body array<struct<{_PAGING_SCHEMA}, data: array<string>, seal: bigint>>, fault string"
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _envelope_if_lossless(parsed: Column, body: Column) -> Column:
    """Return the envelope if Spark parsed the whole body losslessly and every element is known to be an object.

    An element whose text starts with a brace must be an object, unless a string in the body also starts with one.
    """
    envelope, sentinel = (get(parsed["sealed_body"], index) for index in (0, 1))
    is_complete = (
        parsed["fault"].isNull()
        & (sentinel["seal"] == xxhash64(body))
        & ~body.contains("sealed_body")
    )
    all_start_with_brace = forall(
        coalesce(envelope["data"], array()), lambda text: is_true(text.startswith("{"))
    )
    is_ambiguous = (
        body.contains('"{')
        | body.contains('"\\u007')
        | body.rlike(_PRECISION_LOSS_PATTERN)
    )
    return when(
        is_complete & all_start_with_brace & ~is_ambiguous, envelope.dropFields("seal")
    )


def _reparse_exact(body: Column) -> Column:
    result_type = DataType.fromDDL(
        f"paging string, data array<string>, records array<{_EXACT_TYPE}>"
    )
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def reparse_udf(bodies: pa.Array) -> pa.Array:
        documents = map(JsonValue.parse_object, bodies.to_pylist())
        return pa.array(
            [
                document and _build_exact_envelope(document.members())
                for document in documents
            ],
            arrow_type,
        )

    return reparse_udf(body)


def _build_exact_envelope(members: dict[str, JsonValue]) -> dict[str, Any]:
    meta = members["meta"].members() if "meta" in members else {}
    paging = {
        "meta": build_json_object(_get_placeholders(meta, *META_FIELDS)),
        **_get_placeholders(members, "retry_after"),
    }
    elements = members["data"].elements() if "data" in members else None
    return {
        "paging": build_json_object(paging),
        "data": elements and [element.compact for element in elements],
        "records": elements and list(map(_build_exact_record, elements)),
    }


def _build_exact_record(record: JsonValue) -> dict[str, Any]:
    members = record.members()
    return {
        "kind": record.kind,
        "texts": {
            name: members[name].text for name in RECORD_FIELDS if name in members
        },
        "outline": build_json_object(_get_placeholders(members, *RECORD_FIELDS)),
        "kinds": [(name, value.kind) for name, value in members.items()],
    }


def _get_placeholders(members: dict[str, JsonValue], *names: str) -> dict[str, str]:
    return {name: members[name].stand_in for name in names if name in members}
