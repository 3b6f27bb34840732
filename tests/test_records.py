"""Test response parsing, record validation and archiving. The malformed response bodies are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from smeltery import schemas as s
from smeltery.functions.exact_json import JsonValue
from smeltery.operators.records import validate_without_aliases, validate_with_aliases
from smeltery.operators.responses import ENVELOPE, summarize_responses, flatten_pages
from smeltery.plans.landing import inspect_responses
from smeltery.reports.feed_quality import feed_schema_drift
from smeltery.sources.archive import archive_responses, read_archive
from tests.support import (
    assert_same_records,
    by_key,
    make_df,
    job_key,
    records,
    make_response,
)

VALID_RECORD = {s.KEY: job_key(1), s.WORKSPACE: "w"}


def make_response_df(spark, *elements):
    return make_df(spark, s.RESPONSES, [make_response(1, {"data": elements})])


def test_extracts_records_only_from_valid_json_objects_with_data_array(spark):
    valid_bodies = [
        '{"data": [1]}',
        ' \n{"data": [1]}\t',
        '{"data": [], "data": [1]}',
        '{"body_seal": {"a": 1}, "data": [1]}',
    ]
    invalid_bodies = [
        '{"data": [1]} x',
        '{"data": [1]}{"data": [1]}',
        '{"data": [1]}, {"data": [1]}',
        '{"data": [1]}]',
        '{"data": [1,]}',
        '{"data": [1], }',
        '{"data": [01]}',
        '{"data": [NaN]}',
        "{'data': [1]}",
        '{"data": [1], "meta": {"a": tru}}',
        '{"meta": "\\x", "data": [1]}',
        '{"data": [{"a": "line\nbreak"}]}',
        '{"data": [{"a": tru}, 1]}',
        '[{"data": [1]}]',
        '{"Data": [1]}',
        '{"data": "[1]"}',
        '{"data": [{}], "data": 5}',
        '{"data": [{}], "data": null}',
        '{"retry_after": "\\x, "data": [{}]}',
        '{"data": [{}]}], "sealed_body": [{"data": [{}]}',
    ]
    invalid_bodies += [body.replace("[1", "[{}") for body in invalid_bodies]
    responses_df = make_df(
        spark,
        s.RESPONSES,
        (
            make_response(i, body)
            for i, body in enumerate(valid_bodies + invalid_bodies)
        ),
    )
    assert by_key(
        flatten_pages(responses_df), "json_kind", key="response_id"
    ) == dict.fromkeys(range(len(valid_bodies)), "number")
    valid_summaries = summarize_responses(responses_df).filter("good").collect()
    assert sorted(row.response_id for row in valid_summaries) == [
        *range(len(valid_bodies))
    ]


def test_json_encoded_string_is_not_parsed_as_object(spark):
    bodies = ['{"data": [{}, "{}"]}', '{"data": [{}, "\\u007B}"]}']
    flattened_df = flatten_pages(
        make_df(
            spark,
            s.RESPONSES,
            (make_response(i, body) for i, body in enumerate(bodies)),
        )
    )
    assert {
        (row.pos, row.json_kind, row.record_json) for row in flattened_df.collect()
    } == {
        (0, "object", "{}"),
        (1, "string", '"{}"'),
    }


def test_preserves_record_and_page_when_spark_parser_limits_are_exceeded(spark):
    """These synthetic JSON members are well-formed, but Spark's parser would reject or round them."""
    values = [
        "[" * 50_000 + "]" * 50_000,
        "1" * 9000,
        "12345678901234567890.5",
        "-1e400",
        '"\\uD800"',
        '{"a":1,"a":2}',
    ]
    members = [
        *(f'"extra":{value}' for value in values),
        f'"{"n" * 50_001}":1',
        f'"extra":"{"s" * 20_000_001}"',
    ]
    valid_json = json.dumps(VALID_RECORD, separators=(",", ":"))
    pages = [
        [valid_json, f"{valid_json[:-1]},{member}}}", '{"total_contatos":1.5}']
        for member in members
    ]
    bodies = (
        f'{{"meta": {{"total_pages": 7}}, "data": [{", ".join(page)}]}}'
        for page in pages
    )
    responses_df = make_df(
        spark, s.RESPONSES, (make_response(i, body) for i, body in enumerate(bodies))
    )

    validated_rows = sorted(
        records(validate_without_aliases(responses_df)),
        key=lambda row: (row["response_id"], row["pos"]),
    )
    assert [row["reasons"] for row in validated_rows] == [
        "",
        "",
        "bad_id,bad_workspace,bad_count",
    ] * len(pages)
    assert all(
        row["record_json"] == pages[row["response_id"]][row["pos"]]
        for row in validated_rows
    )
    summary_df = summarize_responses(
        responses_df, pages=col(ENVELOPE)["meta"]["total_pages"].cast("int")
    )
    assert [(row.record_count, row.pages) for row in summary_df.collect()] == [
        (3, 7)
    ] * len(pages)
    drift_df = feed_schema_drift(responses_df).filter("field_name = 'extra'")
    assert by_key(drift_df, "record_count", key="json_kind") == {
        "array": 1,
        "number": 3,
        "string": 2,
        "object": 1,
    }


@given(
    st.lists(
        st.sampled_from(
            [*'{}[]:,\\"\n 01.e-', '"a"', '"a":', "{}", "true", "null", "NaN"]
        ),
        max_size=9,
    )
)
@settings(max_examples=3000, deadline=None)
def test_exact_json_parser_matches_strict_stdlib_parser(tokens):
    def reject_constant(constant):
        raise ValueError(constant)

    for text in ('{"a":' + "".join(tokens) + "}", "{" + "".join(tokens)):
        try:
            expected = json.loads(
                text, parse_float=Decimal, parse_constant=reject_constant
            )
        except ValueError:
            expected = None
        value = JsonValue.parse_object(text)
        assert (value and json.loads(value.compact, parse_float=Decimal)) == expected


def test_missing_null_and_zero_counts(spark):
    counts = [
        {},
        {s.CONTACTS: None},
        {s.CONTACTS: 0},
        {s.CONTACTS: 0, "total_contacts": 7},
    ]
    counts += [{s.CONTACTS: "0", "total_contacts": 7}, {"total_contacts": 0}]
    response_df = make_response_df(spark, *(VALID_RECORD | count for count in counts))
    assert by_key(validate_without_aliases(response_df), s.CONTACTS, key="pos") == dict(
        enumerate([0, None, 0, 0, 0, 0])
    )
    assert by_key(validate_with_aliases(response_df), s.CONTACTS, key="pos") == dict(
        enumerate([None, None, None, 7, 0, 0])
    )


def test_rejected_record_retains_all_reasons_and_original_json(spark):
    invalid_record = {
        s.KEY: "x",
        s.NAME: "n" * 501,
        s.CONTACTS: "abc",
        s.TYPE: "t" * 51,
        s.STATUS: "s" * 51,
    }
    invalid_record |= {s.CREATED: "2025", s.UPDATED: 5}
    validated_rows = records(
        validate_with_aliases(
            make_response_df(
                spark, VALID_RECORD | {s.NAME: "📇" * 500}, invalid_record, 7
            )
        ).orderBy("pos")
    )
    assert [row["reasons"] for row in validated_rows] == [
        "",
        "bad_id,bad_workspace,long_name,bad_count,long_type,long_status,bad_created,bad_updated",
        "not_object",
    ]
    assert json.loads(validated_rows[1]["record_json"]) == invalid_record


def test_archive_round_trip_preserves_responses(spark, awkward, tmp_path):
    responses_df = make_df(spark, s.RESPONSES, awkward[s.RESPONSES.name])
    archive_responses(responses_df, str(tmp_path))
    expected_partitions = {
        f"cycle_day={row[s.CYCLE]:%Y-%m-%d}" for row in awkward[s.RESPONSES.name]
    }
    assert {
        folder.name for folder in tmp_path.glob("cycle_day=*")
    } == expected_partitions
    assert_same_records(
        records(read_archive(spark, str(tmp_path)).drop("cycle_day")),
        records(responses_df),
    )


def test_archive_supports_very_large_bodies(spark, warehouse, tmp_path):
    error_page = "<html>" + "é" * 20_000_001
    data_page = json.dumps({"data": [VALID_RECORD, "x" * 20_000_001]})
    responses = [
        make_response(1, error_page, http_status=502),
        make_response(2, data_page),
    ]
    archive_responses(make_df(spark, s.RESPONSES, responses), str(tmp_path / "archive"))
    archived_df = read_archive(spark, str(tmp_path / "archive"))
    assert all(
        row["body"] == responses[row["response_id"] - 1]["body"]
        for row in records(archived_df)
    )
    assert by_key(
        inspect_responses(warehouse, archived_df), "outcome", key="response_id"
    ) == {1: "http_error", 2: "ok"}
