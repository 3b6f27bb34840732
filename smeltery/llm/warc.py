"""Read and write indexed web archives (WARC 1.1).

An archive is a folder containing ``records/*.warc.gz``, with one gzip member per record, and a Parquet ``index``
of each record's file, offset, length, URL and digest. Readers query the index to select records and fetch only
those byte ranges. Files not referenced by the index are orphans from failed task attempts.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from smeltery.functions.barriers import evaluate_once, let
from smeltery.functions.text import name_uuid
from smeltery.llm.byte_ranges import read_gzip_members, write_gzip_members
from smeltery.operators.skew import can_broadcast, lookup_join
from smeltery.session import materialize, staged

RESPONSE, REVISIT = "response", "revisit"

INDEX_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)

# The broadcast limit assumes narrow rows, so count this many payload bytes as one row.
_BYTES_PER_NARROW_ROW = 64

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF, _BLANK_LINE = "\r\n", b"\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        digits = (string.digits + string.ascii_uppercase)[:32]
        alphabet = f"{string.ascii_uppercase}234567"
        return translate(concat(*groups), digits, alphabet)

    return let(sha1(payload), hex_to_base32)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record, and the others become revisit records that reference it and store no payload. Only digests are
    grouped to find duplicates.

    The payload is the full page in UTF-8, or empty if ``html`` is null. Rows tied for the largest id all become
    responses, and null ids rank lowest. A missing URL is written as ``about:blank``, and line breaks and spaces in
    URLs are percent-encoded; the index keeps the original URL. Other columns are ignored. A timezone-naive
    ``captured_at`` is treated as UTC.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"), "url", payload, unhex(sha2(payload, 256))
    )
    hashed = hashed.toDF("page_id", "url", "payload", "hash")
    duplicate_hashes = (
        hashed.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with staged(duplicate_hashes.drop("copies"), "originals") as originals:
        joined = lookup_join(
            hashed, originals.rows, ["hash"], "page_id", originals.count, "left"
        )
        index = write_gzip_members(
            _build_records(joined, captured_at),
            f"{folder}/records",
            ".warc.gz",
            file_bytes,
        )
        index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one ``INDEX_SCHEMA`` row per record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 256 << 10,
    max_read: int = 4 << 20,
) -> DataFrame:
    """Read each distinct record referenced by ``index_rows``, parsing its metadata from its WARC headers.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to_record`` and ``payload``, which is empty
    for a revisit. Records at most ``max_gap`` bytes apart are fetched in one request of up to ``max_read`` bytes.
    """
    contents = read_gzip_members(index_rows, f"{folder}/records", max_gap, max_read)
    # The WARC and HTTP header blocks each end with a blank line and contain no other blank lines.
    headers = substring_index(col("content").cast("string"), _BLANK_LINE.decode(), 2)
    header_bytes = octet_length("head") + len(_BLANK_LINE)
    payload_bytes = octet_length("content") - header_bytes - len(_BLANK_LINE)

    def extract_header(name: str) -> Column:
        return nullif(regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), lit(""))

    return contents.withColumn("head", evaluate_once(headers)).select(
        extract_header("WARC-Page-ID").cast("long").alias("page_id"),
        extract_header("WARC-Target-URI").alias("url"),
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("WARC-Refers-To").alias("refers_to_record"),
        substring("content", header_bytes + 1, payload_bytes).alias("payload"),
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the selected records' ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``.

    Each revisit is resolved to the payload and page id (``refers_to``) of its response, even if that response is
    not selected. A response is fetched once for all its revisits, and skewed join keys are spread across tasks.
    The payloads are broadcast only if the index shows that they are small.
    """
    is_revisit = col("record_type") == REVISIT
    referenced_ids = (
        index_rows.filter(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    targets = read_index(index_rows.sparkSession, folder).join(
        referenced_ids, "record_id", "left_semi"
    )
    revisits = read_records(index_rows.filter(is_revisit), folder).drop("payload")
    responses = read_records(index_rows.filter(~is_revisit), folder)
    pages = responses.unionByName(
        _with_payloads(revisits, targets, folder), allowMissingColumns=True
    )
    return pages.select("page_id", "url", "record_type", "refers_to", "payload")


def _with_payloads(revisits: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Add ``refers_to`` and ``payload`` from the responses referenced by the index rows in ``targets``."""
    unique_targets = materialize(
        targets.dropDuplicates(["record_id"]), "targets", bytes=F.sum("payload_bytes")
    )
    effective_row_count = (
        unique_targets.count
        + (unique_targets.metrics["bytes"] or 0) // _BYTES_PER_NARROW_ROW
    )
    originals = read_records(unique_targets.rows, folder).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload",
    )
    # Without the hint, Spark would estimate the payload size from the index rows and broadcast far too much data.
    lookup = (
        originals if can_broadcast(effective_row_count) else originals.hint("merge")
    )
    return lookup_join(
        revisits, lookup, ["refers_to_record"], "page_id", effective_row_count, "left"
    )


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build the index columns and the serialized WARC record (``content``) for each page."""
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )

    def build_record_id(page_id_col: str) -> Column:
        return concat(
            lit("<urn:uuid:"), name_uuid(col(page_id_col), F.hex("hash")), lit(">")
        )

    records = pages.select(
        "page_id",
        "url",
        build_record_id("page_id").alias("record_id"),
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        when(is_revisit, build_record_id("original")).alias("refers_to_record"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("body"),
    )
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    http_headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("payload_bytes"),
        },
    )
    warc_headers = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": col("record_type"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": _target_uri(col("url")),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
            "WARC-Profile": when(col("record_type") == REVISIT, _REVISIT_PROFILE),
            "WARC-Refers-To": col("refers_to_record"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_headers) + octet_length("body"),
        },
    )
    return records.withColumn(
        "content", concat(warc_headers, http_headers, "body", lit(_BLANK_LINE))
    ).drop("body")


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(
        concat_ws(_CRLF, lit(first_line), *lines).cast("binary"), lit(_BLANK_LINE)
    )


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))
