"""Tests for WARC format validity, page round trips and index-based byte-range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from smeltery.llm import warc
from smeltery.llm.byte_ranges import coalesce_ranges
from smeltery.operators import skew
from tests.llm.support import executed_plan, generate_text, table, with_clashing_columns
from tests.support import records

# Synthetic pages, including a payload that mimics WARC headers and a URL that attempts header injection.
PAGES = [
    (1, "https://a.example/", "<p>same é</p>"),
    (9, "https://b.example/", "<p>same é</p>"),
    (None, "https://c.example/", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "https://d.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <x>\r\n\r\n\x00😀",
    ),
    (5, "https://ë.example/long", generate_text(400_000, 1)),
    (6, "https://f.example/", "landed twice"),
    (6, "https://f.example/", "landed twice"),
    *(
        (page_id, f"https://hot.example/{page_id}", "hot")
        for page_id in range(100, 140)
    ),
]
REFERS_TO = {1: 9, None: 9, 2: 3, **dict.fromkeys(range(100, 139), 139)}
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)


def write(spark, folder, rows, **options):
    pages_df = with_clashing_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    return warc.write_archive(pages_df, str(folder), CAPTURED_AT, **options)


def parse_sequentially(data):
    stream = io.BytesIO(gzip.decompress(data))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode().rstrip("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        yield headers, block.partition(b"\r\n\r\n")[2]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with a space"


@pytest.fixture(scope="module")
def index(spark, folder):
    return write(spark, folder, PAGES, file_bytes=3000)


def test_round_trip_preserves_all_pages_and_payloads(index, folder, either_size):
    actual = [
        (row["page_id"], row["refers_to"], row["payload"])
        for row in records(warc.read_pages(index, str(folder)))
    ]
    assert Counter(actual) == Counter(
        (page_id, REFERS_TO.get(page_id), (html or "").encode())
        for page_id, _, html in PAGES
    )


def test_index_points_to_valid_records_and_covers_archive(index, folder):
    html_by_url = {url: (html or "").encode() for _, url, html in PAGES}
    entries = records(index)
    files = {file.name: file.read_bytes() for file in folder.glob("records/*.warc.gz")}
    for entry in entries:
        ((headers, payload),) = parse_sequentially(
            files[entry["file"]][entry["offset"] :][: entry["length"]]
        )
        html, is_revisit = html_by_url[entry["url"]], entry["page_id"] in REFERS_TO
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (entry["payload_digest"], entry["payload_bytes"]) == (digest, len(html))
        assert (headers["WARC-Payload-Digest"], headers["WARC-Date"]) == (
            f"sha1:{digest}",
            "2025-01-02T03:04:05Z",
        )
        assert (headers["WARC-Type"], payload) == (
            ("revisit", b"") if is_revisit else ("response", html)
        )
    assert len(files) > 3 and sum(
        len(list(parse_sequentially(data))) for data in files.values()
    ) == len(PAGES)


def test_revisit_resolves_payload_when_response_is_filtered_out(index, folder):
    (page,) = records(
        warc.read_pages(index.filter("url = 'https://a.example/'"), str(folder))
    )
    assert tuple(page.values()) == (
        1,
        "https://a.example/",
        "revisit",
        9,
        "<p>same é</p>".encode(),
    )


def test_small_payloads_are_not_deduplicated_and_corruption_is_isolated(
    spark, tmp_path
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    index_df = write(spark, tmp_path, pages, min_revisit_bytes=3)
    entries = sorted(records(index_df), key=lambda entry: entry["page_id"])
    assert [entry["record_type"] for entry in entries] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    # Deliberately corrupt the first page's record.
    with (tmp_path / "records" / entries[0]["file"]).open("r+b") as file:
        file.seek(entries[0]["offset"] + 30)
        file.write(b"damage")
    assert (
        len(warc.read_records(index_df.filter("page_id > 1"), str(tmp_path)).collect())
        == 3
    )
    with pytest.raises(PythonException, match="decompressing"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_large_payload_with_many_revisits_avoids_broadcast_and_skew(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    html = generate_text(2000, 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index_df = write(
        session, tmp_path, [(page_id, "u", html) for page_id in range(300)]
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    revisits_df = warc.read_pages(
        index_df.filter("record_type = 'revisit'"), str(tmp_path)
    )
    payload_partitions_df = revisits_df.select(
        "payload", spark_partition_id().alias("task")
    )
    assert "Broadcast" not in executed_plan(payload_partitions_df)
    payloads, partition_ids = zip(*payload_partitions_df.collect())
    assert (
        Counter(payloads) == {html.encode(): 299}
        and max(Counter(partition_ids).values()) < 150
    )


def test_empty_archive_returns_no_pages(spark, tmp_path):
    assert warc.read_pages(write(spark, tmp_path, []), str(tmp_path)).count() == 0


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        ("a", 0, 10),
        ("a", 10, 5),
        ("a", 20, 5),
        ("a", 31, 4),
        ("a", 35, 40),
        ("a", 75, 1),
        ("b", 76, 1),
    ]
    reads = [
        (read.file, read.start, read.stop, len(read.members))
        for read in coalesce_ranges(ranges, 5, 30)
    ]
    assert reads == [
        ("a", 0, 25, 3),
        ("a", 31, 35, 1),
        ("a", 35, 75, 1),
        ("a", 75, 76, 1),
        ("b", 76, 77, 1),
    ]
