"""Files of gzip members that tasks write and then read by byte range, on any file system that Arrow can open."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smeltery.session import distribute_package, shuffle_partitions
from smeltery.sources.files import to_uri

LOCATION_COLUMNS = ("file", "offset", "length")

GZIP_LEVEL = 3

_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass
class ReadRequest:
    """One request for the bytes from ``start`` to ``stop`` of a file, and the ``(offset, length)`` it serves."""

    file: str
    start: int
    stop: int
    members: list[tuple[int, int]]


def coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[ReadRequest]:
    """Join sorted ``(file, offset, length)`` ranges that lie at most ``max_gap`` apart, up to ``max_read`` bytes.

    A range that is longer than that is read whole, by itself.
    """
    read = None
    for file, offset, length in ranges:
        if read and (
            file != read.file
            or offset - read.stop > max_gap
            or offset + length - read.start > max_read
        ):
            yield read
            read = None
        read = read or ReadRequest(file, offset, offset, [])
        read.stop = max(read.stop, offset + length)
        read.members.append((offset, length))
    if read:
        yield read


def write_gzip_members(
    rows: DataFrame, folder: str, extension: str, file_bytes: int
) -> DataFrame:
    """Write each row's ``content`` as a gzip member, and return the other columns with its ``LOCATION``.

    Every evaluation writes again, so store the result. Each task attempt makes files under names of its own, so
    the stored rows name only files that were finished. A file is closed once it has ``file_bytes``.
    """
    location = to_uri(rows.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _open(location)
        file_system.create_dir(path)
        name, stream, size = "", None, 0
        with ExitStack() as current:
            for batch in batches:
                names, offsets, lengths = [], [], []
                for content in batch["content"]:
                    if stream is None or size >= file_bytes:
                        current.close()
                        name, size = f"{uuid.uuid4().hex}{extension}", 0
                        stream = current.enter_context(
                            file_system.open_output_stream(
                                f"{path}/{name}", None, 1 << 20
                            )
                        )
                    member = zlib.compress(content.as_buffer(), GZIP_LEVEL, _GZIP_WBITS)
                    stream.write(member)
                    names.append(name)
                    offsets.append(size)
                    lengths.append(len(member))
                    size += len(member)
                others = batch.drop_columns("content")
                located = [
                    pa.array(names, pa.string()),
                    pa.array(offsets, pa.int64()),
                    pa.array(lengths, pa.int64()),
                ]
                yield pa.record_batch(
                    [*others.columns, *located],
                    [*others.column_names, *LOCATION_COLUMNS],
                )

    distribute_package(rows.sparkSession)
    located_schema = StructType.fromDDL("file string, offset long, length long")
    return rows.mapInArrow(
        write, StructType([*rows.drop("content").schema, *located_schema])
    )


def read_gzip_members(
    selection: DataFrame, folder: str, max_gap: int, max_read: int
) -> DataFrame:
    """The decompressed ``content`` at each distinct ``LOCATION`` of the selection.

    The locations are sorted across tasks, so each task reads forwards through few files with few requests.
    A member that is cut short or fails its checksum fails the read.
    """
    location = to_uri(selection.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _open(location)
        ranges = (
            place for batch in batches for place in zip(*batch.to_pydict().values())
        )
        for name, reads in groupby(
            coalesce_ranges(ranges, max_gap, max_read), attrgetter("file")
        ):
            with file_system.open_input_file(f"{path}/{name}") as file:
                for request in reads:
                    data = memoryview(
                        file.read_at(request.stop - request.start, request.start)
                    )
                    members = (
                        data[offset - request.start :][:length]
                        for offset, length in request.members
                    )
                    contents = [
                        zlib.decompress(member, _GZIP_WBITS) for member in members
                    ]
                    yield pa.record_batch({"content": pa.array(contents, pa.binary())})

    distribute_package(selection.sparkSession)
    places = selection.select(*LOCATION_COLUMNS).filter(col("file").isNotNull())
    dealt = places.repartitionByRange(
        shuffle_partitions(selection.sparkSession), *LOCATION_COLUMNS
    ).distinct()
    return dealt.sortWithinPartitions(*LOCATION_COLUMNS).mapInArrow(
        read, "content binary"
    )


def _open(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Hadoop's name for the S3 scheme is not Arrow's."""
    parts = urlsplit(location)
    return pyarrow.fs.FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else location
    )
