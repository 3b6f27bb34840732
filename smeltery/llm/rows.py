"""Deterministic tie-breaking for rows with equal keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, xxhash64


def row_hash() -> Column:
    """Return a hash of all columns, of any data type, that is stable across task retries."""
    return xxhash64(struct("*").cast("string"))
