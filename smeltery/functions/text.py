"""Small text helpers."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lower,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_unicode(text: Column) -> Column:
    """Like ``lower``, with an ASCII fast path that avoids the Unicode case tables, which take seconds to load."""
    return when(octet_length(text) == length(text), lower_ascii(text)).otherwise(
        lower(text)
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def leading_integer(text: Column) -> Column:
    """Extract the signed integer at the start of the text, or null if there is none.

    The result is a double, so an integer of any length can be compared with a bound.
    """
    return regexp_extract(text, r"\A\s*([+-]?\d+)", 1).try_cast("double")


def name_uuid(*parts: Column) -> Column:
    """Generate a deterministic version 3 UUID from ``parts``."""
    digest = md5(concat_ws("/", *(part.cast("string") for part in parts)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
