"""Column expressions for parsing HTML and URLs. All return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# An unclosed element matches to the end of the page, which keeps matching linear in time.
_INVISIBLE = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_DECLARED_LANGUAGE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST = (
    r"(?i)\A\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:\s]*[^/?#:\s.])"
)

# Matches one label plus its suffix. Under a country-code TLD, the listed second-level labels are part of the suffix.
_DOMAIN = r"(?:\A|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"


def visible_text(html: Column) -> Column:
    """Replace each script, style, comment, tag and character reference with a space."""
    return regexp_replace(html, _INVISIBLE, " ")


def declared_language(html: Column) -> Column:
    """Extract the ``html`` element's lowercase language code without its region, or null if none is declared."""
    return lower(_extract_or_null(html, _DECLARED_LANGUAGE))


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return lower(_extract_or_null(url, _HOST))


def domain_of(host: Column) -> Column:
    """The registered domain of a host, such as ``example.co.uk``. A name without dots is its own domain."""
    return coalesce(_extract_or_null(host, _DOMAIN), host)


def suffix_of(host: Column) -> Column:
    """Extract a host's top-level domain (the part after the last dot), or null if it has no dot."""
    return _extract_or_null(host, r"\.([^.]++)\z")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
