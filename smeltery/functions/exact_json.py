"""Lossless fallback parser for the rare JSON documents that Spark's parser rejects or would round.

Spark limits nesting depth and the length of numbers, keys and strings, and converts decimals through doubles;
Python's ``json`` has its own limits. This module only tokenizes the text, so it has no such limits and numbers
keep their full precision.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# An invalid token matches with an empty capture group and consumes the rest of the text.
_TOKEN = re.compile(
    rf"(?s)[ \t\r\n]*+(?:([][{{}}:,]|{_STRING}|{_NUMBER}|true|false|null)|.+)"
)

_NON_BMP_CHAR = re.compile("[\ud800-\udfff\U00010000-\U0010ffff]")
_SHORT_DECIMAL = re.compile(
    r"-?[0-9]{1,20}(?=[.eE])(?:\.[0-9]{1,20})?(?:[eE][+-]?[0-9]{1,2})?"
)
_ZERO = re.compile(r"-?0(?:\.0+)?(?:[eE].+)?")

_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


@dataclass(frozen=True)
class JsonValue:
    """A well-formed JSON value, stored as a sequence of normalized tokens."""

    tokens: Sequence[str]

    @classmethod
    def parse_object(cls, text: str | None) -> JsonValue | None:
        """Parse ``text``, returning ``None`` unless it is exactly one RFC 8259 JSON object."""
        tokens = _TOKEN.findall((text or "").rstrip(" \t\r\n"))
        return (
            cls(list(map(_normalize_token, tokens)))
            if tokens[:1] == ["{"] and _is_single_json_value(tokens)
            else None
        )

    @property
    def kind(self) -> str:
        """The JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
        return _JSON_TYPES.get(self.tokens[0][0], "number")

    @property
    def compact(self) -> str:
        """The value serialized as JSON with no whitespace between tokens."""
        return "".join(self.tokens)

    @property
    def text(self) -> str | None:
        """The decoded content of a string, ``None`` for null, or compact JSON for any other type."""
        if self.kind == "string":
            return json.loads(self.compact).encode(errors="replace").decode()
        return None if self.kind == "null" else self.compact

    @property
    def stand_in(self) -> str:
        """A short JSON placeholder of the same type.

        Short scalars are kept unless they use exponent notation. A placeholder is zero only if the value is zero.
        """
        first_token = self.tokens[0]
        if first_token in _CLOSING_BRACKETS:
            return first_token + _CLOSING_BRACKETS[first_token]
        if self.kind == "number" and (
            len(first_token) > 20 or "e" in first_token.lower()
        ):
            return "0.0" if _ZERO.fullmatch(first_token) else "0.5"
        return first_token if len(first_token) <= 20 else '"..."'

    def elements(self) -> list[JsonValue] | None:
        """Return the array's elements, or ``None`` if the value is not an array."""
        return list(map(JsonValue, self._parts())) if self.kind == "array" else None

    def members(self) -> dict[str, JsonValue]:
        """Return the object's members, keeping the last value for duplicate keys; empty for non-objects."""
        parts = self._parts() if self.kind == "object" else ()
        return {JsonValue(part[:1]).text: JsonValue(part[2:]) for part in parts}

    def _parts(self) -> Iterator[Sequence[str]]:
        depth, start = 0, 1
        for index, token in enumerate(self.tokens):
            if token in _CLOSING_BRACKETS:
                depth += 1
            elif token in "]}":
                depth -= 1
            if (depth == 0 and index > start) or (depth == 1 and token == ","):
                yield self.tokens[start:index]
                start = index + 1


def build_json_object(members: dict[str, str]) -> str:
    """Build a JSON object from a mapping of keys to serialized JSON values."""
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items())
        + "}"
    )


def _is_single_json_value(tokens: Sequence[str]) -> bool:
    bracket_stack: list[str] = []
    expected, previous = "value", ""
    for token in tokens:
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or previous in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and token not in "]}:,":
            bracket_stack += _CLOSING_BRACKETS.get(token, "")
            expected = {"{": "name", "[": "value"}.get(token, ",")
        elif expected == "name" and token.startswith('"'):
            expected = ":"
        elif bracket_stack and token == expected:
            expected = "name" if token == "," and bracket_stack[-1] == "}" else "value"
        else:
            return False
        previous = token
    return not bracket_stack


def _normalize_token(token: str) -> str:
    """Normalize a token to Spark's output format, unless that would change its value."""
    if not token.startswith('"'):
        fits_double = _SHORT_DECIMAL.fullmatch(token) and Decimal(
            repr(float(token))
        ) == Decimal(token)
        return repr(float(token)) if fits_double else token
    if token.isascii() and "\\" not in token:
        return token
    return _NON_BMP_CHAR.sub(
        _escape_unicode, json.dumps(json.loads(token), ensure_ascii=False)
    )


def _escape_unicode(character: re.Match[str]) -> str:
    return json.dumps(character[0]).strip('"').upper().replace("\\U", "\\u")
