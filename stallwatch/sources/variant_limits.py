"""Sanitize the rare JSON documents that Spark's variant type would reject or misparse.

The original document is still stored verbatim. The sanitized version yields the same typed value for every field:

- Duplicate keys keep their last value, and containers nested deeper than any field are emptied.
- An oversized string or integer becomes an object of chunks, which `functions.variants` reassembles.
- A large number with a zero fraction gets a negligible nonzero one, or a variant would treat it as an integer.
"""

import json
import math
import re

from stallwatch.functions.variants import LONG_INTEGER, LONG_STRING, MAX_DECIMAL_DIGITS

# Well within the limits of Spark's JSON parser.
MAX_DEPTH = 100
MAX_STRING_CHARS = 10_000_000
MAX_KEY_CHARS = 40_000
MAX_NUMBER_CHARS = 400

_LARGE_INTEGRAL_DECIMAL = re.compile(r"-?\d{19,}\.0+")


class _NumberLiteral(str):
    """The source text of a JSON number."""


class VariantLimitDetector:
    """Uses JSON decoder hooks to detect documents that may need sanitizing."""

    def __init__(self):
        self._suspect = False

    def hooks(self) -> dict:
        """Return the decoder options. The hooks discard values, so the decoded result is unusable."""
        return {
            "parse_int": self._integer,
            "parse_float": self._fraction,
            "object_pairs_hook": self._members,
        }

    def stand_in(self, text: str) -> str | None:
        """Return sanitized JSON for the document just decoded, or None if it needs no changes."""
        is_flagged, self._suspect = self._suspect, False
        if (
            not is_flagged
            and len(text) <= MAX_KEY_CHARS
            and text.count("[") + text.count("{") <= 9 * MAX_DEPTH
        ):
            return None
        value = json.loads(text, parse_int=_NumberLiteral, parse_float=_NumberLiteral)
        return (
            _serialize_value(value, MAX_DEPTH)
            if is_flagged or _is_oversized(value)
            else None
        )

    def _integer(self, literal: str) -> None:
        self._suspect |= len(literal) > MAX_DECIMAL_DIGITS

    def _fraction(self, literal: str) -> None:
        self._suspect |= len(literal) > MAX_NUMBER_CHARS or bool(
            _LARGE_INTEGRAL_DECIMAL.fullmatch(literal)
        )

    def _members(self, members: list[tuple]) -> None:
        self._suspect |= len(dict(members)) < len(members)


def _is_oversized(value: object) -> bool:
    level = [value]
    for _ in range(MAX_DEPTH):
        objects = [node for node in level if type(node) is dict]
        if any(max(map(len, node), default=0) > MAX_KEY_CHARS for node in objects):
            return True
        if any(type(node) is str and len(node) > MAX_STRING_CHARS for node in level):
            return True
        containers = [
            *map(dict.values, objects),
            *(node for node in level if type(node) is list),
        ]
        if not (level := [child for container in containers for child in container]):
            return False
    return True


def _serialize_value(
    value: object, remaining_depth: int, is_member: bool = False
) -> str:
    match value:
        case dict():
            members = (
                item
                for item in value.items()
                if remaining_depth and len(item[0]) <= MAX_KEY_CHARS
            )
            return f"{{{','.join(f'{json.dumps(key)}:{_serialize_value(child, remaining_depth - 1, True)}' for key, child in members)}}}"
        case list():
            return f"[{','.join(_serialize_value(child, remaining_depth - 1) for child in value if remaining_depth)}]"
        case _NumberLiteral() if (
            is_member
            and value.lstrip("-").isdigit()
            and len(value.lstrip("-")) > MAX_DECIMAL_DIGITS
        ):
            return _serialize_chunked(LONG_INTEGER, value)
        case _NumberLiteral() if len(value) > MAX_NUMBER_CHARS:
            return f"{float(value):.17e}" if math.isfinite(float(value)) else "1e999"
        case _NumberLiteral():
            return (
                f"{value.rstrip('0')}1"
                if _LARGE_INTEGRAL_DECIMAL.fullmatch(value)
                else value
            )
        case str() if len(value) > MAX_STRING_CHARS:
            return _serialize_chunked(LONG_STRING, value) if is_member else '""'
    return json.dumps(value)


def _serialize_chunked(type_tag: str, text: str) -> str:
    return json.dumps(
        {
            type_tag: [
                text[i : i + MAX_STRING_CHARS]
                for i in range(0, len(text), MAX_STRING_CHARS)
            ]
        }
    )
