"""Fallback parser for valid JSON documents that exceed Spark's parser limits.

Spark's parser limits nesting depth and the length of keys, strings and numbers. The JSON spec does not.
"""

import json
import math
import re

import pyarrow as pa

# Documents shorter than this cannot hit any of Spark's parser limits.
MIN_OVERSIZED_CHARS = 1000

REPARSED_SCHEMA = "members MAP<STRING, STRING>, outline STRING"

_ARROW_TYPE = pa.struct(
    {"members": pa.map_(pa.string(), pa.string()), "outline": pa.string()}
)
_JSON_SEGMENT_PATTERN = re.compile(
    r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.?)*+"?)++', re.DOTALL
)


def reread(documents: pa.Array) -> pa.Array:
    """Reparse each document into its `members`, in the format of Spark's parser, and a compact `outline`.

    The outline maps each non-oversized key to a string or non-string placeholder and replaces the
    document in type lookups. Documents that are not strict JSON objects yield null.
    """
    if documents.null_count == len(documents):
        return pa.nulls(len(documents), _ARROW_TYPE)
    return pa.array(
        [
            _reparse_document(raw) if raw else None
            for raw in documents.cast(pa.binary()).to_pylist()
        ],
        _ARROW_TYPE,
    )


def _reparse_document(raw: bytes) -> dict | None:
    try:
        parsed = _parse_top_level(raw.decode())
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    placeholders = {
        key: "" if isinstance(value, str) else 0
        for key, value in parsed.items()
        if len(key) < MIN_OVERSIZED_CHARS
    }
    return {
        "members": {_as_text(key): _as_text(value) for key, value in parsed.items()},
        "outline": json.dumps(placeholders),
    }


def _parse_top_level(document: str) -> object:
    """Parse the top-level value, validating and emptying nested arrays and objects, innermost first."""
    stack: list[list[str]] = [[]]
    for segment in _JSON_SEGMENT_PATTERN.findall(document):
        if segment in ("[", "{"):
            stack.append([])
        stack[-1].append(segment)
        if segment in ("]", "}") and len(stack) > 2:
            nested_segments = stack.pop()
            _parse_strict("".join(nested_segments))
            stack[-1].append(nested_segments[0] + segment)
    if len(stack) > 2:
        raise ValueError("An array or object is not closed.")
    return _parse_strict("".join(map("".join, stack)))


def _parse_strict(text: str) -> object:
    # `parse_constant=int` raises on NaN and Infinity, which are not valid JSON.
    return json.loads(text, parse_int=float, parse_constant=int)


def _as_text(value: object) -> str | None:
    match value:
        case None:
            return None
        case str():
            return value.encode(errors="replace").decode()
        case float():
            return (
                repr(value).upper().replace("+", "")
                if math.isfinite(value)
                else '"Infinity"'
            )
        case _:
            return json.dumps(value)
