"""Strict parsing, canonical serialization and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from functools import cache
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords for numeric bounds and for string or array length limits.
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_MAX_DEPTH = 100
_ENCODER = json.JSONEncoder(sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_json_object(text: str) -> dict | None:
    """Parse a JSON object, converting whole numbers to integers. Return None for other input."""
    try:
        value = _get_decoder().decode(text)
    except (ValueError, RecursionError):
        return None
    return (
        value
        if isinstance(value, dict) and _is_within_depth(value, _MAX_DEPTH)
        else None
    )


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return _ENCODER.encode(value).encode(errors="backslashreplace").decode()


def violations(value: Any, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding each violation as ``path: keyword``.

    Supports ``type``, ``enum``, ``const``, ``anyOf``, ``pattern``, inclusive numeric and length
    bounds, ``items``, ``required``, ``properties`` and ``additionalProperties``.
    """
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}" for keyword in _find_schema_violations(value, schema)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        for name, child in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(child, subschema, f"{path}.{canonical(name)[1:-1]}")


def get_child_values(value: Any) -> list:
    """Return an array's elements or an object's values, or an empty list for a scalar."""
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if type(value) is list else []
    )


def _find_schema_violations(value: Any, schema: Mapping) -> Iterator[str]:
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if type(types) is str else types)
    ):
        yield "type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield "const"
    if all(
        any(violations(value, subschema)) for subschema in schema.get("anyOf", [True])
    ):
        yield "anyOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if type(value) in _BOUNDS:
        min_keyword, max_keyword = _BOUNDS[type(value)]
        size = len(value) if isinstance(value, (str, list)) else value
        if size < schema.get(min_keyword, size):
            yield min_keyword
        if size > schema.get(max_keyword, size):
            yield max_keyword


@cache
def _get_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_parse_number, parse_constant=_parse_number)


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no JSON number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _is_within_depth(value: Any, depth: int) -> bool:
    return depth > 0 and all(
        _is_within_depth(child, depth - 1) for child in get_child_values(value)
    )
