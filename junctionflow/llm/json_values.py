"""Strict parsing, canonical serialisation and schema validation of JSON values."""

import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from math import isfinite
from typing import Any

_MAX_DEPTH = 100
_TYPES = {
    "array": list,
    "boolean": bool,
    "null": type(None),
    "number": int | float,
    "object": dict,
    "string": str,
}
# Maps each JSON Schema bound to the type it applies to and the comparator for its value or length.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_KEYWORDS = {*_BOUNDS, "type", "enum", "const", "pattern", "anyOf", "items"}
_KEYWORDS |= {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse(text: str) -> Any:
    """Parse JSON, rejecting non-finite numbers, duplicate keys, lone surrogates and deep nesting."""

    def parse_finite_float(number: str) -> float:
        if not isfinite(value := float(number)):
            raise ValueError(f"{number} is not a finite number")
        return value

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return members

    try:
        value = json.loads(
            text,
            parse_float=parse_finite_float,
            parse_constant=parse_finite_float,
            object_pairs_hook=reject_duplicate_keys,
        )
    except RecursionError:
        raise ValueError("nested too deeply") from None
    if any(depth > _MAX_DEPTH for depth, _ in walk(value)):
        raise ValueError("nested too deeply")
    if _LONE_SURROGATE.search(json.dumps(value, ensure_ascii=False)):
        raise ValueError("a string is not Unicode")
    return value


def walk(value: Any) -> Iterator[tuple[int, Any]]:
    """Yield (depth, value) pairs for `value` and every value nested in it."""
    stack = [(0, value)]
    while stack:
        depth, value = stack.pop()
        yield depth, value
        if isinstance(value, dict | list):
            children = value.values() if isinstance(value, dict) else value
            stack.extend((depth + 1, child) for child in children)


def canonical(value: Any) -> str:
    """Serialise to RFC 8785 canonical JSON, except that large integers keep full precision."""
    if isinstance(value, dict):
        names = sorted(
            value, key=lambda name: name.encode("utf-16-be", "surrogatepass")
        )
        return (
            "{"
            + ",".join(f"{canonical(name)}:{canonical(value[name])}" for name in names)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    return _number(value) if isinstance(value, float) else json.dumps(value)


def _number(value: float) -> str:
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")


def check_schema(schema: Mapping | bool) -> None:
    """Reject schemas with unsupported keywords, which `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    nested = [
        schema[name] for name in ("items", "additionalProperties") if name in schema
    ]
    for subschema in (
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ):
        check_schema(subschema)


def iter_violations(
    value: Any,
    schema: Mapping | bool,
    is_exempt: Callable[[Any], bool],
    path: str = "$",
) -> Iterator[str]:
    """Yield each JSON Schema violation as `<path>: <keyword>`, skipping exempt values."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_exempt(value):
        return
    yield from (
        f"{path}: {name}"
        for name in schema
        if not _satisfies_keyword(value, name, schema[name])
    )
    if all(
        any(iter_violations(value, subschema, is_exempt))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_exempt, f"{path}[{i}]"
            )
    elif isinstance(value, dict):
        missing = [name for name in schema.get("required", []) if name not in value]
        yield from (f"{path}.{name}: required" for name in missing)
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, subschema, is_exempt, f"{path}.{name}")


def _satisfies_keyword(value: Any, keyword: str, constraint: Any) -> bool:
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return any(_is_json_type(value, type_name) for type_name in type_names)
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
        case _ if keyword in _BOUNDS and _is_json_type(value, _BOUNDS[keyword][0]):
            return _BOUNDS[keyword][1](
                value if _is_json_type(value, "number") else len(value), constraint
            )
    return True


def _is_json_type(value: Any, type_name: str) -> bool:
    if isinstance(value, bool):
        return type_name == "boolean"
    if type_name == "integer":
        return _is_json_type(value, "number") and value == int(value)
    return isinstance(value, _TYPES[type_name])
