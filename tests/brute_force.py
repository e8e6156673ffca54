"""Brute-force reference implementations of the library's logic, in plain Python."""

import json
import re
from datetime import datetime, timezone
from itertools import product

TIMESTAMP = re.compile(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", re.ASCII)
INVALID = object()


def parsed(text):
    """Parse a JSON string, returning ``INVALID`` if it is malformed."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID


def parse_records(texts):
    """Parse JSON strings and return the objects at the top level or directly inside a top-level array."""
    values = [
        value if isinstance(value, list) else [value] for value in map(parsed, texts)
    ]
    return [record for value in values for record in value if isinstance(record, dict)]


def type_of(value):
    if isinstance(value, str) and TIMESTAMP.match(value):
        return "timestamp"
    return {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "long",
        float: "double",
    }.get(type(value), "string")


def parse_timestamp(value):
    """Parse a JSON value as a timestamp, assuming UTC if it has no offset. Return ``None`` if it is invalid."""
    pattern = TIMESTAMP.pattern + r"(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, value, re.ASCII)[0])
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def value_type_text(value):
    """Infer a value's type string, typing arrays by their first element and parsing JSON embedded in strings."""
    if isinstance(value, str) and isinstance(parsed(value), (dict, list)):
        value = parsed(value)
    if isinstance(value, dict):
        return (
            "struct<"
            + ",".join(
                f"{key}:{value_type_text(member)}" for key, member in value.items()
            )
            + ">"
        )
    return (
        f"array<{value_type_text(next(iter(value), None))}>"
        if isinstance(value, list)
        else type_of(value)
    )


def merged_type_text(values):
    """Return the merged type string for all values at one path, or ``None`` if the type would be empty."""
    types = {type_of(value) for value in values}
    if types == {"array"}:
        element_type = merged_type_text(
            [element for value in values for element in value]
        )
        return element_type and f"array<{element_type}>"
    if types == {"struct"}:
        keys = sorted({key for value in values for key in value})
        field_types = {
            key: merged_type_text([value[key] for value in values if key in value])
            for key in keys
        }
        fields = ",".join(
            f"{key}:{field_type}"
            for key, field_type in field_types.items()
            if field_type
        )
        return f"struct<{fields}>" if fields else None
    return types.pop() if len(types) == 1 else "string"


def nodes(value, path="$"):
    """Yield a (path, value) pair for a value and each of its descendants."""
    yield path, value
    if isinstance(value, dict):
        for key, member in value.items():
            yield from nodes(member, path + "." + re.sub(r"([.\[\\])", r"\\\1", key))
    elif isinstance(value, list):
        for element in value:
            yield from nodes(element, path + "[]")


def flat_rows(value, path=()):
    """Flatten a nested value into rows, each a list of (key path, scalar) pairs for its non-null cells."""
    if isinstance(value, dict):
        member_rows = [
            flat_rows(member, (*path, key))
            for key, member in value.items()
            if member is not None
        ]
        return [sum(combination, []) for combination in product(*member_rows)]
    if isinstance(value, list):
        return [row for element in value for row in flat_rows(element, path)] or [[]]
    return [[] if value is None else [(path, value)]]


def shortest_distances(edges, start):
    """Return the shortest path length from ``start`` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]
