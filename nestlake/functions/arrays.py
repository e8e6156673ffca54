"""Expressions over array columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    flatten,
    from_json,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call. ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def length(array: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def flat_map(array: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and concatenate the resulting arrays, skipping null arrays."""
    return flatten(array_compact(transform(array, func)))


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, planning and evaluating ``value`` only once however often ``func`` references it."""
    return transform(F.array(value), func)[0]


def prefix_scan(array: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative and preserve the element type.

    Appending to an array copies it, so a fold would take quadratic time. Stride doubling takes O(n log n).
    """

    def scan_step(values: Column, stride: Column) -> Column:
        return transform(
            values,
            lambda x, i: when(i < stride, x).otherwise(combine(values[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        strides = F.filter(
            array_literal([1 << power for power in range(31)], "int"),
            lambda s: s < size(values),
        )
        return when(size(values) < 2, values).otherwise(
            aggregate(strides, values, scan_step)
        )

    return bind_once(array, scan)


def with_sorted(array: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the sorted array, sorting once per row however often a lambda in ``func`` references it."""
    return bind_once(sort_array(array), func)


def sorted_distinct(array: Column | str) -> Column:
    """Sort and deduplicate an array, avoiding the quadratic cost of ``array_distinct`` on structs."""
    return with_sorted(
        array,
        lambda ordered: F.filter(
            ordered, lambda item, i: (i == 0) | ~item.eqNullSafe(get(ordered, i - 1))
        ),
    )
