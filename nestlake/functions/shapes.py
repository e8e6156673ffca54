"""Shapes: plain Python representations of JSON schemas, convertible to Spark types or type strings.

A shape is a type name, a list of one shape (an array), a dict of shapes (a struct) or a tuple of one shape (a string
with embedded JSON). It describes only the schema, so its size is independent of the row count.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nestlake.functions.json_walk import (
    ELEMENT_STEP,
    EMBEDDED_STEP,
    ESCAPED_CHARACTER,
    PATH_STEP,
    ROOT,
    map_documents,
    opened,
    to_arrow_strings,
    infer_type_name,
)
from nestlake.functions.types import embedded_json_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Shape = str | list | dict | tuple

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


def infer_shape(value: Any, open_embedded: bool = False) -> Shape:
    """Infer the shape of a parsed JSON value.

    An array's element type comes from its first element. Nulls and the elements of empty arrays default to string.
    """
    if open_embedded:
        value = opened(value)
    if isinstance(value, dict):
        return {
            key: infer_shape(member, open_embedded) for key, member in value.items()
        }
    if isinstance(value, list):
        return [infer_shape(value[0], open_embedded) if value else "string"]
    return "string" if value is None else infer_type_name(value)


def build_shape_from_paths(types_by_path: Mapping[str, str]) -> Shape:
    """Build a record's shape from the merged type of each path, with keys sorted by code point.

    Paths nested under a scalar are ignored unless they refer to embedded JSON. Empty structs and arrays of empty
    structs are dropped.
    """
    children_by_path: dict[str, dict] = {}
    for path in sorted(types_by_path, key=len, reverse=True):
        shape = types_by_path[path]
        children = children_by_path.pop(path, {})
        if shape == "struct":
            shape = _build_struct_fields(children) or None
        elif shape == "array":
            element_shape = children.get(ELEMENT_STEP, "string")
            shape = element_shape and [element_shape]
        elif embedded_shape := children.get(EMBEDDED_STEP):
            shape = (embedded_shape,)
        last_step = re.findall(PATH_STEP, path)[-1]
        children_by_path.setdefault(path.removesuffix(last_step), {})[last_step] = shape
    return _build_struct_fields(children_by_path.get(ROOT, {}))


def format_shape(shape: Shape) -> str:
    """Format a shape using ``struct<key:type,...>`` and ``array<type>`` notation."""
    if isinstance(shape, dict):
        return (
            "struct<"
            + ",".join(
                [f"{key}:{format_shape(member)}" for key, member in shape.items()]
            )
            + ">"
        )
    return f"array<{format_shape(shape[0])}>" if isinstance(shape, list) else shape


def to_spark_type(shape: Shape) -> DataType:
    """Convert a shape to a Spark type that is nullable at every level."""
    if isinstance(shape, dict):
        return StructType(
            [StructField(key, to_spark_type(member)) for key, member in shape.items()]
        )
    if isinstance(shape, tuple):
        return embedded_json_type(to_spark_type(shape[0]))
    return (
        ArrayType(to_spark_type(shape[0]))
        if isinstance(shape, list)
        else _SCALAR_TYPES[shape]
    )


def infer_json_type_string(text: Column | str) -> Column:
    """Infer each document's type string, including embedded JSON. Returns null for invalid JSON."""

    def infer_type_strings(texts: pa.Array) -> pa.Array:
        return to_arrow_strings(
            map_documents(
                texts, lambda doc: format_shape(infer_shape(doc, open_embedded=True))
            )
        )

    return arrow_udf(infer_type_strings, StringType())(text)


def _build_struct_fields(children: Mapping[str, Shape | None]) -> dict:
    fields = {
        step: shape
        for step, shape in children.items()
        if shape and step != ELEMENT_STEP
    }
    return dict(
        sorted(
            (re.sub(ESCAPED_CHARACTER, r"\1", step[1:]), shape)
            for step, shape in fields.items()
        )
    )
