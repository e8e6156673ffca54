"""Transformations of nested Spark data types."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EMBEDDED_JSON_METADATA = {"comment": "the JSON that the text holds"}

# Beyond roughly these limits, planning time for per-field expressions grows much faster than the schema size.
_COMPACT_LEVELS, _COMPACT_FIELDS = 24, 400


def embedded_json_type(json_type: DataType) -> StructType:
    """Build the type for a string that may contain JSON: the raw ``text`` and the parsed ``json``."""
    return StructType(
        [
            StructField("text", StringType()),
            StructField("json", json_type, metadata=_EMBEDDED_JSON_METADATA),
        ]
    )


def is_embedded_json_type(data_type: DataType) -> bool:
    """Check whether the type was created by :func:`embedded_json_type`."""
    has_expected_fields = isinstance(data_type, StructType) and data_type.names == [
        "text",
        "json",
    ]
    return has_expected_fields and data_type["json"].metadata == _EMBEDDED_JSON_METADATA


def get_types_by_depth(data_type: DataType) -> list[list[DataType]]:
    """Return the type and its nested types, grouped by depth."""

    def get_child_types(parent: DataType) -> list[DataType]:
        if isinstance(parent, StructType):
            return [field.dataType for field in parent]
        if isinstance(parent, MapType):
            return [parent.valueType]
        return [parent.elementType] if isinstance(parent, ArrayType) else []

    levels = [[data_type]]
    while next_level := [
        child for parent in levels[-1] for child in get_child_types(parent)
    ]:
        levels.append(next_level)
    return levels


def is_compact(data_type: DataType) -> bool:
    """Check whether a type is small enough to process field by field. Affects only query plans, never results."""
    levels = get_types_by_depth(data_type)
    return len(levels) <= _COMPACT_LEVELS and sum(map(len, levels)) <= _COMPACT_FIELDS


def rename_fields(
    data_type: DataType, rename: Callable[[list[str]], list[str]]
) -> DataType:
    """Recursively apply ``rename`` to each struct's field names and make the type nullable at every level.

    Casting a column to the result renames its fields without changing the values.
    """
    if isinstance(data_type, StructType):
        renamed = zip(rename(data_type.names), data_type.fields)
        return StructType(
            [
                StructField(
                    name, rename_fields(field.dataType, rename), True, field.metadata
                )
                for name, field in renamed
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(rename_fields(data_type.elementType, rename))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, rename_fields(data_type.valueType, rename))
    return data_type


def make_nullable(data_type: DataType) -> DataType:
    """Return the type with every struct field, array element and map value nullable."""
    return rename_fields(data_type, list)


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a ``StructType`` or DDL string to a schema that is nullable at every level."""
    return make_nullable(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def rename_fields_by_position(data_type: DataType) -> DataType:
    """Rename fields to ``_0``, ``_1``, ..., so they are safe to use in SQL regardless of the source keys."""
    return rename_fields(
        data_type, lambda names: [f"_{position}" for position in range(len(names))]
    )


def prune_type(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a type to the fields selected by the dotted ``paths``. Arrays are traversed without a path step."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_type(data_type.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return StructType(
        [
            (
                data_type[name]
                if "" in subpaths
                else StructField(name, prune_type(data_type[name].dataType, subpaths))
            )
            for name, subpaths in subpaths_by_field.items()
        ]
    )
