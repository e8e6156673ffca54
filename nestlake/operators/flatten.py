"""Schema-driven flattening of nested DataFrames.

These transformations use only projections and generators, so they trigger no shuffles or actions and support streaming.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    explode_outer,
    greatest,
    lit,
    posexplode,
    size,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from nestlake.functions.arrays import length
from nestlake.functions.names import clean_name, quote_identifier, deduplicate_names

_NESTED_TYPES = (StructType, ArrayType, MapType)

# Field limit for whole-stage codegen to fuse chained generators. Above it, each generator copies every column.
_MAX_COMPILED_FIELDS = 100


@dataclass(frozen=True, eq=False)
class _PendingColumn:
    """A column to be projected: its field path, data type, expression, and the struct it is packed into, if any."""

    path: tuple[str, ...]
    data_type: DataType
    column: Column
    pack: str | None = None

    def members(self) -> Iterator[_PendingColumn]:
        """Recursively yield a struct's non-struct fields, or the column itself if it is not a struct."""
        if not isinstance(self.data_type, StructType):
            yield self
            return
        fields = self.data_type.fields
        names = deduplicate_names(self.data_type.names)
        struct = self.column
        if names != self.data_type.names:
            # Spark can't resolve fields that differ only in case until they are renamed.
            struct = struct.cast(
                StructType([StructField(n, f.dataType) for n, f in zip(names, fields)])
            )
        for name, field in zip(names, fields):
            yield from _PendingColumn(
                (*self.path, field.name), field.dataType, struct.getField(name)
            ).members()

    def placement(self) -> tuple[bool, int]:
        """Return a sort key that orders scalars first, then arrays by nesting depth, then maps."""
        depth, inner_type = 0, self.data_type
        while isinstance(inner_type, ArrayType):
            depth = depth + 1
            inner_type = inner_type.elementType
        return isinstance(inner_type, MapType), depth


def flatten(df: DataFrame, separator: str = "_", max_depth: int = 50) -> DataFrame:
    """Flatten structs, arrays and maps into scalar columns with sanitized, unique names.

    * Structs are expanded in place into columns named ``parent<separator>child``.
    * Arrays are exploded to one row per element and moved to the end. A null or empty array preserves the row,
      with a null value.
    * Maps are exploded to one ``key=value`` string per row and placed after the arrays. A null or empty map
      preserves the row, with an empty string.

    Sibling arrays and maps produce a Cartesian product; use :func:`count_flattened_rows` to compute its size or
    :func:`split_into_child_tables` to avoid it. Each level of ``max_depth`` expands all structs, then explodes the
    resulting array and map columns. Deeper levels stay nested.
    """
    df, columns = _rename_by_position(df)
    for _ in range(max_depth):
        if not any(isinstance(col.data_type, _NESTED_TYPES) for col in columns):
            break
        members = sorted(
            (member for col in columns for member in col.members()),
            key=_PendingColumn.placement,
        )
        df, members = _project_values(df, members)
        columns = []
        for position, member in enumerate(members):
            df, data_type = _explode_nested(df, f"_{position}", member.data_type)
            columns.append(replace(member, data_type=data_type))
    return _select_with_flat_names(df, columns, separator)


def expand_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten struct columns only, leaving arrays, maps and the row count unchanged."""
    df, columns = _rename_by_position(df)
    return _select_with_flat_names(
        df, [member for col in columns for member in col.members()], separator
    )


def has_nested_columns(df: DataFrame) -> bool:
    """Return whether any column is a struct, an array or a map."""
    return any(isinstance(field.dataType, _NESTED_TYPES) for field in df.schema)


def count_flattened_rows(schema: StructType) -> Column:
    """Return an expression for the number of rows :func:`flatten` produces per input row, without exploding it."""
    row_counts = [
        _size(_PendingColumn((), field.dataType, F.col(quote_identifier(field.name))))
        for field in schema
    ]
    return reduce(mul, row_counts, lit(1).cast("bigint"))


def split_into_child_tables(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Normalize nested rows into linked flat tables, one per array, avoiding a Cartesian product of sibling arrays.

    ``levels`` maps the dotted path of each array of structs to its position column name, with parents listed first:
    ``{"orders": "order_pos", "orders.items": "item_pos"}``. The result maps ``""`` to the root table and each
    path to a table with one row per element: ``keys``, the zero-based positions and the level's scalar fields.
    """
    nested_dfs = {"": df}
    keys_by_path = {"": list(keys)}
    for path, pos_col in levels.items():
        parent, _, array_col = path.rpartition(".")
        keys_by_path[path] = [*keys_by_path[parent], pos_col]
        exploded = nested_dfs[parent].select(
            *keys_by_path[parent], posexplode(array_col).alias(pos_col, "_element")
        )
        level_df = exploded.select(*keys_by_path[path], "_element.*")
        nested_dfs[path] = level_df.toDF(*deduplicate_names(level_df.columns))
    flat_dfs = {path: expand_structs(level_df) for path, level_df in nested_dfs.items()}
    return {
        path: table.drop(
            *[
                field.name
                for field in table.schema
                if isinstance(field.dataType, _NESTED_TYPES)
            ]
        )
        for path, table in flat_dfs.items()
    }


def _rename_by_position(df: DataFrame) -> tuple[DataFrame, list[_PendingColumn]]:
    """Rename columns by position so that input names cannot collide with temporary columns."""
    if not isinstance(df, DataFrame):
        raise ValueError(
            f"only a Spark DataFrame can be flattened, not {type(df).__name__}"
        )
    columns = [
        _PendingColumn((field.name,), field.dataType, F.col(f"_{i}"))
        for i, field in enumerate(df.schema)
    ]
    return df.toDF(*[f"_{i}" for i in range(len(columns))]), columns


def _project_values(
    df: DataFrame, columns: list[_PendingColumn]
) -> tuple[DataFrame, list[_PendingColumn]]:
    """Project the pending columns under positional names.

    If the scalar columns exceed the codegen field limit, pack them into one struct that generators copy as a unit.
    """
    pack_names = sorted({col.pack for col in columns if col.pack})
    unpacked = {
        f"_{position}": col for position, col in enumerate(columns) if not col.pack
    }
    df = df.select(*pack_names, *[col.column for col in unpacked.values()]).toDF(
        *pack_names, *unpacked
    )
    projected = {
        col: replace(col, column=F.col(name)) for name, col in unpacked.items()
    }
    scalar_cols = [
        name
        for name, col in unpacked.items()
        if not isinstance(col.data_type, _NESTED_TYPES)
    ]
    if len(scalar_cols) > _MAX_COMPILED_FIELDS:
        pack = f"pack{len(pack_names)}"
        df = df.withColumn(pack, F.struct(*scalar_cols)).drop(*scalar_cols)
        projected |= {
            unpacked[c]: replace(unpacked[c], column=F.col(f"{pack}.{c}"), pack=pack)
            for c in scalar_cols
        }
    return df, [projected.get(col, col) for col in columns]


def _select_with_flat_names(
    df: DataFrame, columns: list[_PendingColumn], separator: str
) -> DataFrame:
    names = deduplicate_names(clean_name(separator.join(col.path)) for col in columns)
    return df.select(*[col.column for col in columns]).toDF(*names)


def _explode_nested(
    df: DataFrame, name: str, data_type: DataType
) -> tuple[DataFrame, DataType]:
    """Explode an array or map to one row per innermost element. Return the DataFrame and the column's new type."""
    if isinstance(data_type, ArrayType):
        elements = df.select("*", explode_outer(name).alias("element")).drop(name)
        return _explode_nested(
            elements.withColumnRenamed("element", name), name, data_type.elementType
        )
    if isinstance(data_type, MapType):
        entries = df.select("*", explode_outer(name).alias("key", "value"))
        parts = _stringify_map_part(
            F.col("key"), data_type.keyType
        ), _stringify_map_part(F.col("value"), data_type.valueType)
        return (
            entries.withColumn(name, concat_ws("=", *parts)).drop("key", "value"),
            StringType(),
        )
    return df, data_type


def _stringify_map_part(part: Column, data_type: DataType) -> Column:
    """Cast a map key or value to string. Scalar arrays become string arrays; other nested types become JSON."""
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, _NESTED_TYPES
    ):
        return part.cast("array<string>")
    return (
        to_json(part) if isinstance(data_type, _NESTED_TYPES) else part.cast("string")
    )


def _size(col: _PendingColumn) -> Column:
    """Compute a column's flattened row count, multiplying across struct fields and summing over array elements."""
    factors = []
    for member in col.members():
        if isinstance(member.data_type, MapType):
            factors.append(size(member.column))
        elif isinstance(member.data_type, ArrayType):
            factors.append(
                _sum_element_sizes(member.column, member.data_type.elementType)
            )
    return reduce(
        mul, [greatest(factor, lit(1)) for factor in factors], lit(1).cast("bigint")
    )


def _sum_element_sizes(array: Column, element_type: DataType) -> Column:
    if not isinstance(element_type, _NESTED_TYPES):
        return length(array)
    zero = lit(0).cast("bigint")
    return aggregate(
        array,
        zero,
        lambda acc, element: acc + _size(_PendingColumn((), element_type, element)),
    )
