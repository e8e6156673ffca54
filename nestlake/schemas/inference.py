"""Infer nested schemas from JSON lines.

Spark aggregates the log to one row per path. Only those rows are used to build the schema tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    get,
    inline,
    lit,
    overlay,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from nestlake.functions.json_parse import parse
from nestlake.functions.json_walk import (
    ELEMENT_STEP,
    EMBEDDED_STEP,
    ROOT,
    TYPE_NAMES,
    json_paths,
    split_path,
)
from nestlake.functions.shapes import (
    infer_json_type_string,
    build_shape_from_paths,
    infer_shape,
    format_shape,
    to_spark_type,
)
from nestlake.operators.joins import lookup
from nestlake.operators.json_read import explode_json_arrays, starts_with_object
from nestlake.operators.relational import collect_bounded, sample_rows
from nestlake.scratch import checkpoint
from nestlake.sources.catalog import Catalog
from nestlake.sources.literals import create_literal_df

PLAIN_TEXT_SHAPE = {"value": "string"}

# A merged schema with more paths than this indicates data values used as keys, and is too wide for a table. Paths
# dropped during the merge don't count toward the limit.
MAX_SCHEMA_PATHS = 100_000


def extract_object_paths(
    lines: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per JSON object line, ``path`` and ``data_type``, with ``value_count`` and ``passthrough_cols``."""
    return lines.filter(starts_with_object("line_text")).select(
        *passthrough_cols, inline(json_paths("line_text"))
    )


def seen_types(null_is_string: bool = True) -> Column:
    """Aggregate ``data_type`` into sorted distinct types. Nulls count as string if ``null_is_string``, else are ignored.

    The aggregation buffer is one flag per type, which, unlike a set, supports Spark's fast hash aggregate.
    """
    has_type = {name: col("data_type") == name for name in TYPE_NAMES}
    is_null = has_type.pop("void")
    if null_is_string:
        has_type["string"] |= is_null
    return array_compact(
        array(*[when(bool_or(condition), name) for name, condition in has_type.items()])
    )


def merged_type(widen: bool = False) -> Column:
    """Aggregate ``data_type`` into a single type per group, falling back to string on conflict.

    With ``widen``, nulls are ignored and a mix of long and double is widened to double.
    """
    types = seen_types(null_is_string=not widen)
    resolved_type = when(size(types) == 1, get(types, 0))
    if widen:
        resolved_type = resolved_type.when(types == lit(["double", "long"]), "double")
    return resolved_type.otherwise("string")


def merge_path_types(lines: DataFrame) -> DataFrame:
    """Return each path's ``seen_types``, ``merged_type`` and ``in_schema`` flag.

    A path is excluded from the schema when a type conflict resolves one of its ancestors to string.
    """
    paths = checkpoint(
        extract_object_paths(lines)
        .filter(col("path") != ROOT)
        .groupBy("path")
        .agg(
            array_join(seen_types(), ",").alias("seen_types"),
            merged_type().alias("merged_type"),
        )
    )
    orphaned_paths = _find_orphaned_paths(paths).withColumn("in_schema", lit(False))
    return paths.join(orphaned_paths, "path", "left").fillna({"in_schema": True})


def infer_path_types(
    lines: DataFrame, sample_fraction: float = 1.0, seed: int = 0, widen: bool = False
) -> dict[str, str]:
    """Infer the merged type of every path in the log's records: top-level objects and objects in top-level arrays.

    A ``sample_fraction`` below 1 samples the records, falling back to a full scan if the sample yields no paths.
    """
    sample = lines.select("line_text")
    if sample_fraction != 1:
        sample = sample_rows(
            explode_json_arrays(sample, "line_text"), sample_fraction, seed
        )
    path, array_prefix = col("path"), f"{ROOT}[]."
    path_in_record = when(
        path.startswith(array_prefix),
        overlay(path, lit(f"{ROOT}."), 1, len(array_prefix)),
    )
    paths = (
        sample.select(inline(json_paths("line_text")))
        .groupBy(path_in_record.otherwise(path).alias("path"))
        .agg(merged_type(widen).alias("merged_type"))
        .filter(path.startswith(f"{ROOT}."))
    )
    path_types = _collect_path_types(paths)
    return (
        path_types
        if path_types or sample_fraction == 1
        else infer_path_types(lines, widen=widen)
    )


def infer_embedded_types(lines: DataFrame) -> dict[str, str]:
    """Infer the merged type of every path in the log's objects, including embedded JSON under ``[json]`` steps.

    If the strings at a path contain both objects and arrays, only the objects are expanded.
    """
    is_embedded_root = col("path").endswith(EMBEDDED_STEP) & (
        element_at(split_path("path"), -1) == EMBEDDED_STEP
    )
    resolved_type = when(
        is_embedded_root & bool_or(col("data_type") == "struct"), "struct"
    ).otherwise(merged_type())
    paths = lines.filter(starts_with_object("line_text")).select(
        inline(json_paths("line_text", open_embedded=True))
    )
    return _collect_path_types(
        paths.filter(col("path") != ROOT)
        .groupBy("path")
        .agg(resolved_type.alias("merged_type"))
    )


def build_schema_from_paths(path_types: dict[str, str]) -> StructType:
    """Build a nested schema from the output of :func:`infer_path_types`. Every field is nullable."""
    return to_spark_type(build_shape_from_paths(path_types))


def infer_schema(
    lines: DataFrame, sample_fraction: float = 1.0, seed: int = 0, widen: bool = False
) -> StructType:
    """Infer a log's schema, merging types across its records and all their array elements with :func:`merged_type`."""
    return build_schema_from_paths(
        infer_path_types(lines, sample_fraction, seed, widen)
    )


def parse_document(document: str | Any) -> Any:
    """Parse JSON text, or normalize Python values by converting non-JSON types, such as dates, to strings."""
    return (
        parse(document)
        if isinstance(document, str)
        else json.loads(json.dumps(document, default=str))
    )


def infer_document_type(document: str | Any, open_embedded: bool = False) -> DataType:
    """Infer the type of one document, given as JSON text or Python values. Invalid JSON is typed as string."""
    try:
        value = parse_document(document)
    except ValueError:
        return StringType()
    return to_spark_type(infer_shape(value, open_embedded))


def infer_schema_from_documents(
    spark: SparkSession, documents: Iterable[str | dict], widen: bool = False
) -> StructType:
    """Run :func:`infer_schema` on in-memory sample documents, given as JSON text or Python values."""
    rows = [(json.dumps(parse_document(document)),) for document in documents]
    return infer_schema(create_literal_df(spark, rows, "line_text string"), widen=widen)


def infer_line_schemas(lines: DataFrame) -> DataFrame:
    """Infer ``schema_text`` for each line. A non-JSON line gets a single ``value`` field containing its raw text."""
    line_schemas = lines.select(
        "line_id", "line_text", infer_json_type_string("line_text").alias("schema_text")
    )
    return line_schemas.select(
        "line_id",
        coalesce("schema_text", lit(format_shape(PLAIN_TEXT_SHAPE))).alias(
            "schema_text"
        ),
        when(col("schema_text").isNull(), col("line_text")).alias("value"),
    )


def feed_schemas(lines: DataFrame) -> DataFrame:
    """Infer one merged schema per ``feed``, as human-readable ``schema_text`` and as ``schema_json`` for Spark.

    Each schema is built from one row per path retained by the merge, so a feed's task holds only the schema in memory.
    """

    def build_feed_schema(paths: pa.Table) -> pa.Table:
        path_types = dict(
            zip(paths["path"].to_pylist(), paths["merged_type"].to_pylist())
        )
        root_index = list(path_types).index(ROOT)
        del path_types[ROOT]
        shape = build_shape_from_paths(path_types)
        schema = {
            "schema_text": [format_shape(shape)],
            "schema_json": [to_spark_type(shape).json()],
        }
        return pa.table(
            {
                "feed": paths["feed"].slice(root_index, 1),
                "lines": paths["values"].slice(root_index, 1),
                **schema,
            }
        )

    paths = checkpoint(
        extract_object_paths(lines, "feed")
        .groupBy("feed", "path")
        .agg(merged_type().alias("merged_type"), F.sum("value_count").alias("values"))
    )
    return (
        lookup(
            paths, _find_orphaned_paths(paths, "feed"), ["feed", "path"], "left_anti"
        )
        .groupBy("feed")
        .applyInArrow(
            build_feed_schema,
            "feed string, lines bigint, schema_text string, schema_json string",
        )
    )


def load_feed_schema(catalog: Catalog, table: str, feed: str) -> StructType:
    """Load a feed's schema from a table that stores the output of :func:`feed_schemas`."""
    schema_row = (
        catalog.read(table).filter(col("feed") == feed).select("schema_json").first()
    )
    if schema_row is None:
        raise KeyError(f"{table} has no schema for the feed {feed!r}")
    return StructType.fromJson(parse(schema_row.schema_json))


def _collect_path_types(paths: DataFrame) -> dict[str, str]:
    """Collect merged types by path. Orphaned paths are filtered out in Spark only if the path limit is exceeded."""
    paths = checkpoint(paths)
    if len(rows := paths.take(MAX_SCHEMA_PATHS + 1)) > MAX_SCHEMA_PATHS:
        valid_paths = paths.join(_find_orphaned_paths(paths), "path", "left_anti")
        rows = collect_bounded(valid_paths, MAX_SCHEMA_PATHS, "paths for one schema")
    return dict(rows)


def _find_orphaned_paths(paths: DataFrame, *group_cols: str) -> DataFrame:
    """Find paths that conflict with an ancestor's ``merged_type``, e.g. a non-struct's field or a non-array's element."""

    def build_ancestor_constraint(step: Column, depth: Column) -> Column:
        ancestor_path = concat(lit(ROOT), array_join(F.slice("steps", 1, depth), ""))
        required_type = (
            when(step == ELEMENT_STEP, "array")
            .when(step == EMBEDDED_STEP, "string")
            .otherwise("struct")
        )
        return struct(ancestor_path.alias("place"), required_type.alias("needed"))

    constraints = paths.withColumn("steps", split_path("path")).select(
        *group_cols, "path", inline(transform("steps", build_ancestor_constraint))
    )
    ancestor_types = paths.select(
        *group_cols, col("path").alias("place"), "merged_type"
    )
    mismatches = lookup(
        constraints, ancestor_types, [*group_cols, "place"], "inner"
    ).filter(col("needed") != col("merged_type"))
    return mismatches.select(*group_cols, "path").distinct()
