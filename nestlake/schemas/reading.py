"""Read JSON into typed tables using inferred or explicit schemas."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nestlake.functions.json_walk import (
    ELEMENT_STEP,
    EMBEDDED_STEP,
    ESCAPED_CHARACTER,
    ROOT,
    json_leaves,
    key_step,
    opened,
    split_path,
)
from nestlake.functions.names import deduplicate_names
from nestlake.functions.types import (
    is_compact,
    is_embedded_json_type,
    rename_fields_by_position,
    rename_fields,
)
from nestlake.operators.json_read import (
    ConformanceRules,
    is_json_object,
    starts_with_object,
    with_json_object,
    with_json_records,
)
from nestlake.operators.relational import collect_bounded
from nestlake.schemas.inference import (
    MAX_SCHEMA_PATHS,
    infer_embedded_types,
    infer_path_types,
    infer_schema,
    extract_object_paths,
    parse_document,
    build_schema_from_paths,
    infer_document_type,
)
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import read_lines
from nestlake.sources.literals import create_literal_df

# The first record is almost always within this many lines, so checking them first avoids parsing the rest.
_LEADING_LINES = 100

_PRECISE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into one typed row per record: a top-level JSON object, or each object in a top-level array.

    Values that don't match the schema become null; string columns accept any value. Keys are renamed only where Spark
    would misread them: the second of two that differ only in case gets ``_2``, and ``${`` becomes ``$_{``.
    """
    parsed = with_json_records(
        lines.select("line_text"),
        "line_text",
        schema,
        "record",
        ConformanceRules.LENIENT,
    )
    return _expand_record_columns(
        parsed.select(explode("record").alias("record")), schema
    )


def read_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`read_records`, but only for lines that are JSON objects."""
    parsed = with_json_object(
        lines.select("line_text"),
        "line_text",
        schema,
        "record",
        ConformanceRules.LENIENT,
    )
    return _expand_record_columns(parsed.filter(col("record").isNotNull()), schema)


def read_json_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    sample_fraction: float = 0.1,
    seed: int = 0,
    widen: bool = False,
) -> DataFrame:
    """Read all records from JSON Lines files using a schema inferred from a sample."""
    lines = read_lines(spark, paths)
    return read_records(lines, infer_schema(lines, sample_fraction, seed, widen))


def load_typed_table(
    catalog: Catalog,
    table: str,
    lines: DataFrame,
    sample_fraction: float = 1.0,
    seed: int = 0,
    widen: bool = False,
) -> DataFrame:
    """Load all records into a table with an inferred schema, and return its :func:`compute_leaf_statistics`.

    Elements of always-empty arrays only have a default type, so they are excluded from the statistics.
    """
    path_types = infer_path_types(lines, sample_fraction, seed, widen)
    schema = build_schema_from_paths(path_types)
    return _compute_observed_leaf_statistics(
        catalog.store(table, read_records(lines, schema)), schema, path_types
    )


def read_embedded_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the objects in JSON Lines files using their merged schema, also parsing embedded JSON strings.

    Each such string becomes a struct of the raw ``text``, even if malformed, and the parsed ``json``.
    """
    lines = read_lines(spark, paths)
    return read_objects(lines, build_schema_from_paths(infer_embedded_types(lines)))


def load_embedded_table(catalog: Catalog, table: str, lines: DataFrame) -> DataFrame:
    """Load a log into a table as in :func:`read_embedded_json`, and return its :func:`compute_leaf_statistics`."""
    path_types = infer_embedded_types(lines)
    schema = build_schema_from_paths(path_types)
    return _compute_observed_leaf_statistics(
        catalog.store(table, read_objects(lines, schema)), schema, path_types
    )


def read_by_first_record(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the objects in JSON Lines files using the schema from :func:`infer_first_file_record_schema`."""
    return read_objects(
        read_lines(spark, paths), infer_first_file_record_schema(spark, paths)
    )


def load_by_first_record(
    catalog: Catalog, table: str, paths: str | Sequence[str]
) -> DataFrame:
    """Load files into a table as in :func:`read_by_first_record`, and return its :func:`compute_leaf_statistics`."""
    schema = (
        _drop_empty_structs(infer_first_file_record_schema(catalog.spark, paths))
        or StructType()
    )
    return compute_leaf_statistics(
        store_objects(catalog, table, read_lines(catalog.spark, paths), schema), schema
    )


def store_objects(
    catalog: Catalog, table: str, lines: DataFrame, schema: StructType
) -> DataFrame:
    """Write the JSON object lines to a table and read it back. Empty structs are dropped from ``schema``."""
    return catalog.store(
        table, read_objects(lines, _drop_empty_structs(schema) or StructType())
    )


def read_document(
    spark: SparkSession, document: str | dict, parse_embedded: bool = True
) -> DataFrame:
    """Read one JSON object, given as a string or dict, as a typed row. Any other input goes in a ``value`` column.

    With ``parse_embedded``, strings containing JSON objects or arrays become nested columns.
    """
    try:
        value = parse_document(document)
    except ValueError:
        return create_literal_df(spark, [(str(document),)], "value string")
    value = _parse_embedded_json(value) if parse_embedded else value
    record = value if isinstance(value, dict) else {"value": value}
    return read_objects(
        create_literal_df(spark, [(json.dumps(record),)], "line_text string"),
        infer_document_type(record),
    )


def infer_first_record_schema(lines: DataFrame) -> StructType:
    """Infer the schema of the JSON object with the lowest ``line_id``, or return an empty schema if there is none."""
    lines = lines.select("line_id", "line_text").filter(starts_with_object("line_text"))
    for candidates in (lines.orderBy("line_id").limit(_LEADING_LINES), lines):
        first_row = (
            candidates.filter(is_json_object("line_text")).orderBy("line_id").first()
        )
        if first_row:
            return infer_document_type(first_row.line_text)
    return StructType()


def infer_first_file_record_schema(
    spark: SparkSession, paths: str | Sequence[str]
) -> StructType:
    """Infer the schema of the first JSON object in the files, ordered by file name and then by position.

    Each struct also gets a string field for every key that appears at that path only in other objects.
    """
    base_schema = infer_first_record_schema(read_lines(spark, paths, with_places=True))
    struct_paths = [
        path
        for path, data_type in _walk_schema(base_schema)
        if isinstance(data_type, StructType)
    ]
    last_step = element_at(split_path("path"), -1)
    child_fields = (
        extract_object_paths(read_lines(spark, paths))
        .filter(col("path") != ROOT)
        .select("path")
        .distinct()
        .select("path", explode(array(last_step)).alias("step"))
        .select(left("path", length("path") - length("step")).alias("place"), "step")
        .filter(col("step").startswith(".") & col("place").isin(struct_paths))
    )
    keys_by_path = defaultdict(list)
    for parent_path, step in collect_bounded(
        child_fields, MAX_SCHEMA_PATHS, "paths for one schema"
    ):
        keys_by_path[parent_path].append(re.sub(ESCAPED_CHARACTER, r"\1", step[1:]))
    return _add_missing_string_fields(base_schema, ROOT, keys_by_path)


def compute_schema_coverage(lines: DataFrame, schema: StructType) -> DataFrame:
    """For each JSON object line, count the non-null scalars that are ``kept`` and ``lost`` when read with ``schema``.

    A value is kept if it matches its field's type, is a long in a double field, or is at or below a string field.
    """
    leaf_types = dict(get_leaf_types(schema))
    accepted = [f"{type_name} {path}" for path, type_name in leaf_types.items()]
    accepted += [
        f"long {path}"
        for path, type_name in leaf_types.items()
        if type_name == "double"
    ]
    string_paths = "|".join(
        re.escape(path)
        for path, type_name in leaf_types.items()
        if type_name == "string"
    )
    path = col("path")
    data_type = col("data_type")
    is_compatible = concat_ws(" ", data_type, path).isin(accepted) | path.rlike(
        rf"\A(?:{string_paths})(?:[.\[]|\z)"
    )
    is_kept = when(~data_type.isin("struct", "array", "void"), is_compatible)

    def count_values_where(condition: Column) -> Column:
        return F.sum(when(condition, col("value_count")).otherwise(0))

    flagged = extract_object_paths(lines, "line_id").withColumn("is_kept", is_kept)
    return flagged.groupBy("line_id").agg(
        count_values_where(col("is_kept")).alias("kept"),
        count_values_where(~col("is_kept")).alias("lost"),
    )


def get_leaf_types(
    schema: StructType, *, as_stored: bool = False
) -> list[tuple[str, str]]:
    """Return the path and type name of every scalar leaf, in schema order.

    An embedded JSON string is listed at its own path, with its contents under a ``[json]`` step. With ``as_stored``,
    it is listed under its two struct fields instead.
    """
    container_types = (StructType, ArrayType)
    nodes = _walk_schema(schema, ROOT, as_stored)
    return [
        (path, data_type.typeName())
        for path, data_type in nodes
        if not isinstance(data_type, container_types)
    ]


def compute_leaf_statistics(records: DataFrame, schema: StructType) -> DataFrame:
    """Compute statistics for each scalar leaf of a table read with ``schema``, in a single pass.

    ``value_count`` is the non-null count, ``total`` is the numeric sum and ``latest`` is the maximum timestamp.
    """
    id_type, leaf_ids, values = (
        _extract_leaves_by_schema
        if is_compact(schema)
        else _extract_leaves_by_json_walk
    )(records)
    leaf_rows = [
        (leaf_id, *leaf_info)
        for leaf_id, leaf_info in zip(leaf_ids, get_leaf_types(schema), strict=True)
    ]
    stats = (
        values.groupBy("leaf")
        .agg(count("*"), F.sum("number"), F.max("moment"))
        .toDF("leaf", "n", "sum", "max")
    )
    return (
        create_literal_df(
            records.sparkSession,
            leaf_rows,
            f"leaf {id_type}, path string, data_type string",
        )
        .join(stats, "leaf", "left")
        .select(
            "path",
            "data_type",
            coalesce("n", lit(0)).alias("value_count"),
            when(col("data_type") != "string", col("sum")).alias("total"),
            when(col("data_type") == "timestamp", col("max")).alias("latest"),
        )
    )


def _extract_leaves_by_schema(records: DataFrame) -> tuple[str, Sequence, DataFrame]:
    """Return the leaf ID type, the leaf IDs, and one (``leaf``, ``number``, ``moment``) row per non-null scalar."""
    leaf_ids = range(len(get_leaf_types(records.schema)))
    record_df = records.select(
        struct("*").cast(rename_fields_by_position(records.schema)).alias("record")
    )
    values = record_df.selectExpr(
        f"inline({_build_leaf_values_sql('record', records.schema, iter(leaf_ids), 0)})"
    )
    return "int", leaf_ids, values.toDF("leaf", "number", "moment")


def _extract_leaves_by_json_walk(records: DataFrame) -> tuple[str, Sequence, DataFrame]:
    """Like :func:`_extract_leaves_by_schema`, but traverse rows as JSON so the plan doesn't grow with the schema."""
    scalars = records.select(
        inline(
            json_leaves(
                to_json(struct("*"), _PRECISE_TIMESTAMP_OPTIONS), positions=False
            )
        )
    ).dropna()
    values = scalars.select(
        "path",
        *[
            col("value").try_cast(type_name)
            for type_name in ("double", "timestamp_ltz")
        ],
    )
    paths = [path for path, _ in get_leaf_types(records.schema, as_stored=True)]
    return "string", paths, values.toDF("leaf", "number", "moment")


def _compute_observed_leaf_statistics(
    records: DataFrame, schema: StructType, path_types: Mapping[str, str]
) -> DataFrame:
    unobserved_paths = [
        path for path, _ in get_leaf_types(schema) if path not in path_types
    ]
    return compute_leaf_statistics(records, schema).filter(
        ~col("path").isin(unobserved_paths)
    )


def _walk_schema(
    data_type: DataType, path: str = ROOT, as_stored: bool = False
) -> Iterator[tuple[str, DataType]]:
    """Yield (path, type) for a data type and all its nested types, in pre-order."""
    if is_embedded_json_type(data_type) and not as_stored:
        yield path, StringType()
        yield from _walk_schema(data_type[1].dataType, path + EMBEDDED_STEP)
        return
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_schema(
                field.dataType, path + key_step(field.name), as_stored
            )
    elif isinstance(data_type, ArrayType):
        yield from _walk_schema(data_type.elementType, path + ELEMENT_STEP, as_stored)


def _add_missing_string_fields(
    data_type: DataType, path: str, keys_by_path: Mapping[str, Sequence[str]]
) -> DataType:
    """Add a string field to each struct for every missing key listed under its path in ``keys_by_path``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _add_missing_string_fields(
                data_type.elementType, path + ELEMENT_STEP, keys_by_path
            )
        )
    if not isinstance(data_type, StructType):
        return data_type
    field_types = {
        field.name: _add_missing_string_fields(
            field.dataType, path + key_step(field.name), keys_by_path
        )
        for field in data_type
    }
    field_types |= {
        key: StringType()
        for key in sorted(keys_by_path.get(path, ()))
        if key not in field_types
    }
    return StructType([StructField(*entry) for entry in field_types.items()])


def _drop_empty_structs(data_type: DataType) -> DataType | None:
    if isinstance(data_type, StructType):
        field_types = {
            field.name: _drop_empty_structs(field.dataType) for field in data_type
        }
        fields = [
            StructField(name, field_type)
            for name, field_type in field_types.items()
            if field_type is not None
        ]
        return StructType(fields) if fields else None
    if isinstance(data_type, ArrayType):
        element_type = _drop_empty_structs(data_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    return data_type


def _build_leaf_values_sql(
    value_sql: str, data_type: DataType, leaf_ids: Iterator[int], depth: int
) -> str:
    """Build SQL for an array with one (leaf ID, number, timestamp) struct per non-null scalar in ``value_sql``."""
    empty_array_sql = (
        "array()::array<struct<col1 int, col2 double, col3 timestamp_ltz>>"
    )
    if isinstance(data_type, StructType):
        field_exprs = [
            _build_leaf_values_sql(f"{value_sql}._{i}", f.dataType, leaf_ids, depth)
            for i, f in enumerate(data_type)
        ]
        leaves_sql = f"concat({', '.join([empty_array_sql, *field_exprs])})"
    elif isinstance(data_type, ArrayType):
        element_var = f"_item{depth}"
        element_sql = _build_leaf_values_sql(
            element_var, data_type.elementType, leaf_ids, depth + 1
        )
        leaves_sql = f"flatten(transform({value_sql}, {element_var} -> {element_sql}))"
    else:
        number_sql = value_sql if isinstance(data_type, NumericType) else "NULL"
        timestamp_sql = value_sql if isinstance(data_type, TimestampType) else "NULL"
        leaves_sql = f"array(struct({next(leaf_ids)}, {number_sql}::double, {timestamp_sql}::timestamp_ltz))"
    return f"if({value_sql} IS NULL, {empty_array_sql}, {leaves_sql})"


def _expand_record_columns(parsed: DataFrame, schema: StructType) -> DataFrame:
    sanitized_schema = rename_fields(
        schema, lambda keys: deduplicate_names(key.replace("${", "$_{") for key in keys)
    )
    return parsed.select(col("record").cast(sanitized_schema)).select("record.*")


def _parse_embedded_json(value: Any) -> Any:
    value = opened(value)
    if isinstance(value, dict):
        return {key: _parse_embedded_json(child) for key, child in value.items()}
    return (
        [_parse_embedded_json(element) for element in value]
        if isinstance(value, list)
        else value
    )
