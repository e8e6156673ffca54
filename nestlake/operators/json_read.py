"""Parse a column of JSON strings with a known schema.

``from_json`` nulls out a whole array when one element has the wrong type, and accepts trailing text. Parsing
through ``VARIANT`` instead converts each value independently: one that is missing, null or of another JSON
type becomes null without affecting the others. Keys are case-sensitive, and those not in the schema are dropped.

Spark's parser also rejects valid JSON that is deeply nested or has a very long key, string or number, so rejected
input falls back to an exact parser in Python. A declared value that Spark still can't represent raises an error.
Spark also parses JSON embedded in strings; if it rejects such a string, the whole document uses the fallback.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    map_values,
    regexp_like,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from nestlake.functions.arrays import bind_once
from nestlake.functions.json_conform import (
    ConformanceRules,
    conformed_json,
    written_keys,
)
from nestlake.functions.times import parse_timestamp_sql, utc_wall_time_sql
from nestlake.functions.types import (
    get_types_by_depth,
    is_compact,
    is_embedded_json_type,
    rename_fields_by_position,
    rename_fields,
    to_nullable_schema,
)

# Spark's parser stops after the first value, so the text is wrapped as [<text>, <end marker>]. It is a single complete
# JSON value if and only if the marker is the second element. The marker is random so that no input can spoof it.
_END_MARK = uuid4().hex
_VALUE, _AFTER_VALUE = "$[0]", "$[1]"
_OPENS_CONTAINER = r"\A[ \t\r\n]*[{\[]"

_TIMES = (TimestampType, TimestampNTZType)
_WHOLE_NUMBER = "= 'BIGINT'"
_ANY_NUMBER = "RLIKE '^(BIGINT|DOUBLE|DECIMAL)'"

_WITHOUT_LIMITS = {
    "mode": "FAILFAST",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), 2**31 - 1),
}


def starts_with_object(text: Column | str) -> Column:
    """Check whether the text is a JSON object, assuming it is valid JSON."""
    return regexp_like(text, lit(r"\A[ \t\r\n]*\{"))


def starts_with_array(text: Column | str) -> Column:
    """Check whether the text is a JSON array, assuming it is valid JSON."""
    return regexp_like(text, lit(r"\A[ \t\r\n]*\["))


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one strictly valid JSON value, ignoring surrounding whitespace."""
    # Replace text that the JVM accepts with a placeholder, so Python doesn't parse it again.
    fallback_input = coalesce(when(_is_fully_parsed(_enclosed(text)), "0"), text)
    return conformed_json(
        fallback_input, ArrayType(StructType()), ConformanceRules.EXACT
    ).isNotNull()


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is a valid JSON object."""
    return starts_with_object(text) & is_json(text)


def with_json_object(
    df: DataFrame,
    text: Column | str,
    schema: StructType | str,
    output_col: str,
    rules: ConformanceRules = ConformanceRules.EXACT,
) -> DataFrame:
    """Add the struct column ``output_col``: the text parsed with ``schema``, or null if not a valid JSON object."""
    schema = to_nullable_schema(schema)
    return _with_parsed_json(
        df,
        text,
        schema,
        output_col,
        rules,
        lambda raw_type: _cast_wrapped_variant(output_col, raw_type),
    )


def with_json_records(
    df: DataFrame,
    text: Column | str,
    schema: StructType | str,
    output_col: str,
    rules: ConformanceRules = ConformanceRules.EXACT,
) -> DataFrame:
    """Add the array column ``output_col``: the text's top-level object, or the objects in its top-level array.

    Other valid JSON yields an empty array, and invalid JSON yields null.
    """

    def extract_records(raw_type: ArrayType) -> Column:
        return array_compact(
            coalesce(
                _cast_wrapped_variant(output_col, raw_type),
                array(_cast_wrapped_variant(output_col, raw_type.elementType)),
            )
        )

    return _with_parsed_json(
        df,
        text,
        ArrayType(to_nullable_schema(schema)),
        output_col,
        rules,
        extract_records,
    )


def explode_json_arrays(df: DataFrame, text: str) -> DataFrame:
    """Explode each row whose text Spark parses as a JSON array into one row per object. Other rows are unchanged."""
    df = _with_pushdown_barrier(
        df, "_objects", _enclosed(when(starts_with_array(text), col(text)))
    )
    objects = when(
        _is_fully_parsed(col("_objects")),
        _cast_wrapped_variant("_objects", ArrayType(StructType())),
    )
    df = _with_pushdown_barrier(df, "_objects", objects)
    object_strings = F.filter(
        from_json(text, "array<string>"), lambda _, i: get("_objects", i).isNotNull()
    )
    records = when(col("_objects").isNotNull(), object_strings).otherwise(array(text))
    return df.withColumn(text, explode(records)).drop("_objects")


def _with_parsed_json(
    df: DataFrame,
    text: Column | str,
    data_type: DataType,
    output_col: str,
    rules: ConformanceRules,
    from_variant: Callable[[DataType], Column],
) -> DataFrame:
    """Parse the text into a typed column. ``from_variant`` casts the variant in ``output_col`` to a given raw type."""

    def parse_conformed(conformed: Column) -> Column:
        return from_json(
            conformed, rename_fields(data_type, written_keys), _WITHOUT_LIMITS
        ).cast(data_type)

    text = col(text) if isinstance(text, str) else text
    if not is_compact(data_type):
        return _with_pushdown_barrier(
            df, output_col, parse_conformed(conformed_json(text, data_type, rules))
        )
    is_parsed = _is_fully_parsed(col(output_col))
    df = _with_pushdown_barrier(df, output_col, _enclosed(text)).withColumn(
        "_rejected", when(~is_parsed, text)
    )
    df = _with_typed_column(
        df,
        output_col,
        when(is_parsed, from_variant(_raw_type(data_type, rules))),
        data_type,
        rules,
    )
    if _has_embedded_json(data_type):
        needs_fallback = bind_once(
            col(output_col).cast(rename_fields_by_position(data_type)),
            lambda value: _has_unparseable_embedded_json(value, data_type),
        )
        df = df.withColumn(
            "_rejected", when(needs_fallback, text).otherwise(col("_rejected"))
        )
    fallback_value = parse_conformed(conformed_json(col("_rejected"), data_type, rules))
    return _with_pushdown_barrier(
        df, output_col, coalesce(fallback_value, output_col)
    ).drop("_rejected")


def _has_embedded_json(data_type: DataType) -> bool:
    return any(
        is_embedded_json_type(nested_type)
        for level in get_types_by_depth(data_type)
        for nested_type in level
    )


def _has_unparseable_embedded_json(value: Column, data_type: DataType) -> Column:
    """Check whether a typed value with positional field names contains embedded JSON that Spark's parser rejects."""
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda item: _has_unparseable_embedded_json(item, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return _has_unparseable_embedded_json(
            map_values(value), ArrayType(data_type.valueType)
        )
    conditions = [
        _has_unparseable_embedded_json(value[f"_{i}"], f.dataType)
        for i, f in enumerate(data_type)
        if _has_embedded_json(f.dataType)
    ]
    if is_embedded_json_type(data_type):
        text, content = value["_0"], value["_1"]
        conditions.append(
            content.isNull()
            & text.rlike(_OPENS_CONTAINER)
            & ~_is_fully_parsed(_enclosed(text))
        )
    return reduce(or_, conditions)


def _cast_wrapped_variant(wrapped_col: str, raw_type: DataType) -> Column:
    return try_variant_get(wrapped_col, _VALUE, raw_type.json())


def _enclosed(text: Column | str) -> Column:
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_MARK}"]')))


def _is_fully_parsed(wrapped: Column) -> Column:
    return try_variant_get(wrapped, _AFTER_VALUE, "string").eqNullSafe(_END_MARK)


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator to block predicate pushdown, so filters don't re-evaluate a costly expression."""
    return df.withColumn(name, explode(array(expr)))


def _with_typed_column(
    df: DataFrame, name: str, raw: Column, data_type: DataType, rules: ConformanceRules
) -> DataFrame:
    """Convert a ``_raw_type`` value to ``data_type``. The conversion is generated as SQL for speed on wide schemas."""
    raw_type = _raw_type(data_type, rules)
    if raw_type == data_type:
        return _with_pushdown_barrier(df, name, raw)
    df = _with_pushdown_barrier(df, name, raw.cast(rename_fields_by_position(raw_type)))
    return _with_pushdown_barrier(
        df,
        name,
        F.expr(_build_conversion_sql(name, data_type, rules, 0)).cast(data_type),
    )


def _raw_type(data_type: DataType, rules: ConformanceRules) -> DataType:
    """Return the intermediate type to cast a variant to. Scalars that need a JSON type check remain variants."""
    if is_embedded_json_type(data_type):
        return VariantType()
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _raw_type(f.dataType, rules)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_raw_type(data_type.elementType, rules))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _raw_type(data_type.valueType, rules))
    read_as_string = isinstance(data_type, _TIMES) or (
        rules is ConformanceRules.LENIENT and data_type == StringType()
    )
    return StringType() if read_as_string else VariantType()


def _build_conversion_sql(
    raw: str, data_type: DataType, rules: ConformanceRules, depth: int
) -> str:
    if _raw_type(data_type, rules) == data_type:
        return raw
    if is_embedded_json_type(data_type):
        return _build_embedded_json_sql(raw, data_type["json"].dataType, rules, depth)
    item = f"_item{depth}"
    if isinstance(data_type, StructType):
        fields = [
            _build_conversion_sql(f"{raw}._{i}", f.dataType, rules, depth)
            for i, f in enumerate(data_type)
        ]
        return f"CASE WHEN {raw} IS NOT NULL THEN struct({', '.join(fields)}) END"
    if isinstance(data_type, ArrayType):
        element = _build_conversion_sql(item, data_type.elementType, rules, depth + 1)
        converted = f"transform({raw}, {item} -> {element})"
        is_type_checked = _raw_type(data_type.elementType, rules) == VariantType()
        if (
            rules is not ConformanceRules.WHOLE_ARRAYS
            or not is_type_checked
            or is_embedded_json_type(data_type.elementType)
        ):
            return converted
        all_valid = (
            f"forall({raw}, {item} -> is_variant_null({item}) OR {element} IS NOT NULL)"
        )
        return f"CASE WHEN {all_valid} THEN {converted} END"
    if isinstance(data_type, MapType):
        value = _build_conversion_sql(item, data_type.valueType, rules, depth + 1)
        return f"transform_values({raw}, (_key{depth}, {item}) -> {value})"
    if isinstance(data_type, TimestampType):
        return parse_timestamp_sql(raw)
    if isinstance(data_type, TimestampNTZType):
        return utc_wall_time_sql(parse_timestamp_sql(raw))
    type_matches = (
        f"schema_of_variant({raw}) {_build_variant_type_predicate(data_type)}"
    )
    return f"CASE WHEN {type_matches} THEN try_cast({raw} AS {data_type.simpleString()}) END"


def _build_embedded_json_sql(
    raw: str, content_type: DataType, rules: ConformanceRules, depth: int
) -> str:
    """Build SQL for a variant's text and, if it is a string containing a JSON object or array, its parsed content."""
    raw_type = _raw_type(content_type, rules)
    wrapped = f"_enclosed{depth}"
    item = f"_item{depth}"
    string = _build_conversion_sql(raw, StringType(), ConformanceRules.EXACT, depth)
    text = f"try_cast({raw} AS string)" if rules is ConformanceRules.LENIENT else string
    candidate = f"CASE WHEN {string} RLIKE r'{_OPENS_CONTAINER}' THEN {text} END"
    parsed = f"""try_parse_json(concat('[', {candidate}, ',"{_END_MARK}"]'))"""
    # Hex-encode the type so it is safe to embed in SQL, whatever characters the field names contain.
    value = f"try_variant_get({wrapped}, '{_VALUE}', CAST(X'{raw_type.json().encode().hex()}' AS string))"
    is_fully_parsed = (
        f"try_variant_get({wrapped}, '{_AFTER_VALUE}', 'string') = '{_END_MARK}'"
    )
    validated_value = f"CASE WHEN {is_fully_parsed} THEN CAST({value} AS {rename_fields_by_position(raw_type).simpleString()}) END"
    raw_content = f"transform(array({parsed}), {wrapped} -> {validated_value})"
    content = f"transform({raw_content}, {item} -> {_build_conversion_sql(item, content_type, rules, depth + 1)})[0]"
    return f"CASE WHEN {raw} IS NOT NULL AND NOT is_variant_null({raw}) THEN struct({text}, {content}) END"


def _build_variant_type_predicate(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return _WHOLE_NUMBER if isinstance(data_type, IntegralType) else _ANY_NUMBER
    return "= 'BOOLEAN'" if isinstance(data_type, BooleanType) else "= 'STRING'"
