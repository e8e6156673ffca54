"""Rewrite JSON documents to conform exactly to a Spark schema.

Every output value either matches its field's type or is null. A single ``from_json`` expression can therefore parse
the result, regardless of the schema's size or any other content in the original document.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from enum import Enum
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from nestlake.functions.json_walk import map_documents, opened, to_arrow_strings
from nestlake.functions.times import TIMESTAMP_PREFIX_PATTERN
from nestlake.functions.types import is_embedded_json_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Serializes a parsed value to JSON for a specific Spark type.
Writer = Callable[[Any], str]

_JSON_NULL = "null"
_TIMESTAMP_PATTERN = re.compile(
    rf"{TIMESTAMP_PREFIX_PATTERN}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-5][0-9])?\Z"
)
_MAX_OFFSET = timedelta(hours=18)
_MAX_DECIMAL_PRECISION = 38
_MAX_KEY_LENGTH = 10_000
_INTEGER_BITS = {"byte": 8, "short": 16, "integer": 32, "long": 64}


class ConformanceRules(Enum):
    """Rules that determine whether a value conforms to its field's type."""

    LENIENT = "a string field takes any value, as its JSON text"
    EXACT = "a string field takes only JSON strings"
    WHOLE_ARRAYS = (
        "like EXACT, and an array of plain scalars fits only if all its elements do"
    )


def written_keys(names: list[str]) -> list[str]:
    """Return a struct's output JSON keys: its field names, or positional keys if any is too long for Spark to parse."""
    return (
        names
        if all(len(name) <= _MAX_KEY_LENGTH for name in names)
        else [f"_{i}" for i in range(len(names))]
    )


def conformed_json(
    text: Column, data_type: StructType | ArrayType, rules: ConformanceRules
) -> Column:
    """Conform each document to a struct type, or its top-level objects to an array type. Invalid JSON yields null."""
    # Serialize the type as JSON, because pickling it recurses several times per nesting level.
    type_json = data_type.json()

    def rewrite(texts: pa.Array) -> pa.Array:
        write = None

        def conform(document: Any) -> str | None:
            nonlocal write
            write = write or _make_document_writer(type_json, rules)
            return write(document)

        return to_arrow_strings(map_documents(texts, conform, _parse_number))

    return arrow_udf(rewrite, StringType())(text)


def _make_document_writer(
    type_json: str, rules: ConformanceRules
) -> Callable[[Any], str | None]:
    type_dict = json.loads(type_json)
    if type_dict["type"] == "struct":
        write = _make_writer(StructType.fromJson(type_dict), rules)
        return lambda document: write(document) if type(document) is dict else None
    write = _make_writer(ArrayType.fromJson(type_dict), rules)
    return lambda root: write(
        [
            record
            for record in (root if type(root) is list else [root])
            if type(record) is dict
        ]
    )


def _make_writer(data_type: DataType, rules: ConformanceRules) -> Writer:
    def with_type_check(allowed_types: tuple[type, ...], write: Writer) -> Writer:
        return lambda value: (
            write(value) if type(value) in allowed_types else _JSON_NULL
        )

    if is_embedded_json_type(data_type):
        write_text, write_json = (
            _make_writer(field.dataType, rules) for field in data_type
        )
        return lambda value: (
            _JSON_NULL
            if value is None
            else f'{{"text":{write_text(value)},"json":{write_json(_parse_embedded_json(value))}}}'
        )
    if isinstance(data_type, StructType):
        keyed_fields = zip(written_keys(data_type.names), data_type)
        fields = {
            field.name: (f"{_quote_string(key)}:", _make_writer(field.dataType, rules))
            for key, field in keyed_fields
        }
        return with_type_check(
            (dict,),
            lambda obj: _format_object(
                [fields[k][0] + fields[k][1](obj[k]) for k in obj if k in fields]
            ),
        )
    if isinstance(data_type, MapType):
        write_value = _make_writer(data_type.valueType, rules)
        return with_type_check(
            (dict,),
            lambda value: _format_object(
                [
                    f"{_quote_string(key)}:{write_value(value[key])}"
                    for key in sorted(value)
                ]
            ),
        )
    if isinstance(data_type, ArrayType):
        return with_type_check(
            (list,), _make_array_writer(data_type.elementType, rules)
        )
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return with_type_check(
            (str,),
            lambda value: _serialize_timestamp(
                value, zoned=isinstance(data_type, TimestampType)
            ),
        )
    if isinstance(data_type, IntegralType):
        bound = 1 << _INTEGER_BITS[data_type.typeName()] - 1
        return with_type_check(
            (int,), lambda value: str(value) if -bound <= value < bound else _JSON_NULL
        )
    if isinstance(data_type, NumericType):
        return with_type_check((int, float, Decimal), _serialize_variant)
    if isinstance(data_type, BooleanType):
        return with_type_check((bool,), _serialize_variant)
    if isinstance(data_type, VariantType):
        return _serialize_variant
    if rules is ConformanceRules.LENIENT:
        return lambda value: (
            _JSON_NULL
            if value is None
            else _quote_string(
                value if type(value) is str else _serialize_variant(value)
            )
        )
    return with_type_check((str,), _quote_string)


def _make_array_writer(element_type: DataType, rules: ConformanceRules) -> Writer:
    write_element = _make_writer(element_type, rules)
    all_must_conform = rules is ConformanceRules.WHOLE_ARRAYS and isinstance(
        element_type, NumericType | BooleanType | StringType
    )

    def write(values: list) -> str:
        serialized = [write_element(value) for value in values]
        return (
            _JSON_NULL
            if all_must_conform and serialized.count(_JSON_NULL) > values.count(None)
            else f"[{','.join(serialized)}]"
        )

    return write


def _parse_embedded_json(value: Any) -> Any:
    """Parse a string containing a JSON object or array. Return ``None`` for any other value."""
    parsed = opened(value, _parse_number)
    return None if parsed is value else parsed


def _serialize_timestamp(text: str, zoned: bool) -> str:
    if not _TIMESTAMP_PATTERN.match(text):
        return _JSON_NULL
    try:
        timestamp = datetime.fromisoformat(text)
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        normalized = (
            timestamp
            if zoned
            else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        )
    except (ValueError, OverflowError):
        return _JSON_NULL
    return (
        f'"{normalized.isoformat()}"'
        if abs(timestamp.utcoffset()) <= _MAX_OFFSET
        else _JSON_NULL
    )


def _parse_number(text: str) -> Decimal | float:
    """Parse a float literal as Spark VARIANT does: as a decimal if it has no exponent and fits, else as a float."""
    if "e" in text.lower():
        return float(text)
    _, digits, exponent = (decimal_value := Decimal(text)).as_tuple()
    return (
        decimal_value
        if max(len(digits), -exponent) <= _MAX_DECIMAL_PRECISION
        else float(text)
    )


def _serialize_variant(value: Any) -> str:
    """Serialize a value like a Spark VARIANT: no whitespace, sorted keys and numbers in their shortest form."""
    value_type = type(value)
    if value_type is dict:
        return _format_object(
            [
                f"{_quote_string(key)}:{_serialize_variant(value[key])}"
                for key in sorted(value)
            ]
        )
    if value_type is list:
        return f"[{','.join([_serialize_variant(element) for element in value])}]"
    if value_type is Decimal:
        return f"{value:zf}".rstrip("0").rstrip(".")
    if value_type is float and math.isinf(value):
        return "1E999" if value > 0 else "-1E999"
    if value_type is float and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, _, exponent = f"{Decimal(repr(value)).normalize():E}".partition("E")
        return f"{mantissa if '.' in mantissa else f'{mantissa}.0'}E{int(exponent)}"
    return _quote_string(value) if value_type is str else json.dumps(value)


def _quote_string(text: str) -> str:
    return json.encoder.encode_basestring(text)


def _format_object(members: list[str]) -> str:
    return f"{{{','.join(members)}}}"
