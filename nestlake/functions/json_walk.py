"""Traverse JSON strings of unknown schema and depth.

Spark has no recursive expressions, so documents are traversed one at a time in Python, over Arrow batches. Each
function returns an array per row and leaves all grouping and merging to Spark. To read JSON with a known schema, use
:mod:`nestlake.operators.json_read`.

A path starts with ``$``, followed by ``.key`` for each object step and ``[]`` for each array step. Dots, ``[`` and
backslashes in keys are backslash-escaped, so a dotted key can't be mistaken for nesting.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all

from nestlake.functions.json_parse import raise_interpreter_limits, parse
from nestlake.functions.times import TIMESTAMP_PREFIX_PATTERN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = "$"
ELEMENT_STEP = "[]"
EMBEDDED_STEP = "[json]"
PATH_STEP = r"(?s)\.(?:[^.\[\\]++|\\.)*+|\[[^\]]*\]"
ESCAPED_CHARACTER = r"(?s)\\(.)"

TYPE_NAMES = (
    "array",
    "boolean",
    "double",
    "long",
    "string",
    "struct",
    "timestamp",
    "void",
)

_KEY_ESCAPES = str.maketrans({".": "\\.", "[": "\\[", "\\": "\\\\"})
_PYTHON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "long",
    float: "double",
    type(None): "void",
}
_TYPE_CODES = {name: code for code, name in enumerate(TYPE_NAMES)}
_TIMESTAMP = re.compile(TIMESTAMP_PREFIX_PATTERN)
_CONTAINER_START = re.compile(r"[ \t\r\n]*[{\[]")
# Traversal results use many times the memory of the input, so limit how much JSON is processed at once.
_CHUNK_BYTES = 1 << 20


class _PathNode(dict):
    """A path trie node that caches its children, so each path string is built only once per chunk.

    Children are keyed by object key, or by a tuple holding a literal path step. ``number`` is the path's index in
    ``texts``.
    """

    def __init__(self, text: str, texts: list[str]) -> None:
        self.texts, self.number = texts, len(texts)
        texts.append(text)

    def __missing__(self, step: str | tuple[str]) -> _PathNode:
        child_path = self.texts[self.number] + (
            key_step(step) if isinstance(step, str) else step[0]
        )
        return self.setdefault(step, _PathNode(child_path, self.texts))


def json_paths(text: Column | str, *, open_embedded: bool = False) -> Column:
    """Return a document's distinct ``path`` and ``data_type`` pairs, each with its ``value_count``.

    The root and all containers are included, and pairs with the same path are adjacent. With ``open_embedded``, JSON
    objects and arrays embedded in strings are also traversed, under a ``[json]`` step. Returns null for invalid JSON.
    """
    type_count = len(TYPE_NAMES)

    def visit(node: _PathNode, value: Any, pair_counts: dict[int, int]) -> None:
        type_name = infer_type_name(value)
        pair_id = node.number * type_count + _TYPE_CODES[type_name]
        pair_counts[pair_id] = pair_counts[pair_id] + 1 if pair_id in pair_counts else 1
        if type_name == "struct":
            for key, member in value.items():
                visit(node[key], member, pair_counts)
        elif type_name == "array":
            for element in value:
                visit(node[(ELEMENT_STEP,)], element, pair_counts)
        elif (
            open_embedded
            and type_name == "string"
            and (embedded := opened(value)) is not value
        ):
            visit(node[(EMBEDDED_STEP,)], embedded, pair_counts)

    def count_paths(texts: pa.Array) -> pa.Array:
        root = _PathNode(ROOT, [])
        pair_ids = []
        counts = []

        def add_document(document: Any) -> int:
            visit(root, document, pair_counts := {})
            pair_ids.extend(sorted_ids := sorted(pair_counts))
            counts.extend(map(pair_counts.get, sorted_ids))
            return len(pair_counts)

        sizes = map_documents(texts, add_document)
        path_ids, type_codes = np.divmod(np.array(pair_ids, np.int64), type_count)
        return _build_list_array(
            sizes,
            path=to_arrow_strings(root.texts).take(path_ids),
            data_type=to_arrow_strings(TYPE_NAMES).take(type_codes),
            value_count=pa.array(counts, pa.int64()),
        )

    return _map_chunks(
        count_paths,
        "array<struct<path string, data_type string, value_count bigint>>",
        text,
    )


def json_leaves(text: Column | str, *, positions: bool = True) -> Column:
    """Return every scalar and null in a document as ``path``, ``is_text`` and ``value``.

    ``value`` is the decoded string, a literal such as ``true`` or ``1.5``, or null. With ``positions``, array steps
    include the index: ``[0]``, ``[1]`` and so on. Returns null for invalid JSON.
    """

    # A recursive closure is a reference cycle. Pass the lists as arguments, because captured lists would accumulate
    # in the worker until a full garbage collection.
    def visit(
        node: _PathNode,
        value: Any,
        path_ids: list[int],
        is_text: list[bool],
        values: list[str | None],
    ) -> None:
        value_type = type(value)
        if value_type is dict:
            for key, member in value.items():
                visit(node[key], member, path_ids, is_text, values)
        elif value_type is list:
            for index, element in enumerate(value):
                visit(
                    node[(f"[{index}]" if positions else ELEMENT_STEP,)],
                    element,
                    path_ids,
                    is_text,
                    values,
                )
        else:
            path_ids.append(node.number)
            is_text.append(value_type is str)
            values.append(
                value if value_type is str or value is None else str(value).lower()
            )

    def extract_leaves(texts: pa.Array) -> pa.Array:
        root = _PathNode(ROOT, [])
        path_ids = []
        is_text = []
        values = []

        def add_document(document: Any) -> int:
            start_offset = len(path_ids)
            visit(root, document, path_ids, is_text, values)
            return len(path_ids) - start_offset

        return _build_list_array(
            map_documents(texts, add_document),
            path=to_arrow_strings(root.texts).take(pa.array(path_ids, pa.int64())),
            is_text=pa.array(is_text, pa.bool_()),
            value=to_arrow_strings(values),
        )

    return _map_chunks(
        extract_leaves,
        "array<struct<path string, is_text boolean, value string>>",
        text,
    )


def split_path(path: Column | str) -> Column:
    """Split a path into its steps, excluding the root: ``$.a[].b`` becomes ``.a``, ``[]`` and ``.b``."""
    return regexp_extract_all(path, lit(PATH_STEP), 0)


def key_step(key: str) -> str:
    """Return the escaped path step for an object key."""
    return "." + key.translate(_KEY_ESCAPES)


def infer_type_name(value: Any) -> str:
    """Infer the type of a parsed JSON value as one of :data:`TYPE_NAMES`."""
    if type(value) is str:
        return "timestamp" if _TIMESTAMP.match(value) else "string"
    return _PYTHON_TYPE_NAMES[type(value)]


def opened(value: Any, parse_float: Callable[[str], Any] | None = None) -> Any:
    """Parse a JSON object or array embedded in a string. Return any other value unchanged."""
    if isinstance(value, str) and _CONTAINER_START.match(value):
        try:
            return parse(value, parse_float)
        except ValueError:
            pass
    return value


def map_documents(
    texts: pa.Array,
    mapper: Callable[[Any], Any],
    parse_float: Callable[[str], Any] | None = None,
) -> list:
    """Parse each JSON string in a batch and apply ``mapper``. Nulls and invalid JSON map to ``None``."""
    raise_interpreter_limits()
    results = [None] * len(texts)
    for index in np.flatnonzero(texts.is_valid()):
        try:
            document = parse(texts[index].as_py(), parse_float)
        except ValueError:
            continue
        results[index] = mapper(document)
    return results


def to_arrow_strings(texts: Sequence[str | None]) -> pa.Array:
    """Build an Arrow string array. Lone surrogates, which JSON can escape but UTF-8 can't encode, become ``?``."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and text.encode(errors="replace") for text in texts], pa.string()
        )


def _map_chunks(
    mapper: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``mapper`` chunk by chunk in an Arrow UDF, yielding each result to Spark as soon as it is ready."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(mapper, _split_batch(texts))

    return arrow_udf(map_batches, result_type)(text)


def _split_batch(texts: pa.Array) -> list[pa.Array]:
    """Split a batch into consecutive chunks, each holding at most :data:`_CHUNK_BYTES` or a single document."""
    if texts.nbytes <= _CHUNK_BYTES or len(texts) <= 1:
        return [texts]
    midpoint = len(texts) // 2
    return _split_batch(texts[:midpoint]) + _split_batch(texts[midpoint:])


def _build_list_array(sizes: list[int | None], **fields: pa.Array) -> pa.Array:
    """Group flat field arrays into consecutive lists of structs. A size of ``None`` produces a null list."""
    offsets = np.cumsum([0, *[size or 0 for size in sizes]], dtype=np.int32)
    entries = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(
        offsets, entries, mask=pa.array([size is None for size in sizes], pa.bool_())
    )
