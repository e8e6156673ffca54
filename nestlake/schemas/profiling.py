"""Profile the paths, values, document shapes, column names and timestamps of a JSON log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    substr,
    when,
    xxhash64,
)

from nestlake.functions.json_walk import (
    EMBEDDED_STEP,
    ESCAPED_CHARACTER,
    json_leaves,
    json_paths,
    split_path,
)
from nestlake.functions.names import clean_name_column
from nestlake.functions.text import ascii_lower, fingerprint
from nestlake.functions.times import parse_timestamp, looks_like_timestamp
from nestlake.operators.joins import lookup
from nestlake.operators.json_read import starts_with_object
from nestlake.operators.ordered import with_preceding_sum
from nestlake.schemas.inference import extract_object_paths

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_SKETCH_BITS = 14
_MICROSECOND_DIGITS = 6


def profile_paths(lines: DataFrame) -> DataFrame:
    """Return the value count and line count for each JSON path and data type in the log."""
    paths = lines.select(inline(json_paths("line_text")))
    return paths.groupBy("path", "data_type").agg(
        F.sum("value_count").alias("value_count"), count("*").alias("line_count")
    )


def compute_field_coverage(files: DataFrame) -> DataFrame:
    """For each scalar field, return the number of JSON ``files`` that populate it and their first and last arrival.

    This shows which fields a schema inferred from a single file would miss.
    """
    scalars = F.filter(
        json_paths("file_text"),
        lambda entry: ~entry.data_type.isin("struct", "array", "void"),
    )
    populated_paths = files.select(
        "landed_at", explode(array_distinct(scalars.path)).alias("path")
    )
    return populated_paths.groupBy("path").agg(
        count("*").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def profile_embedded_json(lines: DataFrame) -> DataFrame:
    """Count the values for each path and data type inside embedded JSON strings, at any nesting depth."""
    paths = lines.select(inline(json_paths("line_text", open_embedded=True)))
    is_embedded = col("path").contains(EMBEDDED_STEP) & array_contains(
        split_path("path"), EMBEDDED_STEP
    )
    return (
        paths.filter(is_embedded)
        .groupBy("path", "data_type")
        .agg(F.sum("value_count").alias("value_count"))
    )


def extract_leaf_values(lines: DataFrame) -> DataFrame:
    """Return one row per scalar or null in the log, with its ``line_id`` and its path including array indices.

    ``kind`` is text or boolean (stored in ``text_value``), number (stored in ``number_value``), or void.
    """
    value = col("value")
    is_number = col("kind") == "number"
    kind = (
        when(col("is_text"), "text")
        .when(value.isNull(), "void")
        .when(value.isin("true", "false"), "boolean")
    )
    leaves = lines.select("line_id", inline(json_leaves("line_text"))).withColumn(
        "kind", kind.otherwise("number")
    )
    return leaves.select(
        "line_id",
        "path",
        "kind",
        when(~is_number, value).alias("text_value"),
        when(is_number, value).cast("double").alias("number_value"),
    )


def profile_document_shapes(lines: DataFrame) -> DataFrame:
    """Group JSON object lines by shape, i.e. their set of paths. Only a hash of each set is shuffled."""
    line_paths = lines.filter(starts_with_object("line_text")).select(
        "line_id",
        "feed",
        explode(array(array_distinct(json_paths("line_text").path))).alias("paths"),
    )
    non_root_path_count = (size("paths") - 1).cast("bigint")
    return (
        line_paths.filter(col("paths").isNotNull())
        .groupBy(
            fingerprint(sort_array("paths")).alias("shape"),
            non_root_path_count.alias("path_count"),
        )
        .agg(
            F.min("line_id").alias("first_line_id"),
            count("*").alias("line_count"),
            count_distinct("feed").alias("feed_count"),
        )
        .select("first_line_id", "path_count", "line_count", "feed_count")
    )


def map_flat_column_names(lines: DataFrame) -> DataFrame:
    """Map each leaf path to its flattened column name, and rank the paths whose names collide."""
    leaves = (
        extract_object_paths(lines)
        .filter(~col("data_type").isin("struct", "array"))
        .select("path")
        .distinct()
    )
    # Strip the root and unescape the keys; name cleaning then turns the path separators into underscores.
    name = clean_name_column(
        regexp_replace(substr("path", lit(2)), ESCAPED_CHARACTER, "$1")
    )
    named = leaves.withColumn("column_name", name).withColumns(
        {"folded": ascii_lower("column_name"), "one": lit(1)}
    )
    ranked = with_preceding_sum(named, ["folded"], ["path"], "one", "earlier")
    collision_counts = ranked.groupBy("folded").agg(count("*").alias("sharing"))
    return lookup(ranked, collision_counts, ["folded"]).select(
        "path",
        "column_name",
        "sharing",
        (col("earlier") + 1).cast("int").alias("clash_rank"),
    )


def audit_timestamps(lines: DataFrame) -> DataFrame:
    """For each path with timestamp-like values, count all strings, timestamp-like strings and valid timestamps."""
    return (
        _extract_string_leaves(lines)
        .withColumn("moment", parse_timestamp("value", _MICROSECOND_DIGITS))
        .groupBy("path")
        .agg(
            count("*").alias("texts"),
            count_if(looks_like_timestamp("value")).alias("shaped"),
            count("moment").alias("valid"),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
        )
        .filter(col("shaped") > 0)
    )


def estimate_field_cardinality(lines: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of the string values at each path."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _SKETCH_BITS)
    return (
        _extract_string_leaves(lines)
        .groupBy("path")
        .agg(
            count("*").alias("value_count"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )


def _extract_string_leaves(lines: DataFrame) -> DataFrame:
    return lines.select(inline(json_leaves("line_text", positions=False))).filter(
        "is_text"
    )
