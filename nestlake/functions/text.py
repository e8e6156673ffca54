"""String column expressions. None of them raises on malformed input, with or without ANSI mode."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    lower,
    md5,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

DEDUP_KEY_SEPARATOR = ":"


def split_part(text: Column | str, delimiter: str, index: int) -> Column:
    """Split on ``delimiter`` and return the part at zero-based ``index``, or null if it is out of range."""
    prefix = substring_index(text, delimiter, index + 1)
    if index == 0:
        return prefix
    has_part = octet_length(substring_index(text, delimiter, index)) < octet_length(
        text
    )
    return when(has_part, substring_index(prefix, delimiter, -1))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the letters A to Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def parse_bigint(text: Column | str) -> Column:
    """Parse optionally signed digits as a bigint, ignoring surrounding whitespace. Returns null for other input."""
    return regexp_extract(text, r"\A\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")


def dedup_key(*columns: Column | str) -> Column:
    """Build the deduplication key used by the loads: the non-null values concatenated with ``:``.

    Nulls are skipped, so a null name equals an empty one and ``('a', null)`` equals ``(null, 'a')``.
    """
    return concat_ws(DEDUP_KEY_SEPARATOR, *columns)


def dedup_hash(*columns: Column | str) -> Column:
    """Return the hex-encoded MD5 hash of :func:`dedup_key`."""
    return md5(dedup_key(*columns))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, to compare and shuffle instead of the full text."""
    return unhex(sha2(text, 256))


def fingerprint(*columns: Column | str) -> Column:
    """Return a :func:`digest` of the values. Unlike :func:`dedup_hash`, it encodes nulls and column boundaries."""
    return digest(to_json(struct(*[array(column) for column in columns])))
