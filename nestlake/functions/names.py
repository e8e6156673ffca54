"""Convert field names into clean, unique column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace

# Any run of spaces, hyphens, dots, parentheses, square brackets and underscores collapses to one underscore.
_SEPARATOR_RUN = r"[ \-.()\[\]_]+"
_DEFAULT_COLUMN_NAME = "column"


def clean_name(name: str) -> str:
    """Collapse separators to single underscores and strip them from both ends.

    For example, ``'routing._tries[n]'`` becomes ``'routing_tries_n'``. Case and other characters are preserved.
    """
    return re.sub(_SEPARATOR_RUN, "_", name).strip("_")


def clean_name_column(name: Column | str) -> Column:
    """Apply the :func:`clean_name` rules to the values of a string column."""
    return btrim(regexp_replace(name, _SEPARATOR_RUN, "_"), lit("_"))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3`` and so on. As in Spark, comparison is case-insensitive."""
    used_names: dict[str, str] = {}
    for name in names:
        base_name = candidate = name or _DEFAULT_COLUMN_NAME
        suffix = 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier, so dots aren't parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
