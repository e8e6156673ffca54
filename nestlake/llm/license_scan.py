"""Detect license notices and SPDX tags with a single Aho-Corasick pass over each document's words."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    flatten,
    lit,
    size,
    sort_array,
)

from nestlake.llm.license_terms import evaluate, get_restriction_score
from nestlake.llm.texts import map_texts, iter_word_chunks

# Phrase-to-label mapping for notices that are always reported, even inside a longer match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# License names and opening phrases of license texts. Overlaps resolve to the leftmost-longest match.
NOTICE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "free and unencumbered software": "unlicense",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "mozilla public license": "mpl",
    "mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
}

TAG_PHRASE = "spdx license identifier"
INVALID_TAG = "invalid-expression"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPDX_TAG = re.compile(rb"spdx-license-identifier[ \t]*:", re.IGNORECASE)
_FINDINGS_SCHEMA = (
    "array<struct<word bigint, kind string, labels array<string>, restriction double>>"
)


def scan_licenses(
    docs: DataFrame,
    base: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Scan each document's full text for licenses. Returns one row per input row, regardless of id, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased; phrases match consecutive
    words. ``findings`` contains each match's zero-based start ``word``, ``kind`` (base, notice or tag), ``labels`` and
    ``restriction``. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the ``base`` matches, while
    ``labels`` covers all findings. Every finding applies, so ``score`` is the maximum restriction, from 0 to 1; an
    unparseable tag scores 1. Documents without findings, including null or empty texts, get empty arrays, null
    positions and a score of 0.
    """
    scanned = map_texts(
        _LicenseScanner(base, notices).scan,
        f"struct<n_words bigint, findings {_FINDINGS_SCHEMA}>",
        "text",
    )
    findings = col("findings")
    base_findings = F.filter(findings, lambda finding: finding.kind == "base")

    def distinct_labels(findings_col: Column) -> Column:
        return sort_array(array_distinct(flatten(findings_col.labels)))

    return (
        docs.select("doc_id", scanned.alias("scanned"))
        .select("doc_id", "scanned.*")
        .select(
            "doc_id",
            "n_words",
            size(base_findings).cast("bigint").alias("n_base"),
            array_min(base_findings.word).alias("first_word"),
            array_max(base_findings.word).alias("last_word"),
            distinct_labels(base_findings).alias("base_labels"),
            distinct_labels(findings).alias("labels"),
            coalesce(array_max(findings.restriction), lit(0.0)).alias("score"),
            findings,
        )
    )


class _LicenseScanner:
    """Matches license phrases in one document at a time. The automaton is built lazily, once per task."""

    def __init__(self, base: Mapping[str, str], notices: Mapping[str, str]) -> None:
        self._phrases = {
            "notice": dict(notices),
            "base": dict(base),
            "tag": {TAG_PHRASE: INVALID_TAG},
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for kind, phrases in self._phrases.items():
            for phrase, label in phrases.items():
                padded = _pad_words(phrase.encode().translate(_NORMALIZATION_TABLE))
                automaton.add_word(
                    padded,
                    (padded.count(" ") - 1, kind, label, get_restriction_score(label)),
                )
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        padded = _pad_words(normalized)
        findings, covered_end, word_starts = [], 0, None
        for start, end, kind, label, restriction in sorted(
            self._hits(padded), key=lambda hit: (hit[0], -hit[1])
        ):
            if kind == "tag":
                word_starts = (
                    _find_word_starts(normalized)
                    if word_starts is None
                    else word_starts
                )
                if tag := _SPDX_TAG.match(text, word_starts[start]):
                    findings.append((start, kind, *_parse_spdx_tag(text, tag.end())))
            elif kind == "base" or start >= covered_end:
                findings.append((start, kind, [label], restriction))
                covered_end = max(covered_end, end)
        return padded.count(" ") - 1, findings

    def _hits(self, padded: str) -> Iterator[tuple]:
        """Yield ``(start, end, kind, label, restriction)`` for each match, using end-exclusive word indices."""
        offset, word_count = 0, 0
        for end_offset, (length, *metadata) in self._automaton.iter(padded):
            word_count += padded.count(" ", offset, end_offset)
            offset = end_offset
            yield word_count - length, word_count, *metadata


def _pad_words(normalized: bytes) -> str:
    """Surround words with single spaces so phrases match only whole words. Each byte decodes to one character."""
    return b" ".join(
        [
            b"",
            *[b" ".join(words) for words in iter_word_chunks(normalized) if words],
            b"",
        ]
    ).decode("latin-1")


def _find_word_starts(normalized: bytes) -> np.ndarray:
    is_space = np.frombuffer(b" " + normalized, np.uint8) == ord(" ")
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def _parse_spdx_tag(text: bytes, start: int) -> tuple[list[str], float]:
    """Return a tag's labels and restriction score. Parsing never passes the next tag, so no text is parsed twice."""
    next_tag = _SPDX_TAG.search(text, start)
    try:
        terms = evaluate(text[start : next_tag and next_tag.start()])
    except ValueError:
        return [INVALID_TAG], 1.0
    return sorted(terms.labels), terms.restriction
