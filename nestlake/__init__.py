"""Spark jobs for semi-structured data: flattening, JSON schema inference and an SBOM star schema."""

from nestlake.operators.flatten import flatten
from nestlake.schemas.inference import infer_schema
from nestlake.schemas.reading import (
    read_by_first_record,
    read_document,
    read_embedded_json,
    read_json_lines,
)
from nestlake.session import build_session
from nestlake.sources.catalog import Catalog

__all__ = [
    "Catalog",
    "build_session",
    "flatten",
    "infer_schema",
    "read_by_first_record",
    "read_document",
    "read_embedded_json",
    "read_json_lines",
]
