"""Command-line interface. Run ``python -m nestlake <command>`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from nestlake.operators.flatten import flatten
from nestlake.sbom import stage, upkeep
from nestlake.sbom.jobs import StageJob
from nestlake.sbom.star import FACT_DIMENSIONS
from nestlake.schemas.inference import infer_schema
from nestlake.schemas.reading import load_typed_table
from nestlake.session import build_session
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import read_files, read_json, read_lines

_MAX_DISPLAY_ROWS = 1000

# Use the Hive metastore because Spark's default in-memory catalog doesn't persist tables between commands.
_METASTORE = {"spark.sql.catalogImplementation": "hive"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nestlake").setLevel(logging.INFO)
    options.job_name = options.job_name or f"nestlake {options.command}"
    options.run(
        SparkSession.getActiveSession()
        or build_session(options.job_name, settings=_METASTORE),
        options,
    )


def _load_libraries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the unseen libraries of staged SBOM files to the library dimension."""
    _create_stage_job(spark, options).load_libraries()


def _load_dimensions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extend all four dimensions from staged SBOM files."""
    _create_stage_job(spark, options).load_dimensions()


def _load_star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extend the dimensions and replace one day's facts from staged SBOM files."""
    _create_stage_job(spark, options).load_star(options.run_day)


def _validate_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the staged SBOM files by status and quarantine the unusable ones."""
    _create_stage_job(spark, options).validate().groupBy("status").count().show()


def _show_inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the distinct library usages in SBOM files and show the first of them."""
    stage.inventory([stage.parse_documents(read_files(spark, options.paths))]).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _compact_facts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove repeated rows from the fact table."""
    upkeep.compact_facts(_open_catalog(spark, options))


def _merge_duplicates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one id per repository, manager and library name, and point the facts at it."""
    for dimension in FACT_DIMENSIONS:
        upkeep.merge_duplicates(_open_catalog(spark, options), dimension).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _audit_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a database's tables and columns with their types, sizes and nulls."""
    upkeep.audit_columns(_open_catalog(spark, options)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a SQL query over the views vw_<table>."""
    _open_catalog(spark, options).sql(options.query).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _infer_schema(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the merged schema of JSON Lines files."""
    print(
        infer_schema(
            read_lines(spark, options.paths),
            options.sample_fraction,
            widen=options.widen,
        ).treeString()
    )


def _load_json_lines(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store JSON Lines files as a typed table under an inferred schema."""
    lines = read_lines(spark, options.paths)
    catalog = _open_catalog(spark, options)
    field_stats = load_typed_table(
        catalog, options.table, lines, options.sample_fraction, widen=options.widen
    )
    field_stats.orderBy("path").show(_MAX_DISPLAY_ROWS, truncate=False)


def _flatten_json(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flatten multi-line JSON files and append the rows to a table."""
    flat = flatten(
        read_json(spark, options.paths, multi_line=True),
        options.separator,
        options.max_depth,
    )
    _open_catalog(spark, options).append(options.table, flat, options.partition_by)


def _open_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    return Catalog.open(spark, options.database, options.target)


def _create_stage_job(spark: SparkSession, options: argparse.Namespace) -> StageJob:
    return StageJob(
        spark, options.job_name, options.stage, options.target, options.database
    )


_OPTIONS = {
    "--job-name": {"help": "name of the Spark application"},
    "--database": {"required": True, "help": "catalog database"},
    "--target": {"help": "folder for new tables; by default the database's location"},
    "--stage": {"required": True, "help": "folder of SBOM files"},
    "--run-day": {
        "default": f"{date.today():%Y%m%d}",
        "help": "fact partition as yyyyMMdd; by default today",
    },
    "--table": {"required": True, "help": "table to write"},
    "--partition-by": {"help": "column to partition a new table by"},
    "--sample-fraction": {
        "type": float,
        "default": 0.1,
        "help": "share of the records to infer the schema from",
    },
    "--widen": {
        "action": "store_true",
        "help": "ignore nulls, and merge whole and fractional numbers into double",
    },
    "--separator": {
        "default": "_",
        "help": "text between the parts of a flat column's name",
    },
    "--max-depth": {"type": int, "default": 50, "help": "number of levels to flatten"},
    "paths": {"nargs": "+", "help": "files, folders or glob patterns"},
    "query": {"help": "SQL text"},
}

_CATALOG_OPTIONS = ("--database", "--target")

_COMMANDS = {
    "load-libraries": (_load_libraries, "--stage", *_CATALOG_OPTIONS),
    "load-dimensions": (_load_dimensions, "--stage", *_CATALOG_OPTIONS),
    "load-star": (_load_star, "--stage", *_CATALOG_OPTIONS, "--run-day"),
    "validate-stage": (_validate_stage, "--stage", *_CATALOG_OPTIONS),
    "inventory": (_show_inventory, "paths"),
    "compact-facts": (_compact_facts, *_CATALOG_OPTIONS),
    "merge-duplicates": (_merge_duplicates, *_CATALOG_OPTIONS),
    "audit": (_audit_database, *_CATALOG_OPTIONS),
    "sql": (_sql, *_CATALOG_OPTIONS, "query"),
    "infer-schema": (_infer_schema, "--sample-fraction", "--widen", "paths"),
    "load-json-lines": (
        _load_json_lines,
        *_CATALOG_OPTIONS,
        "--table",
        "--sample-fraction",
        "--widen",
        "paths",
    ),
    "flatten-json": (
        _flatten_json,
        *_CATALOG_OPTIONS,
        "--table",
        "--partition-by",
        "--separator",
        "--max-depth",
        "paths",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nestlake", description="Spark jobs for nested JSON and SBOM data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--job-name", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


if __name__ == "__main__":
    main()
