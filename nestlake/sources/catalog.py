"""Manage the tables of one catalog database, stored as Snappy-compressed Parquet.

Data is never overwritten in place. A replacement is written to a new directory before the catalog location is
updated, so each table or partition is swapped atomically even if the job fails, and a table can be rewritten
from itself. Superseded directories are not deleted. Each table is assumed to have a single writer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from nestlake.functions.names import quote_identifier
from nestlake.functions.types import make_nullable
from nestlake.sources import storage

COMPRESSION = "snappy"
VIEW_PREFIX = "vw_"

# The partition value the catalog uses for null and empty keys.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Catalog:
    """A database in Spark's catalog, and the base directory for its new tables."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, folder: str | None = None
    ) -> Catalog:
        """Open a database, creating it if it doesn't exist. ``folder`` defaults to the database location."""
        folder = folder and storage.absolute_path(spark, folder)
        location_clause = f"LOCATION {_sql_string_literal(folder)}" if folder else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
        )
        return cls(
            spark, database, folder or spark.catalog.getDatabase(database).locationUri
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name for use in SQL."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def tables(self) -> list[str]:
        """List the names of the tables in the database."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def schemas(self) -> dict[str, list[tuple[str, str]]]:
        """Return the column names and types of each table."""
        return {table: self.read(table).dtypes for table in self.tables()}

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def partitions(self, table: str) -> list[str]:
        """List the table's partition values as strings."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [_parse_partition_value(row.partition) for row in rows]

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with each table registered as a temporary view named ``vw_<table>``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(VIEW_PREFIX + table)
        return self.spark.sql(query)

    def register(self, table: str, path: str) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        self.spark.catalog.createTable(
            self.qualified(table), storage.absolute_path(self.spark, path), "parquet"
        )

    def declare(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table if it doesn't exist; otherwise add any missing columns from ``schema``."""
        qualified_name = self.qualified(table)
        if not self.has(table):
            if storage.exists(self.spark, self._versions(table)):
                raise RuntimeError(
                    f"{self.folder} holds {table}, but only the catalog that wrote it knows its rows"
                )
            table_path = storage.make_folder(self.spark, f"{self.folder}/{table}")
            partitioning = (
                f"PARTITIONED BY ({quote_identifier(partition_by)})"
                if partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({_columns(schema)}) USING parquet OPTIONS (compression '{COMPRESSION}') "
                f"{partitioning} LOCATION {_sql_string_literal(table_path)}"
            )
            return
        existing_columns = {
            column.lower() for column in self.spark.table(qualified_name).columns
        }
        new_fields = [
            field for field in schema if field.name.lower() not in existing_columns
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({_columns(new_fields)})"
            )

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows by column name, registering new columns and partitions. Existing files are not modified."""
        self.declare(table, df.schema, partition_by)
        self._aligned(table, df).write.insertInto(self.qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the contents of an unpartitioned table with ``df``."""
        self.declare(table, df.schema)
        version_path = self.write_version(table, self._aligned(table, df))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {_sql_string_literal(version_path)}"
        )

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df``, registering it only after all rows are written."""
        self.register(table, self.write_version(table, df))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """:meth:`replace` the table and read it back. A zero-column DataFrame can't be stored and is returned as is."""
        if not df.columns:
            return df
        self.replace(table, df)
        return _conform_to_schema(self.read(table), make_nullable(df.schema))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Iterable[str] = ()
    ) -> None:
        """Replace the partitions present in ``df``. Partitions in ``values`` that receive no rows are truncated."""
        self.declare(table, df.schema, partition_by)
        locations = self.write_partitions(
            table, self._aligned(table, df), partition_by, values
        )
        self.publish_partitions(table, partition_by, locations)

    def drop_partitions(
        self, table: str, partition_by: str, values: Iterable[str]
    ) -> None:
        """Drop partitions from the table without deleting their files."""
        if specs := ", ".join(
            _partition_clause(partition_by, value) for value in values
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {specs}"
            )

    def write_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Iterable[str] = ()
    ) -> dict[str, str]:
        """Call :meth:`write_version` and return locations by partition value. All ``values`` get one, even if empty."""
        version_path = self.write_version(table, df, partition_by)
        locations = {
            _parse_partition_value(name): f"{version_path}/{name}"
            for name in storage.subfolders(self.spark, version_path)
        }
        for value in set(values) - locations.keys():
            locations[value] = storage.make_folder(
                self.spark, f"{version_path}/empty-{len(locations)}"
            )
        return locations

    def write_version(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Stage ``df`` in a new directory next to the table, not yet visible to readers, and return its path."""
        version_path = f"{self._versions(table)}/{uuid4().hex}"
        df.write.parquet(
            version_path, partitionBy=partition_by, compression=COMPRESSION
        )
        return version_path

    def publish_partitions(
        self, table: str, partition_by: str, locations: Mapping[str, str]
    ) -> None:
        """Set each partition's location in the catalog.

        New partitions are added first, then existing ones are updated in descending order, so a row that moves to
        a later partition is added there before it is removed from the old one.
        """
        qualified_name = self.qualified(table)
        existing = set(self.partitions(table))
        specs = {value: _partition_clause(partition_by, value) for value in locations}
        add_clauses = [
            f"{specs[value]} LOCATION {_sql_string_literal(locations[value])}"
            for value in locations.keys() - existing
        ]
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")
        for value in sorted(locations.keys() & existing, reverse=True):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} {specs[value]} SET LOCATION {_sql_string_literal(locations[value])}"
            )

    def _versions(self, table: str) -> str:
        return f"{self.folder}/{table}.versions"

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's column names, order and types, filling missing columns with null."""
        schema = self.spark.table(self.qualified(table)).schema
        input_columns = {column.lower() for column in df.columns}
        missing_columns = {
            field.name: lit(None)
            for field in schema
            if field.name.lower() not in input_columns
        }
        return _conform_to_schema(
            df.withColumns(missing_columns) if missing_columns else df, schema
        )


def in_partition(key: str, value: str) -> Column:
    """Build a filter predicate for a partition value returned by :meth:`Catalog.partitions`."""
    return col(key).isNull() if value == _NULL_PARTITION else col(key) == value


def partition_value(key: str) -> Column:
    """Restore empty strings in a non-null string partition column, since Spark reads them back as null."""
    return coalesce(key, lit("")).alias(key)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``df.to(schema)`` only if the schemas differ, because it always rebuilds every nested struct."""
    return df if make_nullable(df.schema).json() == schema.json() else df.to(schema)


def _partition_clause(key: str, value: str) -> str:
    return f"PARTITION ({quote_identifier(key)} = {_sql_string_literal(value)})"


def _parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. ``$`` is escaped because Spark expands ``${...}`` before parsing."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _columns(fields: Iterable[StructField]) -> str:
    ddl = make_nullable(StructType(list(fields))).toDDL()
    if "${" in ddl:
        raise ValueError(
            "a column name can't contain '${', which Spark would expand as a variable"
        )
    return ddl
