"""Read directories of JSON files, and write DataFrame rows out as files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import timezone

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.types import StructType

from nestlake.functions.times import utc_wall_time_sql
from nestlake.operators.relational import union_all
from nestlake.scratch import checkpoint
from nestlake.session import overridden, get_shuffle_partitions
from nestlake.sources import storage

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING = "file_path string, landed_at timestamp_ntz, is_folder boolean"

# A listing task recurses until it reaches this many directories; the rest are redistributed in the next round.
_FOLDERS_PER_TASK = 256
_BATCH_BYTES = 8 << 20
_HADOOP_CHECKSUM = re.compile(r"\..+\.crc")

# Spark's default file open cost is 4 MB, which launches one task per 32 files even if each is only a few kilobytes.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read files, directories (recursively) or glob patterns with Spark's built-in JSON reader.

    If ``schema`` is omitted, it is inferred and merged across all files. Malformed records are dropped.
    """
    reader = spark.read.options(recursiveFileLookup=True, mode="DROPMALFORMED")
    if multi_line and schema is None:
        # By default, schema inference on multi-line files uses one task per 128 MB, regardless of the file count.
        # Only the JVM reader can infer a schema from a string column.
        text_jdf = read_files(spark, paths).select("file_text")._jdf
        json_dataset = getattr(text_jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        schema = DataFrame(reader._jreader.json(json_dataset), spark).schema
    return packed(reader.json(_as_list(paths), schema, multiLine=multi_line))


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], *, with_places: bool = False
) -> DataFrame:
    """Read JSON Lines files as raw text, one ``line_text`` per line. Large files are split across tasks.

    ``with_places`` adds a ``line_id`` that orders the lines by file name and then by position in the file.
    """
    lines = spark.read.text(_as_list(paths), lineSep="\n", recursiveFileLookup=True)
    text = col("value").alias("line_text")
    if not with_places:
        return lines.select(text)
    file_path = _percent_decode(col("_metadata.file_path"))
    position = struct(
        file_path, "_metadata.file_block_start", monotonically_increasing_id()
    )
    return lines.select(position.alias("line_id"), text)


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read whole files into ``file_path``, ``landed_at`` and ``file_text`` columns.

    ``paths`` may be files, directories (read recursively) or glob patterns. ``landed_at`` is the modification time
    in UTC. Spark skips empty files and names that start with a dot or underscore; :func:`read_folder` includes them.
    """
    return _decode_binary_files(
        packed(spark.read.load(_as_list(paths), "binaryFile", recursiveFileLookup=True))
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in a directory. This is the streaming equivalent of :func:`read_files`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _decode_binary_files(
        spark.readStream.load(
            folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            **options,
        )
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read every file under ``folder``, with the columns of :func:`read_files` and a relative ``file_path``.

    Empty and hidden files are included, except Hadoop ``.<name>.crc`` checksums. ``pattern`` is a case-sensitive glob
    on the relative path, where ``*`` and ``?`` don't match ``/``. Listing and reading are both distributed, so no node
    holds the full listing, and directories excluded by the pattern are never listed.
    """
    uri = storage.arrow_uri(spark, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            texts, buffered_size = [], 0
            for count, path in enumerate(batch["file_path"].to_pylist(), 1):
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    texts.append(file.read().decode(errors="replace"))
                buffered_size += len(texts[-1])
                if buffered_size >= _BATCH_BYTES or count == batch.num_rows:
                    yield batch.slice(count - len(texts), len(texts)).append_column(
                        "file_text", pa.array(texts)
                    )
                    texts, buffered_size = [], 0

    files = _list_files(spark, uri, pattern).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    return files.mapInArrow(
        read_batches, "file_path string, landed_at timestamp_ntz, file_text string"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to its relative ``file_path`` under ``folder``.

    Tasks write directly to storage. Retries are idempotent because they rewrite the same bytes.
    """
    spark = files.sparkSession
    uri = storage.arrow_uri(spark, storage.make_folder(spark, folder))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            for parent in {path.rpartition("/")[0] for path in paths}:
                if ".." in parent.split("/"):
                    raise ValueError(f"{parent!r} leads out of the target folder")
                filesystem.create_dir(f"{root}/{parent}")
            for path, text in zip(paths, batch["file_text"]):
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    file.write(text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files.select("file_path", "file_text").mapInArrow(
        write_batches, "files bigint"
    ).write.save(format="noop", mode="append")


def packed(scan_df: DataFrame) -> DataFrame:
    """Coalesce a file scan so each task reads up to a few thousand small files. Large-file scans are unaffected."""
    with overridden(scan_df.sparkSession, SMALL_FILE_SETTINGS):
        return scan_df.coalesce(max(scan_df.rdd.getNumPartitions(), 1))


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Plus signs are preserved: unlike in form encoding, they are literal in paths."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _list_files(spark: SparkSession, uri: str, pattern: str | None) -> DataFrame:
    """List the relative ``file_path`` and ``landed_at`` of each file under ``uri`` that matches ``pattern``."""
    segment_regexes = (
        [
            re.escape(segment).replace(r"\*", ".*").replace(r"\?", ".")
            for segment in pattern.split("/")
        ]
        if pattern
        else []
    )

    def should_include(entry: arrow_fs.FileInfo, depth: int) -> bool:
        if entry.is_file and _HADOOP_CHECKSUM.fullmatch(entry.base_name):
            return False
        is_last = depth == len(segment_regexes) - 1
        return (
            not segment_regexes
            or entry.is_file == is_last
            and bool(re.fullmatch(segment_regexes[depth], entry.base_name, re.DOTALL))
        )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            dir_queue = batch["file_path"].to_pylist()
            for prefix in dir_queue:
                entries, rows = (
                    filesystem.get_file_info(arrow_fs.FileSelector(f"{root}/{prefix}")),
                    [],
                )
                for entry in (
                    entry
                    for entry in entries
                    if should_include(entry, prefix.count("/"))
                ):
                    path = prefix + entry.base_name
                    if entry.is_file:
                        landed_at = entry.mtime.astimezone(timezone.utc).replace(
                            tzinfo=None
                        )
                        rows.append(
                            {
                                "file_path": path,
                                "landed_at": landed_at,
                                "is_folder": False,
                            }
                        )
                    elif len(dir_queue) < _FOLDERS_PER_TASK:
                        dir_queue.append(f"{path}/")
                    else:
                        rows.append({"file_path": f"{path}/", "is_folder": True})
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    listings = []
    root_exprs = (
        "'' AS file_path",
        "NULL::timestamp_ntz AS landed_at",
        "true AS is_folder",
    )
    pending_dirs = spark.range(1, numPartitions=1).selectExpr(*root_exprs)
    while True:
        listings.append(checkpoint(pending_dirs.mapInArrow(list_directories, _LISTING)))
        if listings[-1].filter("is_folder").isEmpty():
            return union_all(listings).filter("NOT is_folder").drop("is_folder")
        pending_dirs = (
            listings[-1]
            .filter("is_folder")
            .repartition(get_shuffle_partitions(spark), "file_path")
        )


def _decode_binary_files(binary_files: DataFrame) -> DataFrame:
    landed_at = expr(utc_wall_time_sql("modificationTime"))
    text = make_valid_utf8(col("content").cast("string"))
    return binary_files.select("path", landed_at, text).toDF(
        "file_path", "landed_at", "file_text"
    )


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
