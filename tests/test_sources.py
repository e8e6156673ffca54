"""Folders of files and catalog tables. The broken files are made up for the tests."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, struct

from nestlake.calls.deliveries import CONVERSATION_TABLE, load_conversations
from nestlake.plans.flattening import metrics_files_flatten
from nestlake.sources import files as file_sources
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import read_files, read_folder, read_json, write_files
from nestlake.sources.snapshot import read_table, unpack_files
from tests import brute_force
from tests.helpers import row_multiset, make_df, write_folder

FILES = {
    "data/a.json": {"n": 1},
    "data/b.json": [{"n": 2.5, "tag": "x"}, {"n": None}],
    "data/c.JSON": {"n": 3},
    "data/day=1/d.json": {"n": 4},
    "data/cut.json": '{"only_here": 1, "n"',
    "data/empty.json": "",
}


@pytest.fixture
def folder(tmp_path):
    return write_folder(tmp_path / "a stage", FILES)


def test_reads_multi_line_files_with_merged_schema(spark, folder):
    records_df = read_json(spark, folder, multi_line=True)
    assert records_df.dtypes == [("n", "double"), ("tag", "string")]
    assert row_multiset(records_df) == row_multiset(
        [(1, None), (2.5, "x"), (None, None), (3, None), (4, None)]
    )


def test_reads_json_lines_with_inferred_or_explicit_schema(spark, tmp_path):
    folder = write_folder(tmp_path, {"log.json": '{"a": 1}\n{"b": "x"}\nprose'})
    assert row_multiset(read_json(spark, folder)) == row_multiset(
        [(1, None), (None, "x")]
    )
    assert row_multiset(read_json(spark, folder, "b string, c int")) == row_multiset(
        [(None, None), ("x", None)]
    )


def test_read_files_accepts_path_list_or_glob(spark, folder):
    def read_file_names(paths):
        return sorted(
            row.file_path.rpartition("/")[2]
            for row in read_files(spark, paths).collect()
        )

    assert read_file_names(f"{folder}/data/a.json") == ["a.json"]
    assert read_file_names([f"{folder}/data/a.json", f"{folder}/data/day=1"]) == [
        "a.json",
        "d.json",
    ]
    assert read_file_names(f"{folder}/data/*.json") == ["a.json", "b.json", "cut.json"]


def test_read_folder_glob_is_non_recursive_and_case_sensitive(spark, folder):
    files_df = read_folder(spark, folder, "data/*.json")
    assert sorted(row.file_path for row in files_df.collect()) == [
        f"data/{n}.json" for n in ("a", "b", "cut", "empty")
    ]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files_df = read_files(
        spark, write_folder(tmp_path, {f"{i}.json": "{}" for i in range(200 * cores)})
    )
    assert files_df.count() == 200 * cores
    assert cores / 2 <= files_df.rdd.getNumPartitions() <= 2 * cores


def test_unpack_files_preserves_special_paths_and_contents(spark):
    rows = [
        ("_x/.y.json", "é\r\n"),
        ("a:b/100%25+ #.gz", "{}"),
        ("k=v/empty", ""),
        ("p._COPYING_", "\x00"),
    ]
    archive_df = make_df(spark, "file_path string, file_text string", rows)
    assert row_multiset(
        read_folder(spark, unpack_files(archive_df)).drop("landed_at")
    ) == row_multiset(rows)
    scanned_df = read_files(spark, unpack_files(archive_df, for_spark_scans=True))
    assert row_multiset(scanned_df.select("file_text")) == row_multiset(
        [(text,) for _, text in rows if text]
    )


def test_listing_split_across_tasks_returns_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sources, "_FOLDERS_PER_TASK", 2)
    paths = [f"{a}/{b}/{c}/f.json" for a in "_x" for b in "yz" for c in "123"]
    folder = write_folder(tmp_path, dict.fromkeys([*paths, "x/.f.json.crc"], "{}"))
    assert (
        sorted(row.file_path for row in read_folder(spark, folder).collect()) == paths
    )


def test_landed_at_is_modification_time_in_utc(spark, tmp_path):
    folder = write_folder(tmp_path, {"a.json": "{}"})
    os.utime(tmp_path / "a.json", (3600, 3600))
    assert {
        reader(spark, folder).first().landed_at for reader in (read_files, read_folder)
    } == {datetime(1970, 1, 1, 1)}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, "file_path string, file_text string", [("../outside.json", "{}")]
    )
    with pytest.raises(PySparkException, match="leads out"):
        write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside.json").exists()


def test_flattened_export_files_match_brute_force(spark, snapshot, sql):
    records = brute_force.parse_records(
        text for text, in sql.sql("SELECT file_text FROM metrics_files").fetchall()
    )
    expected = [
        {"_".join(keys): value for keys, value in row}
        for r in records
        for row in brute_force.flat_rows(r)
    ]
    actual = metrics_files_flatten(spark, snapshot).toArrow().to_pylist()

    def to_non_null_multiset(rows):
        return Counter(
            frozenset(cell for cell in row.items() if cell[1] is not None)
            for row in rows
        )

    assert to_non_null_multiset(actual) == to_non_null_multiset(expected)


def test_load_conversations_preserves_schema_and_is_idempotent(
    spark, snapshot, catalog
):
    calls_df, lines_df, files_df = (
        read_table(spark, snapshot, t)
        for t in ("call_details", "call_lines", "metrics_files")
    )

    def load_and_collect():
        load_conversations(catalog, calls_df, lines_df, files_df)
        return row_multiset(
            catalog.read(CONVERSATION_TABLE).select(struct("*").cast("string"))
        )

    assert load_and_collect() == load_and_collect()
    assert set(calls_df.dtypes) <= set(catalog.read(CONVERSATION_TABLE).dtypes)
    assert "2025-06-03" in catalog.partitions(CONVERSATION_TABLE)


def test_append_matches_columns_by_name_and_evolves_schema(spark, catalog):
    catalog.append("t", make_df(spark, "id bigint, name string", [(1, "a")]))
    catalog.append("t", make_df(spark, "note string, id int", [("new", 2)]))

    assert catalog.schemas() == {
        "t": [("id", "bigint"), ("name", "string"), ("note", "string")]
    }
    assert row_multiset(catalog.sql("SELECT * FROM vw_t")) == row_multiset(
        [(1, "a", None), (2, None, "new")]
    )


def test_partitioned_append_preserves_existing_files(spark, catalog):
    catalog.append(
        "t", make_df(spark, "month string, id int", [("202501", 1)]), "month"
    )
    existing_files = set(catalog.read("t").inputFiles())
    catalog.append(
        "t", make_df(spark, "month string, id int", [("202502", 2)]), "month"
    )

    assert catalog.partitions("t") == ["202501", "202502"]
    assert existing_files < set(catalog.read("t").inputFiles())
    assert all(
        path.endswith(".snappy.parquet") for path in catalog.read("t").inputFiles()
    )


def test_partitions_are_replaced_added_or_emptied(spark, catalog):
    special_chars = "it's 100%/${x}"
    catalog.append(
        "t",
        make_df(
            spark,
            "id int, day string",
            [(1, "kept"), (2, special_chars), (3, "emptied")],
        ),
        "day",
    )

    catalog.replace_partitions(
        "t",
        make_df(spark, "id int, day string", [(4, special_chars), (5, "new")]),
        "day",
        ["emptied"],
    )
    catalog.append("t", make_df(spark, "id int, day string", [(6, "new")]), "day")

    assert row_multiset(catalog.read("t")) == row_multiset(
        [(1, "kept"), (4, special_chars), (5, "new"), (6, "new")]
    )


def test_replace_supports_self_overwrite_and_preserves_data_on_failure(spark, catalog):
    catalog.append("t", spark.range(3))
    catalog.replace("t", catalog.read("t").withColumn("id", col("id") * 10))
    with pytest.raises(PySparkException):
        catalog.replace(
            "t", catalog.read("t").filter(assert_true(col("id") < 20).isNull())
        )

    assert row_multiset(catalog.read("t")) == row_multiset([(0,), (10,), (20,)])


def test_other_catalog_cannot_restore_overwritten_rows(spark, catalog):
    catalog.append("t", spark.range(3))
    catalog.replace("t", spark.range(1))
    with pytest.raises(RuntimeError, match="catalog that wrote it"):
        Catalog.open(spark, f"{catalog.database}_other", catalog.folder).append(
            "t", spark.range(1)
        )
