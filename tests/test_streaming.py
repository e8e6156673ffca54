"""Streaming jobs that are stopped, crash and resume. The conversations and broken lines are made up for the tests."""

import json
import os
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import unix_seconds

from nestlake.plans.common_sql import STAGED_USAGES
from nestlake.plans.streams import stream_library_load
from nestlake.sbom.stage import DOCUMENT_SCHEMA
from nestlake.sbom.star import LIBRARY
from nestlake.sources.files import stream_files
from nestlake.streaming import calls as call_streams
from nestlake.streaming import sbom as sbom_streams
from nestlake.streaming.replay import replay_rows
from tests.helpers import row_multiset, make_df, make_sbom, write_folder

EARLY = datetime(2025, 1, 1, 10)
LATE = datetime(2025, 6, 1, 10)
FILE_SCHEMA = "file_path string, landed_at timestamp_ntz, file_text string"
LINE_SCHEMA = "line_id bigint, feed string, received_at timestamp_ntz, line_text string"


@pytest.fixture
def run(spark, catalog, tmp_path):
    """Return a job runner that simulates a crash after writing the second of two batches, so that batch is processed twice."""

    def run_job(job, schema, *batches):
        def process_available():
            job(
                catalog, spark.readStream.schema(schema).parquet(str(tmp_path))
            ).awaitTermination()

        for rows in batches:
            make_df(spark, schema, rows).write.parquet(str(tmp_path), mode="append")
            process_available()
        (commits_dir,) = Path(urlparse(catalog.folder).path).glob("*.progress/commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        process_available()
        assert (commits_dir / "1").exists()

    return run_job


def test_assigns_one_id_per_library(catalog, run):
    first_batch = [("1.json", LATE, json.dumps(make_sbom("o/a", "m:z", "m:")))]
    second_batch = [
        ("2.json", EARLY, json.dumps(make_sbom("o/b", "m:z", "m:a", "colonless"))),
        ("3.json", EARLY, "{cut"),
    ]
    run(sbom_streams.load_libraries, FILE_SCHEMA, first_batch, second_batch)
    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        [(1, None), (2, "z"), (3, "a")]
    )


def test_running_query_ingests_new_files(spark, catalog, tmp_path):
    input_dir = write_folder(
        tmp_path / "inbox", {"first.json": make_sbom("o/a", "m:z")}
    )
    write_folder(tmp_path / "later", {"second.json": make_sbom("o/b", "m:a", "m:z")})
    query = sbom_streams.load_libraries(
        catalog, stream_files(spark, input_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "later").rename(tmp_path / "inbox" / "later")
        # Wait twice: the first call may return after a poll that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        [(1, "z"), (2, "a")]
    )


def test_stream_appends_only_new_libraries_with_consecutive_ids(spark, snapshot, sql):
    new_libraries = sql.sql(f"""
        SELECT nullif(nome_biblioteca, '') FROM {STAGED_USAGES}
        EXCEPT SELECT nullif(nome_biblioteca, '') FROM tbl_biblioteca
    """).fetchall()
    [(max_id,)] = sql.sql(
        "SELECT coalesce(max(biblioteca_id), 0) FROM tbl_biblioteca"
    ).fetchall()

    appended_rows = stream_library_load(spark, snapshot).collect()

    assert row_multiset([row[:1] for row in appended_rows]) == row_multiset(
        new_libraries
    )
    assert sorted(row.biblioteca_id - max_id for row in appended_rows) == list(
        range(1, len(new_libraries) + 1)
    )


def test_each_file_is_flattened_once(catalog, run):
    text = json.dumps(make_sbom("o/a", "m:x"))
    run(
        sbom_streams.store_usages,
        FILE_SCHEMA,
        [("1.json", LATE, text)],
        [("2.json", EARLY, text), ("3.json", LATE, text)],
    )
    usages_df = catalog.read(sbom_streams.USAGE_TABLE).select("file_path", "anomes")
    assert row_multiset(usages_df) == row_multiset(
        [("1.json", "202506"), ("2.json", "202501"), ("3.json", "202506")]
    )
    assert row_multiset(usages_df.filter("anomes = '202501'")) == row_multiset(
        [("2.json", "202501")]
    )


def test_usage_month_is_derived_from_file_modification_time(spark, catalog, tmp_path):
    input_dir = write_folder(tmp_path, {"first.json": make_sbom("o/a", "m:z")})
    os.utime(tmp_path / "first.json", (40 * 86400, 40 * 86400))
    sbom_streams.store_usages(
        catalog, stream_files(spark, input_dir)
    ).awaitTermination()
    assert row_multiset(
        catalog.read(sbom_streams.USAGE_TABLE).select("nome_biblioteca", "anomes")
    ) == row_multiset([("z", "197002")])


def test_replay_keeps_one_state_row_per_distinct_line_and_uses_session_shuffle_partitions(
    spark, catalog
):
    metric = {"name": "talk", "value": 1, "emit_date": "1970-01-01 00:10:00"}
    text = json.dumps(
        {"data": [{"participants": [{"sessions": [{"metrics": [metric]}]}]}]}
    )
    queries = []

    def start_query(lines_df):
        queries.append(call_streams.total_hourly_metrics(catalog, lines_df))
        return queries[-1]

    replay_rows(
        make_df(spark, LINE_SCHEMA, [(i, "web", LATE, text) for i in range(500)]),
        "received_at",
        start_query,
        deliveries=1,
    )

    operators = {
        operator.operatorName: operator
        for operator in queries[0].lastProgress.stateOperators
    }
    assert {operator.numShufflePartitions for operator in operators.values()} == {8}
    assert (
        operators["dedupe"].numRowsTotal == 1
        and operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 50
    )


def test_late_and_duplicate_exports_do_not_overwrite_latest(catalog, run):
    latest_export = (2, LATE, "o/a", make_sbom("o/a", "m:x", "m:x", "m:y")["packages"])
    schema = f"export_id bigint, created_at timestamp_ntz, {DOCUMENT_SCHEMA}"
    run(
        sbom_streams.track_repositories,
        schema,
        [latest_export],
        [latest_export, (3, EARLY, "o/a", None), (4, LATE, None, [])],
    )
    assert row_multiset(sbom_streams.read_repository_states(catalog)) == row_multiset(
        [("o/a", 2, 2, LATE, 2)]
    )


def test_redelivered_fetch_is_flattened_once(catalog, run):
    schema = """conversation_id string, fetched_at timestamp_ntz, participants array<struct<participant_id string,
        user_id string, sessions array<struct<metrics array<int>, segments array<struct<segment_end int>>>>>>"""
    session = {
        "metrics": [1, 2, 3],
        "segments": [{"segment_end": 7}, {"segment_end": 7}],
    }
    fetch = ("c", LATE, [{"participant_id": "p", "sessions": [session]}])
    run(
        call_streams.store_segments, schema, [fetch, fetch], [fetch, ("c", EARLY, None)]
    )
    expected = {("c", LATE, "p", None, 7): 2, ("c", EARLY, None, None, None): 1}
    assert row_multiset(catalog.read(call_streams.SEGMENT_TABLE)) == expected


def test_hourly_metrics_include_late_lines_and_ignore_duplicates(catalog, run):
    def make_line(line_id, value, emit_date):
        metric = {"name": "talk", "value": value, "emit_date": emit_date}
        return (
            line_id,
            "web",
            LATE,
            json.dumps(
                {"data": [{"participants": [{"sessions": [{"metrics": [metric]}]}]}]}
            ),
        )

    first_batch = [
        make_line(1, 5, "1970-01-01 00:10:00"),
        make_line(2, 1, "1970-03-01 00:00:00"),
    ]
    second_batch = [
        make_line(3, 5, "1970-01-01 00:10:00"),
        make_line(4, 9, "1970-01-01T01:59:59+01:00"),
    ]
    run(call_streams.total_hourly_metrics, LINE_SCHEMA, first_batch, second_batch)

    hourly_df = call_streams.hourly_metrics(catalog).select(
        unix_seconds("hour_start"), "readings", "total", "highest"
    )
    assert row_multiset(hourly_df) == row_multiset(
        [(0, 2, 14, 9), (59 * 86400, 1, 1, 1)]
    )


def test_schema_registry_merges_types_across_batches(catalog, run):
    first_batch = [(1, "web", LATE, '{"n": 1, "a": [1, "x", 2]}')]
    second_batch = [
        (2, "web", EARLY, '{"n": 1.5}'),
        (3, "app", LATE, '{"n": 2}'),
        (4, "app", EARLY, "{cut"),
    ]
    run(call_streams.keep_schema_registry, LINE_SCHEMA, first_batch, second_batch)
    assert sorted(call_streams.schema_registry(catalog).collect()) == [
        ("app", "$.n", "long", LATE, 1),
        ("web", "$.a", "array", LATE, 1),
        ("web", "$.a[]", "string", LATE, 1),
        ("web", "$.n", "string", EARLY, 2),
    ]


def test_feed_health_counts_and_quarantines_each_line_once(catalog, run):
    lines = [
        (i, "web", LATE, text)
        for i, text in enumerate(["{}", "prose", "null", " \t", "{} x", " {} "])
    ]
    run(call_streams.watch_feeds, LINE_SCHEMA, lines[:2], lines[2:])
    assert row_multiset(call_streams.feed_health(catalog)) == row_multiset(
        [("web", date(2025, 6, 1), 6, 2, 1, 1, 2)]
    )
    assert row_multiset(
        catalog.read(call_streams.MALFORMED_TABLE).select("value")
    ) == row_multiset([("prose",), ("{} x",)])
