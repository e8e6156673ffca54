"""Loading and repairing the star schema. The broken files are made up for the tests."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark import TaskContext

from nestlake.sbom import advisories, dependencies, stage, star, upkeep
from nestlake.sbom.jobs import StageJob
from nestlake.sbom.licenses import find_policy_violations
from nestlake.sbom.star import (
    FACT_TABLE,
    LIBRARY,
    LICENSE,
    LOAD_DAY,
    MANAGER,
    REPOSITORY,
)
from nestlake.sbom.usages import flatten_usages
from nestlake.sources.catalog import Catalog
from nestlake.sources.files import read_folder
from tests.helpers import (
    EXTREME_MEMBERS,
    row_multiset,
    make_df,
    make_sbom,
    add_json_member,
    write_folder,
)

FACT_SCHEMA = "repositorio_id bigint, gerenciador_id bigint, biblioteca_id bigint, versao_biblioteca string, anomesdia string"
EXPORT_SCHEMA = f"export_id bigint, created_at timestamp_ntz, {stage.DOCUMENT_SCHEMA}"

STAGED_FILES = {
    "app.json": make_sbom("org/app", "web:zeta", "web:alpha", "web:alpha"),
    "deep/er/tools.txt": [
        make_sbom("org/tool", "py:known", license_text=None),
        make_sbom("slashless", "colonless"),
    ],
    "cut.json": '{"name": "org/cut", "packages": [{"name": "web:lost"}',
    "error.json": {"message": "not found"},
    "empty.json": "",
}


@pytest.fixture
def job(spark, catalog, tmp_path):
    return StageJob(
        spark,
        "test",
        write_folder(tmp_path, STAGED_FILES),
        catalog.folder,
        catalog.database,
    )


@contextmanager
def stopping_at(method):
    """Inject a failure into the given Catalog method and assert that the block raises it."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Catalog, method, raise_interrupted)
        yield


def collect_tables(catalog):
    return {table: row_multiset(catalog.read(table)) for table in catalog.tables()}


def exports(spark, *numbered_docs):
    return make_df(
        spark,
        EXPORT_SCHEMA,
        [
            (i, datetime(2025, i, 1), doc["name"], doc["packages"])
            for i, doc in numbered_docs
        ],
    )


def test_flatten_stage_reads_files_regardless_of_name(spark, job):
    assert row_multiset(stage.flatten_stage(spark, job.stage_folder, "202501")) == {
        ("1.0", "Opal-1.0", "app", "web", "zeta", "202501"): 1,
        ("1.0", "Opal-1.0", "app", "web", "alpha", "202501"): 2,
        ("1.0", None, "tool", "py", "known", "202501"): 1,
        ("1.0", "Opal-1.0", None, "colonless", None, "202501"): 1,
    }


def test_missing_package_fields_become_null_string_columns(spark):
    documents_df = make_df(
        spark,
        "name string, packages array<struct<name string>>",
        [("o/r/x", [{"name": "m:l:x"}, None])],
    )
    usages_df = flatten_usages(documents_df)
    assert {data_type for _, data_type in usages_df.dtypes} == {"string"}
    assert row_multiset(usages_df) == row_multiset([(None, None, "r", "m", "l")])


def test_invalid_files_are_quarantined(catalog, job):
    report_df = job.validate()

    expected_invalid = [
        ("cut.json", "malformed"),
        ("error.json", "no_name"),
        ("empty.json", "blank"),
    ]
    expected_valid = [("app.json", "ok", 1, 4, 3), ("deep/er/tools.txt", "ok", 2, 4, 2)]
    assert row_multiset(report_df.filter("status = 'ok'")) == row_multiset(
        expected_valid
    )
    assert row_multiset(
        catalog.read(stage.QUARANTINE_TABLE).drop("file_text")
    ) == row_multiset(expected_invalid)


def test_reads_paths_that_spark_treats_as_hidden(spark, catalog, tmp_path):
    paths = ["a.json", "_b.json", ".c.json", "_2025/d.json"]
    folder = write_folder(
        tmp_path, dict.fromkeys(paths, make_sbom("org/app", "web:zeta"))
    )

    assert row_multiset(stage.validate_stage(catalog, folder)) == row_multiset(
        [(path, "ok", 1, 2, 1) for path in paths]
    )
    assert stage.flatten_stage(spark, folder).count() == 4
    assert stage.find_duplicate_files(read_folder(spark, folder)).count() == 3


def test_files_exceeding_spark_parser_limits_are_valid_and_flattened(
    spark, catalog, tmp_path
):
    files = {
        kind: add_json_member(make_sbom("org/app", f"web:{kind}"), member)
        for kind, member in EXTREME_MEMBERS.items()
    }
    folder = write_folder(tmp_path, files)

    assert row_multiset(stage.validate_stage(catalog, folder)) == row_multiset(
        [(kind, "ok", 1, 2, 1) for kind in files]
    )
    assert {
        row.nome_biblioteca for row in stage.flatten_stage(spark, folder).collect()
    } == set(files)


@pytest.mark.parametrize("months_done", [1, 2])
def test_interrupted_backfill_resumes_after_any_month(spark, catalog, months_done):
    usages_df = make_df(
        spark,
        "nome_biblioteca string, month int",
        [("z", 1), ("b", 2), ("z", 2), ("y", 2), ("a", 3)],
    )
    star.backfill_dimension(
        catalog, LIBRARY, usages_df.filter(f"month <= {months_done}"), "month"
    )
    with stopping_at("append"):
        star.backfill_dimension(catalog, LIBRARY, usages_df, "month")

    star.backfill_dimension(catalog, LIBRARY, usages_df, "month")

    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        [(1, "z"), (2, "b"), (3, "y"), (4, "a")]
    )


def test_license_backfill_populates_facts_and_is_idempotent(spark, catalog):
    members = {
        MANAGER: [(1, "web")],
        LIBRARY: [(1, "a"), (2, "b"), (3, None)],
        LICENSE: [(9, "Old"), (4, "Old")],
    }
    for dimension, rows in members.items():
        catalog.append(dimension.table, make_df(spark, dimension.schema.toDDL(), rows))
    facts = [
        (1, 1, 1, "1.0", "d1"),
        (1, 1, 1, "1.0", "d1"),
        (2, 1, 2, None, "d2"),
        (2, 1, 3, "1.0", "d2"),
    ]
    catalog.append(FACT_TABLE, make_df(spark, FACT_SCHEMA, facts), LOAD_DAY)
    documents = [
        make_sbom("o/x", "web:a", "web:a", "web", license_text="Old"),
        make_sbom("o/y", "web:a", "web:unused", license_text="Minor"),
        make_sbom("o/x", "web:b", version=None, license_text="Tied"),
        make_sbom("o/y", "web:b", version=None, license_text="New"),
    ]
    usages_df = flatten_usages(exports(spark, *enumerate(documents, 1)))

    upkeep.backfill_licenses(catalog, usages_df)
    backfilled_tables = collect_tables(catalog)
    upkeep.backfill_licenses(catalog, usages_df)

    assert backfilled_tables[FACT_TABLE] == row_multiset(
        [
            (*fact[:4], license_id, fact[4])
            for fact, license_id in zip(facts, (4, 4, 10, None))
        ]
    )
    assert (
        backfilled_tables[LICENSE.table]
        == row_multiset([*members[LICENSE], (10, "New")])
        and collect_tables(catalog) == backfilled_tables
    )


def test_advisory_is_cleared_by_first_unaffected_export_after_last_affected(spark):
    versions = ["1.0", "v1.10", "3", "2.5.0", "^2", "2.0", "2.0"]
    history = [make_sbom("o/app", "m:p", version=version) for version in versions]
    history += [
        make_sbom("o/open", "m:p", version="1.9.9"),
        make_sbom("o/vague", "m:p", version=None),
        make_sbom("o/safe", "m:q"),
    ]
    affected_ranges_df = make_df(
        spark,
        advisories.ADVISORY_SCHEMA,
        [("A", "m:p", "1.2", "2"), ("A", "m:p", "2.5", "3")],
    )

    assert sorted(
        advisories.compute_exposure(
            exports(spark, *enumerate(history, 1)), affected_ranges_df
        ).collect()
    ) == [
        ("A", "o/app", "clear", datetime(2025, 2, 1), datetime(2025, 6, 1)),
        ("A", "o/open", "affected", datetime(2025, 8, 1), None),
        ("A", "o/vague", "unknown", None, None),
    ]


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_library_load_continues_id_sequence_and_is_idempotent(
    spark, catalog, job, id_type
):
    existing_rows = [(40, "known"), (7, "known"), (9, "unused")]
    catalog.append(
        LIBRARY.table,
        make_df(
            spark, f"biblioteca_id {id_type}, nome_biblioteca string", existing_rows
        ),
    )

    job.load_libraries()
    files = set(catalog.read(LIBRARY.table).inputFiles())
    job.load_libraries()

    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        [*existing_rows, (41, None), (42, "alpha"), (43, "zeta")]
    )
    assert set(catalog.read(LIBRARY.table).inputFiles()) == files


@pytest.mark.parametrize(
    "stored, added", [([], [(1, None), (2, "")]), ([(5, "")], []), ([(5, None)], [])]
)
def test_dimension_lookup_treats_null_and_empty_names_as_equal(
    spark, catalog, stored, added
):
    catalog.append(LIBRARY.table, make_df(spark, LIBRARY.schema.toDDL(), stored))
    star.load_dimension(
        catalog, LIBRARY, make_df(spark, "nome_biblioteca string", ["", None, None])
    )
    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(stored + added)


def test_load_dimension_adds_missing_columns(spark, catalog):
    catalog.append(LIBRARY.table, make_df(spark, "placeholder string", []))
    star.load_dimension(
        catalog, LIBRARY, make_df(spark, "nome_biblioteca string", ["b", "a"])
    )
    assert row_multiset(
        catalog.read(LIBRARY.table).drop("placeholder")
    ) == row_multiset([(1, "a"), (2, "b")])


def test_star_load_overwrites_only_its_partition_and_is_idempotent(spark, catalog, job):
    other_day_fact = (9, 9, 9, "9", "20240101")
    catalog.append(
        FACT_TABLE,
        make_df(spark, FACT_SCHEMA, [other_day_fact, (8, 8, 8, "stale", "20250701")]),
        LOAD_DAY,
    )

    job.load_star("20250701")
    loaded_tables = collect_tables(catalog)
    job.load_star("20250701")

    facts = [
        (*ids, "1.0", "20250701")
        for ids in [(2, 3, 4), (2, 3, 2), (2, 3, 2), (3, 2, 3), (1, 1, 1)]
    ]
    assert collect_tables(catalog) == loaded_tables
    assert loaded_tables == {
        REPOSITORY.table: row_multiset([(1, None), (2, "app"), (3, "tool")]),
        MANAGER.table: row_multiset([(1, "colonless"), (2, "py"), (3, "web")]),
        LIBRARY.table: row_multiset(
            [(1, None), (2, "alpha"), (3, "known"), (4, "zeta")]
        ),
        LICENSE.table: row_multiset([(1, None), (2, "Opal-1.0")]),
        FACT_TABLE: row_multiset([other_day_fact, *facts]),
    }


@pytest.mark.parametrize("run_day", ["2025-07-01", "202571", "20250230"])
def test_invalid_run_day_is_rejected_before_any_write(catalog, job, run_day):
    with pytest.raises(ValueError):
        job.load_star(run_day)
    assert catalog.tables() == []


def test_interrupted_load_resumes_with_same_surrogate_keys(spark, catalog, job):
    usages_df = flatten_usages(stage.read_stage(spark, job.stage_folder))
    with stopping_at("publish_partitions"):
        star.load_star_once(catalog, usages_df, "20250701")
    tables_after_failure = collect_tables(catalog)
    assert (
        not tables_after_failure.pop(FACT_TABLE)
        and star.RUN_LOG_TABLE not in tables_after_failure
    )

    assert star.load_star_once(catalog, usages_df, "20250701")
    tables_after_retry = collect_tables(catalog)
    assert not star.load_star_once(catalog, usages_df, "20250701")

    assert all(
        tables_after_retry[table] == rows
        for table, rows in tables_after_failure.items()
    )
    assert (
        tables_after_retry[FACT_TABLE].total() == 5
        and collect_tables(catalog) == tables_after_retry
    )


def test_task_retries_produce_same_ids_and_facts(spark, catalog, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")

    names = [f"lib-{i:03}" for i in range(200)]
    documents_df = exports(
        spark,
        *[
            (month, make_sbom("o/app", *[f"m:{name}" for name in names]))
            for month in (1, 2, 3)
        ],
    )
    usages_df = flatten_usages(documents_df)

    star.load_star(
        catalog, usages_df.mapInArrow(fail_first_attempt, usages_df.schema), "20250701"
    )

    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        enumerate(names, 1)
    )
    assert row_multiset(catalog.read(FACT_TABLE).select("biblioteca_id")) == {
        (i,): 3 for i in range(1, 201)
    }


def test_interrupted_compaction_preserves_data(spark, catalog):
    rows = [
        (1, 1, 1, None, "20240101"),
        (1, 1, 1, "", "20240101"),
        (None, None, None, None, "20240108"),
    ]
    catalog.append(FACT_TABLE, make_df(spark, FACT_SCHEMA, rows * 3), LOAD_DAY)

    with stopping_at("publish_partitions"):
        upkeep.compact_facts(catalog)
    assert row_multiset(catalog.read(FACT_TABLE)) == row_multiset(rows * 3)

    for _ in range(2):
        upkeep.compact_facts(catalog)
        assert row_multiset(catalog.read(FACT_TABLE)) == row_multiset(rows)


def test_merge_duplicates_remaps_foreign_keys_before_deleting_members(spark, catalog):
    members = [(1, "a"), (2, "a"), (3, ""), (4, None), (5, "A")]
    catalog.append(LIBRARY.table, make_df(spark, LIBRARY.schema.toDDL(), members))
    catalog.append(
        FACT_TABLE,
        make_df(
            spark,
            FACT_SCHEMA,
            [(1, 1, i, "1", f"day {i}") for i in (2, 4, 5, 99, None)],
        ),
        LOAD_DAY,
    )
    remapped_ids = row_multiset([(1,), (3,), (5,), (99,), (None,)])

    with stopping_at("replace"):
        upkeep.merge_duplicates(catalog, LIBRARY)
    assert (
        row_multiset(catalog.read(FACT_TABLE).select("biblioteca_id")) == remapped_ids
    )
    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(members)

    upkeep.merge_duplicates(catalog, LIBRARY)
    assert row_multiset(catalog.read(LIBRARY.table)) == row_multiset(
        [(1, "a"), (3, ""), (5, "A")]
    )
    assert upkeep.merge_duplicates(catalog, LIBRARY).isEmpty()
    assert (
        row_multiset(catalog.read(FACT_TABLE).select("biblioteca_id")) == remapped_ids
    )


def test_late_export_does_not_overwrite_newer_export_or_restore_removed_dependencies(
    spark, catalog
):
    first_batch = exports(
        spark,
        (2, make_sbom("o/app", "m:kept", "m:dropped")),
        (3, make_sbom("o/emptied", "m:gone")),
    )
    second_batch = exports(
        spark,
        (5, make_sbom("o/app", "m:kept", "m:kept", version="2.0")),
        (6, make_sbom("o/emptied")),
    )
    late_batch = exports(
        spark,
        (1, make_sbom("o/app", "m:ancient")),
        (4, make_sbom("o/emptied", "m:gone")),
    )

    for batch in (first_batch, second_batch, late_batch, first_batch):
        dependencies.merge_inventory(catalog, batch)

    assert row_multiset(dependencies.read_inventory(catalog)) == row_multiset(
        [("o/app", "m:kept", "2.0", "Opal-1.0", 5)]
    )


def test_license_deny_list_is_configurable(spark):
    documents_df = exports(
        spark,
        (
            1,
            make_sbom(
                "o/app", "m:lib", license_text="(FERN-2.0 OR Isle) AND Opal-1.0-plus"
            ),
        ),
    )
    assert row_multiset(
        find_policy_violations(documents_df, ["Fern-2.0", "Opal-1.0"])
    ) == row_multiset([("o/app", "m:lib", "Fern-2.0", 1)])
