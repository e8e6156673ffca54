import pytest

from nestlake.cli import main
from tests.helpers import row_multiset, make_sbom, write_folder


@pytest.fixture
def command(catalog, capsys):
    """Return a function that runs a CLI command against the test database and returns its stdout."""

    def run(name, *args):
        main([name, "--database", catalog.database, "--target", catalog.folder, *args])
        return capsys.readouterr().out

    return run


def test_end_to_end_from_staging_folder_to_sql_query(command, catalog, tmp_path):
    staging_dir = write_folder(
        tmp_path,
        {
            "app.json": make_sbom("org/app", "web:left-pad", "web:left-pad"),
            "empty.json": "",
        },
    )

    assert "blank" in command("validate-stage", "--stage", staging_dir)
    command("load-libraries", "--stage", staging_dir, "--job-name", "nightly")
    command("load-dimensions", "--stage", staging_dir)
    command("load-star", "--stage", staging_dir, "--run-day", "20250701")
    command("merge-duplicates")
    command("compact-facts")

    assert row_multiset(catalog.read("tbl_conformidade_open_source")) == row_multiset(
        [(1, 1, 1, "1.0", "20250701")]
    )
    assert "left-pad" in command("sql", "SELECT * FROM vw_tbl_biblioteca")
    assert "nome_licenca" in command("audit")


def test_loads_json_files_into_typed_and_flattened_tables(
    command, catalog, tmp_path, capsys
):
    folder = write_folder(
        tmp_path, {"log.json": '{"day": "1", "call": {"legs": [1, 2]}}'}
    )

    main(["infer-schema", folder])
    assert "legs: array" in capsys.readouterr().out
    assert "$.call.legs[]" in command("load-json-lines", "--table", "typed", folder)
    command("flatten-json", "--table", "flat", "--partition-by", "day", folder)

    assert row_multiset(catalog.read("typed")) == row_multiset([(([1, 2],), "1")])
    assert row_multiset(
        catalog.read("flat").select("call_legs", "day")
    ) == row_multiset([(1, "1"), (2, "1")])


def test_inventory_reads_glob_and_logs_row_count(spark, tmp_path, capsys, caplog):
    sbom = make_sbom("org/app", "web:chosen")
    folder = write_folder(
        tmp_path,
        {"a.json": sbom, "b.json": sbom, "c.txt": make_sbom("org/app", "web:skipped")},
    )

    main(["inventory", f"{folder}/*.json"])

    assert "chosen" in capsys.readouterr().out
    assert "the inventory has 1 rows" in caplog.messages


def test_missing_argument_is_reported(capsys):
    with pytest.raises(SystemExit):
        main(["load-star", "--database", "compliance"])
    assert "--stage" in capsys.readouterr().err
