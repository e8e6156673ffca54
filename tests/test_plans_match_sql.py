"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from importlib import import_module
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nestlake.plans import (
    call_reports,
    flattening,
    json_log,
    sbom_loads,
    sbom_reports,
    star_reports,
    streams,
)
from tests.helpers import assert_same_table

MODULES = [
    flattening,
    json_log,
    sbom_loads,
    sbom_reports,
    star_reports,
    call_reports,
    streams,
]


def queries_with_sql():
    for module in MODULES:
        sql_module = import_module(f"{module.__name__}_sql")
        for name, query in vars(module).items():
            is_query = getattr(
                query, "__module__", None
            ) == module.__name__ and not name.startswith("_")
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("query, statement", list(queries_with_sql()))
def test_query_matches_sql(spark, snapshot, sql, query, statement):
    assert_same_table(
        query(spark, snapshot).toArrow(), sql.sql(statement).to_arrow_table()
    )


@pytest.fixture(scope="module")
def empty_snapshot(snapshot, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_path in Path(snapshot).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), folder / table_path.name
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        call_reports.call_latest_upsert,
        call_reports.call_quality_model,
        call_reports.call_sources_load,
        flattening.metrics_files_flatten,
        json_log.dynamic_read_flatten,
        json_log.evolving_table_append,
        json_log.first_record_file_read,
        json_log.sampled_schema_read,
        sbom_loads.sbom_star_load,
        sbom_reports.approx_frequent_packages,
        sbom_reports.repository_components,
        sbom_reports.unusual_export_detection,
        star_reports.repository_stack_clusters,
        streams.stream_call_flatten,
    ],
)
def test_data_dependent_jobs_handle_empty_input(spark, empty_snapshot, query):
    assert query(spark, empty_snapshot).count() == 0
