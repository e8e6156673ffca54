import os
from pathlib import Path

import duckdb
import pytest

from nestlake.session import build_session, overridden
from nestlake.sources.snapshot import empty_catalog
from tests.awkward_rows import write_snapshot

pytest.register_assert_rewrite("tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot", help="run the query tests on this folder of tables as it is"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so test in one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("nestlake tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def catalog(spark):
    return empty_catalog(spark)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def snapshot(request, tmp_path_factory):
    """Return the ``--snapshot`` path, defaulting to a copy of the sf0.01 tables with edge-case rows appended."""
    cli_path = request.config.getoption("--snapshot", None)
    return cli_path or write_snapshot(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01",
        tmp_path_factory.mktemp("snapshot"),
    )


@pytest.fixture(scope="session")
def sql(snapshot):
    """Yield a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(snapshot).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    yield connection
    connection.close()
