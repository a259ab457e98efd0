import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from defectlens.session import get_session, restoring
from defectlens.sinks.table import Commit, Table
from defectlens.streaming.monitors import ROCKSDB_STATE_CONF
from defectlens.warehouse import Warehouse
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run thousands of jobs too short to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large, fractional-hour UTC offset: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def default_state_store(spark: SparkSession) -> Iterator[None]:
    with restoring(spark, ROCKSDB_STATE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a function that writes input tables to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash_on_commit() -> Callable[[Table], AbstractContextManager]:
    """Provide a context manager that fails commits to one table and asserts the error is raised."""
    original_commit = Table.commit

    @contextmanager
    def inject_commit_failure(target_table: Table) -> Iterator[None]:
        def commit_or_crash(table: Table, pending_commit: Commit) -> Commit:
            if table.path == target_table.path:
                raise OSError("simulated crash")
            return original_commit(table, pending_commit)

        with patch.object(Table, "commit", commit_or_crash):
            with pytest.raises(Exception, match="simulated crash"):
                yield

    return inject_commit_failure
