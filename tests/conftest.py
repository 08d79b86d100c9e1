import os
from pathlib import Path

import pytest

from listenlake.operators.skew import ROWS_PER_PART_SETTING
from listenlake.session import build_session
from listenlake.sources.warehouse import StoredTable
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Create a session that treats any key with more than nine rows as a hot key."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART_SETTING, "9")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def location(tmp_path) -> str:
    """Return the test's warehouse path. As on a first run, the directory does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that makes the next write to a given table fail.

    The optional `before_failure(stored_table, df, mode)` callback runs before the error is raised.
    """

    def inject_failure(table, before_failure=lambda stored_table, df, mode: None):
        original_write = StoredTable._write

        def failing_write(stored_table, df, mode):
            if stored_table.table.name != table.name:
                return original_write(stored_table, df, mode)
            monkeypatch.setattr(StoredTable, "_write", original_write)
            before_failure(stored_table, df, mode)
            raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(StoredTable, "_write", failing_write)

    return inject_failure
