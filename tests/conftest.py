import os
from pathlib import Path

import pytest

from cartload.session import build_session
from cartload.sinks.table import Table
from tests.odd_store import write_edge_case_store
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample stores sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stores(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    """Return input directories by name: two samples, an edge-case store and an empty store."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_edge_case_store(tmp_path_factory.mktemp("odd")),
        "empty": write_feeds(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def make_store(spark, tmp_path_factory):
    """Return a factory that writes feed rows to a new input directory and returns its path."""
    return lambda **feeds: write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that injects a failure just before or after a named table's next commit."""
    original_commit = Table.commit

    def inject_failure(name: str, after_commit: bool = False) -> None:
        def failing_commit(table: Table, *args, **kwargs) -> None:
            should_fail = Path(table.path).name == name
            if after_commit or not should_fail:
                original_commit(table, *args, **kwargs)
            if should_fail:
                monkeypatch.setattr(Table, "commit", original_commit)
                raise ConnectionError("The job was stopped for the test.")

        monkeypatch.setattr(Table, "commit", failing_commit)

    return inject_failure
