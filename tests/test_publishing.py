"""Test replacing a published dataset with a simulated failure or process kill at each step."""

from itertools import count, product
from threading import Event, Thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cartload.files import HadoopFileSystem
from cartload.sinks.publishing import PublishedFolder, publish

OLD, NEW = [0, 1, 2], [7, 8]


def ids_in(folder) -> list[int]:
    return sorted(pq.read_table(folder)["id"].to_pylist())


def inject_rename_failures(patch, failing_calls: range, can_exchange: bool) -> None:
    """Fail renames at the given call indices. Failing all remaining calls simulates a kill."""
    call_counter = count()

    def with_failures(rename):
        def wrapper(*args):
            if next(call_counter) in failing_calls:
                raise ConnectionError("The rename was stopped for the test.")
            return rename(*args)

        return wrapper

    patch.setattr(HadoopFileSystem, "move", with_failures(HadoopFileSystem.move))
    patch.setattr(
        HadoopFileSystem,
        "exchange",
        with_failures(HadoopFileSystem.exchange) if can_exchange else lambda *_: False,
    )


@pytest.fixture
def exchanges(spark, tmp_path) -> bool:
    folders = [tmp_path / name for name in "ab"]
    for folder in folders:
        folder.mkdir()
    return HadoopFileSystem(spark, str(tmp_path)).exchange(*map(str, folders))


@pytest.mark.parametrize("killed", [False, True])
@pytest.mark.parametrize(
    "can_exchange, step", [*product([False, True], range(4)), (False, 4)]
)
def test_publish_preserves_complete_dataset_after_any_rename_failure(
    spark, tmp_path, monkeypatch, exchanges, can_exchange, step, killed
):
    folder = tmp_path / "copy"
    can_exchange = can_exchange and exchanges
    publish(spark.range(3), str(folder), edition="old")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_rename_failures(
            patch, range(step, 99 if killed else step + 1), can_exchange
        )
        publish(spark.range(7, 9), str(folder), replace=True, edition="new")
    published = PublishedFolder(spark, str(folder))
    if killed and not can_exchange:
        published.recover()
    assert (published.edition(), ids_in(folder)) in (("old", OLD), ("new", NEW))

    assert publish(spark.range(7, 9), str(folder), replace=True)
    assert ids_in(folder) == NEW and OLD in map(ids_in, tmp_path.glob("_replaced/*"))
    assert not [*tmp_path.glob("_drafts/*"), *tmp_path.glob("_swapping/*")]


def test_empty_publish_restores_dataset_after_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "copy"
    publish(spark.range(3), str(folder))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_rename_failures(patch, range(2, 99), can_exchange=False)
        publish(spark.range(7, 9), str(folder), replace=True)
    assert not folder.exists()
    assert (
        not publish(spark.range(0), str(folder), replace=True) and ids_in(folder) == OLD
    )


def test_extend_appends_atomically(spark, tmp_path):
    folder = tmp_path / "copy"
    publish(spark.range(3), str(folder), edition="old")
    published = PublishedFolder(spark, folder.as_uri())
    assert not published.extend(
        spark.range(7, 9).selectExpr("id", "id AS other"), "new"
    )
    with pytest.raises(PySparkException):
        published.extend(
            spark.range(7, 9).selectExpr("if(id = 8, raise_error('no'), id) AS id"),
            "new",
        )
    assert (published.edition(), ids_in(folder)) == ("old", OLD)

    assert published.extend(spark.range(7, 9), "new")
    assert (published.edition(), ids_in(folder)) == ("new", OLD + NEW)
    assert not [*tmp_path.glob("_drafts/*"), *tmp_path.glob("_swapping/*")]


def test_folder_stays_available_with_atomic_exchange(spark, tmp_path, exchanges):
    if not exchanges:
        pytest.skip("This file system cannot exchange folders.")
    folder = tmp_path / "copy"
    done = Event()
    marker_states = set()
    publish(spark.range(1), folder.as_uri())

    def poll_success_marker() -> None:
        while not done.wait(0.0001):
            marker_states.add((folder / "_SUCCESS").exists())

    watcher = Thread(target=poll_success_marker, daemon=True)
    watcher.start()
    for row_count in range(2, 8):
        publish(spark.range(row_count), folder.as_uri(), replace=True)
    done.set()
    watcher.join()
    assert marker_states == {True} and ids_in(folder) == list(range(7))
