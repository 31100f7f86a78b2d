"""Tests for table commits, keyed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cartload.files import HadoopFileSystem
from cartload.schemas import struct_of
from cartload.session import materialize, materialized, get_shared_folder
from cartload.sinks.keyed import KeyedTable, read_table
from cartload.sinks.publishing import publish
from cartload.sinks.table import MAX_APPENDED_WRITES, Table
from tests.support import collect_sorted_rows

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), struct_of("id BIGINT"))


def test_unwritten_table_is_empty(table):
    assert collect_sorted_rows(table.read()) == []
    assert table.obsolete_folders() == []


def test_append_keeps_duplicates_and_drops_unknown_columns(spark, table):
    for _ in range(2):
        table.append(spark.range(2).selectExpr("'x' AS unknown", "id"))
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_reader_snapshot_is_isolated_from_overwrite(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert (snapshot_df.count(), collect_sorted_rows(table.read())) == (3, [(2,)])
    assert len(table.obsolete_folders()) == 1


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1), {"step": 1})
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"step": 2})
    table.write(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.last_commit().progress == {"step": 1}


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_keyed_table_upserts_and_deletes_all_rows_per_key(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    table = KeyedTable(spark, str(tmp_path), struct_of(SCHEMA), ["key"])
    table.put(
        make_df(
            ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1), ("kept", 1), ("kept", 1)
        )
    )
    table.put(
        make_df(("a", 3), (None, 2)), cleared=make_df(("a", 0), ("b", 0), ("c", 0))
    )
    table.put(make_df(("b", 4)))
    expected = [(None, 2), ("a", 3), ("b", 4), ("kept", 1), ("kept", 1)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_table(spark, str(tmp_path)))
        == expected
    )
    assert len(table.last_commit().writes) == 3

    table.put(make_df(("a", 3), ("b", 4)))
    assert collect_sorted_rows(table.read()) == expected
    assert len(table.last_commit().writes) == 1


def test_small_changes_are_compacted_without_full_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartload.sinks.keyed.MAX_CHANGES", 3)
    df = spark.range(20_000).selectExpr("id", "hash(id) AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], "id DIV 10000")
    table.put(df)
    (base_write,) = table.last_commit().writes
    for value in range(3):
        table.put(
            spark.range(1).selectExpr("id", f"{value} AS value"), spark.range(value + 1)
        )
    assert (
        len(table.last_commit().writes) == 2
        and table.last_commit().writes[0] == base_write
    )
    assert collect_sorted_rows(table.matching(spark.range(3))) == [(0, 2)]
    assert table.read().count() == 19_998


@pytest.mark.parametrize("first_use", ["matching", "put", "record"])
def test_keyed_table_is_repartitioned_once_despite_crash(
    spark, tmp_path, crash_once, first_use
):
    df = spark.range(30)
    path = str(tmp_path / "keyed")
    KeyedTable(spark, path, df.schema, ["id"], "id DIV 100").put(
        df, progress={"epoch": 4}
    )
    table = KeyedTable(spark, path, df.schema, ["id"], "id DIV 10")
    method = getattr(table, first_use)
    argument = {} if first_use == "record" else spark.range(1)
    crash_once("keyed")
    with pytest.raises(ConnectionError):
        method(argument)
    assert (
        collect_sorted_rows(read_table(spark, path))
        == collect_sorted_rows(table.read())
        == collect_sorted_rows(df)
    )

    method(argument)
    repartitioned_commit = table.last_commit()
    assert collect_sorted_rows(table.matching(spark.range(19, 21))) == [(19,), (20,)]
    assert (
        table.last_commit() == repartitioned_commit
        and repartitioned_commit.progress == {"epoch": 4}
    )


def test_repeated_appends_keep_active_directory_count_bounded(spark, table):
    for epoch in range(200):
        table.append(spark.range(epoch, epoch + epoch % 2, 1, 1), {"epoch": epoch})
        assert len(table.last_commit().writes) <= min(
            (epoch + 1) // 2, MAX_APPENDED_WRITES
        )
    reopened_table = Table(spark, table.path, table.schema)
    assert reopened_table.last_commit().progress == {"epoch": 199}
    assert collect_sorted_rows(reopened_table.read()) == [
        (epoch,) for epoch in range(1, 200, 2)
    ]


def test_publish_preserves_data_on_empty_failed_or_unrequested_overwrite(
    spark, tmp_path
):
    output_dir = str(tmp_path / "copy")
    assert publish(spark.range(3), output_dir)
    with pytest.raises(FileExistsError):
        publish(spark.range(1), output_dir)
    assert not publish(spark.range(0), output_dir, replace=True)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        publish(failing_df, output_dir, replace=True)
    assert spark.read.parquet(output_dir).count() == 3
    assert publish(spark.range(7, 8), output_dir, replace=True)
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(7,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert not any(map(HadoopFileSystem(spark, files[0]).exists, files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
