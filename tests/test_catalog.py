"""Tests for publishing by repointing a catalog table to each new version, using synthetic data."""

import json
import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cartload.cli import main
from cartload.files import HadoopFileSystem
from cartload.plans.erasure import IncompleteErasure, erase_from_warehouse
from cartload.plans.sync import publish_if_changed
from cartload.sinks.catalog import CatalogCopy, get_published_copy
from cartload.sinks.keyed import KeyedTable
from cartload.sinks.warehouse import Warehouse
from tests.records import MARCH_TIMESTAMP, order
from tests.support import collect_sorted_rows, write_files


@pytest.fixture
def database(spark) -> str:
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION '{spark.conf.get('spark.checkpoint.dir')}/{name}'"
    )
    return name


@pytest.fixture
def copy(spark, database, tmp_path) -> CatalogCopy:
    return CatalogCopy(
        spark, f"{database}.numbers", f"{tmp_path}/shop's copies/numbers"
    )


@pytest.fixture
def shown(spark, database):
    """Return a function that reads the table by name in a new session and collects its rows."""
    return lambda: collect_sorted_rows(spark.newSession().table(f"{database}.numbers"))


def test_active_reader_keeps_its_snapshot_and_versions_can_be_rolled_back(
    spark, database, copy, shown
):
    assert (
        not copy.replace(spark.range(0), "empty")
        and collect_sorted_rows(copy.read("id BIGINT")) == []
    )
    copy.replace(spark.range(1), "first")
    snapshot_df = spark.newSession().table(f"{database}.numbers")
    copy.replace(spark.range(1, 2), "second")
    copy.replace(spark.range(2, 3), "third")
    assert not copy.replace(spark.range(0), "empty")
    assert (copy.edition(), shown(), collect_sorted_rows(snapshot_df)) == (
        "third",
        [(2,)],
        [(0,)],
    )

    for version, expected_id in (("second", 1), ("first", 0)):
        copy.take_back()
        assert (copy.edition(), shown()) == (version, [(expected_id,)])
    with pytest.raises(FileNotFoundError):
        copy.take_back()


def test_failure_at_any_step_preserves_previous_version(
    spark, copy, shown, monkeypatch
):
    def raise_connection_error(*_) -> None:
        raise ConnectionError("The job was stopped for the test.")

    copy.replace(spark.range(1), "old")
    with pytest.raises(PySparkException):
        copy.replace(spark.range(9).selectExpr("1 DIV (id - 8) AS id"), "new")
    for patch_target in (
        (HadoopFileSystem, "publish_text"),
        (CatalogCopy, "_point_at"),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*patch_target, raise_connection_error)
            copy.replace(spark.range(7, 8), "new")
        assert (copy.edition(), shown()) == ("old", [(0,)])
    assert copy.replace(spark.range(7, 8), "new") and shown() == [(7,)]


def test_schema_evolution_allows_new_columns_but_rejects_drops_and_type_changes(
    spark, copy, shown
):
    copy.replace(spark.range(1), "narrow")
    copy.replace(spark.range(1).selectExpr("'x' AS note", "id"), "wide")
    for incompatible_df in (
        spark.range(1),
        spark.range(1).selectExpr("string(id)", "'x' AS note"),
    ):
        with pytest.raises(ValueError):
            copy.replace(incompatible_df, "broken")
    assert shown() == [(0, "x")]
    copy.take_back()
    assert shown() == [(0, None)]


def test_does_not_overwrite_table_it_does_not_own(spark, database, copy, shown):
    spark.range(5, 6).write.saveAsTable(f"{database}.numbers")
    with pytest.raises(FileExistsError):
        copy.replace(spark.range(1), "first")
    assert shown() == [(5,)]


def test_cli_syncs_store_to_database_and_erases_customer_data(
    spark, database, tmp_path, capsys
):
    page = json.dumps({"orders": [order(1, customer={"id": 7}, note="Gone")]})
    files_dir = write_files(tmp_path / "run", {"paged_orders/1.json": page})
    warehouse_dir, publish_dir, customers_dir = (
        str(tmp_path / name) for name in ("tables", "copies", "people")
    )
    path_args = (
        f"--input={tmp_path}/feeds",
        f"--output={warehouse_dir}",
        f"--publish={publish_dir}",
    )
    run_args = "--run=1", f"--files={files_dir}", f"--as-of={MARCH_TIMESTAMP}"
    assert main(["sync", *run_args, *path_args, f"--database={database}"]) == 0
    assert collect_sorted_rows(spark.table(f"{database}.current_orders"), "note") == [
        ("Gone",)
    ]
    capsys.readouterr()

    spark.range(7, 8).toDF("customer_id").write.parquet(customers_dir)
    erase_args = [
        "erase",
        warehouse_dir,
        f"--customers={customers_dir}",
        f"--published={publish_dir}",
    ]
    assert main([*erase_args, f"--database={database}"]) == 1
    reported_folders = capsys.readouterr().out.splitlines()[1:]
    assert [Path(folder).parent.name for folder in reported_folders] == 2 * [
        "_editions"
    ] + 2 * ["data"]
    for folder in reported_folders:
        shutil.rmtree(folder)
    assert (
        main(
            [
                "take-back",
                "orders",
                f"--database={database}",
                f"--publish={publish_dir}",
            ]
        )
        == 1
    )
    for table in ("orders", "current_orders"):
        assert collect_sorted_rows(
            spark.table(f"{database}.{table}"), "order_id", "note"
        ) == [("1", None)]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_erasing_last_customer_empties_published_copy(
    spark, database, tmp_path, in_catalog
):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    table_name = "current_customers"
    customers_df = spark.sql("SELECT '7' AS customer_id")
    KeyedTable(
        spark, f"{warehouse.folder}/{table_name}", customers_df.schema, ["customer_id"]
    ).put(customers_df)
    publish_dir = f"{tmp_path}/copies"
    database = database if in_catalog else None
    published_copy = get_published_copy(spark, publish_dir, table_name, database)
    assert publish_if_changed(warehouse, table_name, published_copy)
    with pytest.raises(IncompleteErasure):
        erase_from_warehouse(warehouse, customers_df, [publish_dir], database)
    assert (
        published_copy.edition()
        and collect_sorted_rows(published_copy.read("customer_id STRING")) == []
    )
