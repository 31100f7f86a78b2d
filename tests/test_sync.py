"""End-to-end sync tests, from raw files to published tables, using small synthetic stores."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartload.cli import main
from cartload.plans.sync import store_end_to_end_run
from cartload.schemas import TABLES, table_schema
from cartload.sinks.publishing import PublishedFolder
from tests.records import exported
from tests.replay import Replay
from tests.support import page, collect_sorted_rows, write_files

# Deliberately truncated to simulate an interrupted transfer.
TRUNCATED_JSON = '{"products":[{"i'


def make_order_page(note: str, updated_at: str = "2024-03-01T00:00:00Z") -> str:
    order = {"id": 1, "updated_at": updated_at, "note": note, "line_items": [{"id": 2}]}
    return json.dumps({"orders": [order]})


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def store(tmp_path) -> Path:
    return tmp_path / "store"


@pytest.fixture
def cartload(spark, store, tmp_path):
    """Provide a callable that runs the CLI on a batch's files and returns the exit code."""

    def run_cli(
        command: str, batch_id: int, files: dict[str, str], *extra_args: str
    ) -> int:
        options = {
            "run": batch_id,
            "files": write_files(tmp_path / f"run-{batch_id}", files),
            "as-of": "2024-03-02T00:00:00Z",
            "input": store / "feeds",
            "output": store / "warehouse",
            "publish": store / "published",
        }
        return main(
            [
                command,
                *(f"--{key}={value}" for key, value in options.items()),
                *extra_args,
            ]
        )

    return run_cli


def published(store: Path, table: str, column: str) -> list:
    return sorted(pq.read_table(store / "published" / table)[column].to_pylist())


def test_published_tables_match_replay_after_each_run(spark, stores, tmp_path):
    replay = Replay(stores["sample"], tmp_path)
    tables = {}
    expected = []
    pending_batch_ids = pq.read_table(f"{stores['sample']}/raw_runs.parquet")[
        "batch_id"
    ].to_pylist()
    for batch_id in replay.modes:
        outcome = replay.apply(batch_id, tables)
        if batch_id in pending_batch_ids:
            tables["current_orders"] = replay.current_orders(batch_id)
            for name in (*TABLES, "current_orders"):
                batch_ids, ids = (
                    [row[idx] for row in tables.get(name, [])] for idx in (0, 1)
                )
                counts = (
                    batch_ids.count(batch_id),
                    len(batch_ids),
                    len(set(ids) - {None}),
                )
                expected.append(
                    (batch_id, name, outcome, *counts, max(batch_ids, default=None))
                )
    assert {row[2] for row in expected} == {"complete", "failed", "refused"}
    assert collect_sorted_rows(store_end_to_end_run(spark, stores["sample"])) == sorted(
        expected
    )


def test_sync_publishes_only_changed_tables_and_reports_failures(
    cartload, store, capsys
):
    first_batch = {
        "paged_orders/1.json": make_order_page("first"),
        "bulk_discounts/1.jsonl": '{"id":"D/1"}',
    }
    assert cartload("sync", 1, first_batch) == 0
    columns = pq.read_table(store / "published/current_orders").column_names
    assert columns == [name for name in table_schema("orders").names if name != "seq"]

    files_before = list_files(store)
    assert cartload("sync", 1, first_batch) == 0
    assert (
        cartload("sync", 2, {**first_batch, "paged_customers/1.json": TRUNCATED_JSON})
        == 1
    )
    assert list_files(store) == files_before

    third_batch = {
        **first_batch,
        "paged_orders/1.json": make_order_page("third"),
        "product_pages/1.json": TRUNCATED_JSON,
    }
    assert cartload("sync", 3, third_batch) == 1
    assert capsys.readouterr().out.splitlines() == [
        "Run 1: complete. Published: orders, line_items, discount_catalog, current_orders.",
        "Run 1: complete. Published: nothing.",
        "Run 2: refused. Published: nothing.",
        "Run 3: failed. Published: orders, line_items, current_orders.",
    ]
    assert published(store, "orders", "note") == ["first", "third"]
    assert published(store, "current_orders", "note") == ["third"]


@pytest.mark.parametrize("can_link", [True, False])
def test_incremental_publish_writes_only_new_rows(
    cartload, store, monkeypatch, can_link
):
    def raise_permission_error(*_) -> None:
        raise PermissionError("Links are refused for the test.")

    def get_data_file_inodes() -> set[int]:
        return {path.stat().st_ino for path in store.glob("published/orders/*.parquet")}

    if not can_link:
        monkeypatch.setattr(os, "link", raise_permission_error)
    assert cartload("sync", 1, {"paged_orders/1.json": make_order_page("first")}) == 0
    inodes_before = get_data_file_inodes()
    assert cartload("sync", 2, {"paged_orders/1.json": make_order_page("second")}) == 0
    assert inodes_before & get_data_file_inodes() == (
        inodes_before if can_link else set()
    )
    assert published(store, "orders", "note") == ["first", "second"]
    assert published(store, "current_orders", "note") == ["second"]
    (replaced_dir,) = store.glob("published/_replaced/orders-*")
    assert pq.read_table(replaced_dir)["note"].to_pylist() == ["first"]

    backfill_files = {"bulk_orders/1.jsonl": json.dumps(exported(1, note="anew"))}
    assert cartload("sync", 3, backfill_files, "--mode=backfill") == 0
    assert published(store, "orders", "note") == ["anew"]


def test_sync_can_be_retried_after_crash_at_each_step(
    cartload, store, crash_once, monkeypatch
):
    files = {"paged_orders/1.json": make_order_page("only")}
    current_args = ("--current", "current_orders", "current_line_items")
    for table in ("line_items", "current_orders"):
        crash_once(table)
        with pytest.raises(ConnectionError):
            cartload("sync", 1, files, *current_args)

    def simulate_crash(*_) -> None:
        raise ConnectionError("The job was stopped for the test.")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PublishedFolder, "swap_in", simulate_crash)
        cartload("sync", 1, files, *current_args)
    assert cartload("sync", 1, files, *current_args) == 0
    for table in ("orders", "line_items", *current_args[1:]):
        assert published(store, table, "order_id") == ["1"]


def test_repair_publishes_rejected_run_without_overwriting_newer_data(cartload, store):
    malformed_batch = {
        "paged_orders/1.json": make_order_page("older"),
        "paged_orders/2.json": TRUNCATED_JSON,
        "paged_customers/1.json": page("customers") + " and more",
    }
    assert cartload("sync", 1, malformed_batch) == 1
    assert cartload("sync", 2, {"paged_orders/1.json": make_order_page("newer")}) == 0
    assert cartload("repair", 1, malformed_batch) == 0
    assert published(store, "orders", "note") == ["newer", "older"]
    assert published(store, "current_orders", "note") == ["newer"]
    files_before = list_files(store)
    assert (
        cartload("repair", 1, malformed_batch)
        == cartload("sync", 1, malformed_batch)
        == 0
    )
    assert list_files(store) == files_before


def test_refetched_export_updates_current_tables(cartload, store, crash_once):
    def to_jsonl(*records: dict) -> str:
        return "".join(json.dumps(record) + "\n" for record in records)

    def make_line_item(item_id: int, order_id: int) -> dict:
        parent_id = exported(order_id)["id"]
        return {
            "id": f"Item/{item_id}",
            "__parentId": parent_id,
            "title": "Cup",
            "quantity": 1,
        }

    options = ("--mode=backfill", "--current", "current_orders", "current_line_items")
    partial_export = to_jsonl(
        exported(1, note="older"),
        make_line_item(11, 1),
        exported(5, note="five"),
        make_line_item(51, 5),
    )
    assert (
        cartload(
            "sync",
            1,
            {"bulk_orders/1.jsonl": partial_export + TRUNCATED_JSON},
            *options,
        )
        == 1
    )
    assert (
        cartload(
            "sync", 2, {"paged_orders/1.json": make_order_page("newer")}, *options[1:]
        )
        == 0
    )

    (store / "feeds/bulk_orders.parquet/batch_id=1").rename(store / "cut-off-export")
    complete_batch = {
        "bulk_orders/1.jsonl": partial_export
        + to_jsonl(make_line_item(52, 5), exported(6, note="six"))
    }
    crash_once("current_line_items_versions", after_commit=True)
    with pytest.raises(ConnectionError):
        cartload("sync", 1, complete_batch, *options)
    assert cartload("sync", 1, complete_batch, *options) == 0
    assert published(store, "current_orders", "note") == ["five", "newer", "six"]
    assert published(store, "current_line_items", "line_item_id") == ["2", "51", "52"]

    files_before = list_files(store)
    assert cartload("sync", 1, complete_batch, *options) == 0
    assert list_files(store) == files_before
