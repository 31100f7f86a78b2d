"""Tests for raw file ingestion, publication, table status and erasure. All people and records are synthetic."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartload.audits.deletions import deleted_records_audit
from cartload.cli import main
from cartload.plans.erasure import (
    IncompleteErasure,
    customer_data_erasure,
    erase_customers,
)
from cartload.plans.ingestion import raw_run_ingest
from cartload.plans.publication import get_table_status, warehouse_publish
from cartload.plans.sync import Store
from cartload.settings import MAX_DELIVERY_ROWS
from cartload.sinks.table import Table
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from tests.support import page, raw_files, collect_sorted_rows, run, texts

# An intentionally truncated payload.
TRUNCATED_JSON = '{"customers":[{"i'

MARCH_TIMESTAMP = "2024-03-01T00:00:00Z"


def exported(order_id: int) -> dict:
    return {
        "id": f"gid://shop/Order/{order_id}",
        "number": order_id,
        "createdAt": MARCH_TIMESTAMP,
    }


def test_raw_run_ingestion_is_atomic_and_idempotent(
    spark, make_store, tmp_path, caplog
):
    folder = make_store(
        raw_runs=[run(n, "backfill", f"2024-03-0{n}") for n in (1, 2, 3)],
        raw_files=raw_files(
            (9, 1, "bulk_orders", "a.jsonl", "d"),
            *2 * [(5, 1, "bulk_orders", "b.jsonl", "a\r\n\nb b\rc\n")],
            (10, 2, "bulk_orders", "a.jsonl", "refused"),
            (11, 2, "paged_customers", "1.json", TRUNCATED_JSON),
            (2, 3, "bulk_orders", "a.jsonl", "e"),
            (12, 3, "paged_customers", "1.json", page("customers", 8, 7)),
            (13, 3, "paged_customers", "2.json", ""),
            (14, 3, "order_transactions", "12.json", "{"),
            (15, 3, "unknown", "1.json", "{}"),
            (16, 4, "bulk_orders", "a.jsonl", "no such run"),
        ),
    )
    for _ in range(2):
        assert collect_sorted_rows(raw_run_ingest(spark, folder, str(tmp_path))) == [
            *(
                ("bulk_orders", 1, n, None, line)
                for n, line in enumerate(["a", "b b"], 1)
            ),
            *(
                ("bulk_orders", 1, n, None, line)
                for n, line in enumerate(["c", "d"], 3)
            ),
            ("bulk_orders", 3, 1, None, "e"),
            ("order_transactions", 3, 1, 12, "{"),
            ("paged_customers", 3, 1, 8, None),
            ("paged_customers", 3, 2, 7, None),
        ]
    feeds = Feeds(spark, str(tmp_path / "feeds"))
    assert collect_sorted_rows(feeds.read("load_runs"), "batch_id") == [(1,), (3,)]
    assert collect_sorted_rows(feeds.read("bulk_orders"), "seq", "line")[-1] == (
        3 * MAX_DELIVERY_ROWS + 1,
        "e",
    )
    assert "Run 2 is refused: paged_customers/1.json" in caplog.text


def test_deletion_detection_requires_complete_backfill(spark, make_store):
    folder = make_store(
        load_runs=[run(1, "backfill", "2024-03-01")],
        paged_customers=[{"id": n} for n in (1, 2, 3)],
        bulk_orders=texts(1, exported(1), exported(2)),
        raw_runs=[
            run(2, "backfill", "2024-03-02"),
            run(3, "incremental", "2024-03-03"),
        ],
        raw_files=raw_files(
            (1, 2, "paged_customers", "1.json", page("customers", 1)),
            (2, 3, "paged_customers", "1.json", page("customers", 3)),
            (
                3,
                2,
                "bulk_orders",
                "1.jsonl",
                f"{json.dumps(exported(1))}\n{TRUNCATED_JSON}",
            ),
        ),
    )
    assert collect_sorted_rows(deleted_records_audit(spark, folder)) == [
        ("customer", "2", 1, 1, 2)
    ]


def test_publish_replaces_previous_edition_and_status_reports_missing_runs(
    spark, make_store, tmp_path
):
    modes = ("backfill", "incremental", "backfill", "incremental")
    folder = make_store(
        load_runs=[
            run(n, mode, f"2024-03-01T0{n}:00:00.9") for n, mode in enumerate(modes, 1)
        ],
        bulk_orders=texts(1, exported(1), exported(2)) + texts(3, exported(1)),
        paged_orders=[{"batch_id": 2, "id": 3, "updated_at": MARCH_TIMESTAMP}],
        product_pages=texts(2, TRUNCATED_JSON),
    )
    published = collect_sorted_rows(warehouse_publish(spark, folder, str(tmp_path)))
    assert len(published) == 33
    assert [row for row in published if "orders" in row[1]] == [
        (1, "current_orders", "replaced", 3, 2, 1, 2),
        (1, "orders", "replaced", 3, 2, 1, 2),
        (2, "current_orders", "replaced", 3, 3, 1, 3),
        (2, "orders", "replaced", 1, 1, 3, 3),
        (3, "current_orders", "skipped", 3, 3, 1, 3),
        (3, "orders", "skipped", 1, 1, 3, 3),
    ]
    assert (2, "refunds", "skipped", 0, 0, None, None) in published
    assert pq.read_table(tmp_path / "published/orders")["order_id"].to_pylist() == ["1"]

    status = collect_sorted_rows(get_table_status(Warehouse(spark, str(tmp_path))))
    assert ("orders", 1, MARCH_TIMESTAMP, 4 * 3_600, ()) in status
    assert ("products", 0, None, None, (2,)) in status
    assert ("transactions", 0, None, None, (2,)) in status


def test_erased_values_are_absent_from_all_parquet_files(spark, make_store, tmp_path):
    def make_order(order_id: int, customer_id: int | None, last_name: str) -> dict:
        address = {"last_name": last_name, "country": "Utopia"}
        fields = {
            "billing_address": address,
            "total_price": "5",
            "updated_at": MARCH_TIMESTAMP,
        }
        return {"id": order_id, "customer": {"id": customer_id}, **fields}

    payment = {
        "id": 1,
        "order_id": 1,
        "payment_details": {"credit_card_number": "Gone"},
    }
    attributes_record = {
        "id": "Order/1",
        "name": "#1",
        "customAttributes": [{"key": "fbclid", "value": "Gone"}],
    }
    folder = make_store(
        load_runs=[
            run(1, "incremental", "2024-03-01"),
            run(2, "backfill", "2024-03-02"),
        ],
        paged_customers=[
            {"id": 7, "last_name": "Gone", "updated_at": MARCH_TIMESTAMP},
            {"id": 8, "last_name": "Stays", "batch_id": 2},
        ],
        paged_orders=[
            make_order(1, 7, "Gone"),
            make_order(1, None, "Gone"),
            make_order(2, None, "Guest"),
        ],
        order_transactions=texts(1, {"transactions": [payment]}, request_order_id=1),
        bulk_attributes=texts(1, attributes_record),
    )
    assert set(
        collect_sorted_rows(customer_data_erasure(spark, folder, str(tmp_path)))
    ) >= {
        ("customers", "last_name", 2, 1),
        ("orders", "billing_last_name", 3, 1),
        ("orders", "billing_country", 3, 3),
        ("orders", "total_price", 3, 3),
        ("order_attributes", "order_id", 1, 0),
        ("transactions", "card_last4", 1, 0),
        ("transactions", "transaction_id", 1, 1),
    }
    parquet_contents = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    )
    assert "Stays" in parquet_contents and "Gone" not in parquet_contents


def test_erasure_interrupted_after_orders_completes_on_retry(
    spark, tmp_path, crash_once
):
    df = spark.range(2).selectExpr(
        "string(id) AS customer_id", "string(id) AS order_id", "'made up' AS card_last4"
    )

    def open_tables() -> dict[str, Table]:
        names = ("customers", "orders", "order_attributes", "transactions")
        return {name: Table(spark, f"{tmp_path}/{name}", df.schema) for name in names}

    for table in open_tables().values():
        table.replace(df)
    original_folders = set(tmp_path.glob("*/data/*"))
    customer_ids_df = spark.range(1).toDF("customer_id")
    crash_once("transactions")
    with pytest.raises(ConnectionError):
        erase_customers(open_tables(), customer_ids_df)
    with pytest.raises(IncompleteErasure) as exc_info:
        erase_customers(open_tables(), customer_ids_df)
    assert collect_sorted_rows(open_tables()["transactions"].read(), "card_last4") == [
        (None,),
        ("made up",),
    ]
    assert set(map(Path, exc_info.value.folders)) == original_folders

    for folder in original_folders:
        shutil.rmtree(folder)
    paths_after_erasure = set(tmp_path.rglob("*"))
    erase_customers(open_tables(), customer_ids_df)
    assert set(tmp_path.rglob("*")) == paths_after_erasure


def test_erasure_reports_all_copies_with_residual_data(
    spark, make_store, tmp_path, capsys
):
    order = {
        "id": 1,
        "customer": {"id": 7},
        "note": "Gone",
        "updated_at": MARCH_TIMESTAMP,
    }
    folder = make_store(
        load_runs=[
            run(1, "incremental", "2024-03-01"),
            run(2, "backfill", "2024-03-02"),
        ],
        paged_customers=[{"id": 7}, {"id": 8, "batch_id": 2}],
        paged_orders=[order],
    )
    output = tmp_path / "warehouse"
    customer_ids_path = str(tmp_path / "people")
    warehouse = Warehouse(spark, str(output))
    Store(Feeds(spark, folder), warehouse, f"{output}/published").advance([1, 2])
    copy_paths = {
        f"{output}/{subpath}"
        for subpath in ("current_orders", "published/current_orders")
    }
    copy_paths.add(f"{output}/published/orders")
    with pytest.raises(IncompleteErasure) as exc_info:
        customer_data_erasure(spark, folder, str(output))
    assert set(exc_info.value.folders) == {*copy_paths, f"{output}/orders"}

    superseded_folders = {
        data_folder
        for data_folder in output.glob("*orders/data/*")
        if any(
            pq.read_metadata(file).num_rows for file in data_folder.rglob("*.parquet")
        )
    }
    spark.range(7, 8).toDF("customer_id").write.parquet(customer_ids_path)
    assert main(
        [
            "erase",
            str(output),
            "--customers",
            customer_ids_path,
            f"--published={output}/published",
        ]
    )
    reported_folders = set(map(Path, capsys.readouterr().out.splitlines()[1:]))
    assert (
        reported_folders == {*superseded_folders, *output.glob("published/_replaced/*")}
        and len(reported_folders) == 4
    )
    assert collect_sorted_rows(warehouse.read("orders"), "order_id", "note") == [
        ("1", None)
    ]
    for table_name in ("orders", "current_orders"):
        assert pq.read_table(output / "published" / table_name)["note"].to_pylist() == [
            None
        ]
