"""Tests that PII stays erased after later loads, repairs, merges and streams. Data is synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartload.jobs import build_stream_job
from cartload.plans.erasure import IncompleteErasure, erase_from_warehouse
from cartload.plans.repair import repair_runs
from cartload.plans.sync import Store
from cartload.schemas import struct_of
from cartload.sinks.keyed import KeyedTable, read_table
from cartload.sinks.suppression import PII_TABLES, Suppression
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from cartload.sources.fetched import RunFolder
from cartload.sources.ingest import ingest
from tests.records import MARCH_TIMESTAMP, make_attribute_line, order
from tests.support import get_executed_plan, collect_sorted_rows, write_files

NAMES = {7: "Gone", 8: "Stays"}

# Deliberately truncated to simulate an interrupted transfer.
TRUNCATED_JSON = '{"orders":[{"i'


@pytest.fixture
def fetch(spark, tmp_path):
    """Return a factory that writes a run's files for given orders, with customer names in each feed."""

    def make_run(
        batch_id: int,
        customer_by_order: dict[int, int],
        extra_files: dict | None = None,
    ) -> RunFolder:
        files = dict(extra_files or {})
        for order_id, customer_id in customer_by_order.items():
            name = NAMES[customer_id]
            order_record = order(
                order_id, customer={"id": customer_id}, note=name, total_price="5"
            )
            card = {"credit_card_number": name}
            documents = {
                f"paged_orders/{order_id}.json": {"orders": [order_record]},
                f"paged_customers/{order_id}.json": {
                    "customers": [order(customer_id, last_name=name)]
                },
                f"bulk_attributes/{order_id}.jsonl": make_attribute_line(
                    order_id, fbclid=name
                ),
                f"order_transactions/{order_id}.json": {
                    "transactions": [
                        {"id": order_id, "order_id": order_id, "payment_details": card}
                    ]
                },
            }
            files |= {
                file: json.dumps(document) for file, document in documents.items()
            }
        run_dir = write_files(tmp_path / f"run-{batch_id}", files)
        return RunFolder(
            spark, run_dir, batch_id, datetime.fromisoformat(MARCH_TIMESTAMP)
        )

    return make_run


def dump_parquet_contents(directory: Path) -> str:
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in directory.rglob("*.parquet")
        ]
    )


def gone(spark):
    return spark.sql("VALUES (7), (7), (NULL) AS requests (customer_id)")


def test_later_runs_and_repairs_do_not_restore_erased_data(spark, fetch, tmp_path):
    output_dir = tmp_path / "output"
    feeds = Feeds(spark, str(tmp_path / "feeds"))
    current_tables = ["current_orders", "current_transactions"]

    def open_store() -> Store:
        return Store(
            feeds,
            Warehouse(spark, str(output_dir)),
            f"{output_dir}/published",
            current_tables,
        )

    def erase_customer() -> None:
        erase_from_warehouse(
            open_store().warehouse, gone(spark), [open_store().published_dir]
        )

    rejected_run = fetch(1, {3: 7}, {"paged_orders/9.json": TRUNCATED_JSON})
    open_store().sync(fetch(2, {1: 7, 2: 8}))
    with pytest.raises(IncompleteErasure) as exc_info:
        erase_customer()
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert "Gone" not in dump_parquet_contents(output_dir)

    ingest(feeds, fetch(3, {1: 7, 2: 8}))
    repair_runs(feeds, open_store().warehouse, [1], rejected_run)
    open_store().advance([1, 3])
    assert "Gone" not in dump_parquet_contents(output_dir)

    def read_published(table: str, schema: str) -> list[tuple]:
        return collect_sorted_rows(open_store().copy_of(table).read(schema))

    orders = read_published(
        "current_orders", "order_id STRING, note STRING, total_price DOUBLE"
    )
    assert orders == [("1", None, 5), ("2", "Stays", 5), ("3", None, 5)]
    transactions = read_published(
        "current_transactions", "order_id STRING, card_last4 STRING"
    )
    assert transactions == [("1", None), ("2", "Stays"), ("3", None)]
    assert read_published("orders", "batch_id BIGINT") == [(1,), (2,), (2,), (3,), (3,)]
    assert read_published("customers", "last_name STRING") == 2 * [("Stays",)]
    assert read_published("order_attributes", "order_id STRING") == 2 * [("2",)]

    paths_before = set(output_dir.rglob("*"))
    erase_customer()
    assert set(output_dir.rglob("*")) == paths_before


def test_streaming_jobs_suppress_erased_customers(spark, fetch, tmp_path):
    output_dir = tmp_path / "output"
    feeds = Feeds(spark, str(tmp_path / "feeds"))
    Suppression(spark, str(output_dir)).add_customers(gone(spark))
    ingest(feeds, fetch(1, {1: 7, 2: 8}))
    for job_name in ("append_orders", "upsert_customers"):
        build_stream_job(job_name, feeds, str(output_dir)).catch_up()
    orders_df = read_table(spark, f"{output_dir}/orders")
    assert collect_sorted_rows(orders_df, "order_id", "note") == [
        ("1", None),
        ("2", "Stays"),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{output_dir}/current_customers"), "last_name"
    ) == [("Stays",)]
    assert "Gone" not in dump_parquet_contents(output_dir)


def test_erasure_covers_superseded_row_versions(spark, tmp_path):
    schema = struct_of("order_id STRING, customer_id STRING, note STRING")
    table = KeyedTable(spark, f"{tmp_path}/current_orders", schema, ["order_id"])
    for row_sql in (
        "'1', '7', 'Gone'",
        "'1', string(NULL), 'Gone too'",
        "'2', '8', 'Stays'",
    ):
        table.put(
            spark.sql(f"SELECT {row_sql}").toDF(*schema.names), progress={"merged": [1]}
        )
    with pytest.raises(IncompleteErasure) as exc_info:
        erase_from_warehouse(Warehouse(spark, str(tmp_path)), gone(spark))
    assert len(exc_info.value.folders) == 2
    assert set(exc_info.value.folders) < set(table.log.obsolete_folders())
    assert collect_sorted_rows(table.log.read(), *schema.names) == [
        ("1", None, None),
        ("2", "8", "Stays"),
    ]
    assert table.last_commit().progress == {"merged": [1]}


def test_suppression_list_joins_without_broadcast_and_is_noop_when_empty(
    scattered, tmp_path
):
    suppression = Suppression(scattered, str(tmp_path))
    df = scattered.range(3_000).selectExpr(
        "'made up' AS note",
        "nullif(string(id % 1000), '0') AS order_id",
        "nullif(string(id % 10), '0') AS customer_id",
    )
    suppression.add_customers(gone(scattered).filter("customer_id IS NULL"))
    assert all(suppression.applied(table_name, df) is df for table_name in PII_TABLES)

    suppression.add_customers(gone(scattered))
    suppression.add_orders(df)
    redacted_df = suppression.applied("orders", df)
    assert redacted_df.columns == df.columns
    assert collect_sorted_rows(redacted_df, "count(*)", "count(note)") == [
        (3_000, 2_700)
    ]
    assert suppression.applied("customers", df).count() == 2_700
    assert suppression.exposed("orders", redacted_df).isEmpty()
    assert "Broadcast" not in get_executed_plan(redacted_df)
