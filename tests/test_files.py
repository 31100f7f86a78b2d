"""End-to-end CLI tests, from raw files to loaded tables. All records are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cartload.audits.deliveries import (
    landed_files_validation,
    compute_order_control_totals,
)
from cartload.audits.exports import bulk_line_audit
from cartload.cli import main
from cartload.settings import MAX_DELIVERY_ROWS
from cartload.sinks.keyed import read_table
from cartload.sinks.table import Table, store
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from cartload.sources.landing import write_landing_texts, read_landed_texts, read_pages
from tests.support import at, collect_sorted_rows, select, write_files

ORDER = "gid://shop/Order/1"

# An intentionally truncated page.
TRUNCATED_JSON = '{"orders":[{"id":1},{"i'


def to_json_lines(*documents: dict) -> str:
    return "".join(json.dumps(document) + "\n" for document in documents)


def read_stored_table(spark, folder: Path, table_name: str):
    return read_table(spark, f"{folder}/{table_name}")


@pytest.fixture
def cartload(spark, tmp_path):
    """Provide a function that runs a command on the test's feeds and warehouse and returns its exit code."""

    def run_command(
        command: str, *args: str, files: dict[str, str] | None = None
    ) -> int:
        if files:
            path_args = ["--files", write_files(tmp_path / f"run-{args[1]}", files)]
        else:
            path_args = ["--output", str(tmp_path / "warehouse")]
        return main([command, *args, "--input", str(tmp_path / "feeds"), *path_args])

    return run_command


def test_backfill_and_incremental_run_from_raw_files(spark, tmp_path, cartload, capsys):
    line_item = {
        "__parentId": ORDER,
        "id": "gid://shop/LineItem/11",
        "title": "Tea",
        "quantity": 2,
    }
    backfill_files = {
        "bulk_orders/export.jsonl.gz": to_json_lines(
            line_item, {"id": ORDER, "number": 1}
        ),
        "paged_orders/1.json": json.dumps(
            {"orders": [{"id": "1", "name": "#1"}]}, indent=2
        ),
        "paged_customers/1.json": json.dumps({"customers": [{"id": 5}, {"id": 6}]}),
        "product_pages/1.json": json.dumps({"products": [{"id": 8}]}, indent=2),
        "order_transactions/1.jsonl": to_json_lines(
            {"request_order_id": 1, "transactions": [{}]}
        ),
    }
    new_order = {
        "id": 2,
        "created_at": "2024-03-01T23:00:00Z",
        "updated_at": "2024-03-01T23:00:00Z",
    }
    daily_files = {
        "paged_orders/1.json": json.dumps(
            {"orders": [{**new_order, "subtotal_price": 9.5}]}
        )
    }
    backfill_args = (
        "--run",
        "1",
        "--mode",
        "backfill",
        "--as-of",
        "2024-03-01T06:00:00Z",
    )
    daily_args = ("--run", "2", "--as-of", "2024-03-02T06:00:00-08:00")
    for args, files in (
        (backfill_args, backfill_files),
        (daily_args, daily_files),
        (daily_args, daily_files),
    ):
        assert cartload("ingest", *args, files=files) == 0
        assert cartload("stream", "hourly_sales") == 0

    feeds = Feeds(spark, str(tmp_path / "feeds"))
    assert collect_sorted_rows(
        feeds.read("load_runs"), "batch_id", "run_mode", "as_of"
    ) == [
        (1, "backfill", at("2024-03-01T06:00")),
        (2, "incremental", at("2024-03-02T14:00")),
    ]
    assert collect_sorted_rows(feeds.read("paged_orders"), "seq", "batch_id", "id") == [
        (n * MAX_DELIVERY_ROWS + 1, n, n) for n in (1, 2)
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path / "warehouse", "hourly_sales"), "orders"
    ) == [(1,)]

    assert cartload("load", "--mode", "all") == 0
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(warehouse.read("orders"), "order_id", "batch_id") == [
        ("1", 1),
        ("2", 2),
    ]
    assert collect_sorted_rows(
        warehouse.read("line_items"), "order_id", "quantity"
    ) == [("1", 2)]
    assert collect_sorted_rows(warehouse.read("transactions"), "order_name") == [
        ("#1",)
    ]
    assert "customers: 2 rows (1 written, 1 empty)" in capsys.readouterr().out

    main(["status", warehouse.folder])
    assert (
        "orders: 2 rows, up to run 2, latest 2024-03-01T23:00:00Z"
        in capsys.readouterr().out
    )

    assert cartload("run", "daily_sales_ledger") == 0
    ledger_df = read_stored_table(
        spark, tmp_path / "warehouse", "results/daily_sales_ledger"
    )
    assert collect_sorted_rows(ledger_df, "sold") == [(9.5,)]


def test_failed_run_returns_exit_code_one_until_abandoned(tmp_path, cartload):
    run_args = ("--run", "1", "--as-of", "2024-03-01T06:00:00Z")
    cartload("ingest", *run_args, files={"product_pages/1.json": TRUNCATED_JSON})
    assert cartload("load") == 1
    assert cartload("load", "--tables", "customers") == 0
    write_files(tmp_path, {"feeds/settings.toml": "abandoned_runs = [1]"})
    assert cartload("load") == 0
    assert cartload("load", "--runs", "1") == 1


def test_reingesting_delivery_repairs_failed_run(spark, tmp_path, cartload):
    run_args = ("--run", "1", "--mode", "backfill", "--as-of", "2024-03-01T06:00:00Z")
    files = {
        "paged_customers/1.json": '{"customers":[{"id":5}]}',
        "product_pages/1.json": TRUNCATED_JSON,
    }
    load_args = ("load", "--mode", "all", "--tables", "customers", "products")
    cartload("ingest", *run_args, files=files)
    assert cartload(*load_args) == 1

    (tmp_path / "feeds/product_pages.parquet/batch_id=1").rename(tmp_path / "refused")
    cartload(
        "ingest", *run_args, files={"product_pages/1.json": '{"products":[{"id":8}]}'}
    )
    assert cartload(*load_args) == 0
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert [warehouse.read(table).count() for table in ("customers", "products")] == [
        1,
        1,
    ]


def test_run_with_malformed_order_page_is_not_recorded(
    spark, tmp_path, cartload, caplog
):
    run_args = ("--run", "1", "--as-of", "2024-03-01T06:00:00Z")
    assert (
        cartload("ingest", *run_args, files={"paged_orders/1.json": TRUNCATED_JSON})
        == 1
    )
    assert "Run 1 is refused: paged_orders/1.json" in caplog.text
    assert Feeds(spark, str(tmp_path / "feeds")).read("load_runs").isEmpty()


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, cartload):
    lines = [str(number) for number in range(3_000)]
    files = {
        f"bulk_refunds/{n}.jsonl": "\n".join(lines[n * 1_000 :][:1_000])
        for n in range(3)
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        cartload("ingest", "--run", "1", "--as-of", "2024-03-01T06:00:00Z", files=files)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbered_df = Feeds(spark, str(tmp_path / "feeds")).read("bulk_refunds")
    assert collect_sorted_rows(numbered_df, "seq", "line") == list(
        enumerate(lines, MAX_DELIVERY_ROWS + 1)
    )


@pytest.mark.parametrize("data_format", ["json", "orc", "csv"])
def test_export_writes_current_rows_and_overwrites_only_with_replace_flag(
    spark, tmp_path, data_format
):
    table_path = str(tmp_path / "table")
    export_path = tmp_path / "exported"
    for row_count in (5, 2):
        store(spark.range(row_count), table_path)
    command = [
        "export",
        table_path,
        f"--format={data_format}",
        f"--option=path={export_path}",
    ]
    main(command)
    exported_df = spark.read.load(str(export_path), data_format, "id BIGINT")
    assert collect_sorted_rows(exported_df) == [(0,), (1,)]
    with pytest.raises(PySparkException, match="already exists"):
        main(command)
    for row_count in (1, 0):
        store(spark.range(row_count), table_path)
        main([*command, "--replace"])
        assert collect_sorted_rows(
            spark.read.load(str(export_path), data_format, "id BIGINT")
        ) == [(0,)]


def test_obsolete_lists_only_replaced_and_uncommitted_folders(spark, tmp_path, capsys):
    expected = set()
    for name in ("orders", "results/report"):
        table = Table(spark, f"{tmp_path}/{name}", spark.range(1).schema)
        replaced, current, uncommitted = (table.write(spark.range(1)) for _ in range(3))
        table.commit([replaced])
        table.commit([current], replace=True)
        expected |= {
            f"{table.path}/data/{write_id}" for write_id in (replaced, uncommitted)
        }
    write_files(tmp_path, {"notes.txt": "", "other/data/kept/rows.json": "{}"})
    main(["obsolete", str(tmp_path)])
    assert set(capsys.readouterr().out.split()) == expected


def test_jobs_lists_batch_and_streaming_jobs(capsys):
    main(["jobs"])
    listing = capsys.readouterr().out
    assert "run cohort_retention: " in listing and "stream hourly_sales: " in listing


def test_landed_texts_round_trip(spark, stores, tmp_path):
    write_landing_texts(Feeds(spark, stores["odd"]), str(tmp_path / "landing"))
    landed_df = read_landed_texts(spark, str(tmp_path / "landing"))
    columns = ("feed", "seq", "batch_id", "text")
    expected = select(stores["odd"], "feed_texts", ", ".join(columns))
    assert collect_sorted_rows(landed_df, *columns) == sorted(expected)


def test_malformed_texts_and_dropped_lines_are_quarantined(spark, stores, tmp_path):
    folder = stores["odd"]
    landed_files_validation(spark, folder, str(tmp_path))
    expected = select(
        folder,
        "feed_texts",
        "feed, batch_id, seq, text, count(*)",
        "WHERE malformed GROUP BY ALL",
    )
    assert collect_sorted_rows(
        read_stored_table(spark, tmp_path, "malformed_texts")
    ) == sorted(expected)

    audit_df = bulk_line_audit(spark, folder, str(tmp_path))
    dropped_df = audit_df.filter(
        "outcome NOT IN ('order', 'line_item', 'discount')"
    ).drop("first_seq")
    quarantined_df = read_stored_table(spark, tmp_path, "quarantined_order_lines")
    assert collect_sorted_rows(
        quarantined_df.groupBy("batch_id", "outcome").count()
    ) == collect_sorted_rows(dropped_df)


def test_read_pages_parses_valid_files_and_rejects_malformed_ones(spark, tmp_path):
    record = {
        "id": 1,
        "total_price": 2.005,
        "refunds": [{"refund_line_items": [{}, {}]}, {}],
    }
    pages = to_json_lines({"orders": [record, record]}, {"orders": []}, {})
    folder = write_files(tmp_path, {"batch_id=3/pages.jsonl": pages})
    totals_df = compute_order_control_totals(read_pages(spark, folder, "paged_orders"))
    columns = (
        "batch_id",
        "records",
        "orders",
        "line_items",
        "refund_lines",
        "double(total_price)",
    )
    assert collect_sorted_rows(totals_df, *columns) == [(3, 2, 1, 0, 4, 4.02)]

    write_files(tmp_path, {"batch_id=4/pages.jsonl": TRUNCATED_JSON})
    with pytest.raises(PySparkException, match="Malformed page in .*batch_id=4"):
        read_pages(spark, folder, "paged_orders").count()
