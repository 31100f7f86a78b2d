"""Tests for load and merge sequences, covering failures, restarts, repairs and reruns."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from cartload.plans import loads, merges, upkeep
from cartload.plans.store import ALL_MODES, run_store, summarize_warehouse
from cartload.schemas import TABLES, table_schema
from cartload.settings import IDS_PER_PARTITION, Settings
from cartload.sinks.warehouse import Warehouse
from cartload.sources import feeds as feeds_module
from cartload.sources.feeds import Feeds
from tests.odd_store import DELIVERIES, RUNS
from tests.support import (
    DEFINITIONS,
    assert_matches_sql,
    at,
    get_executed_plan,
    collect_sorted_rows,
    run,
    texts,
)

# An intentionally truncated payload.
TRUNCATED_JSON = '{"id":"gid://shop/Ord'

ORDER_LINE = {
    "id": "gid://shop/Order/1",
    "number": 1,
    "updatedAt": "2024-03-01T00:00:00Z",
}
BACKFILLS = [
    run(batch_id, "backfill", f"2024-03-0{batch_id}T06:00") for batch_id in (1, 2, 3, 4)
]


def export(batch_id: int, *order_numbers: int) -> list[dict]:
    return texts(
        batch_id, *({"id": f"gid://shop/Order/{n}", "number": n} for n in order_numbers)
    )


def outcomes(report, table: str) -> list[tuple]:
    table_loads = (load for (_, name), load in report.loads.items() if name == table)
    return [(load.status, load.rows_written, load.rows_total) for load in table_loads]


def list_commit_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("*/commits/*.json"))


def test_only_complete_non_empty_export_overwrites_table(spark, make_store, tmp_path):
    lines = (
        export(1, 1, 2, 3)
        + export(2, 1, 2)
        + texts(3, "")
        + export(4, 9)
        + texts(4, TRUNCATED_JSON)
    )
    folder = make_store(load_runs=BACKFILLS, bulk_orders=lines)
    report = run_store(spark, folder, str(tmp_path), "backfill", tables=["orders"])
    assert outcomes(report, "orders") == [
        ("written", 3, 3),
        ("written", 2, 2),
        ("empty", 0, 2),
        ("failed", 0, 2),
    ]
    assert report.failed_runs == {4: "bulk_orders"}
    stored_df = Warehouse(spark, str(tmp_path)).read("orders")
    assert collect_sorted_rows(stored_df, "order_id", "batch_id") == [
        ("1", 2),
        ("2", 2),
    ]


def test_single_table_load_returns_all_exports_but_stores_latest_complete(
    spark, make_store, tmp_path
):
    folder = make_store(
        bulk_orders=export(1, 1)
        + export(2, 2)
        + export(3, 3)
        + texts(3, TRUNCATED_JSON)
    )
    result_df = loads.orders_backfill_load(spark, folder, str(tmp_path))
    assert collect_sorted_rows(result_df, "order_id") == [("1",), ("2",), ("3",)]
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read("orders"), "order_id"
    ) == [("2",)]


def test_older_exports_are_skipped_when_latest_is_complete(spark, make_store, tmp_path):
    folder = make_store(bulk_orders=export(1, 1) + export(2, 2))
    for _ in range(2):
        result_df = loads.orders_backfill_load(spark, folder, str(tmp_path))
        assert collect_sorted_rows(result_df, "order_id") == [("1",), ("2",)]
        assert list(Warehouse(spark, str(tmp_path)).finished_loads("orders")) == [2]


def test_discount_catalog_falls_back_to_latest_valid_snapshot(spark, make_store):
    snapshots = [
        row for batch_id in range(1, 21) for row in texts(batch_id, {"id": "D/1"})
    ]
    malformed_rows = [
        row for batch_id in range(3, 21) for row in texts(batch_id, TRUNCATED_JSON)
    ]
    stored_df = loads.discount_catalog_load(
        spark, make_store(bulk_discounts=snapshots + malformed_rows)
    )
    assert collect_sorted_rows(stored_df, "batch_id") == [(2,)]


def test_malformed_delivery_aborts_run_but_not_standalone_table_load(spark, make_store):
    folder = make_store(
        load_runs=BACKFILLS[:1],
        bulk_orders=export(1, 1),
        product_pages=texts(1, TRUNCATED_JSON),
        bulk_discounts=texts(1, {"id": "D/1"}),
    )
    tables = ["orders", "products", "variants", "discount_catalog"]
    multi_table_report = run_store(spark, folder, None, "backfill", tables=tables)
    statuses = [multi_table_report.loads[1, table].status for table in tables]
    assert statuses == ["written", "failed", "failed", "not_reached"]
    standalone_report = run_store(
        spark, folder, None, "backfill", tables=["discount_catalog"]
    )
    assert (
        outcomes(standalone_report, "discount_catalog"),
        standalone_report.failed_runs,
    ) == ([("written", 1, 1)], {})


def test_repaired_backfill_overwrites_only_earlier_runs(spark, make_store, tmp_path):
    runs = [*BACKFILLS[:3], run(4, "incremental", "2024-03-04T06:00")]
    incremental_order = {"batch_id": 4, "id": 7, "updated_at": "2024-03-04T00:00:00Z"}
    exports = export(1, 1) + export(2, 2) + export(3, 3, 4)

    def load_orders(*malformed_batch_ids: int) -> list[tuple]:
        malformed_rows = [
            row
            for batch_id in malformed_batch_ids
            for row in texts(batch_id, TRUNCATED_JSON)
        ]
        folder = make_store(
            load_runs=runs,
            paged_orders=[incremental_order],
            bulk_orders=exports + malformed_rows,
        )
        report = run_store(spark, folder, str(tmp_path), ALL_MODES, tables=["orders"])
        warehouse = Warehouse(spark, str(tmp_path))
        stored_df = warehouse.read("orders")
        assert warehouse.row_count("orders") == stored_df.count()
        return [
            status for status, *_ in outcomes(report, "orders")
        ], collect_sorted_rows(stored_df, "order_id")

    assert load_orders(2, 3) == (
        ["written", "failed", "failed", "written"],
        [("1",), ("7",)],
    )
    after_repair = [("3",), ("4",), ("7",)]
    assert load_orders(2) == (["written", "failed", "written", "written"], after_repair)
    assert load_orders() == (
        ["written", "superseded", "written", "written"],
        after_repair,
    )


def test_settings_override_lookback_window_and_write_mode(spark, make_store):
    runs = [*BACKFILLS[:2], run(3, "incremental", "2024-03-09T00:00")]
    records = [
        {"batch_id": n, "id": 1, "updated_at": "2024-03-06T00:00:00Z"}
        for n in (1, 2, 3)
    ]
    folder = make_store(load_runs=runs, paged_customers=records)

    def get_row_totals(settings: Settings) -> list[int]:
        report = run_store(
            spark, folder, None, ALL_MODES, tables=["customers"], settings=settings
        )
        return [total for *_, total in outcomes(report, "customers")]

    assert get_row_totals(Settings()) == [1, 2, 2]
    assert get_row_totals(
        Settings(72, {"backfill": ["customers"], "incremental": []})
    ) == [1, 1, 2]


@pytest.mark.parametrize(
    "wrong", [{"mode": "weekly"}, {"runs": [1]}, {"tables": ["order"]}]
)
def test_invalid_arguments_are_rejected(spark, stores, wrong):
    with pytest.raises(ValueError):
        run_store(spark, stores["odd"], None, **wrong)


def test_loading_runs_individually_matches_single_catch_up_load(spark, stores):
    tables = ["orders", "refunds", "transactions", "discount_catalog"]
    catch_up_warehouse = Warehouse(spark)
    per_run_warehouse = Warehouse(spark)
    expected = run_store(
        spark, stores["odd"], catch_up_warehouse.folder, ALL_MODES, tables=tables
    ).loads
    actual = {}
    for batch_id in (load_run["batch_id"] for load_run in RUNS):
        report = run_store(
            spark,
            stores["odd"],
            per_run_warehouse.folder,
            ALL_MODES,
            [batch_id],
            tables,
        )
        actual |= report.loads
    assert actual == expected
    for table in tables:
        assert collect_sorted_rows(
            per_run_warehouse.read(table)
        ) == collect_sorted_rows(catch_up_warehouse.read(table))


def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    spark, stores, tmp_path, crash_once
):
    folder = stores["odd"]
    warehouse = Warehouse(spark, str(tmp_path))
    crash_once("variants")
    with pytest.raises(ConnectionError):
        run_store(spark, folder, warehouse.folder, ALL_MODES)
    assert (
        warehouse.read("variants").isEmpty()
        and not warehouse.read("products").isEmpty()
    )

    resumed_report = run_store(spark, folder, warehouse.folder, ALL_MODES)
    expected_sql = DEFINITIONS.statement("store_replay_with_restart")
    assert_matches_sql(summarize_warehouse(warehouse), folder, expected_sql)
    for table in TABLES:
        parquet_df = spark.read.parquet(*warehouse.read(table).inputFiles())
        assert parquet_df.schema == table_schema(table)

    commit_files = list_commit_files(tmp_path)
    assert (
        run_store(spark, folder, warehouse.folder, ALL_MODES).loads
        == resumed_report.loads
    )
    assert list_commit_files(tmp_path) == commit_files


@pytest.mark.parametrize(
    "merge, definition",
    [
        (merges.merge_orders, "orders_current_merge"),
        (merges.merge_line_items, "line_items_current_merge"),
        (merges.merge_discounts, "discounts_current_merge"),
        (merges.merge_refunds, "refunds_current_merge"),
        (merges.merge_products, "products_current_merge"),
        (merges.merge_variants, "variants_current_merge"),
        (merges.merge_transactions, "transactions_current_merge"),
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, stores, tmp_path, merge, definition
):
    feeds = Feeds(spark, stores["odd"])
    shuffled = random.Random(3).sample(DELIVERIES, len(DELIVERIES))
    for deliveries in (shuffled[:3], shuffled[3:6], shuffled[5:], shuffled[:3]):
        table = merge(feeds.only(deliveries), str(tmp_path / "merged"))
    merged_df = table.read().drop("seq", "paged_seq", "position")
    assert_matches_sql(merged_df, feeds.folder, DEFINITIONS.statement(definition))


def test_merge_job_processes_only_new_deliveries(spark, make_store, tmp_path):
    def merge_and_get_titles(*pages: dict) -> list[tuple]:
        folder = make_store(product_pages=pages)
        return collect_sorted_rows(
            merges.products_current_merge(spark, folder, str(tmp_path)), "title"
        )

    first, second = (
        texts(n, {"products": [{"id": 1, "title": f"v{n}"}]}) for n in (1, 2)
    )
    assert merge_and_get_titles(*first) == [("v1",)]
    assert merge_and_get_titles(*first, *second) == [("v2",)]
    commit_files = list_commit_files(tmp_path)
    assert merge_and_get_titles(*first, *second) == [("v2",)]
    assert list_commit_files(tmp_path) == commit_files


def test_orders_stay_pending_until_run_is_recorded(spark, make_store, tmp_path):
    def merge_and_get_ids(*runs: dict) -> list[tuple]:
        record = {"id": 1, "updated_at": "2024-03-01T00:00:00Z"}
        folder = make_store(load_runs=runs, paged_orders=[record])
        return collect_sorted_rows(
            merges.orders_current_merge(spark, folder, str(tmp_path)), "order_id"
        )

    assert merge_and_get_ids() == []
    assert merge_and_get_ids(run(1, "incremental", "2024-03-01T06:00")) == [("1",)]


def test_new_order_version_deletes_stale_line_items_even_after_crash(
    spark, make_store, tmp_path, crash_once
):
    def make_order_version(batch_id: int, *line_ids: int) -> dict:
        lines = [{"id": line_id} for line_id in line_ids]
        updated_at = f"2024-03-0{batch_id}T00:00:00Z"
        return {
            "batch_id": batch_id,
            "id": 1,
            "updated_at": updated_at,
            "line_items": lines,
        }

    runs = [run(n, "incremental", f"2024-03-0{n}T06:00") for n in (1, 2, 3)]
    records = [
        make_order_version(1, 11, 12),
        make_order_version(2, 12, 13),
        make_order_version(3),
    ]
    feeds = Feeds(spark, make_store(load_runs=runs, paged_orders=records))

    def merge_batch(batch_id: int) -> list[tuple]:
        table = merges.merge_line_items(feeds.only([batch_id]), str(tmp_path / "lines"))
        return collect_sorted_rows(table.read(), "line_item_id")

    assert merge_batch(1) == [("11",), ("12",)]
    crash_once("lines_versions")
    with pytest.raises(ConnectionError):
        merge_batch(2)
    assert merge_batch(2) == [("12",), ("13",)]
    assert merge_batch(3) == merge_batch(1) == []


@pytest.mark.parametrize(
    "refund_export, remaining",
    [
        ([], 1),
        ([ORDER_LINE, TRUNCATED_JSON], 1),
        ([{"id": "gid://shop/Order/2"}], 1),
        ([ORDER_LINE], 0),
    ],
)
def test_only_complete_refund_export_can_delete_refunds(
    spark, make_store, refund_export, remaining
):
    refunds = [{"id": 5, "refund_line_items": [{"id": 6}]}]
    folder = make_store(
        load_runs=[run(1, "incremental", "2024-03-01T06:00"), BACKFILLS[1]],
        paged_orders=[
            {"id": 1, "updated_at": ORDER_LINE["updatedAt"], "refunds": refunds}
        ],
        bulk_orders=texts(2, ORDER_LINE),
        bulk_refunds=texts(2, *refund_export),
    )
    for batch_id in (1, 2):
        table = merges.merge_refunds(
            Feeds(spark, folder).only([batch_id]), f"{folder}/refunds"
        )
    assert table.read().count() == remaining


@pytest.mark.parametrize("merge", [merges.merge_orders, merges.merge_line_items])
def test_small_merge_reads_only_affected_partition(spark, make_store, tmp_path, merge):
    def make_order(batch_id: int, order_id: int) -> dict:
        fields = {
            "updated_at": f"2024-03-0{batch_id}T00:00:00Z",
            "line_items": [{"id": 1}],
        }
        return {"batch_id": batch_id, "id": order_id, **fields}

    records = [make_order(1, n * IDS_PER_PARTITION // 200) for n in range(2_000)]
    folder = make_store(
        load_runs=[run(n, "incremental", f"2024-03-0{n}T06:00") for n in (1, 2)],
        paged_orders=[*records, make_order(2, 7 * IDS_PER_PARTITION)],
    )
    feeds = Feeds(spark, folder)
    path = str(tmp_path / "merged")
    merge(feeds.only([1]), path)

    # Corrupt the other partitions so that any attempt to read one fails.
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.rglob("_part=[!7]/*.parquet")
    }
    assert len(unaffected_files) >= 9
    for file in unaffected_files:
        file.write_bytes(b"corrupted")
    table = merge(feeds.only([2]), path)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(table.read().groupBy("batch_id").count()) == [
        (1, 1_999),
        (2, 1),
    ]


@pytest.mark.parametrize("merge", [merges.merge_orders, merges.merge_line_items])
def test_merge_keeps_latest_version_after_reducing_ids_per_partition(
    spark, make_store, tmp_path, merge
):
    def make_order(batch_id: int, order_id: int, hour: int) -> dict:
        fields = {"updated_at": f"2024-03-01T0{hour}:00:00Z", "line_items": [{"id": 1}]}
        return {"batch_id": batch_id, "id": order_id, **fields}

    folder = make_store(
        load_runs=[run(n, "incremental", f"2024-03-0{n}T06:00") for n in (1, 2)],
        paged_orders=[
            *(make_order(1, n, 3) for n in (5, 15, 25)),
            make_order(2, 15, 2),
            make_order(2, 25, 4),
        ],
    )
    path = str(tmp_path / "merged")
    merge(Feeds(spark, folder, (1,)), path)
    merged_df = merge(
        Feeds(spark, folder, (2,), Settings(ids_per_partition=10)), path
    ).read()
    assert collect_sorted_rows(merged_df, "order_id", "batch_id") == [
        ("15", 1),
        ("25", 2),
        ("5", 1),
    ]
    partitions = {Path(file).parent.name for file in merged_df.inputFiles()}
    assert partitions == {"_part=0", "_part=1", "_part=2"}


def test_run_store_scans_each_export_at_most_twice(spark, stores, monkeypatch):
    scan_counts = Counter()
    original_with_object = feeds_module.with_object

    def with_object_spy(df, *args):
        scan_counts.update(Path(file).stem for file in df.inputFiles())
        return original_with_object(df, *args)

    monkeypatch.setattr(feeds_module, "with_object", with_object_spy)
    run_store(spark, stores["odd"], None, "backfill")
    scanned_once = dict.fromkeys(
        ("bulk_orders", "bulk_refunds", "bulk_discounts", "product_pages"), 1
    )
    assert scan_counts == {
        **scanned_once,
        "order_transactions": 2,
        "bulk_attributes": 2,
    }


def test_compaction_prefers_paged_records_and_keeps_orders_without_id(
    spark, make_store, tmp_path
):
    timestamps = {
        "updated_at": ORDER_LINE["updatedAt"],
        "created_at": "2024-02-01T00:00:00Z",
    }
    folder = make_store(
        load_runs=[BACKFILLS[0], run(2, "incremental", "2024-03-02")],
        bulk_orders=texts(1, {"number": 8}, {"number": 9}, ORDER_LINE),
        paged_orders=[
            {"batch_id": 2, "id": 1, "cart_token": cart_token, **timestamps}
            for cart_token in "ab"
        ],
    )
    run_store(spark, folder, str(tmp_path), ALL_MODES, tables=["orders"])
    upkeep.orders_compaction(spark, folder, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).table("orders").read_partitioned()
    assert collect_sorted_rows(stored_df, "order_number", "cart_token") == [
        (None, "b"),
        (8, None),
        (9, None),
    ]
    february_df = stored_df.select("order_month", "order_id").filter(
        "order_month = '2024-02-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-02-01", get_executed_plan(february_df)
    )


def test_compaction_is_idempotent(spark, stores, tmp_path):
    first_summary_df = upkeep.orders_compaction(spark, stores["odd"], str(tmp_path))
    table = Warehouse(spark, str(tmp_path)).table("orders")
    compacted_rows = collect_sorted_rows(table.read())
    assert all("/order_month=" in path for path in table.read().inputFiles())
    assert Warehouse(spark, str(tmp_path)).row_count("orders") == len(compacted_rows)

    second_summary_df = upkeep.orders_compaction(spark, stores["odd"], str(tmp_path))
    assert collect_sorted_rows(table.read()) == compacted_rows
    retained_counts = collect_sorted_rows(
        first_summary_df.filter("rows_after > 0"), "order_month", "rows_after"
    )
    assert (
        collect_sorted_rows(second_summary_df, "order_month", "rows_before")
        == retained_counts
    )


def test_high_water_mark_resumes_from_stored_table(spark, stores, tmp_path):
    folder = stores["odd"]
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(upkeep.get_high_water_mark(warehouse)) == [(0, None)]
    expected = collect_sorted_rows(upkeep.transactions_high_water_mark(spark, folder))

    run_store(spark, folder, warehouse.folder, ALL_MODES, [1, 2], ["transactions"])
    _, rows_total, latest_timestamp = expected[1]
    assert collect_sorted_rows(upkeep.get_high_water_mark(warehouse)) == [
        (rows_total, at(latest_timestamp[:-1]))
    ]
    remaining_df = upkeep.transactions_high_water_mark(spark, folder, warehouse.folder)
    assert collect_sorted_rows(remaining_df) == expected[2:]
