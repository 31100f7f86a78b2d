"""Test repairs of failed runs against a sequential replay. The small store is synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from cartload.plans.publication import get_table_status
from cartload.plans.repair import failed_runs_repair, repair_runs
from cartload.plans.store import ALL_MODES, load_runs
from cartload.schemas import ID_COLUMNS, TABLES
from cartload.sinks.keyed import read_table
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from cartload.sources.fetched import RawFiles
from cartload.sources.ingest import ingest
from tests.replay import Replay
from tests.support import raw_files, collect_sorted_rows, run

# Deliberately truncated to simulate an interrupted transfer.
TRUNCATED_JSON = '{"id":"gid://shop/Ord'

MODES = {
    1: "backfill",
    2: "incremental",
    3: "backfill",
    4: "backfill",
    5: "incremental",
}
CORRUPT_FEED_BY_RUN = {
    2: "product_pages",
    3: "bulk_orders",
    4: "paged_orders",
    5: "bulk_discounts",
}


def make_run_files(batch_id: int) -> dict[str, dict]:
    updated = {"id": batch_id, "updated_at": "2024-03-01T00:00:00Z"}
    stale = {"id": 0, "updated_at": "2020-01-01T00:00:00Z"}
    return {
        "bulk_orders": {"id": f"gid://shop/Order/{batch_id}", "number": batch_id},
        "paged_orders": {"orders": [updated]},
        "paged_customers": {"customers": [updated, stale]},
        "product_pages": {"products": [updated]},
        "order_transactions": {"transactions": [{"id": batch_id}]},
        "bulk_discounts": {"id": f"D/{batch_id}"},
        "bulk_attributes": {"id": f"gid://shop/Order/{batch_id}", "name": "#"},
    }


@pytest.fixture
def folder(make_store) -> str:
    files = [
        (n, feed, json.dumps(body))
        for n in MODES
        for feed, body in make_run_files(n).items()
    ]
    files += [(n, feed, TRUNCATED_JSON) for n, feed in CORRUPT_FEED_BY_RUN.items()]
    return make_store(
        raw_runs=[run(n, mode, f"2024-03-01T0{n}:00") for n, mode in MODES.items()],
        raw_files=raw_files(
            *(
                (seq, n, feed, f"{n}.json", text)
                for seq, (n, feed, text) in enumerate(files)
            )
        ),
    )


def get_replayed_tables(replay: Replay, repaired: bool) -> dict[str, list]:
    tables = dict.fromkeys(TABLES, [])
    for batch_id in replay.modes:
        replay.apply(batch_id, tables, repaired)
    return tables


def test_sample_repair_matches_sequential_replay(spark, stores, tmp_path):
    replay = Replay(stores["sample"], tmp_path)
    before, after = (
        Counter(
            (name, row[0])
            for name, rows in get_replayed_tables(replay, repaired).items()
            for row in rows
        )
        for repaired in (False, True)
    )
    assert after - before
    expected = sorted((*key, before[key], after[key]) for key in before | after)
    assert collect_sorted_rows(failed_runs_repair(spark, stores["sample"])) == expected


@pytest.mark.parametrize("sittings", [[[2], [3], [4, 5]], [[4, 5], [3], [2]]])
def test_repairs_are_order_independent_and_resume_after_crash(
    spark, folder, tmp_path, crash_once, sittings
):
    raw = RawFiles(spark, folder)
    feeds = Feeds(spark, str(tmp_path / "feeds"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert list(ingest(feeds, raw)) == [4]
    assert list(load_runs(feeds, warehouse, ALL_MODES).failed_runs) == [2, 3, 5]
    committed_files = set(warehouse.read("customers").inputFiles())

    crash_once("order_attributes")
    with pytest.raises(ConnectionError):
        repair_runs(feeds, warehouse, sittings[0], raw)
    for batch_ids in sittings:
        assert repair_runs(feeds, warehouse, batch_ids, raw).failed_runs == {}

    actual = {
        name: collect_sorted_rows(warehouse.read(name), "batch_id", ID_COLUMNS[name])
        for name in TABLES
    }
    expected = get_replayed_tables(Replay(folder, tmp_path), repaired=True)
    assert actual == {name: sorted(rows) for name, rows in expected.items()}
    assert actual["orders"] == [(4, "4"), (5, "5")]
    assert actual["transactions"] == [(3, "3"), (5, "5")]
    assert actual["discount_catalog"] == [(4, "D/4")]
    assert set(warehouse.read("customers").inputFiles()) > committed_files
    assert all(warehouse.row_count(name) == len(rows) for name, rows in actual.items())

    quarantined = collect_sorted_rows(
        read_table(spark, f"{warehouse.folder}/set_aside"), "batch_id", "feed", "text"
    )
    assert quarantined == [
        (n, feed, TRUNCATED_JSON) for n, feed in CORRUPT_FEED_BY_RUN.items()
    ]
    assert [
        n for _, n in collect_sorted_rows(feeds.read("paged_orders"), "seq", "batch_id")
    ] == list(MODES)
    missed = dict(
        collect_sorted_rows(
            get_table_status(warehouse), "table_name", "missed_batch_ids"
        )
    )
    assert [missed[name] for name in ("orders", "transactions", "products")] == [
        (3,),
        (4,),
        (),
    ]

    paths_before_rerun = set(Path(warehouse.folder).rglob("*"))
    repair_runs(feeds, warehouse, MODES, raw)
    assert load_runs(feeds, warehouse, ALL_MODES).failed_runs == {}
    assert set(Path(warehouse.folder).rglob("*")) == paths_before_rerun
