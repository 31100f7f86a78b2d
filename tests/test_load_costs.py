"""Performance regression tests for loading, merging and publishing. All records are synthetic."""

import re
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from cartload.plans import publication
from cartload.plans.merges import merge_orders
from cartload.session import LOAD_SETTINGS, configured
from cartload.sinks.keyed import KeyedTable
from cartload.sources.feeds import Feeds
from tests.records import exported
from tests.support import collect_sorted_rows, run, texts


@pytest.fixture
def folder(make_store) -> str:
    orders = texts(1, exported(1, note="older"), exported(1, note="newer"), exported(2))
    return make_store(load_runs=[run(1, "backfill", "2024-03-01")], bulk_orders=orders)


def test_load_and_merge_run_concurrently_and_write_without_dictionary_encoding(
    spark, folder, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=30)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for name in ("run_store", "merge_orders"):
        monkeypatch.setattr(publication, name, with_barrier(getattr(publication, name)))
    original_conf = [spark.conf.get(key, None) for key in LOAD_SETTINGS]
    editions = collect_sorted_rows(
        publication.warehouse_publish(spark, folder, str(tmp_path))
    )
    assert (2, "orders", "replaced", 3, 1, 1, 1) in editions
    assert (2, "current_orders", "replaced", 2, 1, 1, 1) in editions
    assert [spark.conf.get(key, None) for key in LOAD_SETTINGS] == original_conf

    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    column_chunks = [
        footer.row_group(0).column(0) for footer in footers if footer.num_rows
    ]
    assert {
        (chunk.compression, chunk.has_dictionary_page) for chunk in column_chunks
    } == {("ZSTD", False)}


def test_merge_deduplicates_in_single_aggregation(spark, folder, tmp_path, monkeypatch):
    plans, original_put = [], KeyedTable.put

    def put_spy(table: KeyedTable, df) -> None:
        plans.append(df._jdf.queryExecution().analyzed().toString())
        original_put(table, df)

    monkeypatch.setattr(KeyedTable, "put", put_spy)
    current_df = merge_orders(Feeds(spark, folder), str(tmp_path / "current")).read()
    assert collect_sorted_rows(current_df, "order_id", "note") == [
        ("1", "newer"),
        ("2", None),
    ]
    assert [len(re.findall(r"Aggregate .*max_by", plan)) for plan in plans] == [1]


def test_job_preserves_user_spark_conf_even_on_failure(scattered):
    codec_key = "spark.sql.parquet.compression.codec"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    scattered.conf.set(codec_key, "gzip")
    with pytest.raises(ConnectionError), configured(scattered, LOAD_SETTINGS):
        assert (scattered.conf.get(codec_key), scattered.conf.get(split_size_key)) == (
            "gzip",
            "16m",
        )
        raise ConnectionError("The job was stopped for the test.")
    assert (
        scattered.conf.get(codec_key),
        scattered.conf.get(split_size_key, None),
    ) == ("gzip", None)
