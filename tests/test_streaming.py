"""Tests for streaming jobs, restarting the job for each micro-batch of synthetic data."""

from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartload.jobs import STREAM_FEEDS, STREAM_JOBS, build_stream_job
from cartload.settings import Settings
from cartload.sources.feeds import Feeds
from cartload.sources.schemas import FEED_SCHEMAS
from tests.support import (
    at,
    build_feed_table,
    collect_sorted_rows,
    run,
    texts,
    unreadable,
)

ORDER = "gid://shop/Order/1"


class StreamingSource:
    """Feed directories used as file sources for a streaming job."""

    def __init__(self, spark, folder, **settings):
        self._folder, self._files = folder, count(1)
        self._feeds = Feeds(spark, str(folder), settings=Settings(**settings))
        for feed in FEED_SCHEMAS:
            (folder / f"{feed}.parquet").mkdir(parents=True)

    def add(self, feed: str, table) -> None:
        pq.write_table(
            table, self._folder / f"{feed}.parquet" / f"{next(self._files)}.parquet"
        )

    def caught_up(self, name: str, **rows_by_feed: list[dict]):
        """Write the rows, restart the job, and return it once all available input is processed."""
        for feed, rows in rows_by_feed.items():
            self.add(
                feed, build_feed_table(feed, rows, first_seq=100 * next(self._files))
            )
        job = build_stream_job(name, self._feeds, str(self._folder / "output"))
        job.catch_up()
        return job

    def result(
        self, name: str, *columns: str, **rows_by_feed: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            self.caught_up(name, **rows_by_feed).read(), *columns
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSource(spark, tmp_path)


def time(time_of_day: str) -> str:
    return f"2024-03-01T{time_of_day}Z"


def test_orders_are_appended_for_subsequent_load_runs(inbox):
    record = {
        "id": 1,
        "updated_at": time("10:00:00"),
        "line_items": [{"id": 1}, {"id": 2}],
    }
    columns = ("batch_id", "order_rows", "line_item_rows", "refund_rows")
    first_batch = {
        "load_runs": [run(1, "incremental", "2024-03-02")],
        "paged_orders": [record, record],
    }
    assert inbox.result("append_orders", *columns, **first_batch) == [(1, 2, 4, 0)]
    later_runs = [
        run(2, "incremental", "2024-03-03"),
        run(3, "incremental", "2024-03-09"),
    ]
    duplicates = [{**record, "batch_id": batch_id} for batch_id in (2, 3)]
    actual = inbox.result(
        "append_orders", *columns, load_runs=later_runs, paged_orders=duplicates
    )
    assert actual == [(1, 2, 4, 0), (2, 1, 2, 0)]


def test_orders_are_buffered_until_load_run_arrives_despite_crash(inbox, crash_once):
    def process_batch(
        *order_batch_ids: int, run_batch_ids: tuple[int, ...] = ()
    ) -> list[tuple]:
        record = {"id": 1, "updated_at": time("10:00:00"), "line_items": [{"id": 1}]}
        return inbox.result(
            "append_orders",
            *("batch_id", "order_rows", "line_item_rows"),
            load_runs=[
                run(batch_id, "incremental", "2024-03-02") for batch_id in run_batch_ids
            ],
            paged_orders=[
                {**record, "batch_id": batch_id} for batch_id in order_batch_ids
            ],
        )

    assert process_batch(1, 2) == []
    crash_once("line_items")
    with pytest.raises(StreamingQueryException):
        process_batch(2, 3, run_batch_ids=(1,))
    assert process_batch(4, run_batch_ids=(2, 3)) == [(1, 1, 1), (2, 2, 2), (3, 1, 1)]
    assert process_batch(1, run_batch_ids=(4,)) == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 1, 1),
        (4, 1, 1),
    ]


def test_late_load_run_flushes_buffer_without_new_orders(inbox):
    record = {"id": 1, "updated_at": time("10:00:00")}
    load_run = run(1, "incremental", "2024-03-02")
    assert inbox.result("append_orders", paged_orders=[record]) == []
    assert inbox.result("append_orders", "order_rows", load_runs=[load_run]) == [(1,)]
    assert inbox.result("append_orders", "order_rows") == [(1,)]


def test_customer_upsert_ignores_stale_versions(inbox):
    def process_batch(email: str, updated_at: str | None) -> list[tuple]:
        record = {"id": 1, "email": email, "updated_at": updated_at}
        return inbox.result("upsert_customers", "email", paged_customers=[record])

    assert process_batch("new", time("10:00:00")) == [("new",)]
    assert (
        process_batch("old", time("09:00:00"))
        == process_batch("undated", None)
        == [("new",)]
    )
    assert process_batch("tie", "2024-03-01T11:00:00+01:00") == [("tie",)]


def test_refund_lines_are_deduplicated(inbox):
    def process_batch(*lines: dict) -> list[tuple]:
        record = {"id": 1, "refunds": [{"refund_line_items": list(lines)}]}
        return inbox.result(
            "new_refund_lines", "subtotal", paged_orders=[record, record]
        )

    initial_rows = [(None,), (Decimal("2.5"),)]
    assert process_batch({}, {"subtotal": "2.5"}) == initial_rows
    assert process_batch({}, {"subtotal": "2.50"}, {"subtotal": "3"}) == [
        *initial_rows,
        (3,),
    ]


def test_refund_deduplication_reads_only_matching_order_partitions(spark, tmp_path):
    def make_refunded_orders(*order_ids: int) -> list[dict]:
        return [
            {"id": n, "refunds": [{"refund_line_items": [{"id": 1}]}]}
            for n in order_ids
        ]

    source = StreamingSource(spark, tmp_path, ids_per_partition=10)
    job_name = "new_refund_lines"
    source.caught_up(job_name, paged_orders=make_refunded_orders(1, 11, 21))
    with unreadable(tmp_path.rglob("_part=[02]/*.parquet")):
        job = source.caught_up(job_name, paged_orders=make_refunded_orders(11, 12, 12))
    assert collect_sorted_rows(job.read(), "order_id") == [(1,), (11,), (12,), (21,)]


def test_hourly_sales_reflect_updates_and_cancellations(inbox):
    def process_batch(updated_time: str, created_time: str, **fields) -> list[tuple]:
        record = {
            "id": 1,
            "updated_at": time(updated_time),
            "created_at": time(created_time),
            **fields,
        }
        columns = ("hour_start", "orders", "revenue")
        return inbox.result("hourly_sales", *columns, paged_orders=[record])

    assert process_batch("10:00:00", "08:59:59", current_total_price="5") == [
        (at("2024-03-01T08"), 1, 5)
    ]
    updated_rows = [(at("2024-03-01T09"), 1, 7)]
    assert (
        process_batch("12:00:00", "09:00:00", current_total_price="7") == updated_rows
    )
    assert (
        process_batch("11:00:00", "07:00:00", current_total_price="1") == updated_rows
    )
    assert process_batch("13:00:00", "09:00:00", cancelled_at=time("13:00:00")) == []


def test_late_status_event_corrects_subsequent_transitions(inbox):
    def process_batch(**time_by_status: str) -> list[tuple]:
        records = [
            {"id": 1, "updated_at": time(event_time), "financial_status": status}
            for status, event_time in time_by_status.items()
        ]
        columns = (
            "previous_financial_status",
            "financial_status",
            "seconds_in_previous",
        )
        return inbox.result("order_status_changes", *columns, paged_orders=records)

    initial_row = (None, "pending", None)
    assert process_batch(pending="10:00:00", paid="10:00:50") == [
        initial_row,
        ("pending", "paid", 50),
    ]
    assert process_batch(paid="10:00:20") == [initial_row, ("pending", "paid", 20)]


def test_child_records_are_buffered_until_parent_order_arrives(inbox):
    item_rows = texts(1, {"__parentId": ORDER, "title": None, "quantity": 3}, seq=1)
    order = {"id": ORDER, "number": None}
    job_name = "reassemble_bulk_orders"
    assert inbox.result(job_name, bulk_orders=item_rows) == []
    batch_rows = item_rows + texts(
        1, {**order, "name": "first"}, {**order, "name": "last"}
    )
    assert inbox.result(job_name, bulk_orders=batch_rows) == [
        (1, ORDER, "last", 1, 0, 3)
    ]
    discount_rows = texts(1, {"__parentId": ORDER, "allocationMethod": None})
    assert inbox.result(job_name, bulk_orders=discount_rows) == [
        (1, ORDER, "last", 1, 1, 3)
    ]


def test_corrected_order_updates_campaign_attribution(inbox):
    def process_batch(source: str) -> list[tuple]:
        attributes = [
            {"key": "lt_source", "value": source},
            {"key": "visitor_id", "value": "v"},
        ]
        line = {
            "id": ORDER,
            "name": "#1",
            "createdAt": time("10:00:00"),
            "customAttributes": attributes,
        }
        return inbox.result("campaign_orders", bulk_attributes=texts(1, line))

    assert process_batch(" ") == [(date(2024, 3, 1), None, None, 1, 1)]
    assert process_batch(" Mail") == [(date(2024, 3, 1), "mail", None, 1, 1)]


def test_orders_and_payments_join_regardless_of_arrival_order(inbox):
    def process_batch(order_id: int, *paid_order_ids: int) -> list[tuple]:
        body = {"transactions": [{"id": 7}]}
        return inbox.result(
            "pair_orders_with_payments",
            "order_id",
            "transaction_id",
            paged_orders=[{"id": order_id}],
            order_transactions=[
                row
                for n in paid_order_ids
                for row in texts(1, body, request_order_id=n)
            ],
        )

    assert process_batch(1, 2) == []
    assert process_batch(2, 1) == [(1, 7), (2, 7)]
    assert process_batch(3, 1, 3) == [(1, 7), (2, 7), (3, 7)]


def test_payment_join_reads_only_buffered_rows_from_same_load_run(inbox, tmp_path):
    job_name = "pair_orders_with_payments"
    orders = [{"batch_id": n, "id": 1} for n in (1, 2)]
    inbox.caught_up(job_name, paged_orders=orders)
    payments = texts(2, {"transactions": [{"id": 7}, {}, {}]}, request_order_id=1)
    with unreadable(tmp_path.rglob("_part=31/*.parquet")):
        for _ in range(2):
            job = inbox.caught_up(
                job_name, paged_orders=orders[1:], order_transactions=payments
            )
    assert collect_sorted_rows(job.read(), "batch_id", "transaction_id") == [
        (2, None),
        (2, 7),
    ]


def test_new_bursts_are_detected_without_reading_earlier_date_partitions(
    spark, tmp_path
):
    def process_batch(*event_times: str):
        failures = [
            {"status": "error", "created_at": f"2024-03-{event_time}:00Z"}
            for event_time in event_times
        ]
        return source.caught_up(
            "failed_payment_bursts",
            paged_orders=[{"id": 1, "browser_ip": "192.0.2.1"}],
            order_transactions=texts(1, {"transactions": failures}, request_order_id=1),
        )

    source = StreamingSource(spark, tmp_path, days_per_partition=1)
    process_batch("01T10:00", "01T10:01", "01T10:02")
    with unreadable((tmp_path / "output" / "failed_payment_bursts").rglob("*.parquet")):
        process_batch("03T00:01", "03T00:02", "03T00:03")
        job = process_batch("02T23:55")
    assert collect_sorted_rows(job.read(), "started_at", "ended_at", "failures") == [
        (at("2024-03-01T10:00"), at("2024-03-01T10:02"), 3),
        (at("2024-03-02T23:55"), at("2024-03-03T00:03"), 4),
    ]


def test_failures_are_buffered_until_order_arrives_and_late_failure_merges_bursts(
    inbox,
):
    def process_batch(*event_times: str, **rows_by_feed) -> list[tuple]:
        failures = [
            {"id": 1, "status": "failure", "created_at": time(event_time)}
            for event_time in event_times
        ]
        rows_by_feed["order_transactions"] = texts(
            1, {"transactions": failures}, request_order_id=1
        )
        return inbox.result("failed_payment_bursts", "failures", **rows_by_feed)

    first_burst = ("10:00:00", "10:10:00", "10:20:00")
    second_burst = ("10:30:01", "10:31:00", "10:32:00")
    orders = [{"id": 1, "browser_ip": "192.0.2.1"}]
    assert process_batch(*first_burst) == []
    assert process_batch(*second_burst, "12:00:00", paged_orders=orders) == [(3,), (3,)]
    assert process_batch(*first_burst, "10:25:00") == [(7,)]


def test_failures_are_reassigned_when_order_ip_changes(inbox):
    def make_failures(order_id: int, *event_times: str) -> list[dict]:
        failures = [
            {"id": 1, "status": "error", "created_at": time(event_time)}
            for event_time in event_times
        ]
        return texts(1, {"transactions": failures}, request_order_id=order_id)

    def process_batch(
        order_id: int, ip_address: str, updated_time: str, *responses: dict
    ) -> list[tuple]:
        record = {
            "id": order_id,
            "browser_ip": ip_address,
            "updated_at": time(updated_time),
        }
        rows_by_feed = {"paged_orders": [record], "order_transactions": list(responses)}
        return inbox.result(
            "failed_payment_bursts", "client_ip", "failures", **rows_by_feed
        )

    earlier_failures = make_failures(1, "09:20:00", "09:30:00", "09:40:00", "09:50:00")
    assert process_batch(1, "A", "08:00:00", *earlier_failures) == [("A", 4)]
    assert process_batch(
        2, "A", "08:00:00", *make_failures(2, "10:00:00", "10:01:00")
    ) == [("A", 6)]
    assert process_batch(2, "B", "11:00:00", *make_failures(2, "10:02:00")) == [
        ("A", 4),
        ("B", 3),
    ]
    assert (
        process_batch(1, "B", "11:00:00")
        == process_batch(1, "C", "07:00:00")
        == [("B", 7)]
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("append_orders", "line_items"),
        ("new_refund_lines", "refund_lines"),
        ("hourly_sales", "hourly_sales"),
        ("hourly_sales", "hourly_sales_facts"),
        ("order_status_changes", "order_status_changes"),
        ("reassemble_bulk_orders", "reassembled_orders"),
        ("upsert_customers", "current_customers"),
        ("campaign_orders", "campaign_orders"),
        ("pair_orders_with_payments", "order_payments"),
        ("pair_orders_with_payments", "order_payments_sides"),
        ("failed_payment_bursts", "failed_payment_bursts"),
        ("failed_payment_bursts", "failed_payment_bursts_failures"),
    ],
)
def test_micro_batch_replay_after_crash_is_idempotent(
    spark, stores, tmp_path, crash_once, name, table
):
    baseline_source = StreamingSource(spark, tmp_path / "unbroken")
    crash_source = StreamingSource(spark, tmp_path / "broken")
    feed_tables = {
        feed: pq.read_table(f"{stores['odd']}/{feed}.parquet") for feed in FEED_SCHEMAS
    }
    streamed_feeds = STREAM_FEEDS[STREAM_JOBS[name]]
    for feed, rows in feed_tables.items():
        baseline_source.add(feed, rows)
        crash_source.add(feed, rows[:100] if feed in streamed_feeds else rows)
    crash_source.result(name)

    for feed in streamed_feeds:
        crash_source.add(feed, feed_tables[feed][100:])
    crash_once(table, after_commit=True)
    with pytest.raises(StreamingQueryException):
        crash_source.result(name)
    assert crash_source.result(name) == baseline_source.result(name) != []
    checkpoint_entries = {
        path.name for path in tmp_path.glob("*/output/*_checkpoint/*")
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries
