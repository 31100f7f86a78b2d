"""Test physical plan properties that determine job performance at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartload.reports.products import top_products_per_month
from cartload.sources.feeds import Feeds, malformed_texts, parse_json_feed
from cartload.tables import attributes, bulk_orders, paged_orders, products
from cartload.tables.catalog import discount_catalog
from cartload.tables.current import sales, sold_lines
from cartload.tables.customers import customers
from cartload.tables.transactions import transactions
from tests.support import get_executed_plan, collect_sorted_rows, texts


@pytest.fixture
def feeds(spark, stores):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Feeds(session, stores["sample"])


def test_flat_builders_avoid_shuffles_and_python_udfs(feeds):
    records_df = products.product_records(feeds.read("product_pages"))
    table_dfs = [
        *(
            build(feeds.read("paged_orders"))
            for build in paged_orders.BUILDERS.values()
        ),
        bulk_orders.orders(feeds.read("bulk_orders")),
        customers(feeds.read("paged_customers")),
        products.products(records_df),
        products.variants(records_df),
        attributes.order_attributes(
            parse_json_feed(feeds.read("bulk_attributes"), "bulk_attributes")
        ),
    ]
    for df in table_dfs:
        assert not re.search("Exchange|Python", get_executed_plan(df))


def test_json_is_parsed_once_after_record_type_prefilter(feeds):
    plan_lines = get_executed_plan(
        bulk_orders.orders(feeds.read("bulk_orders"))
    ).splitlines()
    (parse_index,) = [
        index for index, line in enumerate(plan_lines) if "from_json" in line
    ]
    assert any(
        "Filter" in line and 'number"' in line for line in plan_lines[parse_index:]
    )


def test_only_requested_json_fields_are_parsed(feeds):
    plan = get_executed_plan(
        bulk_orders.orders(feeds.read("bulk_orders"), ["order_id", "total_tax"])
    )
    assert "totalTaxSet" in plan and "billingAddress" not in plan


def test_unused_nested_columns_are_pruned(feeds):
    plan = get_executed_plan(
        sold_lines(feeds, "sku", "quantity", customer_id="customer.id")
    )
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    assert "line_items:array<struct<sku:string,quantity:bigint>>" in read_schema
    assert "customer:struct<id:bigint>" in read_schema and "note" not in read_schema


def test_batch_filter_is_pushed_down_to_scan(feeds):
    assert "In(batch_id, [3,4])" in get_executed_plan(
        feeds.only([3, 4]).parsed("order_transactions")
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(feeds):
    _, map_side_plan = get_executed_plan(sales(feeds)).split("Exchange")
    assert "partial_max_by" in map_side_plan


def test_batch_filter_is_pushed_down_to_both_sides_of_lookup(feeds):
    transactions_df = transactions(
        feeds.read("order_transactions"), feeds.read("paged_orders")
    )
    scans = re.findall(
        "FileScan .*", get_executed_plan(transactions_df.filter("batch_id IN (3, 4)"))
    )
    assert len(scans) == 2 and all("In(batch_id, [3,4])" in scan for scan in scans)


def test_top_products_per_month_applies_group_limit_before_shuffle(spark, stores):
    plan = get_executed_plan(top_products_per_month(spark, stores["sample"]))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "feed, build, kinds",
    [
        ("bulk_orders", bulk_orders.orders, ["order"]),
        ("bulk_orders", bulk_orders.line_items, ["order", "line_item"]),
        ("bulk_orders", bulk_orders.discounts, ["order", "discount"]),
        (
            "bulk_orders",
            lambda df: malformed_texts(df, "bulk_orders")[["seq"]],
            ["malformed"],
        ),
        ("bulk_refunds", bulk_orders.refunds, ["order", "child"]),
        ("bulk_discounts", discount_catalog, ["definition", "code"]),
    ],
)
def test_builders_prune_parsed_partitions_by_record_type(feeds, feed, build, kinds):
    with feeds.parsed_once(feed) as parsed_df:
        files = [Path(file.removeprefix("file://")) for file in parsed_df.inputFiles()]
        pruned_files = [
            file for file in files if file.parent.name.partition("=")[2] not in kinds
        ]
        # Corrupt the files that should be pruned so that any attempt to read them fails.
        for file in pruned_files:
            file.write_bytes(b"corrupted")
        assert (
            pruned_files
            and collect_sorted_rows(build(parsed_df))
            == collect_sorted_rows(build(feeds.read(feed)))
            != []
        )


def test_skewed_order_with_duplicates_is_distributed_across_partitions(
    scattered, make_store
):
    def make_item(order_id: str, number: int) -> dict:
        return {
            "__parentId": order_id,
            "id": f"Item/{number}",
            "title": "Tea",
            "quantity": number,
        }

    # Half of the skewed order's records are exact duplicates, so no column can distinguish them.
    duplicates = 1_000 * texts(
        1, {"id": "Order/1", "number": 1}, make_item("Order/1", 0), seq=0
    )
    versions = ({"id": "Order/1", "number": 1, "name": f"#{n}"} for n in range(1_000))
    unskewed = [
        *2 * [{"id": "Order/2", "number": 2}],
        make_item("Order/2", 5),
        make_item("Order/3", 7),
    ]
    lines = duplicates + texts(
        1, *versions, *(make_item("Order/1", n) for n in range(1_000)), *unskewed
    )
    export_df = Feeds(scattered, make_store(bulk_orders=lines)).read("bulk_orders")
    items_df = bulk_orders.line_items(export_df)

    partition_counts_df = items_df.groupBy(F.spark_partition_id()).count()
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (4_000_000 / 3,)
    agg_exprs = (
        F.count("*"),
        F.sum("quantity"),
        F.count_distinct("order_name", "line_item_id"),
    )
    assert collect_sorted_rows(items_df.groupBy("order_id").agg(*agg_exprs)) == [
        ("1", 4_000_000, 2_000 * sum(range(1_000)), 1_000_000),
        ("2", 2, 10, 0),
    ]
