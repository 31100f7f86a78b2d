"""Table builder tests using small synthetic inputs and hand-computed expected rows."""

import json

import pytest

from cartload.settings import AttributeSource
from cartload.sources.feeds import Feeds
from cartload.sources.runs import read_runs
from cartload.tables import attributes, bulk_orders, paged_orders, products
from cartload.tables.catalog import discount_catalog
from cartload.tables.customers import customers
from cartload.tables.transactions import transactions
from tests.support import at, collect_sorted_rows, run, texts

ORDER = "gid://shop/Order/1"


@pytest.fixture
def feeds_of(spark, make_store):
    return lambda **rows_by_feed: Feeds(spark, make_store(**rows_by_feed))


def money(amount) -> dict:
    return {"shopMoney": {"amount": amount}}


@pytest.fixture
def order_export(feeds_of):
    def make_child(**fields) -> dict:
        return {"__parentId": ORDER, **fields}

    lines = texts(
        1,
        make_child(
            id="gid://shop/LineItem/11",
            title="Tea",
            quantity=2,
            totalDiscountSet=money(0.5),
        ),
        {
            "id": ORDER,
            "name": "#1",
            "number": 1,
            "createdAt": "2024-03-10T01:30:00-08:00",
            "totalWeight": "450",
            "tags": ["a", "é"],
            "totalPriceSet": money("19.00"),
            "billingAddress": {"provinceCode": "N"},
        },
        make_child(id="gid://shop/LineItem/12", title=None, quantity="1", variant=None),
        make_child(allocationMethod="ACROSS", code="ZERO", value={"percentage": 0}),
        make_child(allocationMethod="EACH", code="FIVE", value={"amount": "5.0"}),
        make_child(
            allocationMethod="EACH", code="BOTH", value={"amount": 0, "percentage": 10}
        ),
        make_child(allocationMethod="EACH", code="NULL", value={"percentage": None}),
        make_child(allocationMethod=None, code="NONE"),
        make_child(quantity=3),
        {"__parentId": "gid://shop/Order/9", "title": "Orphan", "quantity": 1},
        {"id": "gid://shop/Order/2", "number": None, "totalPriceSet": money("n/a")},
        {"id": "gid://shop/Order/3", "name": "#3"},
        {"id": "gid://shop/Order/4", "number": 4, "__parentId": None},
        "",
    )
    return feeds_of(bulk_orders=lines).read("bulk_orders")


def test_bulk_orders(order_export):
    columns = (
        "created_at",
        "total_weight",
        "total_price",
        "tags",
        "billing_province_code",
    )
    assert collect_sorted_rows(
        bulk_orders.orders(order_export), "order_id", *columns
    ) == [
        ("1", at("2024-03-10T09:30"), 450, 19.0, '["a","é"]', "N"),
        ("2", None, None, None, "[]", None),
    ]


def test_bulk_line_items(order_export):
    columns = ("line_item_id", "order_name", "title", "quantity", "total_discount")
    assert collect_sorted_rows(bulk_orders.line_items(order_export), *columns) == [
        ("11", "#1", "Tea", 2, 0.5),
        ("12", "#1", None, 1, None),
    ]


def test_bulk_discounts(order_export):
    assert collect_sorted_rows(
        bulk_orders.discounts(order_export), "code", "value", "value_type"
    ) == [
        ("BOTH", 0.0, "percentage"),
        ("FIVE", 5.0, "fixed_amount"),
        ("NONE", None, "fixed_amount"),
        ("NULL", None, "percentage"),
        ("ZERO", 0.0, "percentage"),
    ]


def test_duplicate_order_duplicates_children_only_within_its_batch(feeds_of):
    order = {"id": ORDER, "number": 1}
    item = {"__parentId": ORDER, "title": "Tea", "quantity": 1}
    export_df = feeds_of(
        bulk_orders=texts(1, order, order, item) + texts(2, item)
    ).read("bulk_orders")
    assert collect_sorted_rows(bulk_orders.line_items(export_df), "batch_id") == [
        (1,),
        (1,),
    ]
    assert bulk_orders.line_items(export_df, repeat_with_order=False).count() == 1


def test_bulk_refunds(feeds_of):
    refund = {"__parentId": ORDER, "id": "gid://shop/Refund/5"}
    refund_line = {
        "id": "gid://shop/RefundLineItem/51",
        "lineItem": {"id": "gid://shop/LineItem/11"},
    }
    lines = texts(
        1,
        {**refund_line, "__parentId": refund["id"], "subtotalSet": money("9.50")},
        {**refund, "note": "first note"},
        {**refund, "note": "damaged"},
        {"id": ORDER, "name": "#1", "__parentId": None},
        {"__parentId": ORDER, "id": "gid://shop/Refund/6", "note": "no lines"},
        {**refund_line, "__parentId": "gid://shop/Refund/7"},
    )
    refunds_df = bulk_orders.refunds(feeds_of(bulk_refunds=lines).read("bulk_refunds"))
    columns = (
        "order_name",
        "refund_id",
        "note",
        "refund_line_item_id",
        "line_item_id",
        "subtotal",
    )
    assert collect_sorted_rows(refunds_df, *columns, "sku") == [
        ("#1", "5", "damaged", "51", "11", 9.5, None)
    ]


def test_paged_order_tables_respect_incremental_window(feeds_of):
    refund_lines = [
        {"id": 51, "line_item_id": 99, "line_item": {"id": 11, "sku": "T"}},
        {"id": 52, "line_item_id": 12, "line_item": {"id": 0}},
    ]
    order_at_cutoff = {
        "id": 1,
        "updated_at": "2024-03-10T00:00:00Z",
        "tags": "a, b",
        "line_items": [{"id": 11, "price": "9.50"}],
        "refunds": [
            {"id": 5, "refund_line_items": refund_lines},
            {"id": 6, "refund_line_items": []},
        ],
    }
    feeds = feeds_of(
        load_runs=[run(1, "incremental", "2024-03-12T00:00:00.700")],
        paged_orders=[
            order_at_cutoff,
            {"id": 2, "updated_at": "2024-03-10T00:59:59+01:00"},
            {"id": 3},
        ],
    )
    changed_df = paged_orders.filter_orders_for_runs(
        feeds.read("paged_orders"), read_runs(feeds)
    )
    orders_df = paged_orders.orders(changed_df)
    assert collect_sorted_rows(
        orders_df, "order_id", "tags", "payment_gateway_names"
    ) == [("1", "a, b", "[]")]
    assert collect_sorted_rows(
        paged_orders.line_items(changed_df), "line_item_id", "price"
    ) == [("11", 9.5)]
    assert collect_sorted_rows(
        paged_orders.refunds(changed_df), "refund_id", "line_item_id", "sku"
    ) == [
        ("5", "11", "T"),
        ("5", "12", None),
    ]
    assert paged_orders.discounts(changed_df).isEmpty()


def test_customers_without_address_or_consent(feeds_of):
    complete_customer = {
        "id": 2,
        "default_address": {"zip": "1"},
        "sms_marketing_consent": {"state": "on"},
    }
    customers_df = customers(
        feeds_of(paged_customers=[{"id": 1}, complete_customer]).read("paged_customers")
    )
    assert collect_sorted_rows(
        customers_df, "customer_id", "default_zip", "sms_marketing_state"
    ) == [
        ("1", None, None),
        ("2", "1", "on"),
    ]


def test_variant_uses_parent_product_id(feeds_of):
    variant = {"id": " 21", "product_id": 9, "price": 4.5, "inventory_quantity": "-3"}
    page = {
        "products": [{"id": 1, "variants": None}, {"id": "2", "variants": [variant]}]
    }
    pages = texts(1, json.dumps(page, indent=1), {"products": []}, {}, None)
    records_df = products.product_records(
        feeds_of(product_pages=pages).read("product_pages")
    )
    assert collect_sorted_rows(products.products(records_df), "product_id") == [
        ("1",),
        ("2",),
    ]
    columns = ("variant_id", "product_id", "price", "inventory_quantity")
    assert collect_sorted_rows(products.variants(records_df), *columns) == [
        ("21", "2", 4.5, -3)
    ]


def test_transactions_use_latest_well_formed_response(feeds_of):
    card = {"credit_card_number": "**** 0000"}
    responses = texts(
        1,
        {"transactions": [{"id": 6}]},
        {"transactions": [{"id": 7, "order_id": 5, "payment_details": card}]},
        '{"transactions":[{"id":8}',
        request_order_id=1,
    )
    feeds = feeds_of(
        order_transactions=responses, paged_orders=[{"id": 1, "name": "#1"}] * 2
    )
    transactions_df = transactions(
        feeds.read("order_transactions"), feeds.read("paged_orders")
    )
    columns = ("transaction_id", "order_id", "order_name", "card_last4")
    assert (
        collect_sorted_rows(transactions_df, *columns)
        == [("7", "5", "#1", "**** 0000")] * 2
    )


def test_discount_catalog_handles_all_six_discount_types(feeds_of):
    def make_discount(discount_id: int, discount_type: str, **fields) -> dict:
        return {
            "id": f"D/{discount_id}",
            "discount": {"__typename": f"Discount{discount_type}", **fields},
        }

    edges = [{"node": {"code": "B", "asyncUsageCount": 0}}, {"node": {"code": "A"}}]
    lines = texts(
        1,
        make_discount(
            1,
            "CodeBasic",
            codes={"edges": edges},
            customerGets={"value": {"percentage": 0.1}},
            customerSelection={"allCustomers": True},
        ),
        {"__parentId": "D/1", "code": "IGNORED"},
        make_discount(
            2, "CodeFreeShipping", customerSelection={"__typename": "Segment"}
        ),
        {"__parentId": "D/2", "code": "SHIP", "asyncUsageCount": "4"},
        {"__parentId": "D/2", "code": "LATER"},
        make_discount(3, "CodeBxgy", codes={"edges": []}),
        make_discount(
            4, "AutomaticBasic", customerGets={"value": {"amount": {"amount": "5.00"}}}
        ),
        make_discount(5, "AutomaticFreeShipping"),
        make_discount(6, "AutomaticBxgy"),
        {"id": "D/7", "discount": None},
    )
    catalog_df = discount_catalog(feeds_of(bulk_discounts=lines).read("bulk_discounts"))
    rule_columns = (
        "value_type",
        "value",
        "target_type",
        "allocation_method",
        "customer_selection",
    )
    assert collect_sorted_rows(
        catalog_df, "discount_id", "code", "times_used", *rule_columns
    ) == [
        ("D/1", "B", 0, "percentage", 0.1, "line_item", "each", "all"),
        ("D/2", "SHIP", 4, "free_shipping", None, "shipping_line", "each", "Segment"),
        ("D/3", None, None, None, None, "line_item", "across", "specific"),
        ("D/4", None, None, "fixed_amount", 5.0, "line_item", "each", "specific"),
        ("D/5", None, None, "free_shipping", None, "shipping_line", "each", "specific"),
        ("D/6", None, None, None, None, "line_item", "across", "specific"),
        ("D/7", None, None, None, None, "line_item", "each", "specific"),
    ]


def make_attribute_line(order_id: int, *entries: tuple) -> dict:
    custom_attributes = [{"key": key, "value": value} for key, value in entries]
    return {
        "id": f"gid://shop/Order/{order_id}",
        "name": None,
        "customAttributes": custom_attributes or None,
    }


def test_order_attributes(feeds_of):
    context = '{"ft":{"source":"ads"},"lt":{"source":"search"},"ga":{"cid":1234567890.10,"sn":0}}'
    truncated_context = '{"ctx_id":"x","ft":{"source":'
    lines = texts(
        1,
        make_attribute_line(
            1,
            ("ft_source", "old"),
            ("ft_source", "mail"),
            ("lt_source", ""),
            ("_app_utm_id", ""),
            ("ctx", context),
        ),
        make_attribute_line(2, ("ctx", truncated_context)),
        make_attribute_line(3, ("", "x"), (None, "y")),
        make_attribute_line(4, ("ctx_id", "a"), ("é", "b"), ("ctx_id", None)),
        make_attribute_line(5),
        {"id": "gid://shop/Order/6"},
    )
    attributes_df = attributes.order_attributes(
        feeds_of(bulk_attributes=lines).parsed("bulk_attributes")
    )
    columns = (
        "ctx",
        "ctx_id",
        "ft_source",
        "lt_source",
        "ga_cid",
        "ga_sn",
        "app_utm_id",
    )
    assert collect_sorted_rows(attributes_df, "order_id", *columns) == [
        ("1", context, None, "mail", "search", "1234567890.10", "0", ""),
        ("2", truncated_context, *[None] * 6),
        *((order_id, *[None] * 7) for order_id in "345"),
    ]
    assert collect_sorted_rows(
        attributes_df.filter("order_id > '2'"), "order_id", "raw_attributes"
    ) == [
        ("3", None),
        ("4", '{"ctx_id":null,"é":"b"}'),
        ("5", None),
    ]


def test_order_attribute_keys_are_configurable(feeds_of):
    attribute_sources = {
        "ctx": AttributeSource("shop.ctx"),
        "visitor_id": AttributeSource("shop's visitor", "who.vid"),
    }
    lines = texts(
        1,
        make_attribute_line(
            1, ("shop.ctx", '{"who":{"vid":"v1"}}'), ("ft_source", "x")
        ),
    )
    parsed_df = feeds_of(bulk_attributes=lines).parsed("bulk_attributes")
    attributes_df = attributes.order_attributes(parsed_df, attribute_sources)
    assert collect_sorted_rows(attributes_df, "visitor_id", "ft_source") == [
        ("v1", None)
    ]
