"""Edge-case tests for reports and audits, using synthetic records and hand-computed results."""

from datetime import date
from decimal import Decimal

from cartload.audits.exports import bulk_children_grouped, dialect_reconciliation
from cartload.audits.money import (
    discount_rule_breaches,
    order_total_reconciliation,
    payment_reconciliation,
)
from cartload.plans.history import discount_catalog_changes
from cartload.reports.backlog import open_orders_backlog
from cartload.reports.customers import customer_rfm_scores
from cartload.reports.facts import sales_fact_table
from cartload.reports.products import inventory_days_of_cover, product_refund_rates
from cartload.reports.sales import monthly_net_sales_by_vendor
from tests.records import DAILY_RUN, MARCH_TIMESTAMP, exported, money, order
from tests.support import at, collect_sorted_rows, run, texts


def test_monthly_sales_use_latest_order_version(spark, make_store):
    def make_line_item(parent: str, item_id: int) -> dict:
        price = {"shopMoney": {"amount": "4"}}
        fields = {
            "title": None,
            "quantity": 1,
            "vendor": "Oak",
            "originalUnitPriceSet": price,
        }
        return {"__parentId": f"gid://shop/{parent}", "id": f"L/{item_id}", **fields}

    oak_item = {
        "id": 1,
        "vendor": "Oak",
        "quantity": 3,
        "price": "1.005",
        "total_discount": "0.5",
    }
    line_items = [
        {**oak_item, "quantity": 99},
        oak_item,
        {**oak_item, "id": 2, "price": "n/a"},
    ]
    store_dir = make_store(
        load_runs=DAILY_RUN,
        paged_orders=[
            order(1, line_items=line_items),
            order(2, line_items=[oak_item], test=True),
            order(3, line_items=[oak_item], cancelled_at=MARCH_TIMESTAMP),
            order(
                4,
                line_items=[{**oak_item, "vendor": None}],
                created_at="2024-03-01T00:30:00+01:00",
            ),
        ],
        bulk_orders=texts(
            1,
            exported(1),
            make_line_item("Order/1", 7),
            exported(5),
            make_line_item("Order/5", 8),
            make_line_item("Draft/5", 9),
        ),
    )
    assert collect_sorted_rows(monthly_net_sales_by_vendor(spark, store_dir)) == [
        (date(2024, 2, 1), None, 1, 3, *money("3.03", "2.53")),
        (date(2024, 3, 1), "Oak", 2, 4, *money("7.03", "6.53")),
    ]


def test_discount_rule_breaches_at_boundary_values(spark, make_store):
    def make_discounted_order(
        order_id: int,
        day_and_time: str,
        customer_id: int | None,
        subtotal: str | None,
        quantity: int,
    ):
        return order(
            order_id,
            created_at=f"2024-03-{day_and_time}Z",
            customer={"id": customer_id},
            subtotal_price=subtotal,
            total_discounts="0.7",
            line_items=[{"quantity": quantity}],
            discount_applications=[{"code": " spring"}, {"code": "SPRING"}],
        )

    rule = {
        "codes": {"edges": [{"node": {"code": "Spring"}}]},
        "startsAt": "2024-03-02T00:00:00Z",
        "endsAt": "2024-03-03T00:00:00Z",
        "usageLimit": 4,
        "appliesOncePerCustomer": True,
        "minimumRequirement": {
            "greaterThanOrEqualToSubtotal": {"amount": "0.8"},
            "greaterThanOrEqualToQuantity": 2,
        },
    }
    orders = [
        make_discounted_order(1, "01T23:59:59", None, "0.1", 2),
        make_discounted_order(2, "02T00:00:00", None, "0.099", 2),
        make_discounted_order(3, "03T00:00:00", 7, None, 1),
        make_discounted_order(4, "03T00:00:00", 7, "0.1", 2),
        make_discounted_order(5, "03T00:00:01", 8, "0.1", 2),
    ]
    store_dir = make_store(
        paged_orders=orders, bulk_discounts=texts(1, {"id": "D", "discount": rule})
    )
    expected_breaches = [
        "too_early",
        "too_small",
        "too_few_units",
        "repeat_use",
        "over_limit",
    ]
    assert collect_sorted_rows(
        discount_rule_breaches(spark, store_dir), "order_id", "breach"
    ) == [
        *enumerate(expected_breaches, 1),
        (5, "too_late"),
    ]


def test_payment_reconciliation_uses_latest_transaction_status(spark, make_store):
    def make_response(order_id: int, *payments: tuple) -> list[dict]:
        transactions = [
            dict(zip(("id", "kind", "status", "amount"), payment))
            for payment in payments
        ]
        return texts(1, {"transactions": transactions}, request_order_id=order_id)

    totals = {1: "8.005", 2: "5", 3: "n/a", 4: "0"}
    store_dir = make_store(
        paged_orders=[
            order(order_id, current_total_price=total)
            for order_id, total in totals.items()
        ],
        order_transactions=[
            *make_response(
                1,
                (1, "capture", "pending", "10.005"),
                (2, "authorization", "success", "10"),
            ),
            *make_response(
                1, (1, "capture", "success", "10.005"), (3, "refund", "success", "2")
            ),
            *make_response(2, (4, "sale", "SUCCESS", "5")),
            *make_response(4, (5, "sale", "success", "0.005")),
            *make_response(9, (6, "sale", "success", "1")),
        ],
    )
    assert collect_sorted_rows(payment_reconciliation(spark, store_dir)) == [
        (1, *money("10.01", "2", "8.01", "0"), "settled"),
        (2, 0, 0, 5, -5, "underpaid"),
        (3, 0, 0, None, None, "unknown"),
        (4, *money("0.01", "0", "0", "0.01"), "overpaid"),
    ]


def test_total_mismatch_takes_precedence_over_missing_amount(spark, make_store):
    def make_order(order_id: int, total: str, *line_items: dict) -> dict:
        amounts = {"subtotal_price": "2.02", "total_tax": "0.5", "total_price": total}
        shipping = {"shop_money": {"amount": "1"}}
        return order(
            order_id,
            line_items=list(line_items),
            total_shipping_price_set=shipping,
            **amounts,
        )

    priced_item = {"quantity": 2, "price": "1.005"}
    unpriced_item = {"quantity": 1}
    orders = [
        make_order(1, "9", priced_item),
        make_order(1, "3.52", priced_item),
        make_order(2, "3.52", priced_item, unpriced_item),
    ]
    store_dir = make_store(
        paged_orders=[*orders, make_order(3, "4.52", unpriced_item), make_order(4, "")]
    )
    assert collect_sorted_rows(order_total_reconciliation(spark, store_dir)) == [
        (1, Decimal("2.02"), 0, 0, "balanced"),
        (2, None, None, 0, "incomplete"),
        (3, None, None, 1, "mismatch"),
        (4, 0, Decimal("2.02"), None, "mismatch"),
    ]


def test_dialect_reconciliation_compares_normalized_values(spark, make_store):
    equivalent_fields = {
        "displayFinancialStatus": "PAID",
        "totalPriceSet": {"shopMoney": {"amount": "1e1"}},
        "createdAt": "2024-03-01T01:00:00+01:00",
    }
    store_dir = make_store(
        bulk_orders=texts(
            1, exported(1), exported(1, **equivalent_fields), exported(2), exported(3)
        ),
        paged_orders=[
            order(1, financial_status="paid", total_price="10.00"),
            order(2, total_tax="0", customer={"id": 5}),
            order(4),
            order(5, batch_id=2),
        ],
    )
    assert collect_sorted_rows(dialect_reconciliation(spark, store_dir)) == [
        (1, "1", "match", ()),
        (1, "2", "differs", ("customer_id", "total_tax")),
        (1, "3", "bulk_only", ()),
        (1, "4", "paged_only", ()),
    ]


def test_catalog_changes_skip_malformed_and_empty_snapshots(spark, make_store):
    def make_discount(discount_id: str, **fields) -> dict:
        return {
            "id": discount_id,
            "discount": {"title": "Sale", "startsAt": MARCH_TIMESTAMP, **fields},
        }

    unchanged = make_discount(
        "same", startsAt="2024-03-01T01:00:00+01:00", updatedAt=MARCH_TIMESTAMP
    )
    changed = make_discount("edited", title="SALE", usageLimit=0)
    snapshots = [
        *texts(1, make_discount("same"), make_discount("edited"), make_discount("old")),
        # Deliberately truncated to simulate an interrupted transfer.
        *texts(2, make_discount("same"), '{"id":'),
        *texts(3, ""),
        *texts(4, unchanged, make_discount("edited"), changed, make_discount("new")),
    ]
    assert collect_sorted_rows(
        discount_catalog_changes(spark, make_store(bulk_discounts=snapshots))
    ) == [
        (4, "edited", 1, "changed", ("title", "usage_limit")),
        (4, "new", 1, "added", ()),
        (4, "old", 1, "removed", ()),
    ]


def test_tied_customers_get_equal_rfm_scores(spark, make_store):
    def make_order(
        order_id: int, customer_id: int | None, day: int, total: str, **fields
    ) -> dict:
        fields |= {
            "created_at": f"2024-03-0{day}T00:00:00Z",
            "current_total_price": total,
        }
        return order(order_id, customer={"id": customer_id}, **fields)

    orders = [
        make_order(1, 1, 1, "0.005"),
        make_order(2, 1, 2, "0.005"),
        make_order(3, 2, 2, "0.02"),
    ]
    orders += [
        make_order(4, 3, 3, "n/a"),
        make_order(5, 3, 9, "50", test=True),
        make_order(6, None, 9, "50"),
    ]
    assert collect_sorted_rows(
        customer_rfm_scores(spark, make_store(paged_orders=orders))
    ) == [
        (1, at("2024-03-02"), 2, Decimal("0.02"), 1, 4, 2),
        (2, at("2024-03-02"), 1, Decimal("0.02"), 1, 1, 2),
        (3, at("2024-03-03"), 1, 0, 4, 1, 1),
    ]


def test_refunds_map_to_product_of_first_matching_line_item(spark, make_store):
    sold_lines = [(1, 10, 4), (1, 20, 2), (2, 10, 1), (3, 30, None)]
    refund_lines = [
        {"line_item": {"id": 0}, "line_item_id": 1, "quantity": 1, "subtotal": "1.005"},
        {"line_item": {"id": 2}, "line_item_id": 3, "quantity": 1, "subtotal": "1.005"},
        {"line_item_id": 9, "quantity": 5},
    ]
    record = order(
        1,
        line_items=[
            dict(zip(("id", "product_id", "quantity"), line)) for line in sold_lines
        ],
        refunds=[{"refund_line_items": [line]} for line in refund_lines],
    )
    assert collect_sorted_rows(
        product_refund_rates(spark, make_store(paged_orders=[record, record]))
    ) == [
        (10, 5, 2, Decimal("2.02"), 0.4),
        (20, 2, 0, 0, 0),
        (30, 0, 0, 0, None),
    ]


def test_days_of_cover_uses_exact_four_week_sales_window(spark, make_store):
    timestamps = (
        "03-01T00:00:00",
        "03-01T00:00:01",
        "03-29T00:00:00",
        "03-29T00:00:01",
    )
    line_items = [{"variant_id": 1, "quantity": 2}, {"variant_id": 2, "quantity": 1}]
    inventory = [(1, 99), (1, 10), (2, -3), (3, 5), (4, None)]
    product = {
        "id": 7,
        "variants": [
            {"id": variant_id, "inventory_quantity": quantity}
            for variant_id, quantity in inventory
        ],
    }
    store_dir = make_store(
        load_runs=[run(1, "incremental", "2024-03-29")],
        product_pages=texts(1, {"products": [product]}),
        paged_orders=[
            order(order_id, created_at=f"2024-{timestamp}Z", line_items=line_items)
            for order_id, timestamp in enumerate(timestamps)
        ],
    )
    assert collect_sorted_rows(
        inventory_days_of_cover(spark, store_dir).drop("product_id", "sku")
    ) == [
        (1, 10, 4, 70),
        (2, -3, 2, 0),
        (3, 5, 0, None),
        (4, None, 0, None),
    ]


def test_grouped_children_preserve_arrival_order_and_duplicates(spark, make_store):
    children = [
        {"__parentId": "A", "id": child_id} for child_id in ("z", None, "b", "z")
    ]
    roots = [
        {"id": "A", "number": None},
        {"id": "A", "number": 1},
        {"id": "B"},
        exported(1),
    ]
    lines = texts(1, *children, *roots, {"__parentId": "B"}) + texts(2, children[0])
    assert collect_sorted_rows(
        bulk_children_grouped(spark, make_store(bulk_orders=lines))
    ) == [
        (1, "A", 4, ("z", "b", "z"), 2),
        (1, "B", 1, (), 0),
        (2, "A", 1, ("z",), 0),
    ]


def test_shipping_and_tax_are_allocated_to_the_cent(spark, make_store):
    def make_order(
        order_id: int, prices: dict, shipping: str, tax: str | None, **fields
    ) -> dict:
        line_items = [
            {"id": item_id, "quantity": 1, "price": price}
            for item_id, price in prices.items()
        ]
        fields |= {"total_shipping_price_set": {"shop_money": {"amount": shipping}}}
        return order(order_id, line_items=line_items, total_tax=tax, **fields)

    refund_lines = [
        {"id": n, "line_item_id": 9, "quantity": 1, "subtotal": "0.505"} for n in (1, 2)
    ]
    prices = {9: "1", 10: "1", 11: "1", 12: "-5"}
    orders = [
        make_order(
            1, prices, "1", "-0.05", refunds=[{"refund_line_items": refund_lines}]
        ),
        make_order(2, {1: "0", 2: None}, "0.03", None),
    ]
    facts_df = sales_fact_table(
        spark, make_store(load_runs=DAILY_RUN, paged_orders=orders)
    )
    assert collect_sorted_rows(
        facts_df, "order_id", "line_item_id", "shipping", "tax", "refunded"
    ) == [
        ("1", "10", *money("0.34", "-0.02", "0")),
        ("1", "11", *money("0.33", "-0.02", "0")),
        ("1", "12", 0, 0, 0),
        ("1", "9", *money("0.33", "-0.01", "1.02")),
        ("2", "1", *money("0.02", "0", "0")),
        ("2", "2", *money("0.01", "0", "0")),
    ]


def test_backlog_uses_order_version_as_of_each_run(spark, make_store):
    run_starts = ("02-29", "03-01", "03-03", "03-03T00:00:00.000001", "03-09", "03-10")
    versions = [
        ("01", None),
        ("03", "fulfilled"),
        ("03", "partial"),
        ("10", "fulfilled"),
    ]
    store_dir = make_store(
        load_runs=[
            run(batch_id, "incremental", f"2024-{start}")
            for batch_id, start in enumerate(run_starts)
        ],
        paged_orders=[
            order(1, updated_at=f"2024-03-{day}T00:00:00Z", fulfillment_status=status)
            for day, status in versions
        ],
    )
    assert collect_sorted_rows(
        open_orders_backlog(spark, store_dir).drop("open_value", "oldest_created_at")
    ) == [
        (0, 0, 0, 0, 0),
        (1, 1, 0, 0, 0),
        (2, 1, 1, 0, 0),
        (3, 1, 1, 1, 0),
        (4, 1, 1, 1, 1),
        (5, 0, 0, 0, 0),
    ]
