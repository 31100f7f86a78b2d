"""Generate a small store dataset with frequent edge cases and data quality problems.

All people, addresses and cards are synthetic, and some payloads are deliberately malformed. Values
have low cardinality, so that IDs collide, versions tie and timestamps fall on window boundaries.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import run, write_feeds

RUNS = [
    run(1, "backfill", "2024-02-27T06:00:00.500000"),
    run(2, "incremental", "2024-02-28T06:00:00.900000"),
    run(3, "incremental", "2024-02-29T06:00:00"),
    run(5, "backfill", "2024-03-01T06:00:00"),
    run(6, "incremental", "2024-03-04T06:00:00.100000"),
    run(7, "backfill", "2024-03-04T18:00:00"),
    run(8, "incremental", "2024-03-05T06:00:00"),
    run(9, "incremental", "2024-03-06T06:00:00"),
]

# Run 4 has data but no load_runs entry, and run 9 has an entry but no data.
DELIVERIES = (1, 2, 3, 4, 5, 6, 7, 8)
MALFORMED_RUNS_BY_FEED = {
    "bulk_orders": [7],
    "bulk_refunds": [5],
    "product_pages": [3],
    "order_transactions": [3, 6],
    "bulk_discounts": [8],
    "bulk_attributes": [2],
}

_ABSENT = object()
_AMOUNTS = (
    "12.50",
    "12.5",
    " 7 ",
    "0",
    "-3.335",
    "1e2",
    ".5",
    "19.995",
    "n/a",
    "",
    "1,299.00",
)
_CODES = ("SPRING", " spring ", "ÉTÉ", "été", "VIP", "OLD", "", " ")
_SOURCES = ("search", " Search", "mail", "vidéo", "VIDÉO", "start", "", " ")
_LINKS = (
    "/",
    "",
    "?utm_source=bare",
    "/a?utm_source=Caf%C3%A9+au+lait&utm_campaign=x=y#utm_source=fragment",
    "/a?xutm_source=no&utm_source&utm_source=second&utm_campaign=%20Pad%20",
    "/b#?utm_source=hidden",
    "/b?utm_source=100%+off&utm_campaign=%C3",
    "/b?utm_source=%-1&utm_campaign=what?&UTM_SOURCE=upper",
)


class _RandomDataGenerator(random.Random):
    def pick(self, *choices):
        """Return a random choice, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(choices)

    def some(self, factory, max_length: int):
        return self.pick(
            [self.pick(factory()) for _ in range(self.randint(0, max_length))]
        )

    def amount(self):
        return self.pick(*_AMOUNTS)

    def time(self, months: bool = False):
        timestamp = datetime(2024, 2, 26, 6, tzinfo=UTC) + timedelta(
            days=self.randint(0, 8) - months * self.choice((0, 0, 27, 31, 70, 100)),
            seconds=self.choice((0, 0, -1, 1, 600, 1200, 1801, 64_799, 64_800)),
        )
        tz = timezone(timedelta(minutes=self.choice((0, -480, 330))))
        text = timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")
        return self.pick(*[text] * 10, f" {text} ", "soon")

    def loose(self, number):
        """Return the number, sometimes as a string and occasionally as None."""
        return self.pick(number, number, str(number))

    def gid(self, resource_type: str, max_id: int):
        return self.pick(f"gid://shop/{resource_type}/{self.randint(1, max_id)}")

    def money(self):
        return self.pick(
            {"shopMoney": self.pick({"amount": self.pick(*_AMOUNTS, 8.25, 3)})}
        )

    def record(self, **fields) -> dict:
        """Build a JSON object, omitting `_ABSENT` fields and randomly dropping some others."""
        return {
            key: value
            for key, value in fields.items()
            if value is not _ABSENT and self.random() > 0.04
        }


def write_edge_case_store(folder: Path, seed: int = 1) -> str:
    rng = _RandomDataGenerator(seed)
    feed_specs = {
        "paged_orders": (_generate_order, 400),
        "paged_customers": (_generate_customer, 150),
        "product_pages": (_generate_product_page, 60),
        "order_transactions": (_generate_transactions_response, 400),
        "bulk_orders": (_generate_order_export_line, 700),
        "bulk_refunds": (_generate_refund_line, 400),
        "bulk_discounts": (_generate_discount_line, 160),
        "bulk_attributes": (_generate_attribute_line, 250),
    }
    feeds = {}
    for feed, (factory, count) in feed_specs.items():
        batch_ids = (
            (1, 4, 5, 7) if feed in ("bulk_orders", "bulk_refunds") else DELIVERIES
        )
        rows = [
            {
                "batch_id": rng.choice(batch_ids),
                **_generate_feed_row(rng, feed, factory),
            }
            for _ in range(count)
        ]
        for batch_id in MALFORMED_RUNS_BY_FEED.get(feed, ()):
            rows += [
                {"batch_id": batch_id, "request_order_id": 1, "text": text}
                for text in (
                    '{"id":"gid://shop/Order/1","name":"cut',
                    " ",
                    "[]",
                    "{}{}",
                    "null",
                )
            ]
        rows = [{**row, "seq": 3 * index} for index, row in enumerate(rows)]
        rows += rng.sample(rows, count // 10)
        feeds[feed] = rng.sample(rows, len(rows))
    return write_feeds(folder, load_runs=RUNS, **feeds)


def _generate_feed_row(dice: _RandomDataGenerator, feed: str, factory) -> dict:
    if feed.startswith("paged"):
        return factory(dice)
    is_multiline = not feed.startswith("bulk") and dice.random() < 0.2
    text = json.dumps(
        factory(dice), ensure_ascii=dice.random() < 0.5, indent=is_multiline or None
    )
    if dice.random() < 0.1:
        for key in ("number", "__parentId", "quantity", "percentage", "name"):
            text = text.replace(f'"{key}"', f'"{key[:-1]}\\u{ord(key[-1]):04x}"')
    return {
        "request_order_id": dice.randint(1, 60),
        "text": dice.choice([text] * 30 + [""]),
    }


def _address(dice: _RandomDataGenerator) -> dict | None:
    return dice.pick(
        {
            "address1": dice.pick(
                "12 Long Meadow Lane", "12  Long Meadow Ln", "7 Quay", ""
            ),
            "city": dice.pick("Aby", "aby", "Örn"),
            "province_code": dice.pick("N", "S"),
            "country_code": dice.pick("XA", "XB"),
            "zip": dice.pick("10001", "10002"),
            "latitude": dice.amount(),
        }
    )


def _generate_order(dice: _RandomDataGenerator) -> dict:
    def make_line_item() -> dict:
        return {
            "id": dice.pick(*range(5)),
            "product_id": dice.pick(*range(1, 5), *range(1, 14)),
            "variant_id": dice.pick(*range(1, 9)),
            "sku": dice.pick("TEA-1", "tea-1", "KIT-2", ""),
            "vendor": dice.pick("Acme", "acme ", "Bolt"),
            "quantity": dice.pick(1, 2, 5, 0, -1),
            "price": dice.amount(),
            "total_discount": dice.amount(),
        }

    def make_refund_line_item() -> dict:
        return {
            "id": dice.pick(1, 2),
            "line_item_id": dice.pick(*range(5)),
            "line_item": dice.pick(
                {"id": dice.pick(*range(5)), "sku": dice.pick("TEA-1")}
            ),
            "quantity": dice.pick(1, 2),
            "subtotal": dice.amount(),
        }

    def make_refund() -> dict:
        line_items = dice.some(make_refund_line_item, 2)
        return {
            "id": dice.pick(1, 2),
            "created_at": dice.time(),
            "refund_line_items": line_items,
        }

    amount_fields = ("total_price", "subtotal_price", "total_discounts", "total_tax")
    return {
        "id": dice.choice((1, dice.randint(1, 90), dice.randint(1, 90))),
        "name": dice.pick("#1", "#2"),
        "order_number": dice.pick(dice.randint(-5, 300), dice.randint(1, 10**12)),
        "created_at": dice.time(months=True),
        "updated_at": dice.time(),
        "cancelled_at": dice.pick(*[None] * 8, "never", dice.time()),
        "financial_status": dice.pick("paid", "pending"),
        "fulfillment_status": dice.pick("fulfilled"),
        **{
            prefix + field: dice.amount()
            for prefix in ("", "current_")
            for field in amount_fields
        },
        "total_shipping_price_set": dice.pick(
            {"shop_money": dice.pick({"amount": dice.amount()})}
        ),
        "total_weight": dice.pick("450", " 12 ", "heavy"),
        "customer": dice.pick({"id": dice.pick(*range(1, 36))}),
        "source_name": dice.pick("web", "Web"),
        "tags": dice.pick("", "VIP, vip ,Été", "gift,,été", '["not", "json"]'),
        "test": dice.pick(*[False] * 9, True),
        "landing_site": dice.pick(*_LINKS),
        "browser_ip": dice.pick("192.0.2.1", "192.0.2.1", "192.0.2.2", ""),
        "payment_gateway_names": dice.some(lambda: dice.choice(("card", 'é "pay"')), 2),
        "billing_address": _address(dice),
        "shipping_address": _address(dice),
        "line_items": dice.some(make_line_item, 8),
        "discount_applications": dice.some(
            lambda: {"code": dice.pick(*_CODES), "value": dice.amount()}, 3
        ),
        "refunds": dice.some(make_refund, dice.choice((0, 2))),
    }


def _generate_customer(dice: _RandomDataGenerator) -> dict:
    return {
        "id": dice.choice((1, dice.randint(1, 60), dice.randint(1, 60))),
        "email": dice.pick(
            f"a{dice.randint(1, 300)}@example.test", " A1@Example.test", "", " "
        ),
        "phone": dice.pick(*[None] * 12, "+1 (555) 0100", "15550100", "none"),
        "first_name": dice.pick("Zoë", "ZOË", "Zoe 😀"),
        "last_name": dice.pick("Quillfeather", "Quilfeather"),
        "updated_at": dice.time(),
        "email_marketing_consent": dice.pick(
            {"state": dice.pick("subscribed", "unsubscribed")}
        ),
        "sms_marketing_consent": dice.pick({"state": dice.pick("subscribed")}),
        "default_address": _address(dice),
    }


def _generate_product_page(dice: _RandomDataGenerator) -> dict:
    def make_variant() -> dict:
        return dice.record(
            id=dice.loose(dice.randint(1, 7)),
            product_id=999,
            sku=dice.pick("TEA-1", ""),
            price=dice.pick("12.50", 12.5, "12.504", "9", "n/a"),
            compare_at_price=dice.pick("20"),
            inventory_quantity=dice.loose(dice.randint(-2, 9)),
            updated_at=dice.time(months=True),
        )

    def make_product() -> dict:
        return dice.record(
            id=dice.loose(dice.randint(1, 11)),
            title=dice.pick("Green tea", "Iron pan"),
            product_type=dice.pick("Tea", " Tea ", "Kitchen", ""),
            body_html=dice.pick("<p>Line one\nline two</p>", ""),
            updated_at=dice.time(),
            variants=dice.some(make_variant, 3),
        )

    return dice.record(
        products=dice.choice([dice.some(make_product, 4)] * 9 + ["none"])
    )


def _generate_transactions_response(dice: _RandomDataGenerator) -> dict:
    def make_transaction() -> dict:
        txn_id = dice.randint(1, 150)
        card = {
            "credit_card_company": dice.pick("Vela"),
            "credit_card_number": "•••• 0000",
        }
        return dice.record(
            id=dice.loose(txn_id),
            order_id=dice.loose(dice.randint(1, 60)),
            parent_id=dice.loose(
                dice.choice([txn_id - 1] * 12 + [txn_id, txn_id + 1, 999])
            ),
            kind=dice.pick("sale", "authorization", "capture", "refund", "Sale"),
            gateway=dice.pick("card"),
            status=dice.pick("success", "success", "failure", "error", "pending"),
            amount=dice.pick(*_AMOUNTS, 8.25),
            payment_details=dice.pick(*[card] * 9, "withheld"),
            created_at=dice.time(),
            error_code=dice.pick("declined", "Expired", "étrange"),
        )

    return dice.record(transactions=dice.some(make_transaction, 4))


def _generate_order_export_line(dice: _RandomDataGenerator) -> dict:
    order_number = dice.choice((1, dice.randint(1, 30), dice.randint(85, 100)))
    gid = f"gid://shop/Order/{order_number}"
    parent_gid = dice.pick(*[gid] * 9, f"gid://shop/Draft/{order_number}")
    order = {
        "name": f"#{order_number}",
        "createdAt": f"2024-02-{order_number % 28 + 1:02d}T23:30:00-02:00",
        **dice.record(
            id=dice.pick(gid),
            __parentId=dice.choice([_ABSENT] * 15 + [None]),
            number=dice.loose(order_number),
            updatedAt=dice.time(),
            displayFinancialStatus=dice.pick("PAID", "PENDING"),
            totalPriceSet=dice.money(),
            totalTaxSet=dice.money(),
            totalWeight=dice.loose(450),
            customer=dice.pick({"id": dice.gid("Customer", 35)}, {"id": ""}, "guest"),
            tags=dice.some(lambda: dice.choice(("VIP", "a, b", " ÉTÉ", "")), 3),
            test=dice.pick(*[False] * 9, True),
            Note="another key than note",
            shippingAddress=dice.pick({"city": "Örn", "latitude": dice.loose(-12.25)}),
        ),
    }
    line_item = dice.record(
        __parentId=parent_gid,
        id=dice.gid("LineItem", 4),
        product=dice.pick({"id": dice.gid("Product", 9)}),
        variant=dice.pick(
            {"id": dice.gid("ProductVariant", 9), "sku": dice.pick("TEA-1")}
        ),
        title=dice.pick("Tea"),
        vendor=dice.pick("Acme"),
        quantity=dice.loose(dice.randint(1, 3)),
        originalUnitPriceSet=dice.money(),
        totalDiscountSet=dice.money(),
    )
    value_fields = {
        "percentage": dice.pick(10.0, 0),
        "amount": dice.pick("5.0", "", 0, "n/a"),
    }
    discount = dice.record(
        __parentId=parent_gid,
        allocationMethod=dice.pick("EACH"),
        title="Spring",
        code=dice.pick(*_CODES),
        value=dice.pick(
            dict(dice.sample(list(value_fields.items()), dice.randint(0, 2)))
        ),
    )
    unknown_child = {
        "__parentId": parent_gid,
        "origin": {"number": 1, "quantity": 1, "title": "nested"},
    }
    return dice.choice(
        [order] * 4
        + [line_item] * 4
        + [discount] * 2
        + [unknown_child, {**discount, **line_item}]
    )


def _generate_refund_line(dice: _RandomDataGenerator) -> dict:
    order = dice.record(
        id=dice.gid("Order", 3),
        name=dice.pick("#1", "#2"),
        __parentId=dice.pick(_ABSENT),
    )
    refund = dice.record(
        __parentId=dice.gid("Order", 4),
        id=dice.gid("Refund", 12),
        createdAt=dice.time(),
        note=dice.pick("damaged", "late"),
    )
    line_item = dice.record(
        __parentId=dice.gid("Refund", 14),
        id=dice.gid("RefundLineItem", 50),
        lineItem=dice.pick({"id": dice.gid("LineItem", 5)}),
        quantity=dice.loose(1),
        subtotalSet=dice.money(),
    )
    return dice.choice((order, refund, line_item))


def _generate_discount_line(dice: _RandomDataGenerator) -> dict:
    def make_code() -> dict:
        return {
            "code": dice.pick(*_CODES[:5], "UNUSED"),
            "asyncUsageCount": dice.loose(4),
        }

    discount_types = (
        "DiscountCodeBasic",
        "DiscountAutomaticFreeShipping",
        "DiscountCodeBxgy",
        "Other",
    )
    value_fields = {
        "percentage": dice.loose(0.1),
        "amount": dice.pick({"amount": dice.amount()}),
    }
    discount = dice.record(
        __typename=dice.pick(*discount_types),
        title=dice.pick("Offer"),
        status=dice.pick("ACTIVE"),
        startsAt=dice.time(months=True),
        endsAt=dice.time(),
        usageLimit=dice.loose(dice.choice((0, 3, 10))),
        appliesOncePerCustomer=dice.pick(True, True, False),
        codes=dice.pick(
            {"edges": dice.some(lambda: {"node": dice.pick(make_code())}, 2)}
        ),
        customerSelection=dice.pick(
            {"__typename": dice.pick("Some"), "allCustomers": False}, {}
        ),
        minimumRequirement=dice.record(
            greaterThanOrEqualToSubtotal={"amount": dice.pick("25.0", "19.5")},
            greaterThanOrEqualToQuantity=dice.loose(4),
        ),
        customerGets={
            "value": dict(dice.sample(list(value_fields.items()), dice.randint(0, 2)))
        },
    )
    definition = dice.record(id=dice.gid("Discount", 12), discount=dice.pick(discount))
    return dice.choice(
        (
            definition,
            definition,
            {"__parentId": dice.gid("Discount", 12), **make_code()},
        )
    )


def _generate_attribute_line(dice: _RandomDataGenerator) -> dict:
    def make_touchpoint() -> dict | None:
        fields = ("source", "medium", "campaign")
        return dice.pick({field: dice.pick(*_SOURCES) for field in fields})

    def make_visitor_id() -> str | None:
        return dice.pick(f"v{dice.randint(1, 150)}", "")

    analytics = {"cid": 1234567890.17, "sn": 0}
    context_json = json.dumps(
        dice.record(
            visitor_id=make_visitor_id(),
            ft=make_touchpoint(),
            lt=make_touchpoint(),
            ga=analytics,
        )
    )
    value_factories = {
        "ctx": lambda: dice.pick(*[context_json] * 5, context_json[:-9], "[]", "7", ""),
        "visitor_id": make_visitor_id,
        "edge_delivery_visitor_id": make_visitor_id,
        "edge_delivery_experiment_id": lambda: dice.pick("A", "a", "B", ""),
        **dict.fromkeys(
            (
                "ft_source",
                "lt_source",
                "lt_campaign",
                "FT_SOURCE",
                "_app_utm_id",
                "clé",
                "",
                None,
            ),
            lambda: dice.pick(*_SOURCES),
        ),
    }

    def make_attribute() -> dict:
        key = dice.choice(("ctx", "edge_delivery_experiment_id", *value_factories))
        return {"key": key, "value": value_factories[key]()}

    return dice.record(
        id=dice.gid(dice.choice(["Order"] * 9 + ["Draft"]), 95),
        __parentId=dice.choice([_ABSENT] * 15 + [None]),
        name=dice.pick("#1"),
        createdAt=dice.time(),
        updatedAt=dice.time(),
        customAttributes=dice.some(make_attribute, 12),
    )
