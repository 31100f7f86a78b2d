"""Tests for sales, marketing and payment reports, using synthetic data and hand-computed results."""

from datetime import date

import pytest

from cartload.reports.customers import (
    customer_identity_clusters,
    customer_lifetime_value,
)
from cartload.reports.discounts import discount_code_performance, discount_rules_decode
from cartload.reports.marketing import (
    attributed_revenue,
    experiment_order_values,
    landing_page_campaigns,
)
from cartload.reports.payments import gateway_failure_rates, transaction_chain_roots
from cartload.reports.products import (
    frequent_bundles,
    list_price_at_order_time,
    products_bought_together,
)
from cartload.reports.sales import order_tag_sales, sales_by_geography
from tests.records import (
    DAILY_RUN,
    MARCH_TIMESTAMP,
    make_attribute_line,
    exported,
    money,
    order,
)
from tests.support import at, collect_sorted_rows, texts

FEBRUARY_TIMESTAMP = "2024-02-01T00:00:00Z"


def baskets(*product_ids: list) -> list[dict]:
    return [
        order(order_id, line_items=[{"product_id": product} for product in products])
        for order_id, products in enumerate(product_ids, 1)
    ]


def test_geography_rollup_levels_sum_to_grand_total(spark, make_store):
    lyon = {"country_code": "FR", "city": "Lyon"}
    customer = {"id": 7}
    orders = [
        order(1, shipping_address=lyon, customer=customer, total_price="1.005"),
        order(
            2,
            shipping_address={**lyon, "city": "lyon"},
            customer=customer,
            total_price="1.005",
        ),
        order(3, total_price="n/a"),
        order(4, shipping_address=lyon, total_price="9", test=True),
    ]
    assert collect_sorted_rows(
        sales_by_geography(spark, make_store(paged_orders=orders))
    ) == [
        ("city", None, None, None, 1, 0, *money("0")),
        ("city", "FR", None, "Lyon", 1, 1, *money("1.01")),
        ("city", "FR", None, "lyon", 1, 1, *money("1.01")),
        ("country", None, None, None, 1, 0, *money("0")),
        ("country", "FR", None, None, 2, 1, *money("2.02")),
        ("province", None, None, None, 1, 0, *money("0")),
        ("province", "FR", None, None, 2, 1, *money("2.02")),
        ("total", None, None, None, 3, 1, *money("2.02")),
    ]


def test_only_paged_order_tags_are_split_on_commas(spark, make_store):
    price = {"shopMoney": {"amount": "2"}}
    store_dir = make_store(
        load_runs=DAILY_RUN,
        paged_orders=[
            order(1, tags=" ÉTÉ,été,,gift", total_price="1.005"),
            order(2, tags='["gift"]', total_price="n/a"),
            order(3, tags="gift", total_price="9", cancelled_at=MARCH_TIMESTAMP),
        ],
        bulk_orders=texts(
            1, exported(4, tags=["Été ", "a,b", None, ""], totalPriceSet=price)
        ),
    )
    assert collect_sorted_rows(order_tag_sales(spark, store_dir)) == [
        ('["gift"]', 1, *money("0")),
        ("a,b", 1, *money("2")),
        ("gift", 1, *money("1.01")),
        ("été", 2, *money("3.01")),
    ]


def test_list_price_effective_start_is_inclusive(spark, make_store):
    def make_product_page(price: str, updated_at: str) -> dict:
        variant = {"id": 5, "price": price, "updated_at": updated_at}
        return {"products": [{"id": 1, "variants": [variant]}]}

    line = {"variant_id": 5, "price": "7.995"}
    store_dir = make_store(
        product_pages=texts(
            1,
            make_product_page("12", MARCH_TIMESTAMP),
            make_product_page("10", FEBRUARY_TIMESTAMP),
        ),
        paged_orders=[
            order(1, line_items=[line], created_at="2024-01-31T23:59:59Z"),
            order(2, line_items=[line], created_at="2024-03-01T00:59:59+01:00"),
            order(
                3,
                line_items=[line, {**line, "variant_id": None}, {**line, "price": ""}],
            ),
            order(4, line_items=[line], created_at=None),
        ],
    )
    sale_price, february_price, march_price = money("8", "10", "12")
    assert collect_sorted_rows(list_price_at_order_time(spark, store_dir)) == [
        (1, 1, 5, sale_price, None, None, None),
        (2, 1, 5, sale_price, february_price, at("2024-02-01"), *money("2")),
        (3, 1, 5, sale_price, march_price, at("2024-03-01"), *money("4")),
        (3, 2, None, sale_price, None, None, None),
        (3, 3, 5, None, march_price, at("2024-03-01"), None),
        (4, 1, 5, sale_price, None, None, None),
    ]


def test_lift_counts_baskets_not_line_items(spark, make_store):
    store_dir = make_store(
        paged_orders=baskets([1, 2, 2], [2, 1], [1, 3], [1], [4], [None], [])
    )
    assert collect_sorted_rows(products_bought_together(spark, store_dir)) == [
        (1, 2, 2, 0.5, 1.0, 1.25)
    ]


def test_frequent_bundles_require_min_support_of_five_baskets(spark, make_store):
    store_dir = make_store(
        paged_orders=baskets(*[[4, 3, 2, 1, 4]] * 4, [1, 2, 3], [1, 2])
    )
    assert collect_sorted_rows(frequent_bundles(spark, store_dir)) == [
        ((1, 2), 2, 6),
        ((1, 2, 3), 3, 5),
        ((1, 3), 2, 5),
        ((2, 3), 2, 5),
    ]


def test_lifetime_value_includes_customers_without_orders_or_customer_records(
    spark, make_store
):
    consent = {"email_marketing_consent": {"state": "subscribed"}}
    store_dir = make_store(
        paged_customers=[
            {"id": 1, "updated_at": MARCH_TIMESTAMP, "email": "tie@example.com"},
            {
                "id": 1,
                "updated_at": MARCH_TIMESTAMP,
                "email": "A@example.com",
                **consent,
            },
            {"id": 1, "updated_at": FEBRUARY_TIMESTAMP, "email": "late@example.com"},
            {"id": 2},
        ],
        paged_orders=[
            order(1, customer={"id": 1}, total_price="5.005", current_total_price="1"),
            order(
                2,
                customer={"id": 1},
                total_price="5.005",
                created_at=FEBRUARY_TIMESTAMP,
            ),
            order(3, customer={"id": 3}, total_price="n/a", created_at="soon"),
            order(4, total_price="9"),
        ],
    )
    order_time_range = at("2024-02-01"), at("2024-03-01")
    assert collect_sorted_rows(customer_lifetime_value(spark, store_dir)) == [
        (1, "A@example.com", "subscribed", 2, *order_time_range, *money("10.02", "1")),
        (2, None, None, 0, None, None, *money("0", "0")),
        (3, None, None, 1, None, None, *money("0", "0")),
    ]


def test_identity_clusters_link_transitively_on_same_type_identifiers(
    spark, make_store
):
    store_dir = make_store(
        paged_customers=[
            {"id": 1, "email": " A@example.com"},
            {"id": 1, "email": "new@example.com"},
            {"id": 2, "email": "a@example.com", "phone": "555-0100"},
            {"id": 3, "phone": "(555) 0100"},
            {"id": 4},
            {"id": 5, "email": "5550100", "phone": "none"},
            {"id": 6, "email": "", "phone": "none"},
        ],
        paged_orders=[order(n, customer={"id": n}) for n in (3, 4, 6)],
        bulk_attributes=texts(
            1,
            *(
                make_attribute_line(n, visitor_id=visitor)
                for n, visitor in [(3, "v"), (4, "v"), (6, "V")]
            ),
        ),
    )
    assert collect_sorted_rows(customer_identity_clusters(spark, store_dir)) == [
        *((customer_id, 1, 4) for customer_id in (1, 2, 3, 4)),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_order_is_fully_attributed_once_per_distinct_discount_code(spark, make_store):
    def make_discount(discount_id: str, code: str, status: str) -> dict:
        rule = {"codes": {"edges": [{"node": {"code": code}}]}, "status": status}
        return {"id": discount_id, "discount": rule}

    def make_discounted_order(order_id: int, total: str, *codes: str | None) -> dict:
        amounts = {"total_price": total, "total_discounts": "0.125"}
        applications = [{"code": code} for code in codes]
        return order(
            order_id, customer={"id": 7}, discount_applications=applications, **amounts
        )

    catalog = [
        ("A", "spring", "EXPIRED"),
        ("B", "Spring", "ACTIVE"),
        ("C", "idle", "ACTIVE"),
    ]
    store_dir = make_store(
        bulk_discounts=texts(1, *(make_discount(*entry) for entry in catalog)),
        paged_orders=[
            make_discounted_order(1, "10", " spring", "SPRING", "other"),
            make_discounted_order(2, "", "spring", " ", None),
        ],
    )
    assert collect_sorted_rows(discount_code_performance(spark, store_dir)) == [
        ("IDLE", "C", "ACTIVE", 0, 0, *money("0", "0")),
        ("OTHER", None, None, 1, 1, *money("10", "0.13")),
        ("SPRING", "B", "ACTIVE", 2, 1, *money("10", "0.26")),
    ]


def test_discount_percentage_key_takes_precedence_even_when_null(spark, make_store):
    rules = {
        "A": {
            "__typename": "DiscountCodeBxgy",
            "customerGets": {"value": {"percentage": None, "amount": {"amount": "3"}}},
            "customerSelection": {"allCustomers": True, "__typename": "Everyone"},
        },
        "B": {
            "__typename": "DiscountCodeFreeShipping",
            "customerSelection": {"allCustomers": False, "__typename": "Segments"},
            "minimumRequirement": {"greaterThanOrEqualToQuantity": "2"},
        },
        "C": {
            "__typename": "freeshipping",
            "customerGets": {"value": {"amount": {"amount": "1e1"}}},
            "minimumRequirement": {"greaterThanOrEqualToSubtotal": {"amount": 20}},
        },
        "D": None,
    }
    lines = [
        {"id": discount_id, "discount": rule} for discount_id, rule in rules.items()
    ]
    store_dir = make_store(
        bulk_discounts=texts(1, *lines, {"id": "E", "__parentId": None})
    )
    decoded_df = discount_rules_decode(spark, store_dir).drop(
        "batch_id", "discount_type"
    )
    assert collect_sorted_rows(decoded_df) == [
        ("A", "percentage", None, "line_item", "across", "all", None, None),
        ("B", "free_shipping", None, "shipping_line", "each", "Segments", None, 2),
        ("C", "fixed_amount", 10.0, "line_item", "each", "specific", 20.0, None),
        ("D", None, None, "line_item", "each", "specific", None, None),
    ]


def test_both_attribution_models_credit_every_sale(spark, make_store):
    store_dir = make_store(
        paged_orders=[order(n, total_price="1.005") for n in (1, 2, 3)],
        bulk_attributes=texts(
            1,
            make_attribute_line(1, ft_source="corrected later"),
            make_attribute_line(
                1, ft_source=" Mail", ft_medium=" ", lt_source="ads", lt_campaign="May"
            ),
            make_attribute_line(2, ctx='{"ft": {"source": "mail"}}'),
            make_attribute_line(9, ft_source="no sale"),
        ),
    )
    assert collect_sorted_rows(attributed_revenue(spark, store_dir)) == [
        ("first_touch", None, None, None, 1, *money("1.01")),
        ("first_touch", "mail", None, None, 2, *money("2.02")),
        ("last_touch", None, None, None, 2, *money("2.02")),
        ("last_touch", "ads", None, "may", 1, *money("1.01")),
    ]


def test_experiment_statistics_ignore_unparseable_order_values(spark, make_store):
    sales = [
        *(("a", "v", total) for total in ("1", "2", "4", "9")),
        ("a", "", "n/a"),
        ("A", "v", "5"),
        ("b", None, None),
        ("", "v", "5"),
    ]
    attribute_lines = (
        make_attribute_line(
            n, edge_delivery_experiment_id=experiment, edge_delivery_visitor_id=visitor
        )
        for n, (experiment, visitor, _) in enumerate(sales, 1)
    )
    store_dir = make_store(
        paged_orders=[
            order(n, total_price=total) for n, (*_, total) in enumerate(sales, 1)
        ],
        bulk_attributes=texts(1, *attribute_lines),
    )
    assert collect_sorted_rows(experiment_order_values(spark, store_dir)) == [
        ("A", 1, 1, 5.0, 5.0, None),
        ("a", 5, 1, 4.0, 3.0, pytest.approx((38 / 3) ** 0.5)),
        ("b", 1, 0, None, None, None),
    ]


def test_campaign_parameters_are_url_decoded_unless_escape_is_invalid(
    spark, make_store
):
    urls = [
        "/a?utm_source=+Caf%C3%A9&utm_source=second&utm_campaign=x=1%2B1",
        "/b?UTM_SOURCE=loud&x_utm_source=other&utm_campaign=50%+Off",
        "/c#?utm_source=hidden",
        "/c?utm_source=&utm_source=second",
        "/d?utm_source=%FF",
        "",
        None,
    ]
    orders = [
        order(n, landing_site=url, total_price="0.005") for n, url in enumerate(urls, 1)
    ]
    assert collect_sorted_rows(
        landing_page_campaigns(spark, make_store(paged_orders=orders))
    ) == [
        ("/a", "café", "x=1+1", 1, *money("0.01")),
        ("/b", None, "50%+off", 1, *money("0.01")),
        ("/c", None, None, 2, *money("0.02")),
        ("/d", "%ff", None, 1, *money("0.01")),
    ]


def test_failure_rates_use_latest_status_per_attempt(spark, make_store):
    def make_attempt(
        transaction_id: int, status: str, error_code: str | None = None, **overrides
    ) -> dict:
        defaults = {"kind": "sale", "gateway": "g", "created_at": MARCH_TIMESTAMP}
        return {
            "id": transaction_id,
            "status": status,
            "error_code": error_code,
            **defaults,
            **overrides,
        }

    attempts = [
        make_attempt(1, "failure", "a"),
        make_attempt(1, "success", "a"),
        make_attempt(2, "failure", "a"),
        make_attempt(3, "error", "B", kind="authorization"),
        make_attempt(4, "pending"),
        make_attempt(5, "failure", "a", kind="capture"),
        make_attempt(6, "failure", created_at="2024-03-01T00:59:59+01:00"),
    ]
    store_dir = make_store(
        order_transactions=texts(1, {"transactions": attempts}, request_order_id=1)
    )
    assert collect_sorted_rows(gateway_failure_rates(spark, store_dir)) == [
        (date(2024, 2, 1), "g", None, 1, 1, 1.0, None),
        (date(2024, 3, 1), "g", None, 4, 2, 0.5, "B"),
    ]


def test_transaction_chains_resolve_to_root_missing_parent_or_cycle(spark, make_store):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6}
    transactions = [
        {"id": n, "parent_id": parent, "kind": f"kind {n}"}
        for n, parent in parents.items()
    ]
    store_dir = make_store(
        order_transactions=texts(1, {"transactions": transactions}, request_order_id=1)
    )
    assert collect_sorted_rows(transaction_chain_roots(spark, store_dir)) == [
        (1, 1, "kind 1", 0, "complete"),
        (2, 1, "kind 1", 1, "complete"),
        (3, 1, "kind 1", 2, "complete"),
        (4, 4, "kind 4", 0, "parent_missing"),
        (5, 4, "kind 4", 1, "parent_missing"),
        (6, None, None, None, "cycle"),
        (7, None, None, None, "cycle"),
    ]
