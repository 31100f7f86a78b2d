"""Schemas for all feeds. Fields that are not declared here are dropped.

JSON numbers may arrive quoted or unquoted, so they are declared as strings, like timestamps, and
cast later by `cartload.functions.values`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

_DELIVERY_COLUMNS = "seq BIGINT, batch_id BIGINT"

_ADDRESS_FIELDS = """address1 STRING, city STRING, province STRING, province_code STRING, country STRING,
    country_code STRING, zip STRING"""

_ORDER_RECORD = f"""
    id BIGINT, name STRING, order_number BIGINT, confirmation_number STRING, created_at STRING,
    updated_at STRING, processed_at STRING, cancelled_at STRING, closed_at STRING,
    financial_status STRING, fulfillment_status STRING, cancel_reason STRING, currency STRING,
    presentment_currency STRING, current_total_price STRING, current_subtotal_price STRING,
    current_total_discounts STRING, current_total_tax STRING, total_price STRING,
    subtotal_price STRING, total_discounts STRING, total_tax STRING,
    total_shipping_price_set STRUCT<shop_money STRUCT<amount STRING>>, total_weight STRING,
    customer STRUCT<id BIGINT, email STRING>, contact_email STRING, customer_locale STRING,
    buyer_accepts_marketing BOOLEAN, source_name STRING, tags STRING, note STRING, test BOOLEAN,
    landing_site STRING, browser_ip STRING, payment_gateway_names ARRAY<STRING>,
    referring_site STRING, cart_token STRING,
    billing_address STRUCT<first_name STRING, last_name STRING, {_ADDRESS_FIELDS}, phone STRING>,
    shipping_address STRUCT<
        first_name STRING, last_name STRING, {_ADDRESS_FIELDS}, latitude STRING, longitude STRING>,
    line_items ARRAY<STRUCT<
        id BIGINT, product_id BIGINT, variant_id BIGINT, sku STRING, title STRING,
        variant_title STRING, name STRING, vendor STRING, quantity BIGINT, price STRING,
        total_discount STRING, gift_card BOOLEAN, taxable BOOLEAN, requires_shipping BOOLEAN,
        fulfillment_status STRING>>,
    discount_applications ARRAY<STRUCT<
        type STRING, code STRING, title STRING, value STRING, value_type STRING,
        allocation_method STRING, target_type STRING, target_selection STRING>>,
    refunds ARRAY<STRUCT<
        id BIGINT, created_at STRING, note STRING,
        refund_line_items ARRAY<STRUCT<
            id BIGINT, line_item_id BIGINT,
            line_item STRUCT<id BIGINT, product_id BIGINT, variant_id BIGINT, sku STRING>,
            quantity BIGINT, restock_type STRING, subtotal STRING, total_tax STRING>>>>"""

_CUSTOMER_RECORD = f"""
    id BIGINT, email STRING, phone STRING, first_name STRING, last_name STRING, created_at STRING,
    updated_at STRING, state STRING, verified_email BOOLEAN, tax_exempt BOOLEAN,
    accepts_marketing BOOLEAN, email_marketing_consent STRUCT<state STRING>,
    sms_marketing_consent STRUCT<state STRING>, tags STRING, currency STRING, note STRING,
    default_address STRUCT<{_ADDRESS_FIELDS}>"""

FEED_SCHEMAS = {
    "load_runs": "batch_id BIGINT, run_mode STRING, as_of TIMESTAMP",
    "paged_orders": f"{_DELIVERY_COLUMNS}, {_ORDER_RECORD}",
    "paged_customers": f"{_DELIVERY_COLUMNS}, {_CUSTOMER_RECORD}",
    "product_pages": f"{_DELIVERY_COLUMNS}, body STRING",
    "order_transactions": f"{_DELIVERY_COLUMNS}, request_order_id BIGINT, body STRING",
    "bulk_orders": f"{_DELIVERY_COLUMNS}, line STRING",
    "bulk_refunds": f"{_DELIVERY_COLUMNS}, line STRING",
    "bulk_discounts": f"{_DELIVERY_COLUMNS}, line STRING",
    "bulk_attributes": f"{_DELIVERY_COLUMNS}, line STRING",
}

# Tables for runs that are stored only as raw source files.
RAW_SCHEMAS = {
    "raw_runs": FEED_SCHEMAS["load_runs"],
    "raw_files": "file_id BIGINT, batch_id BIGINT, feed STRING, file_name STRING, content STRING",
}

# Feeds that are stored already parsed, mapped to (array key in each page, record schema).
PAGED_FEEDS = {
    "paged_orders": ("orders", _ORDER_RECORD),
    "paged_customers": ("customers", _CUSTOMER_RECORD),
}

_PRICE_SET = "STRUCT<shopMoney STRUCT<amount STRING>>"

_BULK_ADDRESS = """firstName STRING, lastName STRING, address1 STRING, city STRING,
    province STRING, provinceCode STRING, country STRING, countryCode STRING, zip STRING"""

_BULK_ORDER = f"""
    number STRING, confirmationNumber STRING, createdAt STRING, updatedAt STRING,
    processedAt STRING, cancelledAt STRING, closedAt STRING, displayFinancialStatus STRING,
    displayFulfillmentStatus STRING, cancelReason STRING, currencyCode STRING,
    presentmentCurrencyCode STRING, currentTotalPriceSet {_PRICE_SET},
    currentSubtotalPriceSet {_PRICE_SET}, currentTotalDiscountsSet {_PRICE_SET},
    currentTotalTaxSet {_PRICE_SET}, totalPriceSet {_PRICE_SET}, subtotalPriceSet {_PRICE_SET},
    totalDiscountsSet {_PRICE_SET}, totalTaxSet {_PRICE_SET}, totalShippingPriceSet {_PRICE_SET},
    totalWeight STRING, customer STRUCT<id STRING, email STRING>, email STRING,
    customerLocale STRING, customerAcceptsMarketing BOOLEAN, sourceName STRING,
    tags ARRAY<STRING>, note STRING, test BOOLEAN, registeredSourceUrl STRING, clientIp STRING,
    paymentGatewayNames ARRAY<STRING>, billingAddress STRUCT<{_BULK_ADDRESS}, phone STRING>,
    shippingAddress STRUCT<{_BULK_ADDRESS}, latitude STRING, longitude STRING>"""

_BULK_LINE_ITEM = f"""
    product STRUCT<id STRING>, variant STRUCT<id STRING, sku STRING>, variantTitle STRING,
    vendor STRING, quantity STRING, originalUnitPriceSet {_PRICE_SET},
    totalDiscountSet {_PRICE_SET}, isGiftCard BOOLEAN, taxable BOOLEAN, requiresShipping BOOLEAN"""

_BULK_APPLIED_DISCOUNT = """
    __typename STRING, allocationMethod STRING, targetSelection STRING, targetType STRING,
    value STRUCT<percentage STRING, amount STRING>, code STRING"""

_BULK_REFUND = f"""
    __parentId STRING, id STRING, name STRING, createdAt STRING, note STRING,
    lineItem STRUCT<id STRING>, quantity STRING, restockType STRING, subtotalSet {_PRICE_SET},
    totalTaxSet {_PRICE_SET}"""

_BULK_DISCOUNT = """
    __parentId STRING, id STRING, code STRING, asyncUsageCount STRING,
    discount STRUCT<
        __typename STRING, title STRING, status STRING, startsAt STRING, endsAt STRING,
        createdAt STRING, updatedAt STRING, usageLimit STRING, appliesOncePerCustomer BOOLEAN,
        codes STRUCT<edges ARRAY<STRUCT<node STRUCT<code STRING, asyncUsageCount STRING>>>>,
        customerSelection STRUCT<__typename STRING, allCustomers BOOLEAN>,
        minimumRequirement STRUCT<
            greaterThanOrEqualToSubtotal STRUCT<amount STRING>,
            greaterThanOrEqualToQuantity STRING>,
        customerGets STRUCT<value STRUCT<percentage STRING, amount STRUCT<amount STRING>>>,
        combinesWith STRUCT<
            orderDiscounts BOOLEAN, productDiscounts BOOLEAN, shippingDiscounts BOOLEAN>>"""

_BULK_ATTRIBUTES = """
    __parentId STRING, id STRING, name STRING, createdAt STRING, updatedAt STRING,
    customAttributes ARRAY<STRUCT<key STRING, value STRING>>"""

_PRODUCT = """
    id STRING, title STRING, handle STRING, product_type STRING, vendor STRING, status STRING,
    tags STRING, created_at STRING, updated_at STRING, published_at STRING, body_html STRING,
    variants ARRAY<STRUCT<
        id STRING, title STRING, option1 STRING, option2 STRING, option3 STRING, sku STRING,
        price STRING, compare_at_price STRING, weight STRING, weight_unit STRING,
        inventory_quantity STRING, inventory_management STRING, inventory_policy STRING,
        fulfillment_service STRING, taxable BOOLEAN, barcode STRING, requires_shipping BOOLEAN,
        created_at STRING, updated_at STRING>>"""

_TRANSACTION = """
    id STRING, order_id STRING, parent_id STRING, kind STRING, gateway STRING, status STRING,
    amount STRING, currency STRING,
    payment_details STRUCT<
        credit_card_company STRING, credit_card_number STRING, payment_method_name STRING>,
    created_at STRING, processed_at STRING, error_code STRING"""

# Malformed order and customer pages that were quarantined when their runs were salvaged.
MALFORMED_PAGES_SCHEMA = (
    "feed STRING, file_name STRING, content STRING, batch_id BIGINT"
)


@dataclass(frozen=True)
class TextFeed:
    """Specification of a feed whose rows hold raw JSON text.

    `key_flags` maps boolean column names to the JSON keys whose presence they indicate. `array` is
    the key holding a response's records; it is None for bulk feeds, where each line is one record.
    Lines have no type field, so `kinds` classifies them by mutually exclusive conditions on their
    parsed columns.
    """

    column: str
    schema: str
    key_flags: Mapping[str, str] = field(default_factory=dict)
    array: str | None = None
    kinds: Mapping[str, str] = field(default_factory=dict)


TEXT_FEEDS = {
    "bulk_orders": TextFeed(
        "line",
        f"""__parentId STRING, id STRING, name STRING, title STRING,
            {_BULK_ORDER}, {_BULK_LINE_ITEM}, {_BULK_APPLIED_DISCOUNT}""",
        {
            "has_parent": "__parentId",
            "has_number": "number",
            "has_quantity": "quantity",
            "has_title": "title",
            "has_allocation": "allocationMethod",
            "has_percentage": "value.percentage",
        },
        kinds={
            "order": "has_number AND NOT has_parent",
            "line_item": "has_parent AND has_quantity AND has_title",
            "discount": "has_parent AND has_allocation AND NOT (has_quantity AND has_title)",
        },
    ),
    "bulk_refunds": TextFeed(
        "line",
        _BULK_REFUND,
        {"has_parent": "__parentId"},
        kinds={
            "order": "__parentId IS NULL AND id IS NOT NULL",
            "child": "has_parent AND __parentId IS NOT NULL",
        },
    ),
    "bulk_discounts": TextFeed(
        "line",
        _BULK_DISCOUNT,
        {
            "has_parent": "__parentId",
            "has_percentage": "discount.customerGets.value.percentage",
            "has_amount": "discount.customerGets.value.amount",
        },
        kinds={
            "definition": "well_formed AND NOT has_parent",
            "code": "has_parent AND __parentId IS NOT NULL",
        },
    ),
    "bulk_attributes": TextFeed(
        "line", _BULK_ATTRIBUTES, {"has_parent": "__parentId", "has_name": "name"}
    ),
    "product_pages": TextFeed(
        "body", f"products ARRAY<STRUCT<{_PRODUCT}>>", array="products"
    ),
    "order_transactions": TextFeed(
        "body", f"transactions ARRAY<STRUCT<{_TRANSACTION}>>", array="transactions"
    ),
}
