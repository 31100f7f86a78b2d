"""The ten warehouse tables: their columns, in order, and their types."""

from collections.abc import Collection
from functools import cache

from pyspark.sql.types import StructType

TABLE_COLUMNS = {
    "orders": """
        order_id STRING, order_name STRING, order_number BIGINT, confirmation_number STRING,
        created_at TIMESTAMP, updated_at TIMESTAMP, processed_at TIMESTAMP, cancelled_at TIMESTAMP,
        closed_at TIMESTAMP, financial_status STRING, fulfillment_status STRING,
        cancel_reason STRING, currency STRING, presentment_currency STRING,
        current_total_price DOUBLE, current_subtotal_price DOUBLE, current_total_discounts DOUBLE,
        current_total_tax DOUBLE, total_price DOUBLE, subtotal_price DOUBLE,
        total_discounts DOUBLE, total_tax DOUBLE, total_shipping_price DOUBLE, total_weight BIGINT,
        customer_id STRING, customer_email STRING, contact_email STRING, customer_locale STRING,
        customer_accepts_marketing BOOLEAN, source_name STRING, tags STRING, note STRING,
        test BOOLEAN, landing_site STRING, client_ip STRING, payment_gateway_names STRING,
        referring_site STRING, cart_token STRING, billing_first_name STRING,
        billing_last_name STRING, billing_address1 STRING, billing_city STRING,
        billing_province STRING, billing_province_code STRING, billing_country STRING,
        billing_country_code STRING, billing_zip STRING, billing_phone STRING,
        shipping_first_name STRING, shipping_last_name STRING, shipping_address1 STRING,
        shipping_city STRING, shipping_province STRING, shipping_province_code STRING,
        shipping_country STRING, shipping_country_code STRING, shipping_zip STRING,
        shipping_latitude DOUBLE, shipping_longitude DOUBLE""",
    "line_items": """
        line_item_id STRING, order_id STRING, order_name STRING, order_created_at TIMESTAMP,
        product_id STRING, variant_id STRING, sku STRING, title STRING, variant_title STRING,
        name STRING, vendor STRING, quantity BIGINT, price DOUBLE, total_discount DOUBLE,
        gift_card BOOLEAN, taxable BOOLEAN, requires_shipping BOOLEAN, fulfillment_status STRING""",
    "discounts": """
        order_id STRING, order_name STRING, order_created_at TIMESTAMP, discount_type STRING,
        code STRING, title STRING, value DOUBLE, value_type STRING, allocation_method STRING,
        target_type STRING, target_selection STRING""",
    "refunds": """
        refund_id STRING, order_id STRING, order_name STRING, created_at TIMESTAMP, note STRING,
        refund_line_item_id STRING, line_item_id STRING, product_id STRING, variant_id STRING,
        sku STRING, quantity BIGINT, restock_type STRING, subtotal DOUBLE, total_tax DOUBLE""",
    "customers": """
        customer_id STRING, email STRING, phone STRING, first_name STRING, last_name STRING,
        created_at TIMESTAMP, updated_at TIMESTAMP, state STRING, verified_email BOOLEAN,
        tax_exempt BOOLEAN, buyer_accepts_marketing BOOLEAN, email_marketing_state STRING,
        sms_marketing_state STRING, tags STRING, currency STRING, note STRING,
        default_address1 STRING, default_city STRING, default_province STRING,
        default_province_code STRING, default_country STRING, default_country_code STRING,
        default_zip STRING""",
    "products": """
        product_id STRING, title STRING, handle STRING, product_type STRING, vendor STRING,
        status STRING, tags STRING, created_at TIMESTAMP, updated_at TIMESTAMP,
        published_at TIMESTAMP, body_html STRING""",
    "variants": """
        variant_id STRING, product_id STRING, title STRING, option1 STRING, option2 STRING,
        option3 STRING, sku STRING, price DOUBLE, compare_at_price DOUBLE, weight DOUBLE,
        weight_unit STRING, inventory_quantity BIGINT, inventory_management STRING,
        inventory_policy STRING, fulfillment_service STRING, taxable BOOLEAN, barcode STRING,
        requires_shipping BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP""",
    "transactions": """
        transaction_id STRING, order_id STRING, order_name STRING, kind STRING, gateway STRING,
        status STRING, amount DOUBLE, currency STRING, card_brand STRING, card_last4 STRING,
        payment_method STRING, created_at TIMESTAMP, processed_at TIMESTAMP, error_code STRING,
        parent_id STRING""",
    "discount_catalog": """
        discount_id STRING, title STRING, code STRING, status STRING, discount_type STRING,
        value_type STRING, value DOUBLE, target_type STRING, allocation_method STRING,
        minimum_purchase_amount DOUBLE, minimum_quantity BIGINT, customer_selection STRING,
        applies_once_per_customer BOOLEAN, usage_limit BIGINT, times_used BIGINT,
        combines_with_order_discounts BOOLEAN, combines_with_product_discounts BOOLEAN,
        combines_with_shipping_discounts BOOLEAN, starts_at TIMESTAMP, ends_at TIMESTAMP,
        created_at TIMESTAMP, updated_at TIMESTAMP""",
    "order_attributes": """
        order_id STRING, order_name STRING, created_at TIMESTAMP, ctx STRING, ctx_id STRING,
        ctx_version STRING, visitor_id STRING, session_key STRING, session_start STRING,
        ft_source STRING, ft_medium STRING, ft_campaign STRING, ft_content STRING, ft_term STRING,
        ft_id STRING, ft_ad_id STRING, lt_source STRING, lt_medium STRING, lt_campaign STRING,
        lt_content STRING, lt_term STRING, lt_id STRING, lt_ad_id STRING, fbclid STRING,
        ga_cid STRING, ga_sid STRING, ga_sn STRING, session_landing_page STRING,
        session_referrer_host STRING, edge_delivery_visitor_id STRING,
        edge_delivery_session_id STRING, edge_delivery_experiment_id STRING, app_utm_source STRING,
        app_utm_medium STRING, app_utm_campaign STRING, app_utm_content STRING,
        app_utm_term STRING, app_utm_id STRING, raw_attributes STRING""",
}

TABLES = tuple(TABLE_COLUMNS)

# The id of the thing that each table's rows describe. Loads never enforce it as a key.
ID_COLUMNS = {
    "orders": "order_id",
    "line_items": "line_item_id",
    "discounts": "order_id",
    "refunds": "refund_id",
    "customers": "customer_id",
    "products": "product_id",
    "variants": "variant_id",
    "transactions": "transaction_id",
    "discount_catalog": "discount_id",
    "order_attributes": "order_id",
}

# Every stored row also names the run that fetched it and the feed row it was built from.
LINEAGE_COLUMNS = "batch_id BIGINT, seq BIGINT"


@cache
def struct_of(columns: str) -> StructType:
    """A DDL column list as a schema. Needs a running session."""
    return StructType.fromDDL(columns)


def table_schema(table: str, columns: Collection[str] | None = None) -> StructType:
    """The schema in which a table is built and stored; with `columns`, those and the lineage."""
    fields = struct_of(TABLE_COLUMNS[table]).fields
    chosen = [field for field in fields if columns is None or field.name in columns]
    return StructType([*chosen, *struct_of(LINEAGE_COLUMNS)])
