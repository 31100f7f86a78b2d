"""Orders, line items, applied discounts and refunds from the bulk exports of a backfill.

A bulk export is JSON Lines in which each child record is a separate line referencing its parent.
Lines have no type field, so the record type is inferred from the keys present, even if null.
Children are joined to parents within the same delivery, regardless of line order.
Each record type is parsed separately, using only the fields needed for the requested `columns`.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartload.functions.fields import (
    camel_case,
    first_non_empty,
    extract_gid_id,
    to_json_array,
    shop_amount,
)
from cartload.functions.values import safe_cast_sql
from cartload.operators.conform import conform_to_schema
from cartload.operators.joins import lookup, join_parents
from cartload.operators.versions import latest
from cartload.schemas import struct_of, table_schema
from cartload.sources.feeds import parse_export_lines
from cartload.sources.schemas import TEXT_FEEDS

IS_ORDER = TEXT_FEEDS["bulk_orders"].kinds["order"]
IS_LINE_ITEM = TEXT_FEEDS["bulk_orders"].kinds["line_item"]
IS_DISCOUNT = TEXT_FEEDS["bulk_orders"].kinds["discount"]

PARENT_KEY = ["batch_id", "__parentId"]

_ORDER_AMOUNT_COLUMNS = (
    "current_total_price",
    "current_subtotal_price",
    "current_total_discounts",
    "current_total_tax",
    "total_price",
    "subtotal_price",
    "total_discounts",
    "total_tax",
    "total_shipping_price",
)

# Source expression per target column. Unlisted columns default to the matching camelCase field.
_ORDER_MAPPING = {
    "order_id": extract_gid_id("id"),
    "order_name": "name",
    "order_number": "number",
    "financial_status": "displayFinancialStatus",
    "fulfillment_status": "displayFulfillmentStatus",
    "currency": "currencyCode",
    "presentment_currency": "presentmentCurrencyCode",
    **{
        amount: shop_amount(camel_case(f"{amount}_set"))
        for amount in _ORDER_AMOUNT_COLUMNS
    },
    "customer_id": extract_gid_id("customer.id"),
    "customer_email": "customer.email",
    "contact_email": "email",
    "tags": to_json_array("tags"),
    "landing_site": "registeredSourceUrl",
    "payment_gateway_names": to_json_array("paymentGatewayNames"),
    "referring_site": None,
    "cart_token": None,
}
_PARENT_MAPPING = {
    "order_id": extract_gid_id("__parentId"),
    "order_name": "order_name",
    "order_created_at": "order_created_at",
}
_LINE_ITEM_MAPPING = {
    **_PARENT_MAPPING,
    "line_item_id": extract_gid_id("id"),
    "product_id": extract_gid_id("product.id"),
    "variant_id": extract_gid_id("variant.id"),
    "sku": "variant.sku",
    "price": shop_amount("originalUnitPriceSet"),
    "total_discount": shop_amount("totalDiscountSet"),
    "gift_card": "isGiftCard",
    "fulfillment_status": None,
}
_DISCOUNT_MAPPING = {
    **_PARENT_MAPPING,
    "discount_type": "__typename",
    "value": first_non_empty("value.amount", "value.percentage"),
    "value_type": "if(has_percentage, 'percentage', 'fixed_amount')",
}
_REFUND_MAPPING = {
    "refund_id": extract_gid_id("__parentId"),
    "order_id": "order_id",
    "order_name": "order_name",
    "created_at": "refund_created_at",
    "note": "refund_note",
    "refund_line_item_id": extract_gid_id("id"),
    "line_item_id": extract_gid_id("lineItem.id"),
    "product_id": None,
    "variant_id": None,
    "sku": None,
    "subtotal": shop_amount("subtotalSet"),
    "total_tax": shop_amount("totalTaxSet"),
}


def orders(
    export: DataFrame, columns: Collection[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one `orders` row per order line, including duplicates, passing through the `keep` fields."""
    schema = table_schema("orders", columns)
    lines = _parse_lines_for_schema(
        export, "order", schema, _ORDER_MAPPING, _order_source_field
    )
    return conform_to_schema(lines, schema, _ORDER_MAPPING, _order_source_field, keep)


def line_items(
    export: DataFrame,
    columns: Collection[str] | None = None,
    repeat_with_order: bool = True,
) -> DataFrame:
    """Build the `line_items` rows from the order export, dropping items with no matching order.

    A duplicate order line also duplicates its items, unless `repeat_with_order` is false.
    """
    schema = table_schema("line_items", columns)
    lines = _parse_lines_for_schema(
        export, "line_item", schema, _LINE_ITEM_MAPPING, camel_case
    )
    joined = _join_order(lines, export, repeat_with_order)
    return conform_to_schema(joined, schema, _LINE_ITEM_MAPPING, camel_case)


def parse_line_items(export: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse the line items' own `columns` and `__parentId`, whether or not the parent order exists."""
    schema = table_schema("line_items", columns)
    lines = _parse_lines_for_schema(
        export, "line_item", schema, _LINE_ITEM_MAPPING, camel_case
    )
    return conform_to_schema(
        lines, schema, _LINE_ITEM_MAPPING, camel_case, keep=["__parentId"]
    )


def discounts(
    export: DataFrame,
    columns: Collection[str] | None = None,
    repeat_with_order: bool = True,
) -> DataFrame:
    """Build the `discounts` rows from the order export, joined to orders as in `line_items`.

    A discount is a percentage if its value has a `percentage` key, and a fixed amount otherwise.
    """
    schema = table_schema("discounts", columns)
    lines = _parse_lines_for_schema(
        export, "discount", schema, _DISCOUNT_MAPPING, camel_case
    )
    joined = _join_order(lines, export, repeat_with_order)
    return conform_to_schema(joined, schema, _DISCOUNT_MAPPING, camel_case)


def refunds(export: DataFrame) -> DataFrame:
    """Build one `refunds` row per refund line item of the three-level refund export.

    A line's level is inferred from its parent: orders have none, refunds reference an order and
    refund line items a refund. Orders and refunds are deduplicated, keeping the last to arrive.
    """

    def parse_children(*fields: str) -> DataFrame:
        return parse_export_lines(export, "bulk_refunds", "child", *fields)

    parent_orders = parse_export_lines(
        export, "bulk_refunds", "order", "id", "name"
    ).selectExpr("batch_id", "id AS __parentId", "name AS order_name", "seq")
    parent_refunds = _join_latest_parent(
        parse_children("id", "createdAt", "note"), parent_orders
    ).selectExpr(
        "batch_id",
        "id AS __parentId",
        f"{extract_gid_id('__parentId')} AS order_id",
        "order_name",
        "createdAt AS refund_created_at",
        "note AS refund_note",
        "seq",
    )
    refund_items = _join_latest_parent(parse_children(), parent_refunds)
    return conform_to_schema(
        refund_items, table_schema("refunds"), _REFUND_MAPPING, camel_case
    )


def _order_source_field(column: str) -> str:
    prefix, _, field = column.partition("_")
    if prefix in ("billing", "shipping"):
        return f"{prefix}Address.{camel_case(field)}"
    return camel_case(column)


def _parse_lines_for_schema(
    export: DataFrame,
    record_type: str,
    schema: StructType,
    mapping: Mapping[str, str | None],
    default_source: Callable[[str], str],
) -> DataFrame:
    """Parse lines of one record type, pruned to the fields that the schema's source expressions use."""
    expressions = " ".join(
        mapping.get(name, default_source(name)) or "" for name in schema.names
    )
    referenced = {"id", *re.findall(r"(?<![\w.])\w+", expressions)}
    feed_fields = struct_of(TEXT_FEEDS["bulk_orders"].schema).names
    return parse_export_lines(
        export,
        "bulk_orders",
        record_type,
        *(name for name in feed_fields if name in referenced),
    )


def _join_order(
    children: DataFrame, export: DataFrame, repeat_with_order: bool
) -> DataFrame:
    lines = parse_export_lines(
        export, "bulk_orders", "order", "id", "name", "createdAt", "updatedAt"
    )
    parents = lines.filter("id IS NOT NULL").selectExpr(
        "batch_id",
        "id AS __parentId",
        "name AS order_name",
        f"{safe_cast_sql('createdAt', 'timestamp')} AS order_created_at",
        f"{safe_cast_sql('updatedAt', 'timestamp')} AS order_updated_at",
        "seq AS order_seq",
    )
    if repeat_with_order:
        return join_parents(
            children, parents.drop("order_updated_at", "order_seq"), PARENT_KEY
        )
    latest_parents = latest(parents, PARENT_KEY, ["order_updated_at", "order_seq"])
    return lookup(children, latest_parents, PARENT_KEY)


def _join_latest_parent(children: DataFrame, parents: DataFrame) -> DataFrame:
    return lookup(
        children, latest(parents, PARENT_KEY, ["seq"]).drop("seq"), PARENT_KEY
    )
