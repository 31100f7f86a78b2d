"""Build orders, line items, applied discounts and refunds from paged order records.

Child records are nested arrays, so none of these builders needs a shuffle. An updated order
re-emits all of its child rows. Child rows also include their array `position`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartload.functions.fields import to_json_array
from cartload.functions.values import parse_timestamp
from cartload.operators.conform import conform_to_schema
from cartload.operators.nesting import explode_with_position
from cartload.schemas import table_schema
from cartload.sources.runs import in_window

# Target column -> source expression, for columns not read directly from a same-named field.
_ORDER_MAPPING = {
    "order_id": "id",
    "order_name": "name",
    "total_shipping_price": "total_shipping_price_set.shop_money.amount",
    "customer_id": "customer.id",
    "customer_email": "customer.email",
    "customer_accepts_marketing": "buyer_accepts_marketing",
    "client_ip": "browser_ip",
    "payment_gateway_names": to_json_array("payment_gateway_names"),
}
_PARENT_MAPPING = {
    "order_id": "id",
    "order_name": "name",
    "order_created_at": "order_created_at",
}


def refunded_line_id(refund_line: str) -> str:
    """Return SQL for the refunded line item id, preferring the nested id unless it is null or 0."""
    return (
        f"coalesce(nullif({refund_line}.line_item.id, 0), {refund_line}.line_item_id)"
    )


_REFUND_MAPPING = {
    **_PARENT_MAPPING,
    "refund_id": "refund.id",
    "created_at": "refund.created_at",
    "note": "refund.note",
    "refund_line_item_id": "child.id",
    "line_item_id": refunded_line_id("child"),
    "product_id": "child.line_item.product_id",
    "variant_id": "child.line_item.variant_id",
    "sku": "child.line_item.sku",
}


def filter_orders_for_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the order records whose `updated_at` is within the given runs' load windows."""
    return in_window(records, runs, parse_timestamp("updated_at"))


def orders(records: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Return one `orders` row per record. Tags remain a comma-separated string."""
    return conform_to_schema(
        records, table_schema("orders", columns), _ORDER_MAPPING, _order_source_field
    )


def line_items(records: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    column_mapping = {**_PARENT_MAPPING, "line_item_id": "child.id"}
    return _explode_children(
        records, "line_items", table_schema("line_items", columns), column_mapping
    )


def discounts(records: DataFrame) -> DataFrame:
    column_mapping = {**_PARENT_MAPPING, "discount_type": "child.type"}
    return _explode_children(
        records, "discount_applications", table_schema("discounts"), column_mapping
    )


def refunds(records: DataFrame) -> DataFrame:
    """Return one `refunds` row per refund line. Refunds without lines produce no rows."""
    exploded_refunds = explode_with_position(
        records, "refunds", "refund", "refund_position"
    )
    lines_path = "refund.refund_line_items"
    return _explode_children(
        exploded_refunds, lines_path, table_schema("refunds"), _REFUND_MAPPING
    )


BUILDERS = {
    "orders": orders,
    "line_items": line_items,
    "discounts": discounts,
    "refunds": refunds,
}


def _order_source_field(column: str) -> str:
    prefix, _, field = column.partition("_")
    return f"{prefix}_address.{field}" if prefix in ("billing", "shipping") else column


def _explode_children(
    records: DataFrame,
    array_column: str,
    schema: StructType,
    column_mapping: dict[str, str],
) -> DataFrame:
    children = explode_with_position(
        records.withColumn("order_created_at", parse_timestamp("created_at")),
        array_column,
        "child",
    )
    position_columns = [
        column for column in children.columns if column.endswith("position")
    ]
    return conform_to_schema(
        children, schema, column_mapping, "child.{}".format, keep=position_columns
    )
