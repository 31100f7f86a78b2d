"""Build the products and variants tables from the paginated product listing."""

from pyspark.sql import DataFrame

from cartload.functions.values import parse_timestamp, safe_cast_sql, parse_integer
from cartload.operators.conform import conform_to_schema
from cartload.operators.nesting import explode_with_position
from cartload.schemas import table_schema
from cartload.sources.feeds import parse_json_feed

# Source fields required by `products`, in addition to `id` and `updated_at`.
HEADER_FIELDS = (
    "title",
    "handle",
    "product_type",
    "vendor",
    "status",
    "tags",
    "created_at",
    "published_at",
    "body_html",
)


def product_records(pages: DataFrame, *fields: str) -> DataFrame:
    """Explode pages into product rows with `product_id`, `updated_at` and `fields` (or all)."""
    selected_fields = ("id", "updated_at", *fields) if fields else ()
    records = explode_with_position(
        parse_json_feed(pages, "product_pages", *selected_fields), "products", "product"
    )
    return (
        records.select("seq", "batch_id", "position", "product.*")
        .withColumns(
            {
                "product_id": parse_integer("id"),
                "updated_at": parse_timestamp("updated_at"),
            }
        )
        .drop("id")
    )


def products(records: DataFrame) -> DataFrame:
    """Return one `products` row per product record, leaving tags and HTML unchanged."""
    return conform_to_schema(records, table_schema("products"), keep=["position"])


def variants(records: DataFrame) -> DataFrame:
    """Return one `variants` row per variant, using the parent's `product_id` instead of its own."""
    return conform_to_schema(
        explode_with_position(records, "variants", "variant", "variant_position"),
        table_schema("variants"),
        {
            "variant_id": safe_cast_sql("variant.id", "bigint"),
            "product_id": "product_id",
        },
        "variant.{}".format,
        keep=["position", "variant_position"],
    )
