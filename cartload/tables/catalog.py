"""Build the discount catalog by normalizing six discount types into a single schema.

A type name is `DiscountCode` or `DiscountAutomatic`, followed by `Basic`, `FreeShipping` or `Bxgy`
(buy X, get Y). Each type populates a subset of the fields; unknown types are treated as `Basic`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.fields import camel_case
from cartload.functions.values import number, parse_integer
from cartload.operators.conform import conform_to_schema
from cartload.operators.joins import lookup
from cartload.schemas import table_schema
from cartload.sources.feeds import Feeds, parse_export_lines, parse_json_feed
from cartload.sources.schemas import TEXT_FEEDS

IS_DEFINITION = TEXT_FEEDS["bulk_discounts"].kinds["definition"]

# Target column -> source field. Other non-rule columns use the camelCase field under `discount`.
_COLUMN_MAPPING = {
    "discount_id": "id",
    "code": "first_code.code",
    "times_used": "first_code.asyncUsageCount",
    "combines_with_order_discounts": "discount.combinesWith.orderDiscounts",
    "combines_with_product_discounts": "discount.combinesWith.productDiscounts",
    "combines_with_shipping_discounts": "discount.combinesWith.shippingDiscounts",
}


def discount_rule_columns() -> dict[str, Column]:
    """Return expressions for a parsed definition's value, target, eligibility and minimums.

    Percentages are fractions (e.g. 0.1) and are never rescaled.
    """
    discount_type = F.coalesce("discount.__typename", F.lit(""))
    is_free_shipping = discount_type.contains("FreeShipping")
    has_percentage = F.col("has_percentage")
    has_amount = F.col("has_amount")
    value_path = "discount.customerGets.value"
    minimum_path = "discount.minimumRequirement"
    customer_selection = F.col("discount.customerSelection")
    return {
        "discount_type": discount_type,
        "value_type": F.when(has_percentage, "percentage")
        .when(has_amount, "fixed_amount")
        .when(is_free_shipping, "free_shipping"),
        "value": F.when(has_percentage, number(f"{value_path}.percentage")).otherwise(
            number(f"{value_path}.amount.amount")
        ),
        "target_type": F.when(is_free_shipping, "shipping_line").otherwise("line_item"),
        "allocation_method": F.when(discount_type.contains("Bxgy"), "across").otherwise(
            "each"
        ),
        "customer_selection": F.coalesce(
            F.when(customer_selection["allCustomers"], "all"),
            customer_selection["__typename"],
            F.lit("specific"),
        ),
        "minimum_purchase_amount": number(
            f"{minimum_path}.greaterThanOrEqualToSubtotal.amount"
        ),
        "minimum_quantity": parse_integer(
            f"{minimum_path}.greaterThanOrEqualToQuantity"
        ),
    }


def discount_catalog(export: DataFrame) -> DataFrame:
    """Return one `discount_catalog` row per definition line in the discount export.

    Only a discount's first code is kept, so `times_used` covers that code alone. This is the first
    inline code or, if there is none, the discount's earliest code line in the same batch.
    """
    first_code_lines = (
        parse_export_lines(export, "bulk_discounts", "code", "code", "asyncUsageCount")
        .groupBy("batch_id", F.col("__parentId").alias("id"))
        .agg(F.expr("min_by(struct(code, asyncUsageCount), seq) AS code_line"))
    )
    inline_codes = F.col("discount.codes.edges.node")
    first_code = F.when(F.size(inline_codes) > 0, F.get(inline_codes, 0)).otherwise(
        F.col("code_line")
    )
    rule_columns = discount_rule_columns()
    definition_lines = parse_export_lines(
        export, "bulk_discounts", "definition", "id", "discount"
    )
    definitions = lookup(definition_lines, first_code_lines, ["batch_id", "id"], "left")
    return conform_to_schema(
        definitions.withColumns({**rule_columns, "first_code": first_code}),
        table_schema("discount_catalog"),
        {**_COLUMN_MAPPING, **{name: name for name in rule_columns}},
        lambda column: f"discount.{camel_case(column)}",
    )


def redeem_codes(export: DataFrame) -> DataFrame:
    """Return the distinct codes per batch and `discount_id`, from inline codes and child lines.

    For a duplicated `code`, `times_used` is the maximum of its usage counts.
    """
    lines = parse_json_feed(
        export, "bulk_discounts", "id", "code", "asyncUsageCount", "discount.codes"
    )
    codes_expr = "if(has_parent, array(struct(code, asyncUsageCount)), discount.codes.edges.node)"
    discount_id_expr = "if(has_parent, __parentId, id) AS discount_id"
    return (
        lines.selectExpr("batch_id", discount_id_expr, f"inline({codes_expr})")
        .filter("discount_id IS NOT NULL AND code != ''")
        .groupBy("batch_id", "discount_id", "code")
        .agg(F.max(parse_integer("asyncUsageCount")).alias("times_used"))
    )


def list_complete_snapshots(feeds: Feeds) -> list[int]:
    """List the runs whose discount export has a definition and no malformed lines, ascending."""
    return feeds.complete_exports("bulk_discounts", IS_DEFINITION)


def get_latest_snapshot(feeds: Feeds) -> list[int]:
    """Return a list with the last run from `list_complete_snapshots`, or an empty list."""
    return feeds.newest_complete_export("bulk_discounts", IS_DEFINITION)
