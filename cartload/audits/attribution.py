"""Data quality checks for the order attributes used in marketing attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import filled
from cartload.functions.values import sum_quantity
from cartload.operators.nesting import explode_with_position
from cartload.sources.feeds import Feeds
from cartload.tables.attributes import (
    attribute_value_sql,
    with_attribute_map,
    with_context,
)
from cartload.tables.current import latest_custom_attributes

# The attributes that the marketing reports rely on.
AUDITED_ATTRIBUTES = (
    "visitor_id",
    "ft_source",
    "lt_source",
    "lt_medium",
    "lt_campaign",
)


def attribute_key_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the usage and values of every order attribute key, even those without a column."""
    entries = explode_with_position(
        latest_custom_attributes(Feeds(spark, input_dir), "id"),
        "customAttributes",
        "entry",
    )
    value_counts = (
        entries.filter("entry.key != ''")
        .groupBy("order_id", F.col("entry.key").alias("attribute_key"))
        .agg(
            F.count("*").alias("entries"),
            filled(F.max_by("entry.value", "position")).alias("value"),
        )
        .groupBy("attribute_key", "value")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("entries") > 1).alias("repeated"),
        )
    )
    has_value = F.isnotnull("value")
    frequency_sort_key = F.when(has_value, F.struct(-F.col("orders"), "value"))
    return value_counts.groupBy("attribute_key").agg(
        F.sum("orders").alias("orders"),
        F.sum("repeated").alias("repeated"),
        sum_quantity(F.when(has_value, F.col("orders"))).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", frequency_sort_key).alias("top_value"),
    )


def context_fallback_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often each attribute is set in its flat key, in the context, in both or in neither.

    Orders are grouped by the state of their context: `missing`, `valid` or `broken`.
    """
    feeds = Feeds(spark, input_dir)
    context_key = feeds.settings.attribute_layout["ctx"].key
    layout = {
        name: feeds.settings.attribute_layout[name] for name in AUDITED_ATTRIBUTES
    }
    paths = [path for _, path in layout.values() if path]
    orders = with_context(
        with_attribute_map(latest_custom_attributes(feeds, "id")), paths, context_key
    )
    context_state = (
        F.when(F.isnotnull("context"), "valid")
        .when(F.expr(attribute_value_sql(context_key)) != "", "broken")
        .otherwise("missing")
    )
    attribute_structs = (
        F.struct(
            F.lit(name).alias("attribute"),
            filled(F.expr(attribute_value_sql(key))).alias("flat"),
            filled(f"context.{path}" if path else F.lit("")).alias("embedded"),
        )
        for name, (key, path) in layout.items()
    )
    cases = {
        "flat_only": "flat IS NOT NULL AND embedded IS NULL",
        "context_only": "flat IS NULL AND embedded IS NOT NULL",
        "agree": "flat = embedded",
        "conflict": "flat != embedded",
        "neither": "flat IS NULL AND embedded IS NULL",
    }
    return (
        orders.select(
            context_state.alias("ctx_state"), F.inline(F.array(*attribute_structs))
        )
        .groupBy("attribute", "ctx_state")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(case)
                for case, condition in cases.items()
            )
        )
    )
