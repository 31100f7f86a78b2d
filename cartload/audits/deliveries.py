"""Validate and profile raw batches before they are loaded."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.documents import with_object
from cartload.functions.values import (
    NUMBER_PATTERN,
    parse_money,
    sum_quantity,
    parse_timestamp,
    sum_money,
)
from cartload.schemas import struct_of
from cartload.session import materialize, new_folder_path, table_path
from cartload.sinks.table import store
from cartload.sources.feeds import Feeds
from cartload.sources.landing import write_landing_texts, read_landed_texts
from cartload.sources.schemas import TEXT_FEEDS

# The order amount fields that reports aggregate.
ORDER_AMOUNTS = (
    "total_price",
    "subtotal_price",
    "total_discounts",
    "total_tax",
    "current_total_price",
    "current_subtotal_price",
    "current_total_discounts",
    "current_total_tax",
)
LINE_AMOUNTS = ("line_items.price", "line_items.total_discount")


def validate_raw_records(raw_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the raw payloads per feed and batch, and write malformed ones to `quarantine_path`.

    A batch is `accepted` if none of its payloads is malformed. `records` counts the lines of a
    bulk export, or the elements of the response arrays.
    """
    array_fields = {name: feed.array for name, feed in TEXT_FEEDS.items() if feed.array}
    schema = struct_of(
        ", ".join(
            f"{field} ARRAY<STRUCT<id STRING>>" for field in array_fields.values()
        )
    )
    record_count = F.when(F.isnull("document"), 0)
    for name, field in array_fields.items():
        record_count = record_count.when(
            F.col("feed") == name, F.array_size(f"document.{field}")
        )
    is_empty = F.coalesce("text", F.lit("")) == ""
    malformed_payload = F.when(
        F.isnull("document") & ~is_empty, F.struct("seq", "text")
    )

    counts_df = materialize(
        with_object(raw_df, "text", schema, "document")
        .groupBy("feed", "batch_id", malformed_payload.alias("malformed"))
        .agg(
            F.count("*").alias("texts"),
            F.count_if(is_empty).alias("empty_texts"),
            sum_quantity(record_count.otherwise(1)).alias("records"),
        )
    )
    malformed_df = counts_df.dropna(subset="malformed")
    store(
        malformed_df.selectExpr("feed", "batch_id", "malformed.*", "texts AS copies"),
        quarantine_path,
    )
    return counts_df.groupBy("feed", "batch_id").agg(
        F.sum("texts").alias("texts"),
        F.sum("empty_texts").alias("empty_texts"),
        sum_quantity(F.when(F.isnotnull("malformed"), F.col("texts"))).alias(
            "malformed_texts"
        ),
        F.sum("records").alias("records"),
        (F.count("malformed") == 0).alias("accepted"),
    )


def landed_files_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every text feed to the landing directory and validate each batch from those files."""
    landing_path = new_folder_path(spark, "landing", output_dir)
    write_landing_texts(Feeds(spark, input_dir), landing_path)
    quarantine_path = table_path(spark, output_dir, "malformed_texts")
    return validate_raw_records(read_landed_texts(spark, landing_path), quarantine_path)


def compute_order_control_totals(orders: DataFrame) -> DataFrame:
    """Compute control totals per batch of order records, to verify that a transfer lost no data."""
    refund_lines = F.flatten(F.array_compact("refunds.refund_line_items"))
    return orders.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("orders"),
        sum_quantity(F.array_size("line_items")).alias("line_items"),
        sum_quantity(F.array_size("discount_applications")).alias("discounts"),
        sum_quantity(F.array_size(refund_lines)).alias("refund_lines"),
        sum_money(parse_money("total_price")).alias("total_price"),
        F.max(parse_timestamp("updated_at")).alias("last_updated_at"),
    )


def feed_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the top-level fields observed in each text feed, with their first and last batch.

    The loads silently drop undeclared fields, so this is where schema drift is detected.
    """
    feeds = Feeds(spark, input_dir)
    records = reduce(
        DataFrame.union, (_read_records_as_maps(feeds, name) for name in TEXT_FEEDS)
    )
    # There are few distinct record shapes, so aggregate by shape before exploding the fields.
    shape = F.expr(
        "transform(map_entries(record), e -> struct(e.key, e.value IS NULL AS is_null))"
    )
    shape_counts = records.groupBy("feed", shape.alias("shape")).agg(
        F.count("*").alias("records"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    has_later_duplicate = (
        "array_contains(slice(shape.key, place + 2, size(shape)), e.key)"
    )
    return (
        shape_counts.selectExpr(
            "*", f"inline(filter(shape, (e, place) -> NOT {has_later_duplicate}))"
        )
        .groupBy("feed", F.col("key").alias("field"))
        .agg(
            F.sum("records").alias("records"),
            sum_quantity(F.when(F.col("is_null"), F.col("records"))).alias(
                "null_values"
            ),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
    )


def unreadable_amounts_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unparseable amount strings that load as null, with the affected order counts."""
    amounts_by_field = {
        **{field: F.array(field) for field in ORDER_AMOUNTS},
        **{field: F.col(field) for field in LINE_AMOUNTS},
    }
    field_structs = F.array(
        *(
            F.struct(F.lit(name).alias("field"), amounts.alias("texts"))
            for name, amounts in amounts_by_field.items()
        )
    )
    return (
        Feeds(spark, input_dir)
        .read("paged_orders")
        .select("id", "batch_id", F.inline(field_structs))
        .withColumn("raw_text", F.explode("texts"))
        .filter(~F.col("raw_text").rlike(NUMBER_PATTERN))
        .groupBy("field", "raw_text")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("id").alias("orders"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def _read_records_as_maps(feeds: Feeds, feed_name: str) -> DataFrame:
    feed_spec = TEXT_FEEDS[feed_name]
    df = feeds.spread(feed_name)
    if feed_spec.array:
        schema = struct_of(f"{feed_spec.array} ARRAY<MAP<STRING, STRING>>")
        df = with_object(df, feed_spec.column, schema, "response")
        record = F.explode(f"response.{feed_spec.array}")
    else:
        df = with_object(df, feed_spec.column, StructType(), "object").dropna(
            subset="object"
        )
        record = F.from_json(feed_spec.column, "MAP<STRING, STRING>")
    return df.select(F.lit(feed_name).alias("feed"), "batch_id", record.alias("record"))
