"""The landing zone: raw text payloads stored as files, partitioned by feed and batch ID."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.documents import with_object
from cartload.operators.nesting import explode_with_position
from cartload.schemas import struct_of
from cartload.sources.feeds import Feeds
from cartload.sources.schemas import PAGED_FEEDS, TEXT_FEEDS


def write_landing_texts(
    feeds: Feeds, folder: str, feed_names: Iterable[str] = tuple(TEXT_FEEDS)
) -> None:
    """Write the text feeds to `<folder>/feed=<feed>/batch_id=<run>/`; `folder` must not exist yet.

    Rows are rebalanced so that a small delivery becomes one file and a large one is split, regardless
    of the input partitioning. Each text is wrapped in a JSON line with its `seq`, so that null, empty
    and multiline values round-trip unchanged.
    """
    feed_dfs = (
        feeds.read(name)
        .withColumnRenamed(TEXT_FEEDS[name].column, "text")
        .select(F.lit(name).alias("feed"), "batch_id", "seq", "text")
        for name in feed_names
    )
    rebalanced_df = reduce(DataFrame.union, feed_dfs).hint(
        "rebalance", "feed", "batch_id"
    )
    rebalanced_df.write.partitionBy("feed", "batch_id").json(folder)


def read_landed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_landing_texts`; filters on `feed` and `batch_id` prune partitions."""
    schema = "seq BIGINT, text STRING, feed STRING, batch_id BIGINT"
    return spark.read.schema(schema).json(folder, mode="FAILFAST")


def explode_page_records(texts_df: DataFrame, feed: str) -> DataFrame:
    """Explode each page of a paged feed (JSON in `value`, source in `file`) into one row per record.

    A page whose array is empty or missing produces no rows. A malformed page fails the read,
    because a partial listing would be mistaken for a complete one.
    """
    array_key, record_ddl = PAGED_FEEDS[feed]
    schema = struct_of(f"{array_key} ARRAY<STRUCT<{record_ddl}>>")
    pages_df = with_object(texts_df.filter("value != ''"), "value", schema, "page")
    malformed_error = F.raise_error(F.concat(F.lit("Malformed page in "), "file"))
    records = F.when(F.isnull("page"), malformed_error).otherwise(
        F.col(f"page.{array_key}")
    )
    records_df = pages_df.withColumn("records", records).drop("value", "page")
    return (
        explode_with_position(records_df, "records", "record")
        .select("*", "record.*")
        .drop("record")
    )


def read_pages(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the records in `<folder>/batch_id=<run>/`, whose files hold one JSON page per line."""
    texts_df = spark.read.schema("value STRING, batch_id BIGINT").text(folder)
    with_path_df = texts_df.withColumn("file", F.col("_metadata.file_path"))
    return explode_page_records(with_path_df, feed).drop("file", "position")
