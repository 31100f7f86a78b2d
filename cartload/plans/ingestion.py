"""Job that ingests a table of raw files into feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartload.session import table_path
from cartload.settings import read_settings
from cartload.sources.feeds import Feeds, batch_id_filter
from cartload.sources.fetched import FETCHED_FEEDS, RawFiles
from cartload.sources.ingest import ingest
from cartload.sources.schemas import PAGED_FEEDS, TEXT_FEEDS

_RECORD_ID_COLUMNS = {
    **dict.fromkeys(PAGED_FEEDS, "id"),
    "order_transactions": "request_order_id",
}


def raw_run_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically ingest each run in `raw_files` into the feeds in `<output>/feeds`.

    Returns every row stored by those runs, with its `position` within its delivery.
    """
    raw_files = RawFiles(spark, input_dir)
    settings = read_settings(spark, input_dir)
    feeds = Feeds(spark, table_path(spark, output_dir, "feeds"), settings=settings)
    ingest(feeds, raw_files)

    def read_feed_rows(feed: str) -> DataFrame:
        return feeds.read(feed).selectExpr(
            f"'{feed}' AS feed",
            "batch_id",
            f"seq - batch_id * {settings.max_delivery_rows} AS position",
            f"bigint({_RECORD_ID_COLUMNS.get(feed, 'NULL')}) AS record_id",
            f"string({TEXT_FEEDS[feed].column if feed in TEXT_FEEDS else 'NULL'}) AS text",
        )

    return reduce(DataFrame.union, map(read_feed_rows, FETCHED_FEEDS)).filter(
        batch_id_filter(raw_files.batch_ids)
    )
