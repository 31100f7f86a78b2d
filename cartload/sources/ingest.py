"""Atomic, per-run ingestion of fetched files into the feeds.

All deliveries are written to a staging folder and then moved into place, with the run records last,
so a load never sees a partial run. Re-ingesting a run adds only the missing deliveries and marks
them as late beforehand, so that merges reprocess the run.

A row's `seq` depends only on its batch ID and its position in the delivery, never on stored data.
The feeds are therefore independent of ingestion order, and a late run never overrides a newer one.
"""

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.files import HadoopFileSystem
from cartload.schemas import struct_of
from cartload.session import configured, run_in_parallel, new_folder_path
from cartload.sources.feeds import Feeds, batch_id_filter
from cartload.sources.fetched import FetchedRuns
from cartload.sources.schemas import FEED_SCHEMAS

logger = logging.getLogger(__name__)

# A row may hold an entire file, so Spark's default batch of 4,096 rows would use gigabytes per task.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


def ingest(
    feeds: Feeds, fetched_runs: FetchedRuns, salvage: bool = False
) -> dict[int, str]:
    """Ingest the fetched data missing from `feeds`, and return each rejected run's malformed file.

    A run with a malformed page of orders or customers is rejected, because a partial listing would
    be mistaken for a complete one; other runs are unaffected. With `salvage`, the run's remaining
    files are ingested and the page is quarantined in `faulty_pages` alongside the feeds, so that
    jobs know the delivery is incomplete.
    """
    with configured(feeds.spark, _SMALL_READ_BATCH_CONF):
        return _ingest(feeds, fetched_runs, salvage)


def _ingest(feeds: Feeds, fetched_runs: FetchedRuns, salvage: bool) -> dict[int, str]:
    fs = HadoopFileSystem(feeds.spark, feeds.folder)
    for feed in FEED_SCHEMAS:
        fs.make_folder(feeds.path(feed))
    pending_runs = fetched_runs.missing_from(feeds)
    rejected_runs = (
        pending_runs.faults() if pending_runs.batch_ids and not salvage else {}
    )
    for batch_id, malformed_file in rejected_runs.items():
        logger.warning("Run %d is refused: %s is malformed.", batch_id, malformed_file)
    if accepted_ids := [
        batch_id for batch_id in pending_runs.batch_ids if batch_id not in rejected_runs
    ]:
        seq = _build_seq_column(accepted_ids, feeds.settings.max_delivery_rows)
        feed_chunks = (
            (
                feed,
                df.withColumn("seq", seq).select(*struct_of(FEED_SCHEMAS[feed]).names),
            )
            for feed, df in pending_runs.deliveries(accepted_ids)
        )
        malformed_chunks = (
            [("faulty_pages", df) for df in pending_runs.faulty_pages()]
            if salvage
            else []
        )
        run_records = (
            "load_runs",
            pending_runs.records().filter(batch_id_filter(accepted_ids)),
        )
        _write_deliveries(feeds, [*malformed_chunks, *feed_chunks, run_records])
    return rejected_runs


def _build_seq_column(batch_ids: Collection[int], max_rows: int) -> Column:
    """Compute `seq` from `batch_id` and `position`, giving each run a non-overlapping range."""
    if (max(map(abs, batch_ids)) + 1) * max_rows >= 2**63:
        raise ValueError(
            "The batch_id is too large for a 64-bit seq; lower max_delivery_rows."
        )
    overflow_error = F.raise_error(
        F.lit("A delivery has more rows than max_delivery_rows allows.")
    )
    is_in_range = F.col("position") <= max_rows
    return F.when(
        is_in_range, F.col("batch_id") * max_rows + F.col("position")
    ).otherwise(overflow_error)


def _write_deliveries(feeds: Feeds, chunks: Iterable[tuple[str, DataFrame]]) -> None:
    """Stage the (feed, DataFrame) chunks, then move the new partitions into place in the same order."""
    fs = HadoopFileSystem(feeds.spark, feeds.folder)
    staging_path = new_folder_path(feeds.spark, "_drafts", feeds.folder)
    staging = Feeds(feeds.spark, staging_path, settings=feeds.settings)
    chunks_by_feed: dict[str, list[DataFrame]] = {}
    for feed, df in chunks:
        chunks_by_feed.setdefault(feed, []).append(df)

    def stage_feed(feed: str) -> None:
        for df in chunks_by_feed[feed]:
            df.write.mode("append").partitionBy("batch_id").parquet(staging.path(feed))

    try:
        run_in_parallel(feeds.spark, stage_feed, chunks_by_feed)
        committed_ids = feeds.ingested("load_runs")
        for feed in chunks_by_feed:
            for batch_id in sorted(staging.ingested(feed) - feeds.ingested(feed)):
                if batch_id in committed_ids:
                    feeds.mark_late(batch_id, feed)
                fs.make_folder(feeds.path(feed))
                fs.move(
                    *(
                        f"{location.path(feed)}/batch_id={batch_id}"
                        for location in (staging, feeds)
                    )
                )
    finally:
        fs.remove(staging_path)
