"""Readers for the raw files fetched by runs: a single run's folder, or a table with a row per file.

File contents by feed:

- the four bulk feeds: the JSON Lines export as downloaded; empty lines are skipped;
- `paged_orders`, `paged_customers` and `product_pages`: one response page per file;
- `order_transactions`: the response for the order whose ID is the file name (`123.json`).

A page of orders or customers is malformed ("faulty") if it is not exactly one JSON object. It
produces no rows, so unlike a malformed line it cannot be detected in the feed afterwards.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, reduce
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.files import HadoopFileSystem
from cartload.functions.documents import with_object
from cartload.operators.ordering import with_positions
from cartload.operators.versions import latest
from cartload.schemas import struct_of
from cartload.session import run_in_parallel, materialize
from cartload.settings import INCREMENTAL, MODES, validate_known_names
from cartload.sources.feeds import (
    Feeds,
    collect_batch_ids,
    collect_by_run,
    batch_id_filter,
)
from cartload.sources.landing import explode_page_records
from cartload.sources.schemas import (
    MALFORMED_PAGES_SCHEMA,
    PAGED_FEEDS,
    RAW_SCHEMAS,
    TEXT_FEEDS,
)

FETCHED_FEEDS = (*PAGED_FEEDS, *TEXT_FEEDS)

# File listings are broadcast in chunks of at most this many rows, each holding three or four numbers.
MAX_FILES_PER_CHUNK = 250_000

# Repartitioning a feed's files only pays off if each core gets more than this many.
_FILES_PER_CORE = 4


class FetchedRuns(Protocol):
    """A set of runs, identified by `batch_ids`, and the raw files they fetched."""

    batch_ids: list[int]

    def only(self, batch_ids: Iterable[int]) -> Self:
        """Filter the runs to the given batch IDs."""

    def records(self) -> DataFrame:
        """Return the runs as `load_runs` rows."""

    def missing_from(self, feeds: Feeds) -> Self:
        """Filter to the data that has not been ingested yet, without opening any fetched file."""

    def faults(self) -> dict[int, str]:
        """Map each run with a malformed page to the feed and file name of the first such page."""

    def faulty_pages(self) -> list[DataFrame]:
        """Return the malformed pages, in chunks."""

    def deliveries(self, batch_ids: Collection[int]) -> list[tuple[str, DataFrame]]:
        """Return the runs' rows as (feed, chunk) pairs, with each row's `position` in its delivery."""


class RawFiles:
    """Reader for a folder's `raw_runs` and `raw_files` tables, optionally filtered by batch ID.

    Files are deduplicated. Empty files and files from unknown runs or feeds are ignored.

    The first scan builds a listing of files and their row counts. Only this listing is deduplicated,
    sorted and cumulatively summed; it is then broadcast-joined to a second scan. File content is
    shuffled only when many files sit in so few row groups that most cores would be idle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_ids: Iterable[int] | None = None
    ):
        self._spark, self._folder = spark, folder
        runs_df, files_df = (
            spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")
            for table, schema in RAW_SCHEMAS.items()
        )
        self._runs = (
            runs_df if batch_ids is None else runs_df.filter(batch_id_filter(batch_ids))
        )
        self.batch_ids = collect_batch_ids(self._runs)
        is_selected = batch_id_filter(self.batch_ids) & F.col("feed").isin(
            *FETCHED_FEEDS
        )
        copy_id = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy")
        self._wanted = files_df.select("*", copy_id).filter(is_selected)
        self._files = self._wanted.filter(F.col("content") != "")

    def only(self, batch_ids: Iterable[int]) -> "RawFiles":
        selected_ids = set(batch_ids).intersection(self.batch_ids)
        all_selected = len(selected_ids) == len(self.batch_ids)
        return (
            self if all_selected else RawFiles(self._spark, self._folder, selected_ids)
        )

    def records(self) -> DataFrame:
        return self._runs

    def missing_from(self, feeds: Feeds) -> "RawFiles":
        return self.only(set(self.batch_ids) - feeds.ingested("load_runs"))

    def faults(self) -> dict[int, str]:
        first_file = F.min_by(F.concat_ws("/", "feed", "file_name"), "file_id")
        return collect_by_run(
            self._listing.filter("rows IS NULL").groupBy("batch_id").agg(first_file)
        )

    def faulty_pages(self) -> list[DataFrame]:
        malformed_df = self._listing.filter("rows IS NULL").select(
            "feed", "file_id", "copy"
        )
        return [
            df.select(*struct_of(MALFORMED_PAGES_SCHEMA).names)
            for _, df in self._listed(malformed_df)
        ]

    def deliveries(self, batch_ids: Collection[int]) -> list[tuple[str, DataFrame]]:
        non_empty_df = self._listing.filter(
            batch_id_filter(batch_ids) & (F.col("rows") > 0)
        )
        positioned_df = with_positions(
            non_empty_df, ["feed", "batch_id"], ["file_id"], "rows"
        )
        offsets_df = materialize(
            positioned_df.select("feed", "file_id", "copy", "preceding")
        )
        position = F.col("preceding") + F.col("position") + 1
        return [
            (
                feed,
                _parse_file_contents(files_df, feed).withColumn("position", position),
            )
            for feed, files_df in self._listed(offsets_df)
        ]

    def preview(self, feed: str) -> DataFrame:
        """Preview a feed's rows from runs with no malformed page, without numbering or deduplication."""
        is_accepted = ~batch_id_filter(self.faults())
        if feed == "load_runs":
            return self._runs.filter(is_accepted)
        return _parse_file_contents(
            self._files.filter(is_accepted & (F.col("feed") == feed)), feed
        )

    @cached_property
    def _crowded_feeds(self) -> set[str]:
        """The bulk and paged feeds that have many files but would use fewer than half of the cores."""
        num_cores = self._spark.sparkContext.defaultParallelism
        underpartitioned_df = (
            self._wanted.filter(
                F.col("feed").isin(*PAGED_FEEDS, *filter(_is_bulk_feed, TEXT_FEEDS))
            )
            .select("feed", F.spark_partition_id().alias("task"))
            .groupBy("feed")
            .agg(F.count("*").alias("files"), F.count_distinct("task").alias("tasks"))
            .filter(
                f"files > {_FILES_PER_CORE * num_cores} AND 2 * tasks < {num_cores}"
            )
        )
        return {feed for feed, *_ in underpartitioned_df.collect()}

    def _spread(self, files_df: DataFrame, feeds: Iterable[str]) -> DataFrame:
        if self._crowded_feeds.isdisjoint(feeds):
            return files_df
        return files_df.repartition(self._spark.sparkContext.defaultParallelism, "copy")

    @cached_property
    def _listing(self) -> DataFrame:
        """The deduplicated file listing; `rows` is each file's row count, or null for a malformed page."""
        array_keys = {feed: key for feed, (key, _) in PAGED_FEEDS.items()}
        page_schema = struct_of(
            ", ".join(f"{key} ARRAY<STRING>" for key in array_keys.values())
        )
        files_df = self._spread(self._files, FETCHED_FEEDS)
        pages_df = files_df.withColumn(
            "text", F.when(F.col("feed").isin(*array_keys), F.col("content"))
        )
        row_count = F.when(
            F.col("feed").isin(*filter(_is_bulk_feed, TEXT_FEEDS)), F.size(_lines())
        )
        for feed, key in array_keys.items():
            record_count = F.expr(
                f"nvl2(page, coalesce(array_size(page.{key}), 0), NULL)"
            )
            row_count = row_count.when(F.col("feed") == feed, record_count)
        counts_df = with_object(pages_df, "text", page_schema, "page").select(
            "file_id",
            "copy",
            "batch_id",
            "feed",
            "file_name",
            row_count.otherwise(1).alias("rows"),
        )
        return materialize(latest(counts_df, ["file_id"], ["copy"]))

    def _listed(self, listing_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        """Join listing entries to their files, yielding one chunk per feed and `file_id` range."""
        for min_id, max_id, feeds in _split_into_chunks(
            listing_df, "file_id", F.collect_set("feed")
        ):
            for feed in feeds:
                is_in_chunk = (F.col("feed") == feed) & F.col("file_id").between(
                    min_id, max_id
                )
                chunk_df = F.broadcast(listing_df.filter(is_in_chunk).drop("feed"))
                files_df = self._files.filter(is_in_chunk).join(
                    chunk_df, ["file_id", "copy"]
                )
                yield feed, self._spread(files_df, [feed])


@dataclass(frozen=True)
class RunFolder:
    """Reader for one run that started at `as_of`, with a subfolder per feed read in file name order.

    Files may be compressed, and an export may be a single file of any size. For `order_transactions`,
    `.jsonl` files may hold one response per line, with the order ID added as the first key:
    `{"request_order_id": 1, "transactions": [...]}`.
    """

    spark: SparkSession
    folder: str
    batch_id: int
    as_of: datetime
    mode: str = INCREMENTAL
    skipped_feeds: Collection[str] = ()

    def __post_init__(self) -> None:
        validate_known_names("modes", [self.mode], MODES)
        validate_known_names("feeds", self._subfolders, FETCHED_FEEDS)
        if self.as_of.tzinfo is None:
            raise ValueError("The start of a run needs a time zone.")
        if not self._subfolders:
            raise FileNotFoundError(f"No feed folders in {self.folder}")

    @property
    def batch_ids(self) -> list[int]:
        return [self.batch_id]

    def only(self, batch_ids: Iterable[int]) -> "RunFolder":
        if self.batch_id not in batch_ids:
            raise ValueError(
                f"The files in {self.folder} are those of run {self.batch_id}."
            )
        return self

    def records(self) -> DataFrame:
        run_df = self.spark.range(self.batch_id, self.batch_id + 1).toDF("batch_id")
        return run_df.withColumns(
            {"run_mode": F.lit(self.mode), "as_of": F.lit(self.as_of)}
        )

    def missing_from(self, feeds: Feeds) -> "RunFolder":
        """Skip feeds already ingested. A deleted delivery counts as missing, so it can be refetched."""
        ingested_feeds = {
            feed for feed in self._subfolders if self.batch_id in feeds.ingested(feed)
        }
        salvaged_feeds = {
            feed for _, feed in feeds.only(self.batch_ids).incomplete_deliveries()
        }
        return replace(self, skipped_feeds=ingested_feeds | salvaged_feeds)

    def faults(self) -> dict[int, str]:
        first_file = F.min(F.concat_ws("/", "feed", "file_name"))
        first_file_dfs = (
            df.groupBy("batch_id").agg(first_file) for df in self.faulty_pages()
        )
        return next(filter(None, map(collect_by_run, first_file_dfs)), {})

    def faulty_pages(self) -> list[DataFrame]:
        malformed_dfs = (
            self._pages(feed).filter("page IS NULL")
            for feed in self._among(PAGED_FEEDS)
        )
        columns = struct_of(MALFORMED_PAGES_SCHEMA).names
        return [
            df.withColumnRenamed("value", "content").select(*columns)
            for df in malformed_dfs
        ]

    def deliveries(self, batch_ids: Collection[int]) -> list[tuple[str, DataFrame]]:
        feeds = self._among(FETCHED_FEEDS) if self.batch_id in batch_ids else []
        chunks_per_feed = run_in_parallel(self.spark, self._numbered_rows, feeds)
        return [
            (feed, chunk)
            for feed, chunks in zip(feeds, chunks_per_feed)
            for chunk in chunks
        ]

    @cached_property
    def _subfolders(self) -> list[str]:
        return HadoopFileSystem(self.spark, self.folder).names(self.folder)

    def _among(self, feeds: Collection[str]) -> list[str]:
        return [
            feed
            for feed in self._subfolders
            if feed in set(feeds) - set(self.skipped_feeds)
        ]

    def _numbered_rows(self, feed: str) -> list[DataFrame]:
        """Return the feed's rows in chunks, numbered by `position` without shuffling them.

        A task reads each file split (`piece`) in order, so only the per-split row counts need
        sorting. Each split's starting offset is then broadcast-joined to its rows, chunk by chunk.
        """
        if feed in PAGED_FEEDS:
            df = explode_page_records(
                self._pages(feed).filter("page IS NOT NULL").drop("page"), feed
            )
        else:
            df = self._texts(feed).withColumnRenamed("value", TEXT_FEEDS[feed].column)
        df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        splits_df = df.groupBy("piece").agg(
            F.min("_row").alias("_first"), F.count("*").alias("n")
        )
        positioned_df = with_positions(splits_df, [], ["piece"], "n")
        offset_exprs = (
            "xxhash64(piece) AS _piece",
            "_first",
            "_first + n - 1 AS _last",
            "preceding",
        )
        offsets_df = materialize(positioned_df.selectExpr(*offset_exprs))
        is_in_split = F.expr(
            "xxhash64(piece) = _piece AND _row BETWEEN _first AND _last"
        )
        return [
            df.filter(F.col("_row").between(first_row, last_row))
            .join(
                F.broadcast(
                    offsets_df.filter(F.col("_first").between(first_row, last_row))
                ),
                is_in_split,
            )
            .withColumn("position", F.expr("preceding + _row - _first + 1"))
            for first_row, _, last_row in _split_into_chunks(
                offsets_df, "_first", F.max("_last")
            )
        ]

    def _pages(self, feed: str) -> DataFrame:
        return with_object(self._texts(feed), "value", StructType(), "page")

    def _texts(self, feed: str) -> DataFrame:
        def read_text_files(order_id: Column, **options) -> DataFrame:
            texts_df = self.spark.read.schema("value STRING").text(
                f"{self.folder}/{feed}", **options
            )
            return texts_df.select(
                "value",
                "_metadata.file_name",
                F.col("_metadata.file_path").alias("file"),
                F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                    "piece"
                ),
                F.lit(feed).alias("feed"),
                F.lit(self.batch_id).cast("long").alias("batch_id"),
                order_id.alias("request_order_id"),
            ).filter("value != ''")

        id_from_file_name = _order_id_from_file_name(F.col("_metadata.file_name"))
        if feed != "order_transactions":
            return read_text_files(id_from_file_name, wholetext=not _is_bulk_feed(feed))
        id_from_payload = F.regexp_extract(
            "value", r'^\s*\{\s*"request_order_id"\s*:\s*(\d+)', 1
        )
        dfs = (
            read_text_files(
                id_from_file_name, wholetext=True, pathGlobFilter="*.{json,json.*}"
            ),
            read_text_files(
                id_from_payload.try_cast("bigint"), pathGlobFilter="*.jsonl*"
            ),
        )
        return reduce(DataFrame.union, dfs)


def _split_into_chunks(df: DataFrame, id_col: str, agg_expr: Column) -> Iterator[tuple]:
    """Yield (min, max, `agg_expr`) per range of the unique `id_col`, up to `MAX_FILES_PER_CHUNK` rows."""
    range_aggs = F.count("*"), F.min(id_col), F.max(id_col)
    count, min_id, max_id, agg_value = df.agg(*range_aggs, agg_expr).first()
    if count > MAX_FILES_PER_CHUNK:
        is_lower_half = F.col(id_col) <= (min_id + max_id) // 2
        yield from _split_into_chunks(df.filter(is_lower_half), id_col, agg_expr)
        yield from _split_into_chunks(df.filter(~is_lower_half), id_col, agg_expr)
    elif count:
        yield min_id, max_id, agg_value


def _is_bulk_feed(feed: str) -> bool:
    return feed in TEXT_FEEDS and TEXT_FEEDS[feed].array is None


def _lines() -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(
        F.split(F.replace("content", F.lit("\r"), F.lit("\n")), "\n"), ""
    )


def _order_id_from_file_name(file_name: Column) -> Column:
    return F.regexp_extract(
        file_name, r"^([+-]?\d+)(?:\.json(?:\.gz)?)?\z", 1
    ).try_cast("bigint")


def _parse_file_contents(files_df: DataFrame, feed: str) -> DataFrame:
    """Explode each file's `content` into rows with a zero-based `position` within the file."""
    if feed in PAGED_FEEDS:
        pages_df = files_df.withColumnsRenamed(
            {"content": "value", "file_name": "file"}
        )
        return explode_page_records(pages_df, feed)
    exploded_texts = F.posexplode(
        _lines() if _is_bulk_feed(feed) else F.array("content")
    )
    order_id = _order_id_from_file_name(F.col("file_name")).alias("request_order_id")
    return files_df.select(
        "*", order_id, exploded_texts.alias("position", TEXT_FEEDS[feed].column)
    )
