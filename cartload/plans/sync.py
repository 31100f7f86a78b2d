"""End-to-end sync: ingest, load, merge and publish a run's raw files in a single call.

Each of the four steps tracks its own progress: feeds record their runs, tables record their loads
and merges, and each published copy records the table version it reflects. The sync is therefore
idempotent: an interrupted call can be retried, and repeating a completed one is a no-op.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.merges import CURRENT_TABLES, VERSION_COLUMNS, catch_up
from cartload.plans.store import ALL_MODES, FAILED, load_runs, get_run_modes
from cartload.schemas import ID_COLUMNS, TABLES
from cartload.session import LOAD_SETTINGS, configured, run_in_parallel, materialize
from cartload.settings import MODES, validate_known_names
from cartload.sinks.catalog import PublishedCopy, get_published_copy
from cartload.sinks.keyed import open_table
from cartload.sinks.publishing import PublishedFolder
from cartload.sinks.table import Table, last_commit
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds, collect_batch_ids
from cartload.sources.fetched import FetchedRuns, RawFiles
from cartload.sources.ingest import ingest

COMPLETE = "complete"
REJECTED = "refused"


@dataclass(frozen=True)
class SyncReport:
    """The offending file or feed for each rejected or failed run, and the tables published."""

    refused_runs: dict[int, str]
    failed_runs: dict[int, str]
    published: list[str]

    def outcome(self, run: int) -> str:
        if run in self.refused_runs:
            return REJECTED
        return FAILED if run in self.failed_runs else COMPLETE


@dataclass(frozen=True)
class Store:
    """A store's feeds, warehouse, current-state tables (`current`) and publish location.

    If `database` is set, copies are published as Spark catalog tables stored in `published_dir`.
    """

    feeds: Feeds
    warehouse: Warehouse
    published_dir: str
    current: Sequence[str] = ("current_orders",)
    database: str | None = None

    def __post_init__(self) -> None:
        validate_known_names("current tables", self.current, CURRENT_TABLES)

    @property
    def tables(self) -> list[str]:
        return list(dict.fromkeys([*TABLES, *self.current]))

    def sync(self, fetched_runs: FetchedRuns) -> SyncReport:
        """Ingest, load, merge and publish the fetched runs. No other run's files are needed.

        A rejected run changes nothing. A run that fails at some stage is still merged, and the
        output of its earlier stages is published. Neither case raises; check the returned report.
        """
        rejected_runs = ingest(self.feeds, fetched_runs)
        accepted_runs = [
            run for run in fetched_runs.batch_ids if run not in rejected_runs
        ]
        return replace(self.advance(accepted_runs), refused_runs=rejected_runs)

    def advance(self, runs: Collection[int]) -> SyncReport:
        """Load, merge and publish runs that have already been ingested."""
        failed_runs = {}
        if runs:
            failed_runs = load_runs(
                self.feeds, self.warehouse, ALL_MODES, runs
            ).failed_runs
            self._merge(self.feeds.only(runs))
        return SyncReport({}, failed_runs, self.publish())

    def publish(self) -> list[str]:
        """Publish the tables that changed since they were last published and return their names."""
        with configured(self.feeds.spark, LOAD_SETTINGS):
            results = run_in_parallel(
                self.feeds.spark, self._publish_if_changed, self.tables
            )
        return [
            table for table, was_published in zip(self.tables, results) if was_published
        ]

    def copy_of(self, table: str) -> PublishedCopy:
        return get_published_copy(
            self.feeds.spark, self.published_dir, table, self.database
        )

    def _merge(self, run_feeds: Feeds) -> None:
        def merge_table(table: str) -> None:
            catch_up(run_feeds, table, self.warehouse.folder)

        run_in_parallel(self.feeds.spark, merge_table, set(self.current))

    def _publish_if_changed(self, table: str) -> bool:
        return publish_if_changed(self.warehouse, table, self.copy_of(table))


def publish_if_changed(
    warehouse: Warehouse,
    table: str,
    published_copy: PublishedCopy,
    even_if_empty: bool = False,
) -> bool:
    """Publish a table unless its copy is up to date, or it is empty and `even_if_empty` is false.

    If the table has only been appended to since it was last published, a folder that can keep its
    existing files receives just the new rows.
    """
    spark = warehouse.spark
    path = f"{warehouse.folder}/{table}"
    published_copy.recover()
    writes = last_commit(spark, path).writes
    edition_id = _compute_edition_id(writes)
    if (
        not (writes or even_if_empty)
        or (published_edition_id := published_copy.edition()) == edition_id
    ):
        return False
    source_table = open_table(spark, path)
    new_writes = _get_writes_since(published_edition_id, writes)
    can_append = (
        new_writes
        and isinstance(source_table, Table)
        and isinstance(published_copy, PublishedFolder)
    )
    if can_append and published_copy.extend(
        source_table.read(new_writes).drop(*VERSION_COLUMNS), edition_id
    ):
        return True
    return published_copy.replace(
        source_table.read().drop(*VERSION_COLUMNS), edition_id, even_if_empty
    )


def store_end_to_end_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync each pending run in `raw_files` to `<output>/published`, one run at a time.

    Runs already in the input feeds are loaded and published first. Returns one row per pending run
    and table, with the run's outcome and metrics read from the published folder after its sync.
    """
    input_feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    store = Store(input_feeds, warehouse, f"{warehouse.folder}/published")
    store.advance(get_run_modes(input_feeds, ALL_MODES))

    pending_runs = get_pending_runs(input_feeds)
    store = replace(store, feeds=create_working_feeds(input_feeds, warehouse))
    report_dfs = [_get_published_metrics(store, 0, COMPLETE).limit(0)]
    for run in pending_runs.batch_ids:
        outcome = store.sync(pending_runs.only([run])).outcome(run)
        report_dfs.append(materialize(_get_published_metrics(store, run, outcome)))
    return reduce(DataFrame.union, report_dfs)


def get_pending_runs(feeds: Feeds) -> RawFiles:
    """Return the backfills and daily runs in `raw_runs` that are newer than any run in `feeds`."""
    raw_files = RawFiles(feeds.spark, feeds.folder)
    loadable_runs = collect_batch_ids(
        raw_files.records().filter(F.col("run_mode").isin(*MODES))
    )
    ingested_runs = collect_batch_ids(feeds.read("load_runs"))
    return raw_files.only(
        run for run in loadable_runs if not ingested_runs or run > ingested_runs[-1]
    )


def create_working_feeds(input_feeds: Feeds, warehouse: Warehouse) -> Feeds:
    """Create feeds in the warehouse folder for a job that must not modify `input_feeds`."""
    return Feeds(
        input_feeds.spark, f"{warehouse.folder}/feeds", settings=input_feeds.settings
    )


def _compute_edition_id(writes: Sequence[str]) -> str:
    return sha256(" ".join(writes).encode()).hexdigest()


def _get_writes_since(edition_id: str | None, writes: Sequence[str]) -> Sequence[str]:
    """Return the writes added since an edition, or none if its writes are no longer a prefix."""
    offsets = range(1, len(writes))
    return next(
        (
            writes[offset:]
            for offset in offsets
            if _compute_edition_id(writes[:offset]) == edition_id
        ),
        [],
    )


def _get_published_metrics(store: Store, run: int, outcome: str) -> DataFrame:
    def read_published_ids(table: str) -> DataFrame:
        id_column = ID_COLUMNS[table.removeprefix("current_")]
        published_df = store.copy_of(table).read(f"{id_column} STRING, batch_id BIGINT")
        return published_df.select(F.lit(table), "*")

    # Add a null placeholder row per table so that unpublished tables also get metrics.
    placeholders_df = store.feeds.spark.range(1).select(
        F.explode(F.lit(store.tables)).alias("table_name"),
        F.expr("string(NULL) AS id"),
        F.expr("bigint(NULL) AS run"),
    )
    metrics_df = (
        reduce(DataFrame.union, map(read_published_ids, store.tables), placeholders_df)
        .groupBy("table_name")
        .agg(
            F.lit(outcome).alias("outcome"),
            F.count_if(F.col("run") == run).alias("run_rows"),
            F.count("run").alias("rows_total"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("run").alias("last_batch_id"),
        )
    )
    return metrics_df.select(F.lit(run).cast("long").alias("batch_id"), "*")
