"""Recover data from rejected and failed runs that cannot be refetched.

A repair quarantines a run's malformed input and loads the rest using the run's own mode and window.
A partial export is not a full snapshot, so a stage that would overwrite a table with it is
*withheld*: it writes nothing, and later stages continue.

Regardless of when or in what order runs are repaired, the result is the same as loading every run
this way in sequence: a run adds nothing to a table that a later run has overwritten, and overwrites
only rows from earlier runs.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.store import ALL_MODES, LoadReport, load_runs, get_run_modes
from cartload.plans.sync import create_working_feeds, get_pending_runs
from cartload.schemas import TABLES
from cartload.session import materialize
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds, malformed_texts
from cartload.sources.fetched import FetchedRuns
from cartload.sources.ingest import ingest
from cartload.sources.schemas import TEXT_FEEDS


def repair_runs(
    feeds: Feeds,
    warehouse: Warehouse,
    runs: Collection[int],
    rejected_files: FetchedRuns | None = None,
) -> LoadReport:
    """Finish loading the given runs, quarantining their malformed input via `set_aside`.

    Rejected runs are not in the feeds, so their files must be passed as `rejected_files`. Completed
    loads are skipped, so a repair is idempotent and can be restarted after an interruption.
    """
    if rejected_files:
        ingest(feeds, rejected_files.only(runs), salvage=True)
    loaded_runs = set.intersection(
        *(set(warehouse.finished_loads(name)) for name in TABLES)
    )
    quarantined_runs = {run for run, _ in warehouse.incomplete_deliveries()}
    if (
        unchecked_runs := get_run_modes(feeds, ALL_MODES, runs).keys()
        - loaded_runs
        - quarantined_runs
    ):
        warehouse.set_aside(_find_malformed_input(feeds.only(unchecked_runs)))
    return load_runs(feeds, warehouse, ALL_MODES, runs)


def failed_runs_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all runs, including those in `raw_files`, then repair any that were rejected or failed.

    Returns row counts per table and run, before and after the repair.
    """
    historical_feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    pending_runs = get_pending_runs(historical_feeds)
    working_feeds = create_working_feeds(historical_feeds, warehouse)
    rejected_runs = ingest(working_feeds, pending_runs).keys()
    failed_historical_runs = load_runs(
        historical_feeds, warehouse, ALL_MODES
    ).failed_runs.keys()
    failed_recent_runs = load_runs(
        working_feeds, warehouse, ALL_MODES
    ).failed_runs.keys()
    before_df = materialize(_count_stored_rows(warehouse, "rows_before"))

    repair_runs(
        working_feeds, warehouse, rejected_runs | failed_recent_runs, pending_runs
    )
    repair_runs(historical_feeds, warehouse, failed_historical_runs)
    after_df = _count_stored_rows(warehouse, "rows_after")
    return before_df.join(after_df, ["table_name", "batch_id"], "full").fillna(0)


def _find_malformed_input(feeds: Feeds) -> DataFrame:
    malformed_text_dfs = (
        malformed_texts(feeds.read(feed), feed).selectExpr(
            f"'{feed}'", "batch_id", "seq", "NULL", feed_spec.column
        )
        for feed, feed_spec in TEXT_FEEDS.items()
    )
    malformed_pages_df = feeds.faulty_pages().selectExpr(
        "feed", "batch_id", "bigint(NULL) AS seq", "file_name", "content AS text"
    )
    return reduce(DataFrame.union, malformed_text_dfs, malformed_pages_df)


def _count_stored_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    batch_id_dfs = (
        warehouse.read(name).select(F.lit(name), "batch_id") for name in TABLES
    )
    stored_df = reduce(DataFrame.union, batch_id_dfs).toDF("table_name", "batch_id")
    return stored_df.groupBy("table_name", "batch_id").agg(
        F.count("*").alias(count_column)
    )
