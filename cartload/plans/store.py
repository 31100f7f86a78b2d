"""Store load job: loads backfills and incremental runs into the ten warehouse tables.

A run executes `STAGES` in order. A stage whose delivery contains malformed records writes nothing
and fails that run. Output from earlier stages is kept, and later runs still proceed.

Each table is written once, however many runs are pending: the job first finds the stage at which
each run fails, then writes each table with the rows of the runs that reach it. Completed loads are
recorded with the table, so the job is safe to restart: it skips completed loads and retries failed
ones. Once a repair has quarantined a delivery's malformed records, its stage continues without
them, but never overwrites a table with the incomplete data.

When several tables are loaded, an export they would scan repeatedly is validated and parsed in a
single pass into the shared folder, from which each table reads only the rows and columns it needs.
"""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.plans.stages import STAGES, Stage, StageInput
from cartload.schemas import ID_COLUMNS, TABLES, table_schema
from cartload.session import LOAD_SETTINGS, configured, run_in_parallel
from cartload.settings import (
    BACKFILL,
    INCREMENTAL,
    MODES,
    Settings,
    validate_known_names,
)
from cartload.sinks.warehouse import LoadResult, Warehouse
from cartload.sources.feeds import (
    Delivery,
    Feeds,
    collect_batch_ids,
    collect_by_run,
    batch_id_filter,
    malformed_texts,
)
from cartload.sources.runs import read_runs
from cartload.sources.schemas import TEXT_FEEDS
from cartload.tables.order_versions import order_buyers

logger = logging.getLogger(__name__)

ALL_MODES = "all"
FAILED = "failed"
NOT_REACHED = "not_reached"

_REPORT_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "table_name": pa.string(),
        "status": pa.string(),
        "rows_written": pa.int64(),
        "rows_total": pa.int64(),
    }
)


@dataclass(frozen=True)
class LoadReport:
    """Load results per run and table, and the malformed feed for each failed run."""

    loads: dict[tuple[int, str], LoadResult]
    failed_runs: dict[int, str]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"batch_id": batch_id, "table_name": table, **vars(result)}
            for (batch_id, table), result in self.loads.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


class StoreLoad:
    """Job that loads `tables` for the runs in `run_modes`, a mapping of `batch_id` to run mode.

    Only the stages that build those tables are executed, so a malformed delivery of an unrelated
    feed does not block a table that is loaded on its own.
    """

    def __init__(
        self, feeds: Feeds, run_modes: Mapping[int, str], tables: Sequence[str] = TABLES
    ):
        validate_known_names("tables", tables, TABLES)
        self.feeds = feeds
        self.run_modes = dict(sorted(run_modes.items()))
        self.tables = list(dict.fromkeys(tables))
        self.stages = [stage for stage in STAGES if stage.builders.keys() & set(tables)]

    def run(self, warehouse: Warehouse, max_tables: int | None = None) -> LoadReport:
        """Run the pending loads, writing at most `max_tables` tables if it is set."""
        completed_runs = {
            table: warehouse.finished_loads(table).keys() for table in self.tables
        }
        pending_runs = {
            table: self.run_modes.keys() - completed_runs[table]
            for table in self.tables
        }
        target_tables = [table for table in self.tables if pending_runs[table]][
            :max_tables
        ]
        runs = set().union(*(pending_runs[table] for table in target_tables))
        num_stages = max(
            (self._stage_of(table, run) + 1 for table in target_tables for run in runs),
            default=0,
        )
        runs_to_load = {table: pending_runs[table] for table in target_tables}
        validated_runs_by_stage = [
            set().union(*(completed_runs.get(table, ()) for table in stage.builders))
            for stage in self.stages
        ]
        incomplete_deliveries = (
            warehouse.incomplete_deliveries() | self.feeds.incomplete_deliveries()
        )
        # Transactions and attributes reference only an order, so resolve its customer first.
        if {"orders", "transactions", "order_attributes"}.intersection(
            target_tables
        ) and warehouse.erased:
            warehouse.erased.add_orders(order_buyers(self.feeds.only(runs)))
        with ExitStack() as stack:
            decoded: dict[str, DataFrame] = {}

            def find_malformed_runs(stage_index: int) -> list[int]:
                """Return the runs whose delivery for this stage contains malformed records.

                Deliveries already loaded into a table were validated then and are skipped.
                """
                stage = self.stages[stage_index]
                repaired_runs = {
                    run for run, feed in incomplete_deliveries if feed == stage.feed
                }
                unvalidated_feeds = self._deliveries(
                    stage, runs - validated_runs_by_stage[stage_index] - repaired_runs
                )
                if stage.feed not in TEXT_FEEDS or not unvalidated_feeds.batch_ids:
                    return []
                if stage.rereads and len(self.tables) > 1:
                    required_runs = (
                        runs_to_load.get(table, ()) for table in stage.builders
                    )
                    feeds = self._deliveries(
                        stage, set(unvalidated_feeds.batch_ids).union(*required_runs)
                    )
                    decoded[stage.feed] = stack.enter_context(
                        feeds.parsed_once(stage.feed)
                    )
                return collect_batch_ids(
                    malformed_texts(
                        _rows(unvalidated_feeds, stage, decoded), stage.feed
                    )
                )

            validation_results = enumerate(
                run_in_parallel(
                    self.feeds.spark, find_malformed_runs, range(num_stages)
                )
            )
            failed_stages = {
                run: index
                for index, malformed_runs in reversed(list(validation_results))
                for run in malformed_runs
            }

            def load_table(table: str) -> None:
                eligible_runs = [
                    run
                    for run in runs_to_load[table]
                    if self._reaches(table, run, failed_stages)
                ]
                overwrite_modes = self.feeds.settings.replacing_modes(table)
                overwrite_runs = {
                    run
                    for run in eligible_runs
                    if self.run_modes[run] in overwrite_modes
                }
                withheld_runs = [
                    run
                    for run in eligible_runs
                    if self._is_withheld(table, run, incomplete_deliveries)
                ]
                if eligible_runs:
                    df = self.build(
                        table, set(eligible_runs) - set(withheld_runs), decoded
                    )
                    warehouse.load(
                        table, df, eligible_runs, overwrite_runs, withheld_runs
                    )

            run_in_parallel(self.feeds.spark, load_table, target_tables)
        return self._report(warehouse, failed_stages)

    def build(
        self,
        table: str,
        runs: Collection[int],
        decoded: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Build a table's rows for the given runs, without checking whether they may be written.

        Feeds already parsed in `decoded` are not read again.
        """
        if not runs:
            return self.feeds.spark.read.schema(table_schema(table)).parquet()
        stage_dfs = []
        for stage_index in sorted({self._stage_of(table, run) for run in runs}):
            stage = self.stages[stage_index]
            feeds = self._deliveries(stage, runs)
            stage_input = StageInput(
                _rows(feeds, stage, decoded or {}), read_runs(feeds), feeds
            )
            stage_dfs.append(
                stage.builders[table](stage_input).selectExpr(
                    *table_schema(table).names
                )
            )
        return reduce(DataFrame.union, stage_dfs)

    def _deliveries(self, stage: Stage, runs: Iterable[int]) -> Feeds:
        return self.feeds.only(
            run for run in runs if self.run_modes[run] in stage.modes
        )

    def _stage_of(self, table: str, run: int) -> int:
        return next(
            stage_index
            for stage_index, stage in enumerate(self.stages)
            if table in stage.builders and self.run_modes[run] in stage.modes
        )

    def _reaches(self, table: str, run: int, failed_stages: Mapping[int, int]) -> bool:
        return self._stage_of(table, run) < failed_stages.get(run, len(self.stages))

    def _is_withheld(
        self, table: str, run: int, incomplete_deliveries: set[Delivery]
    ) -> bool:
        """Return whether the table's stage would overwrite any table using incomplete input."""
        stage = self.stages[self._stage_of(table, run)]
        overwritten_tables = self.feeds.settings.replaced_tables.get(
            self.run_modes[run], ()
        )
        has_incomplete_input = not incomplete_deliveries.isdisjoint(
            {(run, stage.feed), (run, stage.listing)}
        )
        return has_incomplete_input and not stage.builders.keys().isdisjoint(
            overwritten_tables
        )

    def _report(
        self, warehouse: Warehouse, failed_stages: Mapping[int, int]
    ) -> LoadReport:
        loads = {}
        for table in self.tables:
            completed_loads = warehouse.finished_loads(table)
            rows_total = 0
            for run in sorted(completed_loads.keys() | self.run_modes.keys()):
                rows_total = (
                    completed_loads[run].rows_total
                    if run in completed_loads
                    else rows_total
                )
                if run in self.run_modes:
                    has_failed = failed_stages.get(run) == self._stage_of(table, run)
                    default_result = LoadResult(
                        FAILED if has_failed else NOT_REACHED, 0, rows_total
                    )
                    loads[run, table] = completed_loads.get(run, default_result)
        failed_runs = {
            run: self.stages[failed_stages[run]].feed for run in sorted(failed_stages)
        }
        for run, feed in failed_runs.items():
            logger.warning(
                "Run %d failed: its delivery of %s holds malformed text.", run, feed
            )
        return LoadReport(loads, failed_runs)


def _rows(feeds: Feeds, stage: Stage, decoded: Mapping[str, DataFrame]) -> DataFrame:
    if stage.feed in decoded:
        return decoded[stage.feed].filter(batch_id_filter(feeds.batch_ids))
    return feeds.spread(stage.feed)


def get_run_modes(
    feeds: Feeds, mode: str = INCREMENTAL, runs: Iterable[int] | None = None
) -> dict[int, str]:
    """Map `batch_id` to run mode for the recorded runs of `mode`, which may be `"all"`.

    Returns only the given `runs` or, by default, every run that has not been abandoned.
    """
    if mode not in (*MODES, ALL_MODES):
        raise ValueError(f"Unknown mode: {mode}")
    modes = MODES if mode == ALL_MODES else (mode,)
    runs_df = feeds.read("load_runs").filter(F.col("run_mode").isin(*modes))
    if runs is None:
        active_runs_df = runs_df.filter(~batch_id_filter(feeds.settings.abandoned_runs))
        return collect_by_run(active_runs_df.select("batch_id", "run_mode"))
    requested_runs = set(runs)
    run_modes = collect_by_run(
        runs_df.filter(batch_id_filter(requested_runs)).select("batch_id", "run_mode")
    )
    if missing := requested_runs - run_modes.keys():
        raise ValueError(f"Not recorded as runs of mode {mode}: {sorted(missing)}")
    return run_modes


def run_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    mode: str = INCREMENTAL,
    runs: Iterable[int] | None = None,
    tables: Sequence[str] = TABLES,
    settings: Settings | None = None,
) -> LoadReport:
    """Load the feeds in `input_dir` into the warehouse in `output_dir`.

    A failed run does not raise, because later runs must proceed; see `LoadReport.failed_runs`.
    """
    feeds = Feeds(spark, input_dir, settings=settings)
    return load_runs(feeds, Warehouse(spark, output_dir), mode, runs, tables)


def load_runs(
    feeds: Feeds,
    warehouse: Warehouse,
    mode: str = INCREMENTAL,
    runs: Iterable[int] | None = None,
    tables: Sequence[str] = TABLES,
) -> LoadReport:
    """Load runs as `run_store` does, using existing `Feeds` and `Warehouse` instances."""
    job = StoreLoad(feeds, get_run_modes(feeds, mode, runs), tables)
    start_times_df = (
        feeds.only(job.run_modes)
        .read("load_runs")
        .select("batch_id", F.unix_seconds("as_of"))
    )
    warehouse.record_runs(collect_by_run(start_times_df))
    with configured(feeds.spark, LOAD_SETTINGS):
        return job.run(warehouse)


def store_backfill_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store's full history into all ten tables and return row counts per backfill."""
    return run_store(spark, input_dir, output_dir, BACKFILL).to_frame(spark)


def store_incremental_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each daily run's changes to nine tables, refresh the catalog and return row counts."""
    return run_store(spark, input_dir, output_dir).to_frame(spark)


def store_replay_with_restart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stop_after: int = 4,
) -> DataFrame:
    """Replay all runs with a simulated restart and summarize the resulting tables.

    The first attempt stops after `stop_after` tables. The second resumes using only the state
    recorded in the tables, as after a crash, and yields the same tables as an uninterrupted job.
    """
    feeds = Feeds(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    StoreLoad(feeds, get_run_modes(feeds, ALL_MODES)).run(
        warehouse, max_tables=stop_after
    )
    run_store(spark, input_dir, warehouse.folder, ALL_MODES)
    return summarize_warehouse(warehouse)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct id count, batch count and latest `batch_id`."""

    def summarize_table(table: str) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("rows_total"),
            F.count_distinct(ID_COLUMNS[table]).alias("distinct_ids"),
            F.count_distinct("batch_id").alias("batches"),
            F.max("batch_id").alias("last_batch_id"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, TABLES))
