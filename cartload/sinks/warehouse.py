"""The ten warehouse tables, stored in one directory, each with a persistent load history.

Batch loads and the order stream share this history, which is stored in every commit. A batch load
reads a run's entire delivery and marks the run as *finished*. The stream cannot tell when a
delivery is complete, so it only marks the run as *streamed*. The stream skips finished runs, and a
batch load of a streamed run replaces the streamed rows with its own.

Both apply the `erased` suppression list, so erased customers' PII is never written.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.schemas import struct_of, table_schema
from cartload.session import new_folder_path
from cartload.sinks.suppression import Suppression
from cartload.sinks.table import Commit, Partitioning, Table
from cartload.sources.feeds import (
    Delivery,
    collect_by_run,
    collect_deliveries,
    batch_id_filter,
)

WRITTEN = "written"
EMPTY = "empty"
SUPERSEDED = "superseded"
WITHHELD = "withheld"

# Lines and bodies quarantined by a repair are identified by `seq`, and pages by `file_name`.
_QUARANTINE_SCHEMA = (
    "feed STRING, batch_id BIGINT, seq BIGINT, file_name STRING, text STRING"
)

# Most orders have no row in these tables.
_SPARSE_TABLES = ("discounts", "refunds")

_ORDER_DAY = "date_from_unix_date(int(floor(unix_seconds(created_at) / 86400)))"
_PARTITIONINGS = {
    "orders": Partitioning("order_month", f"trunc({_ORDER_DAY}, 'month')")
}


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one run into one table, including the resulting row count."""

    status: str
    rows_written: int
    rows_total: int
    replaced: bool = False


class Warehouse:
    """Tables stored at `<folder>/<table>`. Defaults to a new directory under the shared one."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder_path(spark, "warehouse")
        self.erased = Suppression(spark, self.folder)
        self._tables: dict[str, Table] = {}
        self._runs = Table(spark, f"{self.folder}/runs", StructType())
        self._aside = Table(
            spark,
            f"{self.folder}/set_aside",
            struct_of(_QUARANTINE_SCHEMA),
            sparse=True,
        )

    def table(self, name: str) -> Table:
        if name not in self._tables:
            table_args = (
                table_schema(name),
                name in _SPARSE_TABLES,
                _PARTITIONINGS.get(name),
            )
            self._tables[name] = Table(self.spark, f"{self.folder}/{name}", *table_args)
        return self._tables[name]

    def run_starts(self) -> dict[int, int]:
        """Return the start time, in Unix seconds, of every run that a load has picked up."""
        return {
            int(run): start for run, start in self._runs.last_commit().progress.items()
        }

    def record_runs(self, start_times: Mapping[int, int]) -> None:
        if start_times.keys() - self.run_starts().keys():
            self._runs.commit(
                [], {str(run): start for run, start in start_times.items()}
            )

    def read(self, name: str) -> DataFrame:
        """Read a table's columns, plus the `batch_id` of the run that loaded each row."""
        return self.table(name).read().drop("seq")

    def row_count(self, name: str) -> int:
        """Return the row count, scanning the table only if it has changed since its last load."""
        commit = self.table(name).last_commit()
        stats = commit.progress.get("counted", {"version": 0, "rows": 0})
        return (
            stats["rows"]
            if stats["version"] == commit.version
            else self.read(name).count()
        )

    def finished_loads(self, name: str) -> dict[int, LoadResult]:
        """Return the table's finished loads, keyed by run."""
        return _get_finished_loads(self.table(name).last_commit())

    def streamed_runs(self, name: str) -> set[int]:
        """Return the unfinished runs for which the stream has written rows to the table."""
        return set(self.table(name).last_commit().progress.get("streamed", ()))

    def reached_runs(self, name: str) -> set[int]:
        """Return the finished runs, excluding those that a repair withheld from the table."""
        return {
            run
            for run, load in self.finished_loads(name).items()
            if load.status != WITHHELD
        }

    def stored_runs(self, name: str) -> set[int]:
        """Return the finished runs whose rows, if any, are still in the table."""
        finished = self.finished_loads(name)
        return self.reached_runs(name) - _get_superseded_runs(finished, finished)

    def set_aside(self, malformed_df: DataFrame) -> None:
        """Quarantine malformed records in the `set_aside` table, so that later loads skip them."""
        parent = self._aside.last_commit()
        write_id = self._aside.write(malformed_df)
        if affected := collect_deliveries(self._aside.read([write_id])):
            progress = {"deliveries": sorted(self.incomplete_deliveries() | affected)}
            writes = self._aside.merged([*parent.writes, write_id])
            self._aside.commit(writes, progress, replace=True, after=parent)

    def incomplete_deliveries(self) -> set[Delivery]:
        """Return the deliveries that have quarantined records."""
        return set(map(tuple, self._aside.last_commit().progress.get("deliveries", ())))

    def load(
        self,
        name: str,
        df: DataFrame,
        runs: Collection[int],
        overwrite_runs: Collection[int],
        withheld_runs: Collection[int] = (),
    ) -> None:
        """Load the rows of the unfinished `runs` from `df`, as if the runs were loaded in order.

        A run in `overwrite_runs` replaces the rows of all earlier runs, and any other run appends.
        A run that is empty or in `withheld_runs` leaves the table unchanged. The whole load is a
        single commit, and rows that a later run overwrites are counted but never written. Runs may
        arrive late after a repair, but never overwrite a newer run's rows. Compaction bounds the
        number of live directories.
        """
        table = self.table(name)
        df = self.erased.applied(name, df)
        parent = table.last_commit()
        finished = _get_finished_loads(parent)
        streamed = self.streamed_runs(name)
        runs = set(runs) - finished.keys()
        skipped = dict.fromkeys(_get_superseded_runs(runs, finished), SUPERSEDED)
        skipped |= dict.fromkeys(withheld_runs, WITHHELD)
        writes, counts = _write_retained_rows(
            table, df, runs - skipped.keys(), overwrite_runs
        )

        last_overwrite = max(
            (run for run in overwrite_runs if run in counts), default=None
        )
        retained_writes, retained_count = self._lasting_rows(
            name, last_overwrite, streamed & runs
        )
        total = retained_count if last_overwrite is None else self.row_count(name)
        for run in sorted(runs):
            count = counts.get(run, 0)
            replaced = count > 0 and run in overwrite_runs
            total = count + (retained_count if replaced else total)
            status = skipped.get(run, WRITTEN if count else EMPTY)
            finished[run] = LoadResult(status, count, total, replaced)
        progress = {
            "loads": {run: asdict(load) for run, load in finished.items()},
            "streamed": sorted(
                streamed - runs - _get_superseded_runs(streamed, finished)
            ),
            "counted": {"version": parent.version + 1, "rows": total},
        }
        table.commit(
            table.merged([*retained_writes, *writes]),
            progress,
            replace=True,
            after=parent,
        )

    def append_increment(self, name: str, df: DataFrame, epoch: int) -> None:
        """Idempotently append a micro-batch, skipping rows from finished or superseded runs.

        Fails if a batch load commits concurrently; the micro-batch is then retried on restart.
        """
        table = self.table(name)
        df = self.erased.applied(name, df)
        parent = table.last_commit()
        if parent.progress.get("epoch", -1) >= epoch:
            return
        write_id = table.write(df.filter(_is_pending_run(_get_finished_loads(parent))))
        counts = _count_rows_by_run(table.read([write_id]))
        progress = {
            "epoch": epoch,
            "streamed": sorted(self.streamed_runs(name) | counts.keys()),
        }
        writes = [*parent.writes, write_id] if counts else parent.writes
        table.commit(table.merged(writes), progress, replace=True, after=parent)

    def _lasting_rows(
        self, name: str, overwrite_run: int | None, reloaded_runs: Collection[int]
    ) -> tuple[list[str], int]:
        """Return the writes and row count retained when `overwrite_run` overwrites the table.

        Streamed rows of `reloaded_runs` are always dropped, since the batch load replaces them.
        """
        table = self.table(name)
        if overwrite_run is None and not reloaded_runs:
            return table.last_commit().writes, self.row_count(name)
        delete_condition = batch_id_filter(reloaded_runs)
        if overwrite_run is not None:
            other_runs = self.finished_loads(name).keys() | self.streamed_runs(
                name
            ) - set(reloaded_runs)
            if not (
                table.last_commit().writes
                and any(run > overwrite_run for run in other_runs)
            ):
                return [], 0
            delete_condition |= F.col("batch_id") < overwrite_run
        writes = table.without(delete_condition)
        return writes, table.read(writes).count()


def _write_retained_rows(
    table: Table, df: DataFrame, runs: Collection[int], overwrite_runs: Collection[int]
) -> tuple[list[str], dict[int, int]]:
    """Write the rows that no later run overwrites.

    Returns the non-empty writes and the row count of each non-empty run. Runs before the last
    overwrite run are counted but not written, unless that run turns out to be empty.
    """
    writes = []

    def write_runs(selected_runs: Collection[int]) -> dict[int, int]:
        write_id = table.write(df.filter(batch_id_filter(selected_runs)))
        written_counts = _count_rows_by_run(table.read([write_id]))
        writes.extend([write_id] if written_counts else [])
        return written_counts

    def get_runs_since_last_overwrite(candidates: Collection[int]) -> set[int]:
        last_overwrite = max(
            (run for run in candidates if run in overwrite_runs), default=None
        )
        return {
            run for run in candidates if last_overwrite is None or run >= last_overwrite
        }

    expected_runs = get_runs_since_last_overwrite(runs)
    counts = write_runs(expected_runs) if expected_runs else {}
    if earlier_runs := set(runs) - expected_runs:
        counts |= _count_rows_by_run(df.filter(batch_id_filter(earlier_runs)))
    if fallback_runs := get_runs_since_last_overwrite(counts) - expected_runs:
        write_runs(fallback_runs)
    return writes, counts


def _get_finished_loads(commit: Commit) -> dict[int, LoadResult]:
    return {
        int(run): LoadResult(**load)
        for run, load in commit.progress.get("loads", {}).items()
    }


def _get_last_overwrite_run(finished: Mapping[int, LoadResult]) -> int | None:
    """Return the latest run that overwrote the table, if any."""
    return max((run for run, load in finished.items() if load.replaced), default=None)


def _get_superseded_runs(
    runs: Iterable[int], finished: Mapping[int, LoadResult]
) -> set[int]:
    """Return the `runs` that precede the table's latest overwrite."""
    last_overwrite = _get_last_overwrite_run(finished)
    return (
        set()
        if last_overwrite is None
        else {run for run in runs if run < last_overwrite}
    )


def _is_pending_run(finished: Mapping[int, LoadResult]) -> Column:
    """Return a filter for rows whose run is neither finished nor superseded."""
    unfinished = ~batch_id_filter(
        finished.keys() - _get_superseded_runs(finished, finished)
    )
    last_overwrite = _get_last_overwrite_run(finished)
    return (
        unfinished
        if last_overwrite is None
        else unfinished & (F.col("batch_id") > last_overwrite)
    )


def _count_rows_by_run(df: DataFrame) -> dict[int, int]:
    return collect_by_run(df.groupBy("batch_id").count())
