"""Load runs and their incremental lookback windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.times import SECONDS_PER_HOUR
from cartload.settings import BACKFILL, INCREMENTAL
from cartload.sources.feeds import Feeds


def read_runs(feeds: Feeds, mode: str | None = None) -> DataFrame:
    """Read the runs, optionally filtered by mode, adding the lookback window's start as `cutoff`.

    The cutoff is derived from the run's recorded start time rather than the wall clock, so a rerun
    selects the same records.
    """
    lookback_seconds = feeds.settings.lookback_hours * SECONDS_PER_HOUR
    cutoff = F.timestamp_seconds(F.unix_seconds("as_of") - lookback_seconds)
    runs_df = feeds.read("load_runs").withColumn("cutoff", cutoff)
    return runs_df if mode is None else runs_df.filter(F.col("run_mode") == mode)


def filter_by_runs(
    records_df: DataFrame, runs_df: DataFrame, condition: Column
) -> DataFrame:
    """Semi-join records to runs on `batch_id` and `condition`, which may use `run_mode` and `cutoff`."""
    windows_df = runs_df.selectExpr("batch_id AS _run", "run_mode", "cutoff")
    return records_df.join(
        windows_df, F.expr("batch_id = _run") & condition, "left_semi"
    )


def in_window(
    records_df: DataFrame, runs_df: DataFrame, updated_at: Column
) -> DataFrame:
    """Keep all backfill records, and incremental records updated at or after their run's cutoff."""
    mode = F.col("run_mode")
    is_incremental_change = (mode == INCREMENTAL) & (updated_at >= F.col("cutoff"))
    return filter_by_runs(
        records_df, runs_df, (mode == BACKFILL) | is_incremental_change
    )


def get_last_run_time(feeds: Feeds) -> Column:
    """Return the latest run's start time as a literal, which all reports use as the current time."""
    (micros,) = feeds.read("load_runs").agg(F.unix_micros(F.max("as_of"))).first()
    return F.timestamp_micros(F.lit(micros).cast("long"))
