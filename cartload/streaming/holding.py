"""Buffering for records that arrive before their run is recorded.

A run is recorded only after all its deliveries have landed, so a stream can see records whose
load window is not known yet. Dropping them would lose the whole delivery.
"""

from pyspark.sql import DataFrame

from cartload.sinks.table import Table
from cartload.sources.feeds import collect_batch_ids, batch_id_filter
from cartload.streaming.jobs import is_epoch_applied


def buffer_until_run_recorded(
    batch_df: DataFrame, epoch_id: int, runs: DataFrame, buffer: Table
) -> DataFrame:
    """Return the micro-batch's records for recorded `runs`, plus buffered ones whose run is now recorded.

    The remaining records are added to `buffer`. The pending runs are committed before any record is
    returned, so a replayed micro-batch yields the same records even if more runs were recorded since.
    """
    if not is_epoch_applied(buffer, epoch_id):
        pending_ids = set(buffer.last_commit().progress.get("waiting", ()))
        incoming_ids = set(collect_batch_ids(batch_df))
        recorded_ids = set(
            collect_batch_ids(runs.filter(batch_id_filter(pending_ids | incoming_ids)))
        )
        unrecorded_ids = incoming_ids - recorded_ids
        writes = (
            [buffer.write(batch_df.filter(batch_id_filter(unrecorded_ids)))]
            if unrecorded_ids
            else []
        )
        progress = {
            "epoch": epoch_id,
            "waiting": sorted((pending_ids | unrecorded_ids) - recorded_ids),
            "released": sorted(pending_ids & recorded_ids),
        }
        buffer.commit(writes, progress, replace=not pending_ids)
    progress = buffer.last_commit().progress
    released = buffer.read().filter(batch_id_filter(progress["released"]))
    return batch_df.filter(~batch_id_filter(progress["waiting"])).unionByName(released)
