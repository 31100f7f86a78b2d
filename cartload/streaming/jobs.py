"""Shared streaming utilities: file sources, checkpointing and exactly-once writes.

Deliveries can be arbitrarily late and late rows must not be dropped, so no job sets a watermark.
Without one, streaming state could never be evicted, so jobs keep their state in tables instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartload.operators.joins import lookup
from cartload.schemas import struct_of
from cartload.sinks.keyed import KeyedTable
from cartload.sinks.table import Table
from cartload.sources.schemas import FEED_SCHEMAS


def read_feed_stream(
    spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a feed's directory or its `batch_id=` partition directories."""
    # Spark puts partition columns last, and a stream's column order must not change.
    fields = sorted(
        struct_of(FEED_SCHEMAS[feed]), key=lambda field: field.name == "batch_id"
    )
    reader = spark.readStream.schema(StructType(fields))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its `foreachBatch` handler and a reader for the current output.

    Progress is saved in `checkpoint`, so a rebuilt and restarted job resumes from there. Spark
    replays an interrupted micro-batch on restart, so `apply` must be idempotent.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    checkpoint: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def filter_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows not in `existing`, using a null-safe anti join on all columns."""
    return lookup(incoming, existing, incoming.columns, "left_anti")


def is_epoch_applied(table: Table | KeyedTable, epoch_id: int) -> bool:
    """Return whether the micro-batch with this epoch ID is already committed to the table."""
    return table.last_commit().progress.get("epoch", -1) >= epoch_id


def append_idempotent(table: Table, df: DataFrame, epoch_id: int) -> None:
    """Append a micro-batch's rows unless an earlier attempt already committed them."""
    if not is_epoch_applied(table, epoch_id):
        table.append(df, {"epoch": epoch_id})
