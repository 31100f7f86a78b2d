"""Incrementally maintained aggregates that stay correct when records are updated.

A streaming aggregation can add a row but never retract one. Instead, each record's current version
is stored in a fact table. A micro-batch looks up only its own keys there, and the aggregate is
adjusted by the delta between the old and new versions.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.versions import latest, get_latest_updates
from cartload.session import cached, materialized
from cartload.sinks.keyed import KeyedTable
from cartload.streaming.jobs import is_epoch_applied


@contextmanager
def replacing_facts(
    spark: SparkSession, facts: KeyedTable, increment: DataFrame, version: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the records that are new or newer than in `facts`, with the previous row in `replaced`.

    They are upserted only after the `with` block completes. A micro-batch replayed before then
    yields the same changes, and one replayed afterwards yields none.
    """
    with cached(latest(increment, facts.keys, version)) as incoming:
        updates = get_latest_updates(
            incoming, facts.matching(incoming), facts.keys, version, facts.columns
        )
        with materialized(spark, updates) as changes:
            yield changes
            facts.put(changes)


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return each new fact with a `sign` of 1 and each replaced fact with a `sign` of -1."""
    retractions = changes.dropna(subset="replaced").selectExpr(
        "replaced.*", "-1L AS sign"
    )
    return changes.selectExpr("* EXCEPT (replaced)", "1L AS sign").unionByName(
        retractions
    )


class RunningTotals(KeyedTable):
    """Running sums per key, updated with deltas. A key is deleted when its `orders` reaches 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        partition: str,
    ):
        super().__init__(spark, path, schema, keys, partition)
        self._amounts = [field for field in schema if field.name not in keys]

    def after(self, deltas: DataFrame) -> DataFrame:
        """Return updated totals for the keys in `deltas`, with the prior count in `orders_before`."""
        existing = self.matching(deltas).withColumn("orders_before", F.col("orders"))
        incoming = deltas.select(*self.columns, F.lit(0).alias("orders_before"))
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in self._amounts
        )
        grouped = existing.unionByName(incoming).groupBy(*self.keys)
        return grouped.agg(*sums, F.max("orders_before").alias("orders_before"))

    def put_once(self, totals: DataFrame, epoch_id: int) -> None:
        """Write the totals returned by `after`, unless this epoch is already committed."""
        if not is_epoch_applied(self, epoch_id):
            self.put(
                totals.filter("orders != 0"),
                totals.filter("orders = 0"),
                {"epoch": epoch_id},
            )
