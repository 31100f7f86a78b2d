"""Upserts and deletes on plain Parquet, with cost proportional to the change, not the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cartload.operators.joins import lookup
from cartload.sinks.partitions import MAX_PARTITIONS
from cartload.sinks.table import Commit, Partitioning, Table, last_commit

# Minimum and maximum number of changes that accumulate before compaction.
MIN_CHANGES = 3
MAX_CHANGES = 64


class KeyedTable:
    """A merge-on-read table in which each change replaces all rows for the keys it contains.

    Changes are appended with an increasing sequence number, and reads keep the latest change per
    key. Files are partitioned by `partition`, an integer SQL expression derived from the key, so
    key lookups scan only the relevant partitions. The table is fully rewritten, with every row as
    change 0, only when the appended changes outgrow the base data or the stored `partition`
    differs. Null is a valid key. `log` is the underlying change log, including superseded changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: str = "0",
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self._partition = f"int(pmod(coalesce({partition}, 0), {MAX_PARTITIONS}))"
        self._layout = {"keys": self.keys, "partition": partition}
        change_field = StructField("_change", LongType(), metadata=self._layout)
        log_schema = StructType(
            [*schema.fields, change_field, StructField("_cleared", BooleanType())]
        )
        self.log = Table(
            spark, path, log_schema, partitioning=Partitioning("_part", self._partition)
        )

    def last_commit(self) -> Commit:
        return self.log.last_commit()

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows. A filter on the key columns is pushed down to every scan."""
        log_df = self.log.read_partitioned()
        latest_df = self._newest(
            log_df if key_filter is None else log_df.filter(key_filter)
        )
        return latest_df.filter("NOT _cleared").selectExpr(*self.columns)

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows whose key is in `lookup_df`, which is evaluated twice.

        `on` may be a subset of the key columns, provided the partition can be derived from them.
        """
        if not self.last_commit().writes:
            return self.read()
        keys_df = lookup_df.select(*(on or self.keys))
        partitions = [
            part for (part,) in keys_df.selectExpr(self._partition).distinct().collect()
        ]
        return lookup(
            self.within(partitions), keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def within(self, partitions: Sequence[int]) -> DataFrame:
        """Return the current rows for these `partition` values and any sharing a directory."""
        self._arrange()
        return self.read(
            F.col("_part").isin({part % MAX_PARTITIONS for part in partitions})
        )

    def put(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Upsert `df`, replacing all stored rows for every key in `df` or `cleared`."""
        self._arrange()
        commit = self.last_commit()
        change_df = _with_change_metadata(df, commit.version if commit.writes else 0)
        if commit.writes and cleared is not None:
            tombstones_df = _with_change_metadata(
                cleared.select(*self.keys), commit.version, cleared=True
            )
            change_df = change_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.log.commit(self._write(change_df), progress)
        self._fold_changes()

    def record(self, progress: Mapping) -> None:
        """Commit the writer's progress without changing any rows."""
        self._arrange()
        self.log.commit([], progress)

    def compact(self) -> None:
        """Rewrite the table without superseded rows, so that reads are plain scans again."""
        self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        self.log.commit(self._write(_with_change_metadata(df, 0)), replace=True)

    def _arrange(self) -> None:
        """Rewrite the table if its layout changed, since partition pruning would miss rows."""
        commit = self.last_commit()
        if (
            commit.writes
            and StructType.fromJson(commit.schema)["_change"].metadata != self._layout
        ):
            self.compact()

    def _newest(self, log_df: DataFrame) -> DataFrame:
        if len(self.last_commit().writes) <= 1:
            return log_df
        changes_by_key = log_df.filter("_change > 0").groupBy(*self.keys)
        latest_df = changes_by_key.agg(F.max("_change").alias("_newest"))
        return lookup(log_df, latest_df, self.keys, "left").filter(
            "_change = coalesce(_newest, 0)"
        )

    def _write(self, log_df: DataFrame) -> list[str]:
        """Write `log_df` and return its write ID in a list, or [] if it produced no files."""
        write_id = self.log.write(log_df, partitioned=True)
        return [write_id] if self.log.bytes_of(write_id) else []

    def _fold_changes(self) -> None:
        writes = self.last_commit().writes
        if len(writes) <= MIN_CHANGES:
            return
        base_size, *change_sizes = map(self.log.bytes_of, writes)
        if sum(change_sizes) > base_size:
            self.compact()
        elif len(change_sizes) >= MAX_CHANGES:
            compacted_writes = self._write(self._newest(self.log.read(writes[1:])))
            self.log.commit([writes[0], *compacted_writes], replace=True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a stored table, keyed or not."""
    return open_table(spark, path).read()


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open a stored table using the schema and layout from its latest commit."""
    schema_json = last_commit(spark, path).schema
    if schema_json is None:
        raise FileNotFoundError(f"No table at {path}")
    schema = StructType.fromJson(schema_json)
    if "_change" not in schema.names:
        return Table(spark, path, schema)
    *data_fields, change_field, _ = schema.fields
    return KeyedTable(spark, path, StructType(data_fields), **change_field.metadata)


def _with_change_metadata(
    df: DataFrame, change_seq: int, cleared: bool = False
) -> DataFrame:
    return df.withColumns(
        {"_change": F.lit(change_seq).cast("long"), "_cleared": F.lit(cleared)}
    )
