"""A Parquet table with atomic commits, so readers never see a partial write.

Spark's built-in overwrite deletes the old files before the new ones exist, and a retried append
duplicates its rows. Here, each write goes to its own directory, and a small commit file then
records the schema and the directories that make up the table:

    <table>/data/<write>/part-*.parquet
    <table>/commits/0000000007.json

The commit also stores the writer's progress, so data and progress are committed atomically.
Superseded directories are retained for in-flight readers; `obsolete_folders` lists them.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.files import HadoopFileSystem

# When appends leave more live directories than this, the smaller half is compacted into one.
MAX_APPENDED_WRITES = 32

# This Hive-style prefix lets Spark read all partitioned writes as a single partitioned table.
_PARTITIONED_WRITE_PREFIX = "write=w"


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state. Version 0 means the table has never been written."""

    version: int = 0
    writes: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)
    schema: dict | None = None


@dataclass(frozen=True)
class Partitioning:
    """A partition column, derived from the table's columns by the expression `sql`."""

    column: str
    sql: str


def last_commit(spark: SparkSession, table_path: str) -> Commit:
    return Table(spark, table_path, StructType()).last_commit()


class Table:
    """A single-writer table at `path` with a fixed schema.

    A `sparse` table receives few rows from a large input. Its writes are rebalanced into reasonably
    sized files, since each task would otherwise produce a tiny one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sparse: bool = False,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self._sparse = sparse
        self._partitioning = partitioning
        self._files = HadoopFileSystem(spark, path)
        self._known = Commit()
        self._own_writes: set[str] = set()

    def last_commit(self) -> Commit:
        """Return the latest commit.

        Versions are contiguous, so an exponential search finds it without listing the commit log.
        """
        version, step = self._known.version, 1
        while self._files.exists(self._commit_file(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._commit_file(version + step))
        if version > self._known.version:
            self._known = Commit(
                **json.loads(self._files.read_text(self._commit_file(version)))
            )
        return self._known

    def read(self, writes: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows, or only the given writes. An unwritten table reads as empty."""
        writes = self.last_commit().writes if writes is None else writes
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(self._folder, writes))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
        return df if writes else df.limit(0)

    def read_partitioned(self) -> DataFrame:
        """Read the committed rows with their partition column, enabling partition pruning."""
        writes = self.last_commit().writes
        column = self._partitioning.column
        partitioned_writes = [
            w for w in writes if w.startswith(_PARTITIONED_WRITE_PREFIX)
        ]
        df = self._with_partition(
            self.read([w for w in writes if w not in partitioned_writes])
        )
        if not partitioned_writes:
            return df
        reader = self.spark.read.schema(df.schema).option(
            "basePath", f"{self.path}/data"
        )
        partitioned_df = reader.parquet(*map(self._folder, partitioned_writes))
        return partitioned_df.selectExpr(*self.schema.names, column).union(df)

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append `df` without deduplicating. Compaction bounds the number of live directories."""
        parent = self.last_commit()
        write_id = self.write(df)
        new_writes = [] if self.read([write_id]).isEmpty() else [write_id]
        self.commit(
            self.merged([*parent.writes, *new_writes]),
            progress,
            replace=True,
            after=parent,
        )

    def merged(self, writes: Sequence[str]) -> list[str]:
        """Return writes with the same rows, compacting the smallest if there are too many."""
        if len(writes) <= MAX_APPENDED_WRITES:
            return list(writes)
        by_size = sorted(writes, key=self.bytes_of, reverse=True)
        cutoff = MAX_APPENDED_WRITES // 2
        return [
            *by_size[:cutoff],
            self.write(self.read(by_size[cutoff:]).hint("rebalance")),
        ]

    def without(self, condition: Column) -> list[str]:
        """Return the live writes, rewriting those with rows matching `condition` to drop them."""
        write_id = F.regexp_extract("_metadata.file_path", ".*/data/([^/]+)/", 1)
        affected = [
            w
            for (w,) in self.read()
            .filter(condition)
            .select(write_id)
            .distinct()
            .collect()
        ]
        remaining_df = self.read(affected).filter(~condition)
        unaffected = [w for w in self.last_commit().writes if w not in affected]
        return (
            unaffected
            if remaining_df.isEmpty()
            else [*unaffected, self.write(remaining_df)]
        )

    def replace(
        self, df: DataFrame, progress: Mapping | None = None, partitioned: bool = False
    ) -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        self.commit([self.write(df, partitioned)], progress, replace=True)

    def write(self, df: DataFrame, partitioned: bool = False) -> str:
        """Write the table's columns from `df` without committing, and return the write ID."""
        write_id, partition_cols = uuid.uuid4().hex, []
        df = df.selectExpr(*self.schema.names)
        if partitioned:
            write_id = _PARTITIONED_WRITE_PREFIX + write_id
            partition_cols = [self._partitioning.column]
            df = self._with_partition(df)
        if self._sparse or partitioned:
            df = df.hint("rebalance", *partition_cols)
        self._own_writes.add(self._folder(write_id))
        df.write.partitionBy(*partition_cols).parquet(self._folder(write_id))
        return write_id

    def commit(
        self,
        writes: Sequence[str],
        progress: Mapping | None = None,
        replace: bool = False,
        after: Commit | None = None,
    ) -> None:
        """Atomically commit `writes` and `progress`, appending to or replacing the table's rows.

        For optimistic concurrency control, pass the commit that the writes are based on as `after`.
        The commit then fails if the table has moved past that version.
        """
        parent = after or self.last_commit()
        snapshot = Commit(
            parent.version + 1,
            [*writes] if replace else [*parent.writes, *writes],
            {**parent.progress, **(progress or {})},
            self.schema.jsonValue(),
        )
        self._files.publish_text(
            self._commit_file(snapshot.version), json.dumps(asdict(snapshot))
        )

    def bytes_of(self, write_id: str) -> int:
        _, size = self._files.extent(self._folder(write_id))
        return size

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded or aborted writes, for a retention job to delete."""
        live_writes = self.last_commit().writes
        all_writes = self._files.names(f"{self.path}/data")
        return [
            self._folder(write_id)
            for write_id in all_writes
            if write_id not in live_writes
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete only the obsolete directories written by this instance."""
        for folder in self._own_writes.intersection(self.obsolete_folders()):
            self._files.remove(folder)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{self._partitioning.sql} AS {self._partitioning.column}"
        )

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{write_id}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def list_tables(spark: SparkSession, folder: str) -> list[Table]:
    """List the committed tables directly under `folder`."""
    paths = (
        f"{folder}/{name}" for name in HadoopFileSystem(spark, folder).names(folder)
    )
    schemas = {path: last_commit(spark, path).schema for path in paths}
    return [
        Table(spark, path, StructType.fromJson(schema))
        for path, schema in schemas.items()
        if schema
    ]


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
