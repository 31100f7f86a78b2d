"""Spark session setup and materialization of intermediate results in shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartload.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For jobs that parse entire deliveries into wide tables. Feed JSON expands to about 10x its on-disk
# size, so the default split size would put a run's rows in a few long-running tasks. Dictionary
# encoding that much text costs more than the rest of the Parquet write; zstd compensates for
# disabling it.
LOAD_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# Paths of the intermediate results written during the current `materialize_with_cleanup` call.
_MATERIALIZED_PATHS: ContextVar[list[str]] = ContextVar("steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("cartload")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartload-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Generate a unique path under `parent`, or under the shared folder by default."""
    parent = parent or f"{get_shared_folder(spark)}/cartload"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def table_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of table `name` under `output_dir`, or under a new folder if it is unset."""
    return f"{output_dir or new_folder_path(spark, 'warehouse')}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read it back, truncating the lineage.

    The result survives executor loss and gives Spark accurate size statistics for choosing join
    strategies. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "step")
    rows.write.parquet(folder)
    HadoopFileSystem(spark, folder).remove_on_exit(folder)
    _MATERIALIZED_PATHS.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediates it materialized."""
    intermediate_paths: list[str] = []
    token = _MATERIALIZED_PATHS.set(intermediate_paths)
    try:
        df = build_df()
    finally:
        _MATERIALIZED_PATHS.reset(token)
    result = materialize(df)
    for folder in intermediate_paths:
        HadoopFileSystem(df.sparkSession, folder).remove(folder)
    return result


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, *partition_by: str
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits. Use in long-running jobs.

    The data is read back through `spark`, so `rows` may come from a streaming query's own session.
    """
    with scratch_folder(spark) as folder:
        rows.write.partitionBy(*partition_by).parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it recursively on exit."""
    folder = new_folder_path(spark, "step")
    try:
        yield folder
    finally:
        HadoopFileSystem(spark, folder).remove(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of the block, without overriding user-set values."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    unset_keys = [
        key
        for key in settings
        if not (spark.conf.get(key, None) or hadoop_conf.get(key))
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to repartition work that expands its input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
