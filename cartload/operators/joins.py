"""Skew-tolerant equi-joins that distribute a hot key across many tasks.

None of these joins force a broadcast: Spark broadcasts a side only when its size is below the
session's threshold, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.session import materialize, shuffle_partitions

TILE_ROWS = 1_000
TILE_COLUMNS = ("_rows", "_columns")

# Parent keys with more than MAX_UNTILED_DUPLICATES rows use tiles of PARENT_TILE_ROWS rows per side.
MAX_UNTILED_DUPLICATES = 8
PARENT_TILE_ROWS = 256


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a dimension with few rows per key.

    The join is null-safe; filter the dimension if nulls must not match. Adaptive query execution
    (AQE) splits a skewed join partition only if both sides come directly from a shuffle, which is
    not true of a dimension just aggregated on the join keys. Null-safe keys hash differently from
    plain ones, so each side gets its own shuffle and the split remains possible. Only `batch_id`,
    which is never null, uses plain equality, so that a filter on it is pushed down to both scans.
    """
    renamed = dimension.withColumnsRenamed({key: f"_key_{key}" for key in keys})
    conditions = (
        f"{key} {'=' if key == 'batch_id' else '<=>'} _key_{key}" for key in keys
    )
    joined = rows.join(renamed, F.expr(" AND ".join(conditions)), how)
    return joined.drop(*(f"_key_{key}" for key in keys))


def nullable_key_lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup` on keys that are often null.

    Rows with a null key match nothing and skip the shuffle. `rows` is read twice.
    """
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    joined = lookup(rows.filter(~has_null_key), dimension, keys, "left")
    return joined.unionByName(rows.filter(has_null_key), allowMissingColumns=True)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that are skewed on both sides, where the output far exceeds the input.

    Both sides of a hot key are salted into buckets of about `tile_rows` rows, and each pair of
    buckets (a tile) is joined independently. Both inputs are read twice.
    """
    join_keys = [*keys, *TILE_COLUMNS]
    num_partitions = shuffle_partitions(left.sparkSession)
    left, right = replicate_into_tiles(left, right, keys, tile_rows)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop(*TILE_COLUMNS)
    )


def replicate_into_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides so each matching pair shares exactly one `TILE_COLUMNS` value."""
    all_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    hot_keys = (
        all_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_columns"),
        )
        .filter("_rows * _columns > 1")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, hot_keys, keys, "left")
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*df.columns), F.coalesce(salt_col, F.lit(1))),
            )
            .withColumn(
                replica_col,
                F.expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))"),
            )
        )

    return salt_and_replicate(left, "_rows", "_columns"), salt_and_replicate(
        right, "_columns", "_rows"
    )


def join_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a narrow parent table whose keys are mostly, but not always, unique.

    AQE splits a task by input size, which is a poor estimate of output size when both sides have
    duplicate keys. Heavily duplicated parent keys therefore use a tiled join. All other keys
    produce at most `MAX_UNTILED_DUPLICATES` rows per child and are shuffled at most once.
    """
    keys, parents = list(keys), materialize(parents)
    hot_keys = (
        parents.groupBy(*keys)
        .count()
        .filter(f"count > {MAX_UNTILED_DUPLICATES}")
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return children.join(parents, keys)
    hot_keys = materialize(hot_keys)

    def select_hot_rows(df: DataFrame, id_col: str) -> DataFrame:
        """Select hot-key rows, adding a unique id so that duplicates can hash to different salts."""
        hot_rows = df.join(hot_keys, keys)
        return materialize(hot_rows.withColumn(id_col, F.monotonically_increasing_id()))

    hot_inputs = select_hot_rows(children, "_child"), select_hot_rows(
        parents, "_parent"
    )
    tiled = tiled_join(*hot_inputs, keys, PARENT_TILE_ROWS).drop("_child", "_parent")
    untiled = children.join(
        materialize(parents.join(hot_keys, keys, "left_anti")), keys
    )
    return untiled.unionByName(tiled)


def unordered_pairs(rows: DataFrame, key: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return every pair of rows as structs `a` and `b`, with the smaller unique `key` in `a`.

    Use only for inherently pairwise results. Rows are hashed into buckets of about `tile_rows`
    rows, and each pair of buckets is joined independently. The input is read three times.
    """
    num_buckets = rows.count() // tile_rows + 1
    salt = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))
    num_partitions = shuffle_partitions(rows.sparkSession)
    join_keys = ["_row", "_column"]
    left = rows.select(
        F.struct("*").alias("a"), salt.alias("_row"), all_salts.alias("_column")
    )
    right = rows.select(
        F.struct("*").alias("b"), all_salts.alias("_row"), salt.alias("_column")
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter(f"a.{key} < b.{key}").select("a", "b")
