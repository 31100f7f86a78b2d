"""Exact frequent itemset mining up to a given size.

Itemsets grow by one item per level. Each basket is represented by its *tails*: for each frequent
`prefix` it contains, the sorted items that extend the prefix to a frequent itemset. Only items in
the same tail are combined, so infrequent itemsets are pruned before the next level, and candidates
are partially aggregated in each task before any shuffle.

A very large basket must not incur quadratic cost. An itemset found in `min_baskets` baskets occurs
in at least one basket other than the `min_baskets - 1` longest that contain its prefix. Those
baskets can therefore skip candidate generation and are only checked for the candidates that other
baskets generate.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup, tiled_join
from cartload.session import materialize, shuffle_partitions

# Maximum tail length for which item pairs are generated within a single row.
LONG_TAIL = 256

_ITEMSET_KEYS = ["prefix", "item"]


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    max_size: int,
    long_tail_threshold: int = LONG_TAIL,
) -> list[DataFrame]:
    """Return the itemsets in at least `min_baskets` baskets, one DataFrame per size from 1 up.

    `baskets` has a unique `basket` id and its distinct non-null `items`. Each result has `items`
    in ascending order and their support count, `baskets`.
    """
    occurrences = baskets.selectExpr(
        "basket", "slice(items, 1, 0) AS prefix", "explode(items) AS item"
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        counts = occurrences.groupBy(*_ITEMSET_KEYS).agg(F.count("*").alias("baskets"))
        frequent = materialize(counts.filter(F.col("baskets") >= min_baskets))
        itemsets_by_size.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
        if size < max_size:
            frequent_occurrences = lookup(
                occurrences, frequent, _ITEMSET_KEYS, "left_semi"
            )
            occurrences = _extend_itemsets(
                frequent_occurrences, min_baskets, long_tail_threshold
            )
    return itemsets_by_size


def _extend_itemsets(
    occurrences: DataFrame, min_baskets: int, long_tail_threshold: int
) -> DataFrame:
    """Extend frequent itemset occurrences to all occurrences of the next level's candidates."""
    is_long = F.size("tail") > long_tail_threshold
    tails = materialize(
        occurrences.groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .filter(F.size("tail") > 1)
    )
    pairs = (
        tails.filter(~is_long)
        .repartition(shuffle_partitions(tails.sparkSession), "basket", "prefix")
        .selectExpr("*", "posexplode(tail) AS (place, head)")
        .withColumn("item", F.expr("explode(slice(tail, place + 2, size(tail)))"))
        .drop("tail", "place")
    )
    if not tails.filter(is_long).isEmpty():
        pairs = _with_long_tails(pairs, tails.filter(is_long), min_baskets)
    return pairs.selectExpr("basket", "array_append(prefix, head) AS prefix", "item")


def _with_long_tails(
    short_tail_pairs: DataFrame, tails: DataFrame, min_baskets: int
) -> DataFrame:
    tail_items = tails.selectExpr("basket", "prefix", "explode(tail) AS item")
    heads = tails.selectExpr(
        "basket", "prefix", "size(tail) AS length", "explode(tail) AS head"
    )
    longest_first = Window.partitionBy("prefix", "head").orderBy(
        F.desc("length"), "basket"
    )
    skipped_heads = materialize(
        heads.withColumn("place", F.row_number().over(longest_first))
        .filter(F.col("place") < min_baskets)
        .select("basket", "prefix", "head")
    )
    remaining_heads = heads.drop("length").join(
        skipped_heads, skipped_heads.columns, "left_anti"
    )
    long_tail_pairs = tiled_join(
        remaining_heads, tail_items, ["basket", "prefix"]
    ).filter("head < item")
    candidates = short_tail_pairs.unionByName(long_tail_pairs).drop("basket").distinct()
    verified_pairs = lookup(candidates, skipped_heads, ["prefix", "head"]).join(
        tail_items, tail_items.columns, "left_semi"
    )
    return reduce(
        DataFrame.unionByName, [short_tail_pairs, long_tail_pairs, verified_pairs]
    )
