"""Near-duplicate text detection using the Jaccard similarity of character trigrams.

Identical texts are deduplicated before comparison. Candidate pairs share a MinHash LSH band and
are each verified exactly, so false negatives are possible but false positives are not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup, tiled_join
from cartload.session import materialize, shuffle_partitions

HASHES_PER_BAND = 8

# False negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 0.003

# LSH buckets with more texts than this are split further before pairs are generated.
MAX_BUCKET_SIZE = 64


def trigrams(text_col: str) -> Column:
    """Return the distinct trigrams of a text, which must be at least three code points long."""
    start_positions = f"sequence(1, length({text_col}) - 2)"
    return F.expr(
        f"array_distinct(transform({start_positions}, start -> substr({text_col}, start, 3)))"
    )


def find_similar_pairs(
    texts: DataFrame, threshold: float, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs `id_a` < `id_b` whose exact `similarity` is at least `threshold`.

    `texts` has a unique `id` and its `text`. Pairs with similarity 1 are always found. Texts
    shorter than three characters are ignored.
    """
    valid_texts = materialize(texts.filter(F.length("text") >= 3))
    distinct_texts = materialize(
        valid_texts.groupBy("text").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    candidates = _find_candidate_pairs(distinct_texts, threshold, max_bucket_size)
    for side in "ab":
        side_texts = distinct_texts.selectExpr(
            f"id AS id_{side}", f"text AS text_{side}"
        )
        candidates = lookup(candidates, side_texts, [f"id_{side}"])
    similar_pairs = (
        candidates.select(
            "text_a", "text_b", _jaccard("text_a", "text_b").alias("similarity")
        )
        .filter(F.col("similarity") >= threshold)
        .union(distinct_texts.filter("copies > 1").select("text", "text", F.lit(1.0)))
    )
    for side in "ab":
        text_ids = valid_texts.selectExpr(f"text AS text_{side}", f"id AS id_{side}")
        similar_pairs = tiled_join(
            materialize(similar_pairs), text_ids, [f"text_{side}"]
        )
    return similar_pairs.filter("text_a != text_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "similarity"
    )


def _jaccard(left_col: str, right_col: str) -> Column:
    trigram_sets = trigrams(left_col), trigrams(right_col)
    return F.size(F.array_intersect(*trigram_sets)) / F.size(
        F.array_union(*trigram_sets)
    )


def _required_band_count(threshold: float) -> int:
    num_bands, miss_rate = 0, 1.0
    while miss_rate > MISS_RATE:
        num_bands = num_bands + 1
        miss_rate = miss_rate * (1 - threshold**HASHES_PER_BAND)
    return num_bands


def _find_candidate_pairs(
    texts: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    min_hashes = (
        F.min(F.xxhash64("seeded", F.lit(seed))) for seed in range(HASHES_PER_BAND)
    )
    buckets = materialize(
        texts.repartition(shuffle_partitions(texts.sparkSession), "id")
        .select("id", F.explode(trigrams("text")).alias("trigram"))
        .withColumn(
            "band",
            F.explode(F.sequence(F.lit(1), F.lit(_required_band_count(threshold)))),
        )
        .withColumn("seeded", F.xxhash64("band", "trigram"))
        .groupBy("id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    bucket_sizes = (
        buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    is_oversized = F.col("size") > max_bucket_size
    collisions = materialize(lookup(buckets, bucket_sizes, ["bucket"]))

    def build_self_join_sides(df: DataFrame, *keys: str) -> list[DataFrame]:
        return [df.selectExpr(*keys, f"id AS id_{side}") for side in "ab"]

    left, right = build_self_join_sides(collisions.filter(~is_oversized), "bucket")
    pairs = left.join(right, "bucket").select("id_a", "id_b")
    if not collisions.filter(is_oversized).isEmpty():
        sub_buckets = materialize(
            _split_by_rare_trigrams(collisions.filter(is_oversized), texts, threshold)
        )
        keys = ["bucket", "trigram"]
        pairs = pairs.union(
            tiled_join(*build_self_join_sides(sub_buckets, *keys), keys).select(
                "id_a", "id_b"
            )
        )
    return pairs.filter("id_a < id_b").distinct()


def _split_by_rare_trigrams(
    oversized_buckets: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Index each text in an oversized bucket by its rarest trigrams, without losing similar pairs.

    This is prefix filtering: under a global trigram order, two similar sets must share one of the
    first `size - ceil(threshold * size) + 1` trigrams of each (Bayardo et al., "Scaling Up All
    Pairs Similarity Search", 2007). The trigrams that made the bucket oversized are frequent, so
    they sort last.
    """
    text_trigrams = (
        texts.join(oversized_buckets, "id", "left_semi")
        .select("id", trigrams("text").alias("trigrams"))
        .selectExpr("id", "size(trigrams) AS length", "explode(trigrams) AS trigram")
    )
    frequencies = text_trigrams.groupBy("trigram").agg(F.count("*").alias("frequency"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("frequency", "trigram")
    )
    rarest_trigrams = (
        lookup(text_trigrams, frequencies, ["trigram"])
        .withColumn("place", rarity_rank)
        .filter((F.col("length") - F.col("place") + 1) / F.col("length") >= threshold)
    )
    return oversized_buckets.join(rarest_trigrams, "id").select(
        "id", "bucket", "trigram"
    )
