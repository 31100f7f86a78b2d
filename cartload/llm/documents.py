"""Shared helpers for corpus operators: splitting text and joining results back to documents.

A corpus is a DataFrame with `doc_id`, `text` and any other columns. Every operator follows these
conventions:

- A null text is treated as empty. Texts are processed in full, whatever their length.
- An empty corpus gives an empty result with the usual schema.
- A *document* is identified by its `doc_id` and text. Rows that match on both are duplicates of
  one document. A null id is a valid id, but sorts last.
- Other columns may have any name. A result column replaces an input column of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace only, which matches `\s` in Spark's regular expressions.
WHITESPACE_CHARS = " \t\n\v\f\r"

# Spark's bitmaps are 4 KiB each, so a prefilter uses at most 8 MiB regardless of the number of ids.
BITMAP_BITS = 1 << 15
PREFILTER_BITMAPS = 2048


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def replace_whitespace_with_spaces(text: Column) -> Column:
    """Replace each whitespace character with a space. Literal replaces are far faster than regex."""
    for char in WHITESPACE_CHARS[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(replace_whitespace_with_spaces(text), " "), "")


def document_key() -> Column:
    """Build a compact, non-null key that identifies a document and sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), func)[0]


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct, so its names cannot collide with the added `columns`."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Expand the `row` struct from `pack_rows` and add results, replacing same-named fields."""
    results = {name: F.col(name) for name in names} | columns
    fields = [
        (
            results.pop(field.lower()).alias(field.lower())
            if field.lower() in results
            else F.col("row")[field].alias(field)
        )
        for field in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *fields, *(column.alias(name) for name, column in results.items())
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have one row per document `key`."""
    joined = pack_rows(docs, key=document_key()).join(results, "key", "left")
    return unpack_rows(joined, *results.drop("key").columns)


def prefilter_documents(
    docs: DataFrame, selected: DataFrame, bitmaps: int = PREFILTER_BITMAPS
) -> DataFrame:
    """Keep the rows whose `key` is in `selected`, plus false positives, without shuffling `docs`.

    Each selected id sets one bit in a broadcast Bloom filter of bounded size. The false positive
    rate is one in 68 for a million ids, and nearly 100% for a billion. Applied before calling
    `lookup_documents` on a small subset, this keeps most texts out of the shuffle.
    """

    def bit_position(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(bitmaps * BITMAP_BITS))

    bloom_filter = (
        selected.select(bit_position("key.doc_id").alias("place"))
        .groupBy(F.expr(f"place DIV {BITMAP_BITS} AS number"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap"))
    )
    byte_expr = (
        f"int(conv(hex(substring(bitmap, place % {BITMAP_BITS} DIV 8 + 1, 1)), 16, 10))"
    )
    is_bit_set = F.expr(
        f"number = place DIV {BITMAP_BITS} AND getbit({byte_expr}, place % 8) = 1"
    )
    return unpack_rows(
        pack_rows(docs, place=bit_position("doc_id")).join(
            F.broadcast(bloom_filter), is_bit_set, "semi"
        )
    )


def lookup_documents(
    docs: DataFrame, selected: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each row of `selected` to the packed `row` of the document matching its `key`.

    Documents are deduplicated by keeping the row whose non-text columns sort first as JSON.
    """
    non_text_columns = [name for name in docs.columns if name.lower() != "text"]
    tiebreaker = F.to_json(F.struct(*(F.col("row")[name] for name in non_text_columns)))
    # Cast the key to the same type on both sides so the join reuses the aggregation's shuffle.
    join_key = F.struct("key", *extra_keys).cast(
        selected.select("key", *extra_keys).schema.toNullable()
    )
    deduplicated_docs = (
        pack_rows(
            docs, key=document_key(), **{name: F.col(name) for name in extra_keys}
        )
        .withColumn("wanted", join_key)
        .groupBy("wanted")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return (
        selected.withColumn("wanted", join_key)
        .join(deduplicated_docs, "wanted")
        .drop("wanted")
    )
