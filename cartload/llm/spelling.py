"""Group spelling variants that are one edit apart under their most frequent form.

Candidate pairs share a PartEnum signature of their letters and are verified by edit distance.
Signatures ignore letter order, so they are not selective in a large vocabulary: all anagrams share
every signature. The join key therefore also includes a blocking *frame*: a prefix (`head`) and a
suffix (`tail`) that the edit must lie between. Frames start out empty and are extended only where
too many words share one, which bounds the size of every join bucket without losing any pairs.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.documents import text_or_empty
from cartload.llm.partenum import PartEnum
from cartload.operators.graphs import find_roots
from cartload.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"

# A frame is split if it holds more than CROWDED_FRAME words or its span exceeds LONG_CORE letters.
CROWDED_FRAME = 512
LONG_CORE = 256

# Each word is split into `head`, `core` and `tail`. `span` is the length of a pair's shorter core.
_FRAME_KEYS = ["head", "tail", "span"]
_SPLIT_HALVES_SQL = """stack(2,
    head, concat(right(core, span - half), tail), half, left(core, length(core) - span + half),
    concat(head, left(core, half)), tail, span - half, substring(core, half + 1)
) AS (head, tail, span, core)"""


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each run of at least `min_length` `LETTERS`, lowercasing A-Z.

    Texts are never truncated. Null or empty texts yield no words, duplicate rows yield duplicate
    words, empty input gives empty output, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    # `lower` matches `translate` on ASCII input and is many times faster.
    lowercased = F.when(
        F.length("run") == F.octet_length("run"), F.lower("run")
    ).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    exploded = docs.select("doc_id", F.explode(tokens).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and `min_count` occurrences.

    - `n`: the word's count, and `n_near`: the number of qualifying words one edit away;
    - `form` and `form_n`: the most frequent neighbour (ties broken by code point order) and its
      count, or null unless it is at least `dominance` times as frequent as the word;
    - `root`: the last word in the chain of `form` links, which identifies the word's group.

    Null words are dropped, each input row counts as one occurrence, and word length is unbounded.
    Empty input gives empty output, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError("A form must be used more often than its variants.")
    words = materialize(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    )
    pairs = find_near_pairs(words, scheme)
    directed_pairs = pairs.selectExpr("stack(2, a.word, b, b.word, a) AS (word, near)")
    neighbours = directed_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.expr("min_by(near, struct(-near.n, near.word)) AS best"),
    )
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    word_forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    roots = find_roots(word_forms.select("word", "form"), "word", "form")
    return word_forms.join(
        roots.selectExpr("word", "root.word AS root"), "word"
    ).select("word", "form", "root", "n", "n_near", "form_n")


def find_near_pairs(words: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return pairs of distinct words at edit distance 1, as (`word`, `n`) structs `a` and `b`."""

    def word_struct_sql(side: str) -> str:
        return f"struct(concat(head, {side}.core, tail) AS word, {side}.n) AS {side}"

    verified = generate_candidate_pairs(words, scheme).filter(
        F.levenshtein("a.core", "b.core", 1) == 1
    )
    return verified.selectExpr(word_struct_sql("a"), word_struct_sql("b")).distinct()


def generate_candidate_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Self-join words as `a` and `b`, returning one row per shared frame and signature."""
    signatures = scheme.signatures(F.concat("head", "core", "tail"))
    with_signatures = (
        _assign_blocking_frames(words)
        .withColumn("signature", F.explode(signatures))
        .select(
            "head",
            "tail",
            F.hash("signature", "span").alias("signature"),
            "core",
            "n",
            "span",
        )
    )
    shorter = with_signatures.filter("length(core) = span").drop("span").alias("a")
    joined = shorter.join(
        with_signatures.drop("span").alias("b"), ["signature", "head", "tail"]
    )
    return joined.filter("length(a.core) < length(b.core) OR a.core < b.core")


def _assign_blocking_frames(words: DataFrame) -> DataFrame:
    """Assign words to small blocking frames so that any two words one edit apart share a frame.

    An edit falls in one half of the core, leaving the other half identical in both words. Splitting
    a frame therefore sends each word to two new frames, each extended by one half of the core.
    """
    spans = "explode(array(length(word), length(word) - 1)) AS span"
    assignments = words.selectExpr(
        "'' AS head", "'' AS tail", spans, "word AS core", "n"
    )
    needs_split = F.expr(
        f"span > 1 AND count(*) > {CROWDED_FRAME} OR span > {LONG_CORE} AS split"
    )
    has_pair = F.expr("count(*) > 1 AND any(length(core) = span) AS has_pair")
    finalized = []
    while True:
        # Materialize so Spark broadcasts the frames only if small, and otherwise splits skewed ones.
        frames = materialize(
            assignments.groupBy(*_FRAME_KEYS)
            .agg(needs_split, has_pair)
            .filter("has_pair")
            .drop("has_pair")
        )
        finalized.append(assignments.join(frames.filter("NOT split"), _FRAME_KEYS))
        if frames.filter("split").isEmpty():
            return reduce(DataFrame.unionByName, finalized)
        oversized = assignments.join(frames.filter("split"), _FRAME_KEYS)
        halved = oversized.selectExpr("*", "int(span / 2) AS half").selectExpr(
            _SPLIT_HALVES_SQL, "n"
        )
        assignments = materialize(halved)
