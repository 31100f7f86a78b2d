"""Rule-based filtering of documents that are short, repetitive or unlike any known language.

Documents are compared with language profiles by Jensen-Shannon distance (0 to 1) on two
histograms: one over character classes and one over the language's most common words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.documents import (
    bind_once,
    pack_rows,
    replace_whitespace_with_spaces,
    unpack_rows,
    text_or_empty,
)
from cartload.operators.joins import lookup
from cartload.session import materialize

SYMBOLS = "#*$%&|<>"
_PLAIN_LETTER = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# The character classes are plain letters, word separators, these three, and everything else.
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", rf"\p{{P}}&&[^{SYMBOLS}]")
_CLASS_COUNT = len(_MARKED_CLASSES) + 3
# An explicit regex character class uses a lookup table, several times faster than a Unicode property.
_LATIN_LETTERS = "".join(filter(str.islower, map(chr, range(256))))
# Common words consist of at most this many plain letters.
_SHORT_WORD_LENGTH = 5

# Number of words in each language profile.
NUM_COMMON_WORDS = 16
# Weight of the pooled profile when smoothing a language profile, as a pseudo-count of texts.
PRIOR_TEXT_COUNT = 2
# Number of a text's most frequent words used to look up candidate languages, one per word.
CLUE_WORDS = 3

_PROFILE_SCHEMA = (
    "lang string, characters array<double>, words array<string>, shares array<double>"
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. Distance checks are skipped when the sample is too small to trust."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.27
    characters_to_judge: int = 200
    words_to_judge: int = 100


def fit_language_profiles(docs: DataFrame) -> DataFrame:
    """Return one profile per `lang`, plus a pooled profile of all texts with a null `lang`.

    Each row holds the number of `texts`, the typical character class distribution (`characters`),
    and the common `words` with their relative frequencies (`shares`). There is no limit on the
    number of languages.

    `docs` can be a trusted corpus or the corpus being filtered: texts are deduplicated and character
    frequencies are medians over texts, so duplicates and a minority of junk do not skew them. To
    keep a text from being validated against itself, languages with fewer texts are smoothed more
    strongly towards the pooled profile, and a language with a single text gets no profile. Texts
    without words are excluded, and a null input `lang` is treated as "".
    """
    return _build_profiles(_compute_metrics(docs))


def apply_quality_rules(
    docs: DataFrame,
    profiles: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and evaluate the rules independently for each row.

    Adds these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `base_failed`: too few words, or too many repeated words;
    - `nearest_lang`, with the `character_distance` and `word_distance` to its profile;
    - `kept`: passed both the base rules and the distance checks.

    Each text is compared with the profile for its `lang` (falling back to the pooled profile) and
    with the languages that use its most frequent words the most. The nearest profile is used, so
    with a wrong or null `lang`, junk is still rejected and prose is still recognised by its words.
    Null or blank text has zero words and null distances, and fails. Long texts are not truncated,
    duplicate rows are retained, and empty input returns an empty DataFrame. Other columns are
    preserved unless their names collide with an output column.

    Rows are shuffled only if the profiles are too large for Spark to broadcast.
    """
    return _evaluate_rules(_compute_metrics(docs), profiles, limits)


def judge_corpus(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the quality rules with profiles fitted on `docs`. Reads `text` once and drops it."""
    metrics_df = materialize(
        _compute_metrics(docs).withColumn("row", F.col("row").dropFields("text"))
    )
    return _evaluate_rules(metrics_df, _build_profiles(metrics_df), limits)


def _compute_metrics(docs: DataFrame) -> DataFrame:
    """Return packed rows with `METRIC_COLUMNS`, `classes`, `digest` and word counts (`tally`)."""
    words = F.col("words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    metrics = (
        F.size(words),
        F.col("word_chars"),
        F.regexp_count("other", F.lit(f"[{SYMBOLS}]")),
        bind_once(
            lines,
            lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)),
        ),
        _count_repeated_words(F.col("windows")),
    )
    short_words = F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_LENGTH)
    return (
        _tokenize_documents(docs)
        .withColumn("hashes", bind_once(words, _hash_trigrams))
        .withColumn("keys", _sorted_trigram_keys(F.col("hashes")))
        .withColumn("windows", _candidate_duplicate_trigrams(words, F.col("keys")))
        .select(
            "row",
            "lang",
            *(
                metric.cast("long").alias(name)
                for name, metric in zip(METRIC_COLUMNS, metrics)
            ),
            "classes",
            bind_once(F.sort_array(short_words), _count_words).alias("tally"),
            F.xxhash64("text").alias("digest"),
        )
    )


def _count_words(words: Column) -> Column:
    """Run-length encode a sorted array into each distinct `word` and its count (`uses`)."""

    def get_run_end(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get(words, index + 1)), index)

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            run_length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
            return F.struct(run_length.alias("uses"), words[end].alias("word"))

        return F.transform(run_ends, encode_run)

    return bind_once(F.array_compact(F.transform(words, get_run_end)), encode_runs)


def _build_profiles(metrics_df: DataFrame) -> DataFrame:
    text_stats = metrics_df.select(
        "lang", "digest", "n_words", "classes", "tally.word", "tally.uses"
    )
    unique_texts = materialize(text_stats.dropDuplicates(["lang", "digest"])).filter(
        "n_words > 0"
    )
    lang_and_pooled = F.expr("explode(array(lang, NULL))")
    # Rounding bounds the number of distinct values that the exact median holds in memory.
    class_freqs = (
        F.col("classes")[index] / _array_sum(F.col("classes"))
        for index in range(_CLASS_COUNT)
    )
    language_stats = (
        unique_texts.withColumn("lang", lang_and_pooled)
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            F.sum("n_words").alias("n_words"),
            F.array(*(F.median(F.round(freq, 4)) for freq in class_freqs)).alias(
                "characters"
            ),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    common_words = (
        unique_texts.select("lang", F.inline(F.arrays_zip("word", "uses")))
        .groupBy("lang", "word")
        .agg(
            F.when(F.col("word").rlike(f"^[{_PLAIN_LETTER}]+$"), F.sum("uses")).alias(
                "uses"
            )
        )
        .withColumn("lang", lang_and_pooled)
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("rank", rank)
        .filter((F.col("rank") <= NUM_COMMON_WORDS) & F.col("uses").isNotNull())
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "uses"))).alias("uses"),
            F.sum("uses").alias("all_uses"),
        )
    )
    return materialize(
        _smooth_profiles(
            materialize(lookup(language_stats, common_words, ["lang"], "left"))
        )
    )


def _smooth_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Smooth each language's observed frequencies towards the pooled profile.

    Pooling many languages dilutes every word's frequency, so the pooled profile would match texts
    that contain no common words. Its word frequencies are therefore rescaled to sum to the average
    common-word coverage of the individual languages.
    """
    is_pooled = F.isnull("lang")
    pooled_aggs = (
        F.first(F.when(is_pooled, F.col(name)), True) for name in ("characters", "uses")
    )
    coverage_agg = F.try_divide(
        *(F.sum(F.when(~is_pooled, F.col(name))) for name in ("all_uses", "n_words"))
    )
    pooled_char_freqs, word_counts, avg_coverage = raw_profiles.agg(
        *pooled_aggs, coverage_agg
    ).first()
    word_freqs = {
        word: avg_coverage * n / sum(word_counts.values())
        for word, n in (word_counts or {}).items()
    }
    pooled_word_freqs = F.map_from_arrays(
        F.lit([*word_freqs]), F.lit([*word_freqs.values()])
    )
    lang_weight = F.when(is_pooled, 0).otherwise(
        F.expr(f"(texts - 1) / (texts - 1 + {PRIOR_TEXT_COUNT})")
    )

    def interpolate(lang_freq: Column, pooled_freq: Column) -> Column:
        return lang_weight * F.coalesce(lang_freq, F.lit(0)) + (
            1 - lang_weight
        ) * F.coalesce(pooled_freq, F.lit(0))

    def build_entry(word: Column, lang_count: Column, pooled_freq: Column) -> Column:
        freq = interpolate(lang_count / F.col("n_words"), pooled_freq)
        return F.struct(freq.alias("share"), word.alias("word"))

    lang_counts = F.coalesce("uses", F.create_map())
    entries = F.map_values(
        F.map_zip_with(
            lang_counts, pooled_word_freqs.cast("map<string, double>"), build_entry
        )
    )
    top_words = F.slice(F.sort_array(entries, asc=False), 1, NUM_COMMON_WORDS)
    char_freqs = F.zip_with(
        "characters", F.lit(pooled_char_freqs).cast("array<double>"), interpolate
    )
    return raw_profiles.filter(is_pooled | (lang_weight > 0)).select(
        "lang",
        "texts",
        bind_once(char_freqs, _normalise_counts).alias("characters"),
        top_words["word"].alias("words"),
        top_words["share"].alias("shares"),
    )


def _with_reference_profiles(metrics_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `references`, the distinct candidate profiles to compare each text with."""
    packed_profiles = profiles.withColumn(
        "profile", F.struct("lang", "characters", "words", "shares")
    )
    pooled_json = (
        packed_profiles.filter("lang IS NULL")
        .agg(F.first(F.to_json("profile")))
        .first()[0]
    )
    lang_profiles = packed_profiles.filter("lang IS NOT NULL")
    profile_by_word = materialize(
        lang_profiles.select(
            "profile", "texts", F.inline(F.arrays_zip("words", "shares"))
        )
        .groupBy(F.col("words").alias("clue"))
        .agg(F.expr("max_by(profile, struct(shares * texts, profile.lang)) AS profile"))
    )
    repeated_words = F.sort_array(
        F.filter("tally", lambda entry: entry.uses > 1), asc=False
    )
    declared_profile = F.coalesce(
        "profile", F.from_json(F.lit(pooled_json).cast("string"), _PROFILE_SCHEMA)
    )
    df = lookup(
        metrics_df, lang_profiles.select("lang", "profile"), ["lang"], "left"
    ).withColumns(
        {
            "references": F.array(declared_profile),
            "clues": F.slice(repeated_words["word"], 1, CLUE_WORDS),
        }
    )
    for index in range(CLUE_WORDS):
        keyed_df = df.drop("profile").withColumn("clue", F.get("clues", index))
        df = lookup(keyed_df, profile_by_word, ["clue"], "left")
        df = df.withColumn("references", F.concat("references", F.array("profile")))
    return df.withColumn("references", F.array_distinct(F.array_compact("references")))


def _evaluate_rules(
    metrics_df: DataFrame, profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    char_distance_failed = (F.col("word_chars") >= limits.characters_to_judge) & (
        F.col("nearest.characters") > limits.max_character_distance
    )
    word_distance_failed = (F.col("n_words") >= limits.words_to_judge) & (
        F.col("nearest.words") > limits.max_word_distance
    )
    return unpack_rows(
        _with_reference_profiles(metrics_df, profiles).withColumn(
            "nearest", _nearest_reference_language()
        ),
        *METRIC_COLUMNS,
        base_failed=base_failed,
        kept=~(
            base_failed
            | F.coalesce(char_distance_failed | word_distance_failed, F.lit(False))
        ),
        nearest_lang=F.col("nearest.lang"),
        character_distance=F.col("nearest.characters"),
        word_distance=F.col("nearest.words"),
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return packed rows with `words`, `word_chars` and character class counts (`classes`).

    One separator is counted per word. Classes are counted and stripped one at a time until only
    the `other` characters remain, so only the first regex scans the full text.
    """
    without_latin_letters = F.regexp_replace(
        text_or_empty(), f"[ {_LATIN_LETTERS}]+", ""
    )
    df = pack_rows(
        docs,
        text=text_or_empty(),
        lang=F.coalesce(F.col("lang").cast("string"), F.lit("")),
        pieces=F.split(replace_whitespace_with_spaces(text_or_empty()), " "),
        other=F.regexp_replace(without_latin_letters, rf"[\s{_PLAIN_LETTER}]+", ""),
    ).withColumns(
        {
            "words": F.array_remove("pieces", ""),
            "word_chars": F.length("text") - F.size("pieces") + 1,
        }
    )
    plain_letter_count = F.col("word_chars") - F.length("other")
    df = df.withColumn("classes", F.array(plain_letter_count, F.size("words")))
    for class_pattern in _MARKED_CLASSES:
        class_counts = F.array_append("classes", F.length("other") - F.length("rest"))
        stripped_df = df.withColumn(
            "rest", F.regexp_replace("other", f"[{class_pattern}]+", "")
        )
        df = stripped_df.withColumns({"classes": class_counts, "other": F.col("rest")})
    return df.withColumn("classes", F.array_append("classes", F.length("other")))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _hash_trigrams(words: Column) -> Column:
    """Return a 32-bit hash per word trigram. The last two are partial and match no other."""
    return F.transform(
        words,
        lambda word, start: F.hash(
            word, F.get(words, start + 1), F.get(words, start + 2)
        ),
    )


def _sorted_trigram_keys(hashes: Column) -> Column:
    """Return sorted `hash << 32 | start` keys, or null if all hashes differ (the common case)."""

    def pack_key(trigram_hash: Column, start: Column) -> Column:
        return F.nvl(
            F.shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start), F.lit(0)
        )

    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(has_duplicates, F.sort_array(F.transform(hashes, pack_key)))


def _candidate_duplicate_trigrams(words: Column, keys: Column) -> Column:
    """Return the trigrams that share a hash with another, sorted so duplicates are adjacent.

    Sorting integers is several times faster than sorting strings, so only these few candidates
    are compared as strings.
    """

    def matches_previous_hash(index: Column) -> Column:
        return F.shiftright(keys[index].bitwiseXOR(F.element_at(keys, index)), 32) == 0

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(
            " ", words[start], F.get(words, start + 1), F.get(words, start + 2)
        )
        return F.struct(trigram.alias("run"), start.alias("start"))

    indices = F.filter(
        F.sequence(F.lit(1), F.array_size(keys) - 1), matches_previous_hash
    )
    pairs = F.transform(indices, lambda index: F.array(keys[index - 1], keys[index]))
    return F.sort_array(F.transform(F.array_distinct(F.flatten(pairs)), decode_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_duplicate_starts(index: Column) -> Column:
        current = trigrams[index]
        previous = F.element_at(trigrams, index)
        pair_starts = F.array(current.start, previous.start)
        return F.when(current.run == previous.run, pair_starts).otherwise(F.array())

    indices = F.sequence(F.lit(1), F.array_size(trigrams) - 1)
    starts = F.array_distinct(F.flatten(F.transform(indices, get_duplicate_starts)))
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(
        F.array_size(trigrams) > 1, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _nearest_reference_language() -> Column:
    """Return the nearest `lang` with its `characters` and `words` distances, ranked by their sum."""

    def find_nearest(doc_histograms: Column) -> Column:
        def get_word_frequency(word: Column) -> Column:
            count = F.get(
                doc_histograms.uses,
                (F.array_position(doc_histograms.words, word) - 1).cast("int"),
            )
            return F.coalesce(count, F.lit(0)) / F.col("n_words")

        def compute_distances(profile: Column) -> Column:
            word_freqs = F.transform(profile.words, get_word_frequency)
            return F.struct(
                profile.lang.alias("lang"),
                _jensen_shannon_distance(
                    doc_histograms.characters, profile.characters
                ).alias("characters"),
                _jensen_shannon_distance(
                    _append_remainder(word_freqs), _append_remainder(profile.shares)
                ).alias("words"),
            )

        def select_min_distance(candidates: Column) -> Column:
            totals = F.transform(
                candidates, lambda candidate: candidate.characters + candidate.words
            )
            return F.get(
                candidates,
                (F.array_position(totals, F.array_min(totals)) - 1).cast("int"),
            )

        return bind_once(
            F.transform("references", compute_distances), select_min_distance
        )

    histograms = F.struct(
        _normalise_counts(F.col("classes")).alias("characters"),
        F.col("tally.word").alias("words"),
        F.col("tally.uses").alias("uses"),
    )
    return F.when(F.col("n_words") > 0, bind_once(histograms, find_nearest))


def _normalise_counts(counts: Column) -> Column:
    return F.transform(counts, lambda count: count / _array_sum(counts))


def _append_remainder(frequencies: Column) -> Column:
    return bind_once(
        frequencies, lambda values: F.array_append(values, 1 - _array_sum(values))
    )


def _jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays of probabilities."""

    def compute_divergence(p: Column, q: Column) -> Column:
        return sum(
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0)
            for prob in (p, q)
        )

    return F.sqrt(
        F.greatest(
            _array_sum(F.zip_with(left, right, compute_divergence)) / 2, F.lit(0.0)
        )
    )
