"""Fuzzy matching of license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so at least one seed must match exactly. A
single Aho-Corasick pass finds all seeds in a text, and fuzzy matching then runs only on the words
around each hit.

Texts and notices are normalised to words separated by single spaces, with A-Z lowercased, so
punctuation and line breaks do not count as edits. A word is a run of digits, letters and non-ASCII
code points. Matches always start and end at word boundaries.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartload.llm.batches import map_text_batches
from cartload.llm.documents import pack_rows, unpack_rows, text_or_empty


class LicenseNotice(NamedTuple):
    """A `phrase` that identifies the license `label`, with a max edit distance in code points."""

    label: str
    phrase: str
    max_edits: int = 0


# Names of the three most common software licenses.
LICENSE_NAMES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
)
# Additional names and opening phrases of public licenses. Phrases that differ by only one letter
# require an exact match.
NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 5),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("gfdl", "free documentation license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc", "creative commons", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc-sa", "cc by nc sa"),
    LicenseNotice("cc-by-nc-nd", "cc by nc nd"),
    LicenseNotice("unlicense", "free and unencumbered software", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        **dict.fromkeys(
            ("edits", "first_word", "last_word", "start", "end"), pa.int64()
        ),
        "nested": pa.bool_(),
    }
)
_FINDINGS_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_SPAN_TYPE)})
# Maps each UTF-8 byte to its lowercase form, or to a space if it is not part of a word.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Scan each row's full text for license notices, without a shuffle. Adds these columns:

    - `n_words`: the word count;
    - `notices`: the matches in text order, each with its `label`, `phrase`, edit distance
      (`edits`), zero-based `first_word` and `last_word`, `start` and `end` slice offsets in code
      points, and whether it is `nested` in another match (e.g. the GPL's name within the LGPL's);
    - `licenses`: the sorted, distinct labels of the non-nested matches;
    - `score`: the highest `1 - edits / phrase length` of any match, or 0 if there are none.

    Every exact match is reported. A fuzzy match is dropped if it overlaps a better or earlier match
    of the same notice. Null and empty texts have zero words, duplicate rows are preserved, and
    empty input returns an empty result. Other columns are preserved unless their names collide with
    an output column.
    """
    findings = map_text_batches(
        LicenseScanner(notices), from_arrow_type(_FINDINGS_TYPE), text_or_empty()
    )
    match_scores = F.transform(
        "notices", lambda span: 1 - span.edits / F.length(span.phrase)
    )
    return unpack_rows(
        pack_rows(docs, found=findings).select("row", "found.*"),
        "n_words",
        "notices",
        licenses=distinct_labels(F.filter("notices", lambda span: ~span.nested)),
        score=F.coalesce(F.array_max(match_scores), F.lit(0.0)),
    )


def distinct_labels(spans: Column) -> Column:
    return F.sort_array(F.array_distinct(spans["label"]))


class NoticeMatch(NamedTuple):
    edits: int
    first_word: int
    last_word: int
    notice: LicenseNotice


class LicenseScanner:
    """Callable that scans a batch of texts for notices using precompiled seeds and patterns."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("There is no notice to search for.")
        self._patterns: dict[LicenseNotice, list[regex.Pattern]] = {}
        seed_index = defaultdict(set)
        for raw_notice in notices:
            phrase, num_seeds = (
                " ".join(_split_words(_normalise_text(raw_notice.phrase))),
                raw_notice.max_edits + 1,
            )
            if not 0 < num_seeds <= len(phrase):
                raise ValueError(f"{raw_notice} leaves no code point for a seed.")
            notice = raw_notice._replace(phrase=phrase)
            patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}"
                for edits in range(num_seeds)
            )
            self._patterns[notice] = list(map(regex.compile, patterns))
            boundaries = [len(phrase) * i // num_seeds for i in range(num_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_index[phrase[start:end]].add((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        return pa.array(map(self._findings, texts.to_pylist()), _FINDINGS_TYPE)

    def _findings(self, text: str) -> tuple[int, list[tuple]]:
        normalised = _normalise_text(text)
        words = _split_words(normalised)
        matches = _resolve_overlapping_matches(self._matches(words))
        word_spans = (
            [word.span() for word in regex.finditer("[^ ]+", normalised)]
            if matches
            else []
        )
        spans, max_last_word = [], -1
        for edits, first, last, (label, phrase, _) in matches:
            start = word_spans[first][0]
            end = word_spans[last][1]
            spans.append(
                (label, phrase, edits, first, last, start, end, last <= max_last_word)
            )
            max_last_word = max(max_last_word, last)
        return len(words), spans

    def _matches(self, words: list[str]) -> Iterator[NoticeMatch]:
        """Yield every word range that is within `max_edits` of a notice.

        Both ends of a match must lie within `max_edits` of the offsets implied by a seed hit.
        """
        joined_text = " ".join(words)
        anchors = {
            (notice, seed_end + 1 - end)
            for seed_end, occurrences in self._seeds.iter(joined_text)
            for notice, end in occurrences
        }
        word_starts = (
            [0, *accumulate(len(word) + 1 for word in words)] if anchors else []
        )

        def find_nearby_words(offset: int, edits: int) -> range:
            return range(
                bisect_left(word_starts, offset - edits),
                bisect_right(word_starts, offset + edits),
            )

        candidates = {
            (notice, *word_range)
            for notice, anchor in anchors
            for word_range in product(
                find_nearby_words(anchor, notice.max_edits),
                find_nearby_words(anchor + len(notice.phrase) + 1, notice.max_edits),
            )
        }
        for notice, first, stop in candidates:
            candidate_text = (
                joined_text[word_starts[first] : word_starts[stop] - 1]
                if first < stop
                else ""
            )
            for edits, pattern in enumerate(self._patterns[notice]):
                if pattern.fullmatch(candidate_text):
                    yield NoticeMatch(edits, first, stop - 1, notice)
                    break


def _normalise_text(text: str) -> str:
    """Lowercase A-Z and replace each non-word code point with a space."""
    return text.encode().translate(_NORMALISATION_TABLE).decode()


def _split_words(normalised: str) -> list[str]:
    return list(filter(None, normalised.split(" ")))


def _resolve_overlapping_matches(matches: Iterable[NoticeMatch]) -> list[NoticeMatch]:
    """Drop fuzzy matches that overlap a better or earlier match of the same notice.

    The result is in text order, with each match before any matches nested in it.
    """
    selected, covered_words = [], set()
    for match in sorted(matches):
        match_words = {
            (match.notice, word)
            for word in range(match.first_word, match.last_word + 1)
        }
        if not match.edits or covered_words.isdisjoint(match_words):
            selected.append(match)
            covered_words |= match_words
    return sorted(selected, key=lambda match: (match.first_word, -match.last_word))
