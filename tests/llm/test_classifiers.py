"""Test the quality and toxicity models on synthetic texts with invented insults."""

import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cartload.llm import quality_crf, toxicity
from cartload.llm.quality_crf import (
    ChainBatch,
    TrainingLoss,
    score_quality,
    train_line_crf,
)
from cartload.llm.toxicity import (
    compute_log_count_ratios,
    score_toxicity,
    train_toxicity,
)
from cartload.llm.training import sample_labelled_documents, minimise
from tests.llm.corpus import create_corpus_df, junk, labels, generate_text, records
from tests.support import collect_sorted_rows

INSULTS = ("zorkface", "blerghead", "quöxwit")
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, "\n\n"),
    (None, "😀"),
    (-4, "again"),
    (-4, "again"),
]
EDGE_CASE_LABELS = [(None, 1), (-1, None), (-4, 0), (-4, 1), (-2, 0), (9_999, 1)]


def test_marginals_match_brute_force():
    counts, coupling = np.array([1, 5, 2, 7]), 0.8
    log_odds = np.random.default_rng(0).normal(size=counts.sum())
    expected = []
    for chain_log_odds in np.split(log_odds, np.cumsum(counts)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain_log_odds))))
        weights = np.exp(
            paths @ chain_log_odds
            + coupling * (paths[:, 1:] == paths[:, :-1]).sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    assert ChainBatch(counts).marginals(log_odds, coupling) == pytest.approx(expected)


def test_long_chain_marginals_and_loss_match_sequential_forward_backward():
    log_odds = np.random.default_rng(2).normal(scale=0.1, size=1_003)
    coupling = 4.0

    def forward_pass(unary: np.ndarray) -> np.ndarray:
        forward = [unary[0]]
        for next_unary in unary[1:]:
            message = np.logaddexp(forward[-1] + coupling, 0) - np.logaddexp(
                forward[-1], coupling
            )
            forward.append(next_unary + message)
        return np.array(forward)

    marginals = 1 / (
        1
        + np.exp(log_odds - forward_pass(log_odds) - forward_pass(log_odds[::-1])[::-1])
    )
    counts = np.array([len(log_odds)])
    line_weights = np.full(len(log_odds), 1 / len(log_odds))
    assert ChainBatch(counts).marginals(log_odds, coupling) == pytest.approx(marginals)
    loss = TrainingLoss(log_odds[:, None], line_weights, counts, np.ones(1), penalty=0)
    expected = -np.log(0.001 + 0.998 * marginals.mean())
    assert loss(np.array([1, 0, 0, coupling]))[0] == pytest.approx(expected)


def test_line_features_match_reference():
    def classify_char(character: str) -> str:
        predicates = {
            "A": str.isupper,
            "a": str.isalpha,
            "1": str.isdigit,
            " ": str.isspace,
        }
        matches = [
            name for name, predicate in predicates.items() if predicate(character)
        ]
        return matches[0] if matches else "." if character in ".,?-" else "#"

    def extract_features(text: str) -> list[list]:
        lines = [line.strip() for line in text.split("\n")]
        words = text.split()
        trigrams = list(zip(words, words[1:], words[2:]))
        is_repeated = [trigrams.count(trigram) > 1 for trigram in trigrams]
        features = []
        for line in lines:
            classes, line_words = "".join(map(classify_char, line)), line.split()
            n_doubled = sum(
                a == b and classify_char(a) == "#" for a, b in pairwise(line)
            )
            sqrt_ratios = [
                (n / max(len(line), 1)) ** 0.5
                for n in (*map(classes.count, "A1 .#"), n_doubled)
            ]
            masks = (
                [len(w) <= 3 for w in line_words],
                [len(w) > 25 for w in line_words],
                is_repeated[: len(line_words)],
            )
            layout = (
                min(math.log1p(len(line)) / 6, 1),
                bool(line) and lines.count(line) > 1,
            )
            word_ratios = [sum(mask) / max(len(line_words), 1) for mask in masks]
            features.append(
                [
                    1,
                    *layout,
                    *sqrt_ratios,
                    classes[:1] == "A",
                    classes[-1:] == ".",
                    *word_ratios,
                ]
            )
            is_repeated = is_repeated[len(line_words) :]
        return features

    texts = [
        *map(junk, range(3)),
        generate_text(1, 200, "bb"),
        "",
        " \n\n",
        "Ab 12, c\n" * 3,
        "x" * 500,
    ]
    actual, _, _ = quality_crf._extract_line_features(pa.array(texts))
    assert actual == pytest.approx(
        np.array([row for text in texts for row in extract_features(text)])
    )


def test_neighbour_features_do_not_cross_document_boundaries():
    log_odds = ChainBatch(np.array([2, 1])).log_odds(
        np.array([[1.0], [2], [3]]), np.array([[1, 10, 100]])
    )
    assert log_odds.tolist() == [201, 12, 3]


def test_training_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    counts = np.array([1, 4, 3, 200])
    features = rng.normal(size=(counts.sum(), 2))
    line_weights = np.repeat(1 / counts, counts)
    loss = TrainingLoss(
        features, line_weights, counts, np.array([1, 0, 0.5, 1]), penalty=0.1
    )
    params = rng.normal(size=7)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 1_000.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx(2, abs=1e-3)


def test_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = create_corpus_df(spark, [(n, f"text {n // 2}") for n in range(100)])
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels_df, 100), "label"
    ) == 50 * [(0.5,)]
    assert 5 <= sample_labelled_documents(docs, labels_df, 10).count() <= 10


def test_line_quality_is_learned_from_document_labels(spark):
    train_rows = [
        (n, generate_text(n, 30 + n) if n % 4 else junk(n, 30 + n)) for n in range(120)
    ]
    labels_df = labels(
        spark, [*((n, int(n % 4 > 0)) for n in range(120)), *EDGE_CASE_LABELS, (-5, 1)]
    )
    many_lines = (-5, f"{generate_text(0, 10)}\n" * 20_000)
    model = train_line_crf(
        create_corpus_df(spark, [*train_rows, *EDGE_CASE_ROWS, many_lines]),
        labels_df,
        max_lines=1_000,
    )

    test_rows = [(n, generate_text(n) if n % 2 else junk(n)) for n in range(200, 230)]
    mixed = (300, f"{generate_text(1, 270)}\n{junk(1, 90)}")
    actual = records(
        score_quality(
            create_corpus_df(spark, [*test_rows, mixed, *EDGE_CASE_ROWS, many_lines]),
            model,
        )
    )
    by_id = {row["doc_id"]: row for row in actual}
    assert len(actual) == len(test_rows) + len(EDGE_CASE_ROWS) + 2
    assert all((by_id[n]["score"] > 0.5) == n % 2 for n, _ in test_rows)
    assert by_id[300]["line_scores"][1] > 0.5 > by_id[300]["line_scores"][-2]
    assert by_id[-1]["score"] == pytest.approx(by_id[-2]["score"])
    for row in actual:
        lengths = [len(line.strip()) + 1 for line in (row["text"] or "").split("\n")]
        assert 0 <= row["score"] <= 1
        assert row["score"] == pytest.approx(
            np.average(row["line_scores"], weights=lengths)
        )


def test_insults_are_detected_at_any_position(spark):
    def make_text(n: int) -> str:
        return f"{generate_text(n, 40)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(n + 5_000, 40)}"

    labels_df = labels(
        spark, [*((n, int(n % 4 == 0)) for n in range(200)), *EDGE_CASE_LABELS]
    )
    model = train_toxicity(
        create_corpus_df(
            spark, [*((n, make_text(n)) for n in range(200)), *EDGE_CASE_ROWS]
        ),
        labels_df,
    )

    long_text = generate_text(0, 200_000)
    cases = {make_text(n): n % 4 == 0 for n in range(300, 340)} | {
        None: False,
        "": False,
    }
    cases |= {
        long_text: False,
        f"{long_text} zorkface": True,
        "QUÖXWIT": True,
        "zo": False,
        "rk": False,
    }
    actual = records(score_toxicity(create_corpus_df(spark, enumerate(cases)), model))
    assert [row["score"] >= 0.3 for row in actual] == [
        cases[row["text"]] for row in actual
    ]
    assert len(actual) == len(cases)


def grams_of(text: str) -> Counter:
    """Count the hashed character n-grams (n = 3 to 9) of each space-padded word."""
    counts = Counter()
    for word in re.findall(r"(?=( \S+ ))", f" {' '.join(text.lower().split())} "):
        for size, start in product(range(3, 10), range(len(word))):
            state = 0
            for character in word[start : start + size]:
                state = (state + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
                state ^= state >> 29
            counts[state >> 64 - toxicity.HASH_BITS] += start + size <= len(word)
    return +counts


def test_ratios_weights_and_scores_match_reference_fit(spark):
    targets = [int(n % 3 == 0) for n in range(60)]
    texts = [
        generate_text(n, 8) + 3 * (" Zorkface" if targets[n] else " kindly")
        for n in range(60)
    ]
    docs = create_corpus_df(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(targets))
    gram_counts = list(map(grams_of, texts))
    rates = defaultdict(lambda: [1 / 60, 1 / 60])
    for grams, label in zip(gram_counts, targets):
        for gram, count in grams.items():
            capped_count = min(
                count / statistics.median(grams.values()) / toxicity.SATURATION_COUNT, 1
            )
            rates[gram][label] += capped_count / targets.count(label)
    ratios = {gram: math.log(toxic / clean) for gram, (clean, toxic) in rates.items()}
    ratios_df = compute_log_count_ratios(
        sample_labelled_documents(docs, labels_df, 60), 20, 40
    )
    assert dict(collect_sorted_rows(ratios_df, "gram", "ratio")) == pytest.approx(
        ratios, abs=1e-5
    )

    def feature_value(count: int, text: str) -> float:
        density = count / (count + 0.5 + len(text) / toxicity.REFERENCE_LENGTH)
        return (
            count
            and toxicity.PRESENCE_WEIGHT + (1 - toxicity.PRESENCE_WEIGHT) * density
        )

    model = train_toxicity(docs, labels_df)
    assert min(model.weights) < 0 < max(model.weights)
    scaled = [
        [ratios[g] * feature_value(n[g], t) for g in model.grams]
        for n, t in zip(gram_counts, texts)
    ]
    features = np.column_stack([scaled, np.ones(60)])
    weights = np.zeros(features.shape[1])
    penalty = np.diag([*np.ones(len(model.grams)), 0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (scores * (1 - scores)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - targets) + penalty @ weights
        )
    actual_scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs, model), "doc_id", "score"
        )
    ]
    assert np.array(actual_scores) - targets == pytest.approx(
        scores - targets, rel=0.02
    )


@pytest.mark.parametrize(
    "train, score", [(train_line_crf, score_quality), (train_toxicity, score_toxicity)]
)
def test_scores_default_to_one_half_without_labels(spark, train, score):
    model = train(create_corpus_df(spark, []), labels(spark, []))
    assert records(score(create_corpus_df(spark, []), model)) == []
    scores = [
        row["score"]
        for row in records(score(create_corpus_df(spark, EDGE_CASE_ROWS), model))
    ]
    assert scores == pytest.approx([0.5] * len(EDGE_CASE_ROWS))
