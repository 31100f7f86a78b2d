"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a latent binary label, good or bad. Its unary logit depends on its own features and
those of the previous and next lines, and `coupling` is the pairwise weight that rewards adjacent
lines with equal labels. A document's score is the expected fraction of its characters in good lines.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.batches import (
    to_list_array,
    to_code_points,
    update_hashes,
    map_text_batches,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    split_words,
)
from cartload.llm.documents import pack_rows, unpack_rows, text_or_empty
from cartload.llm.training import sample_labelled_documents, minimise, sigmoid
from cartload.session import materialized

_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—。，、"
_NUM_LINE_FEATURES = 14


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _CAPITAL
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


# Code points beyond this table are clipped to its last entry, so they are classified as symbols.
_CHARACTER_CLASS_TABLE = np.array(
    [_classify_character(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF. `weights` has one column each for the current, previous and next line."""

    weights: np.ndarray
    coupling: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        features, length_fractions, line_counts = _extract_line_features(texts)
        chains = ChainBatch(line_counts)
        line_probs = chains.marginals(
            chains.log_odds(features, self.weights), self.coupling
        )
        scores = np.bincount(chains.owners, length_fractions * line_probs).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(scores), to_list_array(line_probs, line_counts)],
            ["score", "line_scores"],
        )


def train_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 0.02,
) -> LineCrf:
    """Fit the CRF to the document-level `label`; no line-level labels are needed.

    To bound memory use, training uses at most `max_documents` untruncated documents from
    `sample_labelled_documents`, with at most `max_lines` lines in total. If there are no labels,
    the model scores every document 0.5.
    """
    features_col = map_text_batches(
        _build_line_feature_array, "array<float>", F.col("text")
    ).alias("lines")
    sample = sample_labelled_documents(docs, labels, max_documents).select(
        "draw", "label", features_col
    )
    width = _NUM_LINE_FEATURES + 1
    with materialized(docs.sparkSession, sample) as examples:
        remaining_budget, selected_keys = max_lines * width, []
        for sample_key, size in sorted(
            examples.select("draw", F.size("lines")).collect()
        ):
            if size <= remaining_budget:
                remaining_budget -= size
                selected_keys.append(sample_key)
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, "int64")})
        )
        table = (
            examples.join(F.broadcast(selected_df), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )
    if not table.num_rows:
        return LineCrf(np.zeros((_NUM_LINE_FEATURES, 3)), 0.0)
    lines = table["lines"].combine_chunks()
    values = lines.flatten().to_numpy().reshape(-1, width).astype(float)
    line_counts = lines.value_lengths().to_numpy() // width
    loss = TrainingLoss(
        values[:, 1:], values[:, 0], line_counts, table["label"].to_numpy(), penalty
    )
    parameters = minimise(loss, np.zeros(3 * _NUM_LINE_FEATURES + 1))
    return LineCrf(parameters[:-1].reshape(-1, 3), float(parameters[-1]))


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add a `score` in [0, 1] and `line_scores`, the probability that each line is good.

    Each row is scored independently from its full text alone, so identical texts get identical
    scores. Null or empty text is scored as a single empty line. Empty input returns an empty
    DataFrame. Other columns are preserved unless their names collide with an output column.
    """
    result = map_text_batches(
        model.score, "score double, line_scores array<double>", text_or_empty()
    )
    return unpack_rows(
        pack_rows(docs, result=result).select("row", "result.*"), "score", "line_scores"
    )


class MessagePass:
    """Vectorised message passing in one direction over a batch of complete chains.

    `positions` is each line's offset from the end of its chain where the pass starts. A line's
    outgoing message is a linear function of its incoming message, so the functions can be composed
    pairwise in a parallel prefix scan. A chain of length n takes only O(log n) array operations.
    """

    def __init__(self, positions: np.ndarray, direction: int):
        self.receivers = np.flatnonzero(positions)
        self.senders = self.receivers - direction
        strides = [
            1 << level for level in range(int(positions.max(initial=0)).bit_length())
        ]
        spans = (positions + 1) & ~positions
        up_sweep = [(stride, spans > stride) for stride in strides]
        down_sweep = [
            (stride, (spans == stride) & (positions >= stride))
            for stride in reversed(strides)
        ]
        steps = (
            (stride, np.flatnonzero(mask)) for stride, mask in up_sweep + down_sweep
        )
        self._steps = [
            (targets - direction * stride, targets) for stride, targets in steps
        ]

    def log_odds(self, unary_logits: np.ndarray, coupling: float) -> np.ndarray:
        """Return each line's log-odds given the lines up to and including it in this direction."""
        p_switch, p_stay = _binary_probabilities(np.array(coupling))
        transition = np.array([[p_stay, p_switch], [p_switch, p_stay]])
        matrices = _binary_probabilities(unary_logits)[:, None] * transition[:, :, None]
        for sources, targets in self._steps:
            composed = np.einsum(
                "ijn,jkn->ikn", matrices.take(targets, 2), matrices.take(sources, 2)
            )
            matrices[:, :, targets] = composed / composed.sum(axis=(0, 1))
        p_bad, p_good = transition @ matrices.sum(axis=1).take(self.senders, 1)
        logits = unary_logits.copy()
        logits[self.receivers] += np.log(p_good / p_bad)
        return logits

    def carry(self, values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Solve the recurrence `out[i] = values[i] + factors[i] * out[i - direction]` per chain."""
        values, factors = values.copy(), factors.copy()
        for sources, targets in self._steps:
            values[targets] += factors[targets] * values[sources]
            factors[targets] *= factors[sources]
        return values


class ChainBatch:
    """The lines of many documents, flattened into one array to vectorise forward-backward."""

    def __init__(self, line_counts: np.ndarray):
        self.owners = counts_to_parent_indices(line_counts)
        positions = concat_ranges(np.zeros(len(line_counts), np.int64), line_counts)
        self.later = np.flatnonzero(positions)
        self.onward, self.back = MessagePass(positions, 1), MessagePass(
            line_counts[self.owners] - 1 - positions, -1
        )

    def log_odds(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        unary_logits, prev_terms, next_terms = (features @ weights).T.copy()
        unary_logits[self.later] += prev_terms[self.later - 1]
        unary_logits[self.later - 1] += next_terms[self.later]
        return unary_logits

    def sweeps(
        self, unary_logits: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's forward and backward log-odds, both including its unary logit."""
        return self.onward.log_odds(unary_logits, coupling), self.back.log_odds(
            unary_logits, coupling
        )

    def marginals(self, unary_logits: np.ndarray, coupling: float) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole document."""
        return sigmoid(sum(self.sweeps(unary_logits, coupling)) - unary_logits)


class TrainingLoss:
    """L2-regularised log loss of document scores and its gradient, for a flat parameter vector."""

    def __init__(self, features, length_fractions, line_counts, labels, penalty: float):
        self.features = features
        self.shares = length_fractions
        self.labels = labels
        self.penalty = penalty
        self.chains = ChainBatch(line_counts)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        chains = self.chains
        labels = self.labels
        coupling = parameters[-1]
        unary_logits = chains.log_odds(self.features, parameters[:-1].reshape(-1, 3))
        forward, backward = chains.sweeps(unary_logits, coupling)
        line_probs = sigmoid(forward + backward - unary_logits)
        # Assume 0.1% label noise to limit the influence of any single document.
        scores = 0.001 + 0.998 * np.bincount(chains.owners, self.shares * line_probs)
        loss = -(labels @ np.log(scores) + (1 - labels) @ np.log1p(-scores))

        grad_scores = 0.998 * (scores - labels) / (scores * (1 - scores))
        grad_logits = (
            grad_scores[chains.owners] * self.shares * line_probs * (1 - line_probs)
        )
        passes = chains.onward, chains.back
        grad_forward, grad_coupling_forward = _backpropagate_messages(
            grad_logits, forward, coupling, *passes
        )
        grad_backward, grad_coupling_backward = _backpropagate_messages(
            grad_logits, backward, coupling, *reversed(passes)
        )
        grad_terms = np.zeros((len(unary_logits), 3))
        grad_terms[:, 0] = grad_forward + grad_backward - grad_logits
        grad_terms[chains.later - 1, 1] = grad_terms[chains.later, 0]
        grad_terms[chains.later, 2] = grad_terms[chains.later - 1, 0]
        gradient = np.append(
            self.features.T @ grad_terms, grad_coupling_forward + grad_coupling_backward
        )
        grad_penalty = self.penalty * parameters
        return loss + grad_penalty @ parameters / 2, gradient + grad_penalty


def _backpropagate_messages(
    grad_logits: np.ndarray,
    logits: np.ndarray,
    coupling: float,
    message_pass: MessagePass,
    reverse_pass: MessagePass,
) -> tuple[np.ndarray, float]:
    """Backpropagate through one pass, returning gradients for the unary logits and the coupling."""
    p_if_good = sigmoid(logits + coupling)
    p_if_bad = sigmoid(logits - coupling)
    grad_unary = reverse_pass.carry(grad_logits, p_if_good - p_if_bad)
    return (
        grad_unary,
        grad_unary[message_pass.receivers]
        @ (p_if_good + p_if_bad - 1)[message_pass.senders],
    )


def _binary_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Return the negative and positive class probabilities, computed so neither rounds to 0."""
    inverse_odds = np.exp(-log_odds.clip(-100, 100))
    return np.stack([inverse_odds, np.ones_like(inverse_odds)]) / (1 + inverse_odds)


def _build_line_feature_array(texts: pa.Array) -> pa.ListArray:
    """Return one flat list per text, with each line's length fraction followed by its features."""
    features, length_fractions, line_counts = _extract_line_features(texts)
    matrix = np.column_stack([length_fractions, features]).astype(np.float32)
    return to_list_array(matrix.ravel(), line_counts * matrix.shape[1])


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line features, each line's fraction of its text's length, and line counts per text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    line_counts = lines_per_text.value_lengths().to_numpy()
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    doc_indices = counts_to_parent_indices(line_counts)
    code_points, lengths = to_code_points(lines)
    line_ids = lines.dictionary_encode().indices.to_numpy()
    features = np.column_stack(
        [
            np.ones(len(lines)),
            np.minimum(np.log1p(lengths) / 6, 1),
            _repeats(doc_indices, line_ids, 1) & (lengths > 0),
            *_extract_character_features(code_points, lengths),
            *_extract_word_features(lines, doc_indices),
        ]
    )
    return (
        features,
        (lengths + 1) / np.bincount(doc_indices, lengths + 1)[doc_indices],
        line_counts,
    )


def _extract_character_features(
    code_points: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the character-level features of each line.

    These are the square roots of the fractions of each class except `_LETTER` and of doubled
    symbols, plus flags for starting with a capital and ending with punctuation.
    """
    classes = _CHARACTER_CLASS_TABLE.take(code_points, mode="clip")
    line_indices = counts_to_parent_indices(lengths)
    offsets = counts_to_offsets(lengths)
    class_counts = np.bincount(
        line_indices * len(_CLASSES) + classes, minlength=len(lengths) * len(_CLASSES)
    )
    is_doubled = (
        (code_points[1:] == code_points[:-1])
        & (classes[1:] == _SYMBOL)
        & (line_indices[1:] == line_indices[:-1])
    )
    doubled_counts = np.bincount(line_indices[1:][is_doubled], minlength=len(lengths))
    feature_counts = [*class_counts.reshape(-1, len(_CLASSES)).T[1:], doubled_counts]
    padded = np.append(classes, np.uint8(_SPACE))
    return [
        *(np.sqrt(count / np.maximum(lengths, 1)) for count in feature_counts),
        (padded[offsets[:-1]] == _CAPITAL) & (lengths > 0),
        (padded[offsets[1:] - 1] == _PUNCTUATION) & (lengths > 0),
    ]


def _extract_word_features(
    lines: pa.Array, doc_indices: np.ndarray
) -> list[np.ndarray]:
    """Return per-line fractions of words that are short, overlong or start a repeated trigram."""
    words, word_counts = split_words(lines)
    word_ids = words.indices.to_numpy()
    line_indices = counts_to_parent_indices(word_counts)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    masks = (
        word_lengths <= 3,
        word_lengths > 25,
        _repeats(doc_indices[line_indices], word_ids, 3),
    )
    return [
        np.bincount(line_indices[mask], minlength=len(word_counts))
        / np.maximum(word_counts, 1)
        for mask in masks
    ]


def _repeats(doc_indices: np.ndarray, items: np.ndarray, ngram_size: int) -> np.ndarray:
    """Flag the positions that start an n-gram occurring more than once in the same document."""
    starts = np.flatnonzero(
        doc_indices[ngram_size - 1 :]
        == doc_indices[: max(len(items) - ngram_size + 1, 0)]
    )
    hashes = doc_indices[starts].astype(np.uint64) << np.uint64(32)
    for offset in range(ngram_size):
        hashes = update_hashes(hashes, items[starts + offset].astype(np.uint64))
    _, ngram_ids, ngram_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(items), bool)
    is_repeated[starts] = ngram_counts[ngram_ids] > 1
    return is_repeated
