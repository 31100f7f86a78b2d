"""Utilities for fitting small models on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.documents import text_or_empty
from cartload.session import shuffle_partitions

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled ids by hash and return their distinct texts.

    `labels` has a `doc_id` and a `label` of 0 or 1; rows with a null in either are ignored. Texts
    are deduplicated so that copies carry no extra weight in training. Each `text` is returned with
    its mean `label` and its hash, `draw`.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .withColumn("draw", F.xxhash64("text"))
        .repartition(shuffle_partitions(docs.sparkSession), "draw")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimise(
    objective: Objective, x0: np.ndarray, max_iterations: int = 150
) -> np.ndarray:
    """Find a local minimum using L-BFGS. `objective` must return its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = _compute_descent_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
            if np.linalg.norm(step) < 1e-12:
                return x
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        x, (value, gradient) = x + step, trial
        if improvement <= 1e-7 * max(abs(value), 1):
            break
    return x


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step from recent steps and gradient changes (two-loop recursion)."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
