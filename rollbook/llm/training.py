"""Shared classifier training utilities: bounded sampling of labelled documents and an optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from rollbook.llm.corpus import select_texts
from rollbook.sources.scratch import materialize_to_parquet

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SAMPLE_HASH_RANGE = 1 << 62


def hash_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the lowest key hashes."""
    df, num_rows = materialize_to_parquet(df)
    key_hash = pmod(xxhash64(*keys), _SAMPLE_HASH_RANGE)
    # Without this prefilter, each partition would send `max_rows` rows to the final top-k task.
    candidates = df.filter(
        key_hash < (2 * max_rows + 100) / max(num_rows, 1) * _SAMPLE_HASH_RANGE
    )
    return candidates.orderBy(key_hash, *keys).limit(max_rows)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for at most `max_rows` documents.

    Null labels and null ids are ignored. Duplicate ids resolve to their maximum label and text.
    """
    texts = select_texts(documents)
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("boolean").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = texts.join(
        broadcast(hash_sample(doc_labels, ["doc_id"], max_rows)), "doc_id"
    )
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Objective, num_params: int, max_iter: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a convex `objective` returning (loss, gradient) with L-BFGS, starting at zero."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * max(1, abs(loss)):
            break
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(1, np.linalg.norm(vector))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
