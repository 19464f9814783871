"""Toxicity scores from a character n-gram linear classifier with naive Bayes features.

A text's features are the distinct character n-grams it contains (lower-cased,
hashed). Each feature is scaled by its naive Bayes log-count ratio: how much more
often it occurs in toxic than in other labelled texts. A logistic regression on
the scaled features gives the score.

The classifier is fitted on a bounded sample of labelled texts; scoring reads
every text whole, in parallel, with one table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.llm.labelled import sample_texts

LENGTHS = (3, 4, 5, 6)
HASH_BITS = 20
FACTOR = np.uint32(0x9E3779B1)


def ngrams(text: str, scratch: np.ndarray) -> np.ndarray:
    """Distinct hashed character n-grams of a text. ``scratch`` holds one integer per hash value."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    rolled, found = chars, []
    for n in range(2, max(LENGTHS) + 1):
        rolled = (rolled[:-1] if n > 2 else rolled[: max(0, len(rolled) - 1)]) * FACTOR + chars[n - 1 :]
        if n in LENGTHS:
            found.append((rolled * FACTOR) >> np.uint32(32 - HASH_BITS))
        if not len(rolled):
            break
    ids = np.concatenate(found or [np.empty(0, np.uint32)])
    order = np.arange(len(ids), dtype=np.int32)
    scratch[ids] = order
    return ids[scratch[ids] == order]  # the last of equal ids


def scratch() -> np.ndarray:
    return np.zeros(1 << HASH_BITS, np.int32)


@dataclass(frozen=True)
class NgramClassifier:
    """``weights`` by hashed n-gram (log-count ratio times learned weight) and ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str, space: np.ndarray) -> float:
        ids = ngrams(text, space)
        total = float(self.weights[ids].sum(dtype=np.float64)) / max(1.0, len(ids)) ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(
    toxic: list[str],
    other: list[str],
    smoothing: float = 1.0,
    least_texts: int = 3,
    steps: int = 150,
    rate: float = 0.5,
    penalty: float = 1e-4,
) -> NgramClassifier:
    """Fit on labelled texts. N-grams in fewer than ``least_texts`` of them are left out.

    Without texts of both kinds nothing can be learned: every score is then the
    share of toxic texts, or 0 without any text.
    """
    weights, space = np.zeros(1 << HASH_BITS, np.float32), scratch()
    if not toxic or not other:
        return NgramClassifier(weights, 500.0 if toxic else -500.0)
    counts = np.zeros((2, 1 << HASH_BITS))
    for kind, texts in enumerate((other, toxic)):
        for text in texts:
            counts[kind, ngrams(text, space)] += 1
    seen = counts.sum(0) >= least_texts
    rates = (counts + smoothing) / (np.array([[len(other)], [len(toxic)]]) + 2 * smoothing)
    ratio = np.where(seen, np.log(rates[1] / rates[0]), 0)

    telling, rows, lengths = np.abs(ratio) > 0.5, [], []
    for text in (*other, *toxic):
        ids = ngrams(text, space)
        lengths.append(max(1, len(ids)))
        rows.append(ids[telling[ids]])
    row = np.repeat(np.arange(len(rows)), [len(ids) for ids in rows])
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    value = ratio[used][column] / np.sqrt(lengths)[row]
    label = np.repeat([0.0, 1.0], [len(other), len(toxic)])
    # Both kinds weigh the same, whatever the sample's balance.
    share = np.where(label == 1, 0.5 / len(toxic), 0.5 / len(other))

    learned, bias, squares, bias_square = np.zeros(len(used)), 0.0, np.full(len(used), 1e-12), 1e-12
    for _ in range(steps):
        total = np.bincount(row, value * learned[column], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) * share
        slope = np.bincount(column, value * error[row], len(used)) + penalty * learned
        squares += slope**2
        bias_square += error.sum() ** 2
        learned -= rate * slope / np.sqrt(squares)
        bias -= rate * error.sum() / bias_square**0.5
    weights[used] = ratio[used] * learned
    return NgramClassifier(weights, float(bias))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = 2_000, seed: int = 42) -> NgramClassifier:
    """Fit on at most ``sample_rows`` texts of either kind; labels that are neither 0 nor 1 are ignored."""
    toxic = sample_texts(docs, labels.where("toxic = 1").select("doc_id"), sample_rows, seed)
    other = sample_texts(docs, labels.where("toxic = 0").select("doc_id"), sample_rows, seed)
    return fit(toxic, other)


def scores(model: NgramClassifier, text: Column) -> Column:
    """Toxicity score between 0 and 1 of a text column; a null text is scored as an empty one."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, space = NgramClassifier(weights, bias), scratch()
        for batch in batches:
            yield pa.array([own.score(t.as_py() or "", space) for t in batch], pa.float64())

    return score(text)
