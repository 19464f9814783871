"""Text quality by positive-unlabelled learning.

Trusted good texts are compared with unlabelled web text, which holds good and
bad texts in unknown places but in an estimated proportion (the class prior).
The classifier minimises the non-negative unbiased risk: the loss of calling
unlabelled texts bad, less the part of it that the good ones among them must
cause. Where that difference falls below zero the model has begun to memorise
the good texts, and the step is taken backwards.

The features describe how a text is written (see ``text_signals``) and which
kinds of characters follow each other, not its words, so a small sample of
labelled texts is enough and the language does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.llm.labelled import sample_texts
from peerscore.llm.text_signals import signals

# Steps into which the features of unlabelled texts are rounded, and most combinations that the fit takes.
BINS = 50
MAX_COMBINATIONS = 50_000


def features(text: str | None) -> np.ndarray:
    """Shares between 0 and 1 that describe a text's form; square roots make small shares count."""
    s = signals(text)
    words, lines = max(1, s.n_words), max(1, s.n_lines)
    shares = [
        s.n_symbols / words,
        s.n_capital_words / words,
        s.n_exclamations / words,
        s.n_stutters / words,
        s.n_repeat_words / words,
        s.n_dup_lines / lines,
        abs(s.word_chars / words - 6) / 20,
        1 / (1 + s.n_words / 10),
    ]
    return np.sqrt(np.minimum(shares, 1.0))


@dataclass(frozen=True)
class QualityClassifier:
    """Linear weights per feature, and ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = float(features(text) @ self.weights) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(
    p: np.ndarray,
    u: np.ndarray,
    n: np.ndarray,
    prior: float,
    steps: int = 3_000,
    rate: float = 0.1,
    penalty: float = 1e-4,
) -> QualityClassifier:
    """Minimise the non-negative unbiased risk.

    ``p`` has a row of features for each good text, ``u`` one for each combination
    found among unlabelled texts, and ``n`` how many texts have it. ``prior`` is the
    share of good texts among the unlabelled ones. Without texts of both kinds
    nothing can be learned, and every score is ``prior``.
    """
    prior = min(max(prior, 0.01), 0.99)
    start = float(np.log(prior / (1 - prior)))
    n_features = len(features(""))
    if not len(p) or not len(u):
        return QualityClassifier(np.zeros(n_features), start)
    share = n / n.sum()
    learned, moment, square = np.append(np.zeros(n_features), start), 0.0, 0.0
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (p, u))
    shrink = np.append(np.full(n_features, penalty), 0.0)
    for step in range(1, steps + 1):
        at_p, at_u = p @ learned, u @ learned
        chance_p, chance_u = (1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (at_p, at_u))
        # Logistic loss of calling a text bad is log(1 + exp(x)), with slope chance(x).
        bad_risk = np.logaddexp(0, at_u) @ share - prior * np.logaddexp(0, at_p).mean()
        bad_slope = (chance_u * share) @ u - prior * (chance_p @ p) / len(p)
        good_slope = prior * ((chance_p - 1) @ p) / len(p)
        slope = good_slope + bad_slope + shrink * learned if bad_risk >= 0 else -bad_slope
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        learned = learned - rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityClassifier(learned[:-1], float(learned[-1]))


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the column ``form``, the features of each text; a null text has those of an empty one."""

    @F.arrow_udf("array<double>")
    def form(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return docs.withColumn("form", form(F.col(text_col)))


def combinations(unlabelled: DataFrame, bins: int = BINS, most: int = MAX_COMBINATIONS) -> tuple[np.ndarray, np.ndarray]:
    """The rounded features of all rows with a ``form``, each combination once, and how many rows have it.

    Rounding gets coarser until there are at most ``most`` combinations; every row counts.
    """
    while True:
        rounded = F.transform("form", lambda x: F.round(x * bins).cast("int")).alias("steps")
        counted = unlabelled.select(rounded).groupBy("steps").count()
        rows = counted.limit(most + 1).collect()
        if len(rows) <= most or bins == 1:
            found = np.array([r["steps"] for r in rows], float)
            return found / bins, np.array([r["count"] for r in rows], float)
        bins = max(1, bins // 2)


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, unlabelled: DataFrame, sample_rows: int = 4_000, seed: int = 42
) -> QualityClassifier:
    """Fit on at most ``sample_rows`` good texts and on all of ``unlabelled`` (see ``with_features``).

    The class prior is the share of good texts among the labelled ones, which are
    taken to be a fair sample. Labels that are neither 0 nor 1 are ignored. A
    document that comes twice counts twice; without labels or documents every
    score is the prior.
    """
    share = labels.where("quality IN (0, 1)").agg(F.avg("quality")).first()[0]
    good = sample_texts(docs, labels.where("quality = 1").select("doc_id"), sample_rows, seed)
    return fit(np.array([features(t) for t in good]), *combinations(unlabelled), 0.5 if share is None else share)


def scores(model: QualityClassifier, form: Column) -> Column:
    """Quality score between 0 and 1 from the column that ``with_features`` adds."""
    total = F.lit(model.bias)
    for i, weight in enumerate(model.weights.tolist()):
        total = total + F.lit(weight) * form[i]
    return 1 / (1 + F.exp(-total))
