"""Quality scores of documents by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.charlm import code_points

OTHER, UPPER, LETTER, DIGIT, SPACE, STOP, SYMBOL = range(7)
_kinds: np.ndarray | None = None


def _kind_table() -> np.ndarray:
    """Kind of each code point of the basic plane."""
    global _kinds
    if _kinds is None:
        table = np.zeros(65536, np.uint8)
        for cp in range(65535):
            c = chr(cp)
            table[cp] = UPPER if c.isupper() else LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c.isspace() else OTHER
        table[[ord(c) for c in ".,;:?"]] = STOP
        table[[ord(c) for c in "#*$%&|<>!=~^_{}[]\\/@+"]] = SYMBOL
        _kinds = table
    return _kinds


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text: lengths as logarithms, shares as smoothed log odds."""
    text = text or ""
    n = np.bincount(_kind_table()[np.minimum(code_points(text), 65535)], minlength=7).astype(float)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    letters, dark = n[UPPER] + n[LETTER], len(text) - n[SPACE]

    def odds(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5 + 0.01 * whole)))

    return np.array(
        [
            np.log1p(len(words)),
            np.log((dark + 5) / (len(words) + 1)),
            odds(n[UPPER], letters),
            odds(n[DIGIT], dark),
            odds(n[SYMBOL], dark),
            odds(n[STOP], dark),
            odds(len(set(words)), len(words)),
            odds(len(lines) - len(set(lines)), len(lines)),
            np.log((len(words) + 1) / (len(lines) + 1)),
        ]
    )


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes, each with its mean and the inverse of its covariance's Cholesky factor."""

    means: np.ndarray
    whiten: np.ndarray
    offset: float
    slope: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (self._difference(x) + self.offset), -30, 30)))

    def _difference(self, x: np.ndarray) -> np.ndarray:
        density = [np.log(np.diag(w)).sum() - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w in zip(self.means, self.whiten)]
        return density[1] - density[0]


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrink: float = 0.1, slope: float = 0.5) -> QuadraticDiscriminant:
    """Fit both classes; covariances shrink towards the pooled variances.

    ``slope`` tempers the log density difference, as the statistics depend on each other. A class without rows is
    as the other, so that scores stay at the prior.
    """
    width = x.shape[1] if len(x) else len(text_statistics(""))
    pooled = np.diag(x.var(0) + 1e-3) if len(x) else np.eye(width)
    means, whiten = [], []
    for label in (0, 1):
        own = x[y == label] if (y == label).any() else x
        spread = np.cov(own.T, bias=True) if len(own) > 1 else pooled
        weight = min(1.0, shrink + width / (width + len(own)))
        means.append(own.mean(0) if len(own) else np.zeros(width))
        whiten.append(np.linalg.inv(np.linalg.cholesky((1 - weight) * spread + weight * pooled)))
    prior = np.log((np.sum(y == 1) + 1) / (np.sum(y == 0) + 1))
    return QuadraticDiscriminant(np.array(means), np.array(whiten), float(prior), slope)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label") -> QuadraticDiscriminant:
    """Fit on rows with a text and a label of 0 or 1. Their statistics go to the driver: pass a bounded sample."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [text_statistics(t) for t in batch["text"]]})

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(text).cast("string").alias("text")).where("label in (0, 1)")
    found = rows.mapInPandas(measure, "label int, x array<double>").toPandas()
    return fit_discriminant(np.array(found["x"].tolist(), float).reshape(len(found), len(text_statistics(""))), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: the probability that a whole text is of good quality. Null texts count as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    return docs.withColumn(into, score(docs[text].cast("string")))
