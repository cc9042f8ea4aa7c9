"""Language identification with one character language model per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.charlm import CharModel, fit_char_model
from featurelab.llm.staging import stored

UNKNOWN = "und"
STEADY = 400  # codes after which a text's cross-entropy hardly depends on its length any more
RESULT = "lang_pred string, score double, rejected boolean"


@dataclass
class LanguageModel:
    """``usual`` and ``spread`` say, for each language, what cross-entropy its own texts have."""

    chars: CharModel
    usual: np.ndarray
    spread: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1 and whether the text fits no learned language."""
        n = len(texts)
        if not self.chars.groups:
            return np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
        entropy, size = self.chars.cross_entropy(texts)
        best = entropy.argmin(1)
        least = entropy[np.arange(n), best]
        odds = np.exp(-(entropy - least[:, None]) * np.sqrt(np.maximum(size, 1))[:, None]).sum(1)
        strange = least - self.usual[best] > self.spread[best] / np.sqrt(np.clip(size, 1, STEADY))
        empty = size == 0
        names = np.array(self.chars.groups, object)[best]
        names[empty] = UNKNOWN
        return names, np.where(empty, 0.0, 1 / odds), strange | empty


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", margin: float = 2.5) -> LanguageModel:
    """Learn a language from every row with a text and a language.

    All rows are counted, and all set the rejection bound: a text is rejected if its cross-entropy
    lies further above its language's median than ``margin`` times the 99.5 % point of that
    language's own texts (wider for short texts).
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    chars = fit_char_model(known, F.col("text"), F.col("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(chars)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = {name: i for i, name in enumerate(shared.value.groups)}
        for batch in batches:
            own = batch[batch["lang"].isin(list(at))]
            if len(own):
                entropy, size = shared.value.cross_entropy(own["text"].tolist())
                mine = entropy[np.arange(len(own)), own["lang"].map(at).to_numpy()]
                yield pd.DataFrame({"lang": own["lang"].to_numpy(), "h": mine, "n": size})[size > 0]

    # stored, as both the median and the distances from it are read from it
    measured = stored(known.mapInPandas(measure, "lang string, h double, n long"), "language-bounds")
    usual = measured.groupBy("lang").agg(F.expr("percentile_approx(h, 0.5)").alias("usual"))
    above = (F.col("h") - F.col("usual")) * F.sqrt(F.least("n", F.lit(STEADY)))
    bounds = measured.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.percentile_approx(above, 0.995).alias("spread"))
    found = {r["lang"]: (r["usual"], r["spread"]) for r in bounds.collect()}
    shared.unpersist()
    # only a language whose texts all lack letters has no bound
    pairs = np.array([found.get(g, (0.0, np.inf)) for g in chars.groups], float).reshape(-1, 2)
    return LanguageModel(chars, pairs[:, 0], margin * np.maximum(pairs[:, 1], 1.0))


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column ``into`` with ``lang_pred``, ``score`` and ``rejected``.

    A null text or one without letters gets ``und``, score 0, and is rejected. Other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, score, rejected = shared.value.predict(texts.fillna("").tolist())
            yield pd.DataFrame({"lang_pred": names, "score": score, "rejected": rejected})

    return docs.withColumn(into, predict(_text(docs, text)))


def _text(docs: DataFrame, name: str) -> Column:
    return docs[name].cast("string")
