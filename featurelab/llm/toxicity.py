"""Toxicity scores of documents, read through disguises such as ``1d10t``, ``i d i o t`` and ``idiooot``.

A disguised string is a lattice of characters: each sign may stand for itself, for a letter it resembles, for a
word break, or for nothing. A Viterbi search finds the reading that costs least under a character model of the text's language plus
the price of each change. Restored words are then scored by how much likelier they are in toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.charlm import SPACE, CharModel
from featurelab.llm.near_duplicates import shingles
from featurelab.llm.staging import stored

# letters that a sign may stand for
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = frozenset(" .-_*'~")
SPACED = re.compile(r"(?<![^\W_])[^\W\d_](?:[ .\-_*~][^\W_]){2,}(?![^\W_])")
EDGES = ".,;:?!\"'()[]{}<>#*$%&|-_~=/\\"
PATHS = re.compile(r"[#%&=<>/\\]+")  # signs that never stand for letters: each part between them is read alone
MARKS = re.compile(r"[^\w$@!|+(€*']|_")
SWAP, DROP_REPEAT, KEEP_SIGN = 0.5, 0.5, 12.0  # prices in nats


@dataclass
class Restorer:
    """Reads words back to letters; remembers words it has seen."""

    chars: CharModel
    plain: dict[str, str] = field(default_factory=dict)
    decoded: dict[tuple[int, str], str] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"chars": self.chars, "plain": {}, "decoded": {}}

    def group(self, text: str) -> int:
        """Which of the character models fits a text best."""
        return int(self.chars.cross_entropy([text])[0][0].argmin()) if len(self.chars.groups) > 1 else 0

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, restored."""
        if len(self.plain) > 200_000:
            self.plain.clear()
        if len(self.decoded) > 50_000:
            self.decoded.clear()
        out: set[str] = set()
        hidden: set[str] = set()
        for raw in {*text.split(), *SPACED.findall(text)}:
            found = self.plain.get(raw)
            if found is None:
                own, disguised = _read(raw)
                if disguised:
                    hidden.update(disguised)
                    out.update(own)
                    continue
                found = self.plain[raw] = " ".join(own)
            if " " in found:
                out.update(found.split())
            else:
                out.add(found)
        if hidden:
            group = self.group(text)
            for word in hidden:
                found = self.decoded.get((group, word))
                if found is None:
                    found = self.decoded[group, word] = self.decode(word, group)
                out.update(found.split())
        out.discard("")
        return out

    def decode(self, word: str, group: int = 0) -> str:
        """The cheapest reading, words apart; states of the search are the last three letters."""
        # two equal letters are spelling, three are not
        repeats = {i for run in re.finditer(r"(.)\1\1+", word) for i in range(run.start() + 1, run.end())}
        # a reading is a chain of (reading before, letter), so long strings take linear time
        states: dict[int, tuple[float, tuple | None]] = {SPACE: (0.0, None)}
        for place, sign in enumerate([*word, " "]):
            last = place == len(word)
            steps = []
            for context, (cost, text) in states.items():
                if last:
                    steps.append((context, SPACE, cost, text))
                    continue
                if sign.isalpha():
                    steps.append((context, ord(sign) & 0xFFFF, cost, (text, sign)))
                for letter in LOOKALIKES.get(sign, ""):
                    steps.append((context, ord(letter), cost + SWAP, (text, letter)))
                if not sign.isalnum() and context & 0xFFFF != SPACE:
                    steps.append((context, SPACE, cost + SWAP * (sign in LOOKALIKES), (text, " ")))
                if sign in SEPARATORS or (not sign.isalnum() and context & 0xFFFF == SPACE):
                    steps.append((context, None, cost, text))
                elif place in repeats:
                    steps.append((context, None, cost + DROP_REPEAT, text))
                elif not sign.isalpha():
                    steps.append((context, None, cost + KEEP_SIGN, text))
            keys = np.array([(c << 16 | (x or 0)) & 0xFFFFFFFFFFFFFFFF for c, x, _, _ in steps], np.uint64)
            prices = self.chars.cost(keys)[:, group] if self.chars.groups else np.zeros(len(steps))
            found: dict[int, tuple[float, tuple | None]] = {}
            for (context, code, cost, text), key, price in zip(steps, keys.tolist(), prices.tolist()):
                state = context if code is None else key & 0xFFFFFFFFFFFF
                total = cost if code is None else cost + price
                if state not in found or total < found[state][0]:
                    found[state] = (total, text)
            states = found
        chain, letters = min(states.values(), key=lambda s: s[0])[1], []
        while chain:
            chain, letter = chain
            letters.append(letter)
        return "".join(reversed(letters))


def _read(raw: str) -> tuple[set[str], list[str]]:
    """The plain words of a string without white space or of a spaced-out one, and the parts of it that may be disguised."""
    word = raw.strip(EDGES).lower()
    if word.isalpha() and not re.search(r"(.)\1\1", word) and not re.match(r"[$@!|+]\w", raw):
        return {word}, []
    plain, disguised = {w for w in MARKS.split(word) if len(w) > 1 and w.isalpha()}, []
    for part in PATHS.split(raw):
        # a sign at the edge may be a letter, so only plain marks are cut before decoding
        word = part.strip(".,;:?\"'").rstrip("!.,;:?").lower()
        letters = sum(c.isalpha() for c in word)
        if letters < 2 or re.search(r"([$*!|])\1", word) or 3 * letters < len([c for c in word if c not in SEPARATORS]):
            plain.update(part.strip(EDGES).lower().split())
        else:
            disguised.append(word)
    return plain, disguised


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: dict[str, float]
    prior: float

    def score(self, text: str | None) -> float:
        total = self.prior + sum(self.weights.get(w, 0.0) for w in self.restorer.words(text or ""))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_toxicity(labelled: DataFrame, chars: CharModel, text: str = "text", label: str = "label", evidence: float = 12.0) -> ToxicityModel:
    """Weigh words by the documents with labels 0 and 1 that hold them.

    A word counts if it is more frequent in toxic documents and its log-likelihood ratio is at least ``evidence``.
    Copies of one text would make its harmless words look toxic, so of texts with the same label and the same
    smallest five-word shingle one is learned from. Words are counted on Spark; those of two or more toxic
    documents reach the driver, so pass a bounded sample.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(Restorer(chars))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least = [int(s[0]) - (1 << 63) if len(s) else None for s in map(shingles, batch["text"])]
            yield pd.DataFrame({"label": batch["label"], "least": pd.array(least, "Int64"), "words": [sorted(shared.value.words(t or "")) for t in batch["text"]]})

    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(text).cast("string").alias("text")).where("label in (0, 1)")
    read_rows = rows.mapInPandas(read, "label int, least long, words array<string>")
    held = stored(read_rows.groupBy("label", "least").agg(F.min("words").alias("words")).drop("least"), "toxicity")
    shared.unpersist()
    sizes = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    own = held.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).where("bad >= 2").toPandas()
    a, b = own["bad"].to_numpy(float), own["good"].to_numpy(float)
    share = (a + b) / max(bad + good, 1)
    ratio = 2 * (a * np.log(a / np.maximum(share * bad, 1e-9)) + b * np.log(np.maximum(b, 1e-9) / np.maximum(share * good, 1e-9)))
    weight = np.log((a + 0.5) / (bad + 1)) - np.log((b + 0.5) / (good + 1))
    counted = (ratio >= evidence) & (weight > 2)
    weights = dict(zip(own["word"][counted], weight[counted].tolist()))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "total": [sum(weights.get(w, 0.0) for w in words) for words in batch["words"]]})

    totals = held.mapInPandas(add_up, "label int, total double").groupBy("total").agg(F.sum("label").alias("bad"), F.count("*").alias("n")).toPandas().sort_values("total")
    return ToxicityModel(Restorer(chars), weights, -_best_cut(totals["total"].to_numpy(float), totals["bad"].to_numpy(float), totals["n"].to_numpy(float)))


def _best_cut(total: np.ndarray, bad: np.ndarray, n: np.ndarray, least: float = 3.0) -> float:
    """The sum of weights, at least ``least``, from which calling a document toxic errs least; of equal ones the middle."""
    cuts = np.unique(np.r_[least, total[total > least]])
    errors = np.array([bad[total < c].sum() + (n - bad)[total >= c].sum() for c in cuts])
    best = int(errors.argmin())
    below = total[total < cuts[best]]
    return float(max(least, (cuts[best] + below.max()) / 2)) if len(below) else float(cuts[best])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``: the probability that a whole text is toxic; a column of that name is replaced.

    Null and empty texts get the score of a text without toxic words. Only the text counts: it chooses the characters it is read with.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, score(docs[text].cast("string")))
