"""Character n-gram language models with interpolated Kneser-Ney smoothing.

Texts become arrays of 16-bit letter codes: letters in lower case, every run of
other characters as one space. An n-gram of up to four codes is one 64-bit
number, so a model is a set of sorted arrays that ``searchsorted`` looks up for
millions of positions at once. Counting runs on Spark; only counts of n-grams
seen more than once reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, EDGE = 32, 1
PIECE = 1 << 19  # characters that are coded at once; longer texts are cut, which bounds memory
PAD = "\n\n\n"

_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Letter code of each code point of the basic plane."""
    global _table
    if _table is None:
        table = np.full(65536, SPACE, np.uint16)
        for cp in range(65535):
            c = chr(cp)
            if c.isalpha():
                low = c.lower()
                table[cp] = ord(low) if len(low) == 1 and ord(low) < 65536 else cp
        _table = table
    return _table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in one array, and where each text starts.

    Three ``EDGE`` codes stand before each text, so no n-gram spans two texts.
    """
    cps = code_points("".join([PAD + t for t in texts]))
    lengths = np.fromiter((len(t) + len(PAD) for t in texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    codes = _letters()[np.minimum(cps, 65535)]
    far = np.flatnonzero(cps > 65535)
    if len(far):
        values, back = np.unique(cps[far], return_inverse=True)
        folded = np.array([0xE000 + (v & 0x7FF) if chr(v).isalpha() else SPACE for v in values.tolist()], np.uint16)
        codes[far] = folded[back]
    for k in range(len(PAD)):
        codes[starts + k] = EDGE
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | ((codes[:-1] != SPACE) & (codes[:-1] != EDGE))
    kept_before = np.cumsum(keep) - keep
    return codes[keep], kept_before[starts]


def ngram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each position; positions within the first ``order`` codes hold shorter ones."""
    wide = codes.astype(np.uint64)
    keys = wide.copy()
    for back in range(1, order):
        keys[back:] |= wide[:-back] << np.uint64(16 * back)
    return keys


def pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts, cut where they are long, into lists of about ``PIECE`` characters, with their row numbers."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text), 1), PIECE):
            part = text[at : at + PIECE]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= PIECE:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def _merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in found])
    counts = np.concatenate([c for _, c in found])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_ngrams(texts: DataFrame, text: Column, group: Column, order: int) -> DataFrame:
    """Occurrences of every n-gram in each group: ``(grp, gram, n)``.

    Rows with a null text or group are left out. Each task sums its own counts before the shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for name, own in batch.groupby("grp"):
                held = found.setdefault(name, [])
                for _, parts in pieces(own["text"].tolist()):
                    codes, _ = letter_codes(parts)
                    held.append(np.unique(ngram_keys(codes, order)[codes != EDGE], return_counts=True))
                    if len(held) > 16:
                        held[:] = [_merge(held)]
        for name, held in found.items():
            keys, counts = _merge(held)
            for at in range(0, len(keys), 50_000):
                part = slice(at, at + 50_000)
                yield pd.DataFrame({"grp": name, "gram": keys[part].view(np.int64), "n": counts[part]})

    rows = texts.select(group.cast("string").alias("grp"), text.alias("text")).where("grp is not null and text is not null")
    return rows.mapInPandas(count, "grp string, gram long, n long").groupBy("grp", "gram").agg(F.sum("n").alias("n"))


class CharModel:
    """One interpolated Kneser-Ney model for each group, side by side in shared sorted arrays."""

    def __init__(self, counts: pd.DataFrame, order: int, discount: float = 0.75):
        self.order = order
        self.groups = sorted(counts["grp"].unique().tolist())
        tables: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(order + 1)]
        for name in self.groups:
            own = counts[counts["grp"] == name]
            keys = own["gram"].to_numpy(np.int64).view(np.uint64)
            by_key = np.argsort(keys)
            keys, n = keys[by_key], own["n"].to_numpy(np.float64)[by_key]
            for k in range(order, 0, -1):
                context, place = np.unique(keys >> np.uint64(16), return_inverse=True)
                total = np.bincount(place, n)
                kinds = np.bincount(place)
                tables[k].append((keys, np.maximum(n - discount, 0) / total[place], context, discount * kinds / total))
                # a shorter n-gram counts once for each different code seen before it
                keys, n = np.unique(keys & np.uint64((1 << (16 * (k - 1))) - 1), return_counts=True)
                n = n.astype(np.float64)
        self.floor = 1.0 / (1 + max((len(t[0]) for t in tables[1]), default=1))
        self.grams: list[np.ndarray] = [np.zeros(0, np.uint64)]
        self.seen: list[np.ndarray] = [np.zeros((0, 0))]
        self.contexts: list[np.ndarray] = [np.zeros(0, np.uint64)]
        self.backoff: list[np.ndarray] = [np.zeros((0, 0))]
        for k in range(1, order + 1):
            grams = np.unique(np.concatenate([t[0] for t in tables[k]] or [np.zeros(0, np.uint64)]))
            contexts = np.unique(np.concatenate([t[2] for t in tables[k]] or [np.zeros(0, np.uint64)]))
            seen, backoff = np.zeros((len(grams), len(self.groups))), np.ones((len(contexts), len(self.groups)))
            for g, (keys, p, context, weight) in enumerate(tables[k]):
                seen[np.searchsorted(grams, keys), g] = p
                backoff[np.searchsorted(contexts, context), g] = weight
            self.grams.append(grams)
            self.seen.append(seen.astype(np.float32))
            self.contexts.append(contexts)
            self.backoff.append(backoff.astype(np.float32))
        self.costs = -np.log(self.probability(self.grams[order], order)).astype(np.float32)

    def probability(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Probability of each n-gram's last code after the codes before it: a column for each group."""
        if k == 0:
            return np.full((len(keys), len(self.groups)), self.floor)
        out = self.probability(keys & np.uint64((1 << (16 * (k - 1))) - 1), k - 1)
        for table, values, wanted, add in (
            (self.contexts[k], self.backoff[k], keys >> np.uint64(16), False),
            (self.grams[k], self.seen[k], keys, True),
        ):
            if len(table):
                at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
                hit = table[at] == wanted
                if add:
                    out[hit] += values[at[hit]]
                else:
                    out[hit] *= values[at[hit]]
        return out

    def cost(self, keys: np.ndarray) -> np.ndarray:
        """Minus the log probability of each n-gram of the full order, in nats."""
        table = self.grams[self.order]
        if not len(table):
            return np.full((len(keys), len(self.groups)), -np.log(self.floor), np.float32)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        out = self.costs[at]
        missed = np.flatnonzero(table[at] != keys)
        if len(missed):
            rare, back = np.unique(keys[missed], return_inverse=True)
            out[missed] = -np.log(self.probability(rare, self.order))[back]
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a code under each group's model, and the number of codes, for each text."""
        sums, sizes = np.zeros((len(texts), len(self.groups))), np.zeros(len(texts), np.int64)
        for rows, parts in pieces(texts):
            codes, starts = letter_codes(parts)
            inside = codes != EDGE
            cost = self.cost(ngram_keys(codes, self.order)[inside])
            before = np.r_[0, np.cumsum(inside)]
            ends = before[np.r_[starts[1:], len(codes)]]
            begins = before[starts]
            some = np.flatnonzero(ends > begins)
            if len(some):
                np.add.at(sums, np.array(rows)[some], np.add.reduceat(cost, begins[some], axis=0, dtype=np.float64))
            np.add.at(sizes, np.array(rows), ends - begins)
        return sums / np.maximum(sizes, 1)[:, None], sizes


def fit_char_model(texts: DataFrame, text: Column, group: Column, order: int = 4, least: int = 2) -> CharModel:
    """Count all texts on Spark and build the models from the n-grams that a group holds at least ``least`` times."""
    return CharModel(count_ngrams(texts, text, group, order).where(F.col("n") >= least).toPandas(), order)
