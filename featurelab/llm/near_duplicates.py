"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

Every document is the set of its distinct word shingles. Documents with equal
sets form one class, so thousands of exact copies cost as much as one. Bands of
universal hash minima bring classes together that may be similar; these loose
groups are then compared in blocks of bounded size, first by signature, then by
their full sets. A block returns only links that join two of its parts, never
all pairs, so a large group of near copies stays linear in what is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.components import connected_components
from featurelab.llm.hashing import distinct, mixed, span_hashes
from featurelab.llm.staging import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
SIGNATURE = 128  # bytes of the signature that rules out unlike pairs


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (A-Z in lower case); words end at spaces, tabs and line ends."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    word = np.zeros(len(raw) + 2, bool)
    word[1:-1] = IN_WORD[raw]
    edges = np.flatnonzero(word[1:] != word[:-1])
    return span_hashes(raw, edges[::2], edges[1::2])


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, one without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    runs = max(len(words) - width + 1, 1)
    out = np.full(runs, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        out = mixed(out * np.uint64(31) + words[k : k + runs])
    return distinct(out)


class MinHash:
    """``bands * rows`` minima of universal hash functions.

    A function is ``a * x + b`` modulo ``2**32`` with an odd ``a``: multiply-shift hashing, whose high bits order the items.
    """

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.a = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.b = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def minima(self, items: np.ndarray) -> np.ndarray:
        low = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        short = (items >> np.uint64(32)).astype(np.uint32)
        room = np.empty((min(len(short), 256), len(self.a)), np.uint32)
        for at in range(0, len(short), 256):
            part = short[at : at + 256, None]
            values = np.multiply(part, self.a, out=room[: len(part)])
            values += self.b
            np.minimum(low, values.min(0), out=low)
        return low

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band, for every row of ``minima``."""
        out = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(minima), 1))
        bands = minima.reshape(len(minima), self.bands, self.rows)
        for k in range(self.rows):
            out = mixed(out * np.uint64(31) + bands[:, :, k])
        return out


def _frames(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames: what is derived from texts takes several times their room."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].copy()


def fingerprints(docs: DataFrame, key: str, text: str, hashes: MinHash, width: int) -> DataFrame:
    """Per document: ``n_shingles``, two hashes of the whole set, and a key for each band (null without words)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _frames(batches):
            rows, minima = [], np.empty((len(batch), len(hashes.a)), np.uint32)
            for place, content in enumerate(batch["text"]):
                own = shingles(content, width)
                minima[place] = hashes.minima(own)
                rows.append((len(own), own.sum(), np.bitwise_xor.reduce(mixed(own))))
            sizes, set_a, set_b = np.array(rows, np.uint64).reshape(-1, 3).T.view(np.int64)
            bands = [keys if n else None for keys, n in zip(hashes.keys(minima).view(np.int64), sizes)]
            yield pd.DataFrame({"doc": batch["doc"], "n_shingles": sizes, "set_a": set_a, "set_b": set_b, "bands": bands})

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).mapInPandas(
        read, "doc long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, signs: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` rows with ``100 * common >= least * union`` that join separate parts.

    Signatures rule out pairs that lie far below the bound; the rest is counted over the full sets.
    """
    agree = np.zeros((len(left), len(right)), np.int16)
    step = max(1, (1 << 22) // (len(right) * signs.shape[1]))
    for at in range(0, len(left), step):
        agree[at : at + step] = (signs[left[at : at + step], None] == signs[right]).sum(2)
    k, j = signs.shape[1], least / 100
    close = agree >= k * j - 5 * np.sqrt(k * j * (1 - j))  # five standard deviations below the bound
    if left is right:
        close &= left[:, None] < right
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    if not len(rows):
        return []
    size = np.array([len(s) for s in sets])
    common = np.zeros((len(rows), len(columns)), np.float32)
    mine, theirs = [sets[i] for i in left[rows]], [sets[i] for i in right[columns]]
    both = np.intersect1d(np.concatenate(mine), np.concatenate(theirs))
    # each item is a column of a 0/1 matrix; their product counts what two rows share
    spots = [(np.repeat(np.arange(len(part)), [len(s) for s in part]), np.concatenate(part)) for part in (mine, theirs)]
    for at in range(0, len(both), 4096):
        part = both[at : at + 4096]
        planes = []
        for n, (row, item) in zip((len(mine), len(theirs)), spots):
            place = np.minimum(np.searchsorted(part, item), len(part) - 1)
            hit = part[place] == item
            plane = np.zeros((n, len(part)), np.float32)
            plane[row[hit], place[hit]] = 1
            planes.append(plane)
        common += planes[0] @ planes[1].T
    common = common.astype(np.int64)
    union = size[left[rows]][:, None] + size[right[columns]] - common
    found = (100 * common >= least * union) & close[np.ix_(rows, columns)]
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    out = []
    for i, j in zip(*np.nonzero(found)):
        a, b = int(left[rows[i]]), int(right[columns[j]])
        if (x := top(a)) != (y := top(b)):
            root[x] = y
            out.append((a, b))
    return out


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 80, width: int = 5, bands: int = 50, rows: int = 8, block: int = 1000
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``least`` percent.

    Returns one row per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest
    key reachable over such links, the row's own included) and ``kept`` (true where they are
    equal). Documents that are null, empty or without words link with nothing. A null key is kept, with a null component.
    With 50 bands of 8 minima, a pair at 0.8 shares no band with probability 1e-4, at 0.85 with 1e-7.
    Loose groups of over ``block`` classes are cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    spark = docs.sparkSession
    hashes = MinHash(bands, rows)
    prints = stored(fingerprints(docs, key, text, hashes, width), "near-duplicates")
    alike = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        prints.where("n_shingles > 0 and doc is not null").groupBy(*alike).agg(F.min(F.struct("doc", "bands")).alias("first")).select(*alike, "first.*"),
        "near-duplicates",
    )
    # classes that share a band key, each tied to the smallest of them
    spread = classes.select("doc", F.explode("bands").alias("band"))
    least_of = spread.groupBy("band").agg(F.min("doc").alias("to"), F.count("*").alias("n")).where("n > 1").drop("n")
    loose = connected_components(spread.join(least_of, "band").where("doc <> to").select(F.col("doc").alias("a"), F.col("to").alias("b")).distinct())
    links = confirmed(docs, key, text, loose.join(classes.select(F.col("doc").alias("node"), "n_shingles"), "node"), least, width, block)
    joined = connected_components(links)

    reps = classes.join(joined, classes["doc"] == joined["node"], "left").select(*alike, F.coalesce("component", "doc").alias("component_id"))
    own = prints.select("doc", *alike)
    out = own.join(reps, alike, "left").select(
        F.col("doc").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def confirmed(docs: DataFrame, key: str, text: str, groups: DataFrame, least: int, width: int, block: int) -> DataFrame:
    """Links ``(a, b)`` within the loose groups ``(node, component, n_shingles)`` that hold on the full sets."""
    hashes = MinHash(1, SIGNATURE, seed=2)
    weight = F.lit(1.0) / block + F.col("n_shingles") / F.lit(1000.0 * block)
    blocks = groups.groupBy("component").agg(F.ceil(F.sum(weight)).cast("int").alias("blocks"))
    member = groups.join(blocks, "component").select("node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _frames(batches):
            sets = [shingles(t, width) for t in batch.pop("text")]
            yield batch.assign(items=[s.tobytes() for s in sets], sign=[hashes.minima(s).astype(np.uint8).tobytes() for s in sets])

    whole = docs.select(F.col(key).cast("long").alias("node"), F.col(text).cast("string").alias("text")).join(member, "node")
    sets = whole.select("text", *member.columns).mapInPandas(read, "node long, component long, blocks int, own int, items binary, sign binary")
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "component", "own", "items", "sign", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )

    def compare(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["items"]]
        signs = np.frombuffer(b"".join(group["sign"]), np.uint8).reshape(len(group), -1)
        nodes, own = group["node"].to_numpy(), group["own"].to_numpy()
        left, right = np.flatnonzero(own == keys[1]), np.flatnonzero(own == keys[2])
        found = linked(sets, left, left if keys[1] == keys[2] else right, signs, least) if len(left) and len(right) else []
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype=np.int64)

    return dealt.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
