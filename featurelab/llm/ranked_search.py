"""Ranked search for the documents that hold a query's terms, by Block-Max MaxScore.

The index is a table of shards. A shard holds the posting lists of some thousand documents in blocks: a block covers 64
documents and says how often its term stands in one of them at most and how short the shortest is. A query first scores the
documents of its strongest term. Terms that cannot lift a document over the scores found so far do not bring up documents
of their own, and documents that no block could lift that far are dropped before the block is read. Each shard
gives its best documents; a window over them gives the best of all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.staging import stored

BLOCK = 64  # documents
ARRAYS = {  # binary columns of a shard and what they hold
    "sizes": "<i4",  # terms of each document
    "term_blocks": "<i4",  # first block of each term, and the end
    "term_docs": "<i4",  # documents that hold each term
    "block_no": "<i4",
    "block_at": "<i4",  # first posting of each block, and the end
    "most": "<i4",  # most occurrences within the block
    "shortest": "<i4",  # fewest terms of a document of the block
    "places": "u1",  # document within its block
    "times": "u1",  # occurrences; 255 stands for the next of ``many``
    "many": "<i4",
}
_term_bytes = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are put in lower case."""
    return text.encode().translate(_term_bytes).split()


def _shard(keys: list, terms: list[bytes], of: list[np.ndarray], times: list[np.ndarray], sizes: list[int]) -> dict:
    """Posting lists in blocks from the distinct terms of each document."""
    doc = np.repeat(np.arange(len(of)), [len(t) for t in of])
    term, tf, size = np.concatenate(of), np.concatenate(times), np.array(sizes, np.int64)
    order = np.argsort(term, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    place = term.astype(np.int64) * (len(of) // BLOCK + 1) + doc // BLOCK
    at = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(term) else np.zeros(0, np.int64)
    held = {
        "sizes": size,
        "term_blocks": np.searchsorted(term[at], np.arange(len(terms) + 1)),
        "term_docs": np.bincount(term, minlength=len(terms)),
        "block_no": doc[at] // BLOCK,
        "block_at": np.r_[at, len(term)],
        "most": np.maximum.reduceat(tf, at) if len(at) else at,
        "shortest": np.minimum.reduceat(size[doc], at) if len(at) else at,
        "places": doc % BLOCK,
        "times": np.minimum(tf, 255),
        "many": tf[tf >= 255],
    }
    row = {name: held[name].astype(kind).tobytes() for name, kind in ARRAYS.items()}
    return row | {"keys": keys, "terms": terms, "n_docs": int((size > 0).sum()), "n_terms": int(size.sum())}


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_characters: int = 16_000_000) -> DataFrame:
    """Write the index of whole texts and read it back: one row for each shard of about ``shard_characters`` characters,
    in a file of its own.

    Null texts have no terms. Repeated rows are indexed each time. No row is shuffled.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, terms array<binary>, n_docs long, n_terms long, " + ", ".join(f"{name} binary" for name in ARRAYS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            row = _shard(keys, list(numbers), of, times, sizes)
            lists = [pa.array([row["keys"]], pa.list_(key_type)), pa.array([row["terms"]], pa.list_(pa.binary()))]
            rest = [pa.array([row[name]]) for name in ("n_docs", "n_terms", *ARRAYS)]
            return pa.RecordBatch.from_arrays([*lists, *rest], ["keys", "terms", "n_docs", "n_terms", *ARRAYS])

        def start() -> tuple:
            return [], defaultdict(count().__next__), [], [], [], 0

        keys, numbers, of, times, sizes, held = start()
        key_type = None
        for batch in batches:
            key_type = batch.column("key").type
            for name, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                found = text_terms(text.as_py() or "")
                own, n = np.unique(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)), return_counts=True)
                keys.append(name)
                of.append(own)
                times.append(n)
                sizes.append(len(found))
                held += 6 * len(found) + 1
                if held >= shard_characters:
                    yield flush()
                    keys, numbers, of, times, sizes, held = start()
        if keys:
            yield flush()

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(index, schema), "search-index", rows_per_file=1)


@dataclass
class Query:
    item: str | None
    terms: dict[bytes, int]  # a term's weight times its repeats


class _Reader:
    """One shard, with what the queries need of it."""

    def __init__(self, row: dict, wanted: pa.Array, n_docs: int, n_terms: int):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.keys = row["keys"]
        at = pc.index_in(wanted, value_set=row["terms"])
        self.term = at.fill_null(-1).to_numpy()
        self.length = 75 + 25 * self.sizes.astype(np.int64) * n_docs // n_terms
        self.many_before = np.r_[0, np.cumsum(self.times == 255)]
        # for each wanted term the most that one occurrence weighs in each block
        self.bounds = np.zeros((len(wanted), len(self.sizes) // BLOCK + 1), np.int64)
        shortest = 75 + 25 * self.shortest.astype(np.int64) * n_docs // n_terms
        worth = _worth(self.most.astype(np.int64), shortest)
        for i in np.flatnonzero(self.term >= 0):
            own = slice(*self.term_blocks[self.term[i] : self.term[i] + 2])
            self.bounds[i, self.block_no[own]] = worth[own]

    def postings(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the term and its worth in them, from the chosen blocks only."""
        first, end = self.term_blocks[term : term + 2]
        chosen = np.flatnonzero(blocks[self.block_no[first:end]]) + first
        n = self.block_at[chosen + 1] - self.block_at[chosen]
        at = np.repeat(self.block_at[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        doc = np.repeat(self.block_no[chosen], n) * BLOCK + self.places[at]
        times = self.times[at].astype(np.int64)
        large = np.flatnonzero(times == 255)
        times[large] = self.many[self.many_before[at[large]]]
        return doc, _worth(times, self.length[doc])


def _worth(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def search_shard(shard: _Reader, wanted: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` documents of a shard with the best scores of at least ``least``; of equal scores those with the smaller keys.

    ``wanted`` numbers the query's terms and ``weights`` says what each counts.
    """
    bounds = shard.bounds[wanted] * weights[:, None]
    highest = bounds.max(1, initial=0)
    order = np.argsort(highest, kind="stable")
    order = order[highest[order] > 0]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds, highest = bounds[order], highest[order]
    upto, whole = np.cumsum(bounds, axis=0), np.cumsum(highest)
    terms, weights = shard.term[wanted[order]], weights[order]
    best_doc, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = np.zeros(len(shard.sizes), bool)
    block_of = np.arange(len(shard.sizes)) // BLOCK
    essential = len(order) - 1  # at first the strongest term alone brings up documents
    for _ in range(2):
        total = np.zeros(len(shard.sizes), np.int64)
        alive = np.zeros(len(shard.sizes), bool)
        for i in range(len(order) - 1, -1, -1):
            reach = upto[i][block_of]
            if i >= essential:
                blocks = upto[-1] >= least
            else:
                alive &= total + reach >= least
                blocks = np.zeros(bounds.shape[1], bool)
                blocks[block_of[alive]] = True
                if not blocks.any():
                    break
            doc, worth = shard.postings(terms[i], blocks)
            if i >= essential:
                alive[doc] = True
            total[doc] += worth * weights[i]
        found = np.flatnonzero(alive & ~seen & (total >= max(least, 1)))
        seen |= alive
        best_doc, best = np.r_[best_doc, found], np.r_[best, total[found]]
        if len(best) > k:
            least = max(least, int(np.partition(best, -k)[-k]))
            stays = best >= least
            best_doc, best = best_doc[stays], best[stays]
        # terms that reach the least score only together with others do not bring up documents
        essential = int(np.searchsorted(whole, max(least, 1)))
        if essential >= len(order):
            break
    if len(best) > k:
        by_key = pa.table({"score": best, "key": shard.keys.take(pa.array(best_doc))})
        chosen = pc.sort_indices(by_key, [("score", "descending"), ("key", "ascending")]).to_numpy()[:k]
        best_doc, best = best_doc[chosen], best[chosen]
    return best_doc, best


def _weights(index: DataFrame, texts: list[tuple[str | None, str | None]]) -> tuple[list[Query], int, int]:
    """Queries with weighed terms, the number of documents with terms, and that of all terms."""
    counted = [(item, Counter(text_terms(text or ""))) for item, text in texts]
    wanted = pa.array(sorted({t for _, terms in counted for t in terms}), pa.binary())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, docs in zip(batch.column("terms"), batch.column("term_docs")):
                at = pc.index_in(wanted, value_set=terms.values)
                there = at.is_valid()
                n = np.frombuffer(docs.as_py(), "<i4")[at.drop_null().to_numpy()]
                yield pa.RecordBatch.from_arrays([wanted.filter(there), pa.array(n.astype(np.int64))], ["term", "n"])

    sums = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    docs = {bytes(r["term"]): r["n"] for r in index.select("terms", "term_docs").mapInArrow(held, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_terms = sums[0] or 0, sums[1] or 0
    weight = {term: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for term, n in docs.items()}
    return [Query(item, {t: n * weight[t] for t, n in terms.items() if t in weight}) for item, terms in counted], n_docs, n_terms


def search(index: DataFrame, queries: DataFrame, item: str = "item_id", text: str = "text", key: str = "doc_id", k: int = 20, block: int = 2000) -> DataFrame:
    """The ``k`` best documents of each query: ``item``, ``rank`` from 1, ``key`` and ``score`` above 0.

    Of equal scores the smaller key comes first. Repeated query rows are answered once, null texts not at all. Queries run
    in blocks of ``block`` rows: that many are held on the driver and sent to the tasks at once.
    """
    spark = index.sparkSession
    kind = index.schema["keys"].dataType.elementType.simpleString()
    rows = queries.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    rest = ((r["item"], r["text"]) for r in rows.toLocalIterator())
    found = None
    while texts := list(islice(rest, block)):
        part = _search_block(index, *_weights(index, texts), k, kind)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], f"query int, item string, doc {kind}, score long")
        return found.select(F.col("item").cast(queries.schema[item].dataType).alias(item), F.lit(1).alias("rank"), F.col("doc").alias(key), "score")
    best = Window.partitionBy("item", "query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(queries.schema[item].dataType).alias(item), "rank", F.col("doc").alias(key), "score")


def _search_block(index: DataFrame, queries: list[Query], n_docs: int, n_terms: int, k: int, kind: str) -> DataFrame:
    terms = sorted({t for q in queries for t in q.terms})
    number = {t: i for i, t in enumerate(terms)}
    plans = [(np.array([number[t] for t in q.terms], np.int64), np.array(list(q.terms.values()), np.int64)) for q in queries]
    shared = index.sparkSession.sparkContext.broadcast((terms, plans, [q.item for q in queries]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, plans, items = shared.value
        wanted = pa.array(names, pa.binary())
        scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(plans)  # the best of this task's shards so far
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in ("keys", "terms")}
                row = {name: value.values for name, value in row.items()} | {name: batch.column(name)[at].as_py() for name in ARRAYS}
                shard = _Reader(row, wanted, n_docs, max(n_terms, 1))
                for number, (own, weights) in enumerate(plans):
                    held = scores[number]
                    doc, score = search_shard(shard, own, weights, k, int(held[0]) if len(held) == k else 0)
                    scores[number] = np.sort(np.r_[held, score])[-k:]
                    if len(doc):
                        columns = [pa.array(np.full(len(doc), number, np.int32)), pa.array([items[number]] * len(doc), pa.string()), shard.keys.take(pa.array(doc)), pa.array(score)]
                        yield pa.RecordBatch.from_arrays(columns, ["query", "item", "doc", "score"])

    return index.mapInArrow(best, f"query int, item string, doc {kind}, score long")
