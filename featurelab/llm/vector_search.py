"""Approximate nearest neighbours by learned partitions.

A bounded sample's neighbour graph is cut into parts of equal size with few neighbours across. One small classifier learns to
place vectors in parts, another which parts hold a vector's neighbours. Every row is
indexed in its part; a query goes to its most probable parts and is compared there exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.staging import stored


GRAPH_ROWS = 128  # rows compared with the whole sample at once; this bounds the memory of a fit


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` rows with the largest inner product, for each row."""
    k = min(k, len(x) - 1)
    out = np.zeros((len(x), k), np.int64)
    for at in range(0, len(x), GRAPH_ROWS):
        near = x[at : at + GRAPH_ROWS] @ -x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = np.inf
        out[at : at + GRAPH_ROWS] = np.argpartition(near, k - 1, axis=1)[:, :k] if k else 0
    return out


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 1, steps: int = 40) -> np.ndarray:
    """Halve the graph ``levels`` times, each time at the median of a smooth function on it (its approximate Fiedler vector)."""
    draw = np.random.default_rng(seed)
    part = np.zeros(len(graph), np.int64)
    for _ in range(levels):
        inside = part[graph] == part[:, None]
        degree = inside.sum(1) + 1.0
        size = np.bincount(part)
        value = draw.standard_normal(len(graph))
        for _ in range(steps):
            pulled = value + (value[graph] * inside).sum(1)
            pushed = np.bincount(graph[inside], np.repeat(value, inside.sum(1)), len(graph))
            value = (pulled + pushed) / (degree + np.bincount(graph[inside], minlength=len(graph)))
            value -= (np.bincount(part, value) / np.maximum(size, 1))[part]
            value /= np.sqrt(np.bincount(part, value**2) / np.maximum(size, 1))[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph)) - (np.cumsum(size) - size)[part[order]]
        part = part * 2 + (2 * place >= size[part])
    return part


@dataclass
class Classifier:
    """One hidden layer and a softmax."""

    layers: list[np.ndarray]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _forward(self.layers, x)[1]


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    out = hidden @ w2 + b2
    out = np.exp(out - out.max(1, keepdims=True))
    return hidden, out / out.sum(1, keepdims=True)


def fit_classifier(x: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 1) -> Classifier:
    """Learn to predict each row's ``shares`` over the parts (Adam on the cross-entropy)."""
    draw = np.random.default_rng(seed)
    layers = [draw.standard_normal((x.shape[1], hidden)) * np.sqrt(2 / x.shape[1]), np.zeros(hidden), draw.standard_normal((hidden, shares.shape[1])) / np.sqrt(hidden), np.zeros(shares.shape[1])]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            inner, found = _forward(layers, x[rows])
            error = (found - shares[rows]) / len(rows)
            back = (error @ layers[2].T) * (inner > 0)
            step += 1
            for i, slope in enumerate([x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0)]):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope**2 - second[i])
                layers[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Classifier(layers)


def part_shares(parts: np.ndarray, levels: int) -> np.ndarray:
    """Which share of each row's ``parts`` every part makes up."""
    size = 1 << levels
    cells = np.arange(len(parts))[:, None] * size + parts
    return np.bincount(cells.ravel(), minlength=len(parts) * size).reshape(-1, size) / parts.shape[1]


@dataclass
class LearnedPartitions:
    scale: float
    place: Classifier
    route: Classifier

    def part_of(self, x: np.ndarray) -> np.ndarray:
        return self.place.probability(x * self.scale).argmax(1)

    def parts_for(self, x: np.ndarray, mass: float) -> list[np.ndarray]:
        """The fewest parts, most probable first, that together hold ``mass`` of the expected neighbours."""
        found = self.route.probability(x * self.scale)
        order = np.argsort(-found, axis=1)
        needed = (np.cumsum(np.take_along_axis(found, order, 1), 1) < mass).sum(1) + 1
        return [row[:n] for row, n in zip(order, needed)]


def fit_partitions(x: np.ndarray, levels: int, neighbours: int = 20) -> LearnedPartitions:
    """Fit parts and both classifiers to a sample of vectors."""
    scale = np.sqrt(x.shape[1]) / max(float(np.sqrt((x**2).sum(1).mean())), 1e-300)
    graph = neighbour_graph(x, neighbours)
    place = fit_classifier(x * scale, part_shares(balanced_parts(graph, levels)[:, None], levels))
    placed = place.probability(x * scale).argmax(1)
    return LearnedPartitions(scale, place, fit_classifier(x * scale, part_shares(placed[graph] if graph.shape[1] else placed[:, None], levels)))


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def best_pairs(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and inner product of each query's ``k`` best rows; ties go to the smaller id."""
    found = []
    for at in range(0, len(queries), 512):
        near = queries[at : at + 512] @ rows.T
        bound = np.partition(near, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
        # equal vectors may differ in the last bits of a matrix product, so all near the bound are scored again
        q, r = np.nonzero(near >= (bound - 1e-12 * (1 + np.abs(bound)))[:, None])
        score = (queries[at + q] * rows[r]).sum(1)
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < k
        found.append((at + q[top], ids[r[top]], score[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, mass: float = 0.97, sample_rows: int = 20_000, block: int = 8192
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds, itself left out.

    Returns ``query_id``, ``rank``, ``key`` and ``score``. Null, zero and non-finite vectors take no part. Equal vectors count once: only the ``k + 1`` smallest
    keys of each can be among anyone's nearest, and equal queries are searched together. The classifiers are fitted to at most ``sample_rows`` vectors, the
    number of parts grows with the square root of the rows, and queries visit parts until ``mass`` of their expected neighbours is covered.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).where(usable(F.col("v")) & F.col("id").isNotNull())
    equal = Window.partitionBy("v").orderBy("id")
    kept = stored(rows.select("id", "v").withColumn("turn", F.row_number().over(equal)).where(F.col("turn") <= k + 1), "vector-search")
    asked = stored(rows.where("asks").groupBy("v").agg(F.min("id").alias("q")), "vector-search")
    result = "q long, id long, score double"
    drawn = kept.where("turn = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    if not len(drawn):
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    sample = np.array(drawn.tolist(), float)
    total = kept.count()
    levels = max(0, min(int(np.log2(np.sqrt(total) / 2 + 1)), int(np.log2(len(sample) / 32 + 1))))
    model = spark.sparkContext.broadcast(fit_partitions(sample, levels))

    @F.pandas_udf("int")
    def place(v: pd.Series) -> pd.Series:
        return pd.Series(model.value.part_of(np.array(v.tolist(), float)) if len(v) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def route(v: pd.Series) -> pd.Series:
        return pd.Series(model.value.parts_for(np.array(v.tolist(), float), mass) if len(v) else [], dtype=object)

    placed = stored(kept.select("id", "v", place("v").alias("part")), "vector-search")
    routed = stored(asked.select("q", "v", F.explode(route("v")).alias("part")), "vector-search")
    # a part with many rows or queries is cut into blocks; each pair of blocks is one group
    cuts = placed.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("rows")).join(routed.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("asks")), "part")
    cuts = F.broadcast(cuts)  # one row per part, at most sample_rows / 32
    left = placed.join(cuts, "part").select("part", "id", "v", F.pmod(F.xxhash64("id"), "rows").cast("int").alias("i"), _each("asks").alias("j"))
    right = routed.join(cuts, "part").select("part", "q", "v", F.pmod(F.xxhash64("q"), "asks").cast("int").alias("j"), _each("rows").alias("i"))

    def compare(own: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asks):
            return pd.DataFrame({"q": [], "id": [], "score": []})
        q, ids, score = best_pairs(np.array(asks["v"].tolist(), float), np.array(own["v"].tolist(), float), own["id"].to_numpy(), k + 1)
        return pd.DataFrame({"q": asks["q"].to_numpy()[q], "id": ids, "score": score})

    near = left.groupBy("part", "i", "j").cogroup(right.groupBy("part", "i", "j")).applyInPandas(compare, result)
    best = near.withColumn("place", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))).where(F.col("place") <= k + 1)
    lists = best.groupBy("q").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    members = rows.where("asks").select("id", "v").join(asked, "v").select(F.col("id").alias("query_id"), "q")
    own = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    out = members.join(lists, "q").select("query_id", F.posexplode(own).alias("rank", "hit"))
    return out.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(key), F.col("hit.score").alias("score"))
