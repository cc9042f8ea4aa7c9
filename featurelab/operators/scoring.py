"""Apply stored models to rows of features.

Scorers are shuffle-free column expressions, so they work on batch and
streaming DataFrames alike.

* k-means, PCA, FLD, random projection and linear SVMs are small constant
  matrices; they become JVM higher-order-function expressions with the model
  embedded as a literal.
* Kernel SVMs and trees are evaluated with NumPy over Arrow batches
  (``pandas_udf``): a kernel margin is a ``batch × support`` matrix product and
  a forest walk is a few vectorised gathers per level, both far faster in
  NumPy than row by row. The model goes out once as a broadcast variable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.vectors import dot, mat_vec, nearest, sign_int, subtract, vec_lit
from featurelab.sources.registry import Model

# ---------------------------------------------------------------- matrix models


def kmeans_assign_columns(centroids: np.ndarray, features: Column) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centroid; ties go to the lowest cluster."""
    pts = F.array(*[vec_lit(c) for c in centroids])
    return nearest(pts, features)


def pca_scores(mean: np.ndarray, components: np.ndarray, features: Column) -> Column:
    """``(x − mean) · v_s`` for every component, not whitened."""
    return mat_vec(components, subtract(features, vec_lit(mean)))


def linear_projection(matrix: np.ndarray, features: Column) -> Column:
    """``M · x`` with no centring (FLD discriminants, random projection)."""
    return mat_vec(matrix, features)


def linear_margin(weights: np.ndarray, bias: float, features: Column) -> Column:
    """``w · x − b``: the bias is subtracted."""
    return dot(vec_lit(weights), features) - F.lit(float(bias))


def predicted_sign(margin: Column) -> Column:
    return sign_int(margin)


def gaussian_matrix(seed: int, k: int, d: int) -> np.ndarray:
    """The ``k × d`` projection matrix: standard normal draws of the legacy MT19937 generator
    seeded with ``seed`` (polar method, spare draw used next), row-major, times ``1/√k``.

    It depends on (seed, k, d) only, never on data.
    """
    if k <= 0:
        raise ValueError("the number of components must be positive")
    return np.random.RandomState(seed).standard_normal((k, d)) / np.sqrt(k)


# ---------------------------------------------------------------- kernel SVMs


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack(series.to_numpy()).astype(float)


def kernel_values(x: np.ndarray, sv: np.ndarray, kernel: str, gamma: float | None) -> np.ndarray:
    """``K(x_i, s_j)`` for a batch of rows against a set of vectors."""
    if kernel == "linear":
        return x @ sv.T
    if kernel == "rbf":
        sq = (x * x).sum(1)[:, None] + (sv * sv).sum(1)[None, :] - 2.0 * (x @ sv.T)
        return np.exp(-float(gamma) * np.maximum(sq, 0.0))
    raise ValueError(f"kernel must be 'linear' or 'rbf', got {kernel!r}")


@dataclass
class KernelModel:
    kernel: str
    gamma: float | None
    bias: float
    sv: np.ndarray
    coef: np.ndarray  # alpha * label

    @classmethod
    def from_model(cls, m: Model) -> "KernelModel":
        if m.kernel not in ("linear", "rbf"):
            raise ValueError(f"{m.model_id}: kernel must be 'linear' or 'rbf'")
        sv = np.array([v for _, v, _, _ in m.support], dtype=float)
        coef = np.array([a * y for _, _, y, a in m.support], dtype=float)
        return cls(m.kernel, m.gamma, float(m.bias or 0.0), sv, coef)

    def margins(self, x: np.ndarray) -> np.ndarray:
        if len(x) == 0:
            return np.zeros(0)
        # Exact terms: distances from differences, so equal vectors give exactly 1.
        if self.kernel == "rbf":
            out = np.zeros(len(x))
            # neither many rows nor many support vectors make a large array
            step = max(1, (1 << 21) // (256 * max(x.shape[1], 1)))
            for start in range(0, len(x), step):
                blk = x[start : start + step]
                for at in range(0, len(self.sv), 256):
                    diff = blk[:, None, :] - self.sv[None, at : at + 256, :]
                    k = np.exp(-float(self.gamma) * np.einsum("ijk,ijk->ij", diff, diff))
                    out[start : start + step] += k @ self.coef[at : at + 256]
            return out - self.bias
        return (x @ self.sv.T) @ self.coef - self.bias


def kernel_margin_column(spark: SparkSession, models: dict[str, KernelModel], model_id: Column, features: Column) -> Column:
    """Margin ``Σ αᵢ yᵢ K(sᵢ, x) − b`` of each row under the model its ``model_id`` names."""
    bc = spark.sparkContext.broadcast(models)

    @F.pandas_udf(T.DoubleType())
    def margin(mid: pd.Series, feats: pd.Series) -> pd.Series:
        out = np.full(len(mid), np.nan)
        table = bc.value
        for name in pd.unique(mid):
            if name not in table:
                continue
            idx = np.flatnonzero((mid == name).to_numpy())
            out[idx] = table[name].margins(_stack(feats.iloc[idx]))
        return pd.Series(out)

    return margin(model_id, features)


# ---------------------------------------------------------------- trees and forests


@dataclass
class TreeArrays:
    """Trees flattened into dense node arrays (index 0 of each tree is its root).

    ``left``/``right`` hold dense indexes of the children, -1 at leaves, so
    any depth works without a heap-sized array.
    """

    tree_ids: np.ndarray
    roots: np.ndarray
    node_ids: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    label: np.ndarray  # object array of leaf labels
    max_depth: int

    @classmethod
    def from_rows(cls, rows) -> "TreeArrays":
        """Build from (tree_id, node_id, depth, feature, threshold, leaf_label) tuples."""
        rows = sorted(rows, key=lambda r: (r[0], r[1]))
        index = {(r[0], r[1]): i for i, r in enumerate(rows)}
        n = len(rows)
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        label = np.empty(n, dtype=object)
        node_ids = np.zeros(n, dtype=np.int64)
        depth = 0
        for i, (t, node, d, f, thr, leaf) in enumerate(rows):
            node_ids[i] = node
            depth = max(depth, int(d))
            label[i] = leaf
            if f is not None:
                feature[i] = int(f)
                threshold[i] = float(thr)
                left[i] = index.get((t, 2 * node), -1)
                right[i] = index.get((t, 2 * node + 1), -1)
        trees = sorted({r[0] for r in rows})
        roots = np.array([index[(t, 1)] for t in trees], dtype=np.int64)
        return cls(np.array(trees), roots, node_ids, feature, threshold, left, right, label, depth + 1)

    def walk(self, x: np.ndarray, root: int) -> np.ndarray:
        """Dense index of the leaf each row reaches from ``root``."""
        idx = np.full(len(x), root, dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(self.max_depth + 1):
            f = self.feature[idx]
            split = f >= 0
            if not split.any():
                break
            value = x[rows, np.where(split, f, 0)]
            go_left = value <= self.threshold[idx]
            nxt = np.where(go_left, self.left[idx], self.right[idx])
            idx = np.where(split & (nxt >= 0), nxt, idx)
        return idx

    def path(self, x: np.ndarray, root: int) -> list[list[int]]:
        """Node ids on each row's path, root first, leaf last."""
        idx = np.full(len(x), root, dtype=np.int64)
        rows = np.arange(len(x))
        paths = [[int(self.node_ids[root])] for _ in range(len(x))]
        for _ in range(self.max_depth + 1):
            f = self.feature[idx]
            split = (f >= 0) & (self.left[idx] >= 0)
            if not split.any():
                break
            value = x[rows, np.where(split, f, 0)]
            nxt = np.where(value <= self.threshold[idx], self.left[idx], self.right[idx])
            for r in np.flatnonzero(split):
                paths[r].append(int(self.node_ids[nxt[r]]))
            idx = np.where(split, nxt, idx)
        return paths


def vote(per_tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most frequent label of each row and its votes; ties go to the smallest label in code-point order. None does not vote."""
    names = sorted({label for label in per_tree.ravel().tolist() if label is not None})
    if not names:
        return np.full(len(per_tree), None, object), np.zeros(len(per_tree), np.int64)
    counts = np.stack([(per_tree == name).sum(1) for name in names], axis=1)
    best = counts.argmax(1)
    votes = counts[np.arange(len(per_tree)), best]
    return np.where(votes > 0, np.array(names, object)[best], None), votes


def forest_vote_frame(forests: dict[str, TreeArrays], mid: pd.Series, feats: pd.Series) -> pd.DataFrame:
    labels = np.empty(len(mid), dtype=object)
    votes = np.zeros(len(mid), dtype=np.int64)
    for name in pd.unique(mid):
        if name not in forests:
            continue
        model = forests[name]
        idx = np.flatnonzero((mid == name).to_numpy())
        x = _stack(feats.iloc[idx])
        per_tree = np.stack([model.label[model.walk(x, root)] for root in model.roots], axis=1)
        labels[idx], votes[idx] = vote(per_tree)
    return pd.DataFrame({"label": labels, "n_votes": votes.astype("int32")})


def forest_vote_column(spark: SparkSession, forests: dict[str, TreeArrays], model_id: Column, features: Column) -> Column:
    """struct<label, n_votes>: hard majority vote of the model's trees (one tree votes alone)."""
    bc = spark.sparkContext.broadcast(forests)

    @F.pandas_udf("label string, n_votes int")
    def voted(mid: pd.Series, feats: pd.Series) -> pd.DataFrame:
        return forest_vote_frame(bc.value, mid, feats)

    return voted(model_id, features)


def tree_votes_column(spark: SparkSession, forest: TreeArrays, features: Column) -> Column:
    """array<struct<tree_id, label>>: every tree's leaf label for the row."""
    bc = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("array<struct<tree_id:int,label:string>>")
    def votes(feats: pd.Series) -> pd.Series:
        model = bc.value
        x = _stack(feats)
        per_tree = [model.label[model.walk(x, root)] for root in model.roots] if len(x) else []
        out = []
        for j in range(len(feats)):
            out.append([{"tree_id": int(t), "label": per_tree[i][j]} for i, t in enumerate(model.tree_ids)])
        return pd.Series(out)

    return votes(features)


def tree_leaf_column(spark: SparkSession, tree: TreeArrays, features: Column) -> Column:
    """struct<label, leaf_node> of the single tree."""
    bc = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("label string, leaf_node long")
    def leaf(feats: pd.Series) -> pd.DataFrame:
        model = bc.value
        x = _stack(feats)
        idx = model.walk(x, int(model.roots[0])) if len(x) else np.zeros(0, dtype=np.int64)
        return pd.DataFrame({"label": model.label[idx] if len(x) else [], "leaf_node": model.node_ids[idx]})

    return leaf(features)


def tree_path_column(spark: SparkSession, tree: TreeArrays, features: Column) -> Column:
    """array<bigint>: node ids from the root to the leaf."""
    bc = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("array<long>")
    def path(feats: pd.Series) -> pd.Series:
        model = bc.value
        x = _stack(feats)
        return pd.Series(model.path(x, int(model.roots[0])) if len(x) else [])

    return path(features)
