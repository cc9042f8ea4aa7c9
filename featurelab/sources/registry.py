"""Model and feature-set registries: small tables, checked before they are broadcast.

Registry tables (``feature_sets``, ``models``, ``model_vectors``,
``tree_nodes``) are bounded by how many models are deployed, not by how much
data flows through them. Still, nothing is broadcast or collected on trust:
every helper here counts the rows first and refuses, or falls back to a
shuffle join, when a table is larger than its limit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that is broadcast to every task or collected to the driver.
BROADCAST_ROW_LIMIT = 200_000
# Most vectors or tree nodes of the models that one job applies. Every task holds them in memory, so this only
# stops a table that is no model; a forest of 100 trees and depth 10 has up to 204,700 nodes.
MODEL_ROW_LIMIT = 20_000_000


class RegistryTooLarge(ValueError):
    pass


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def guarded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``limit`` rows, else ``df`` for a shuffle join."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, what: str = "table") -> list:
    """Collect a registry-sized table to the driver, refusing anything larger than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RegistryTooLarge(f"{what} has more than {limit} rows; it is not collected to the driver")
    return rows


@dataclass
class FeatureSet:
    name: str
    dim: int
    class_names: list[str] | None
    binary_target: bool

    @property
    def n_classes(self) -> int | None:
        return None if self.class_names is None else len(self.class_names)


def feature_set_info(feature_sets: DataFrame) -> dict[str, FeatureSet]:
    rows = collect_small(feature_sets.select("feature_set", "dim", "class_names", "binary_target"), what="feature_sets")
    return {
        r.feature_set: FeatureSet(r.feature_set, int(r.dim), None if r.class_names is None else list(r.class_names), bool(r.binary_target))
        for r in rows
    }


@dataclass
class Model:
    model_id: str
    kind: str
    feature_set: str
    n_outputs: int
    kernel: str | None = None
    gamma: float | None = None
    bias: float | None = None
    seed: int | None = None
    vectors: dict[str, dict[int, list[float]]] = field(default_factory=dict)
    support: list[tuple[int, list[float], int, float]] = field(default_factory=list)

    def matrix(self, role: str) -> np.ndarray:
        """The role's vectors as rows, in slot order."""
        slots = self.vectors.get(role, {})
        return np.array([slots[s] for s in sorted(slots)], dtype=float)

    def vector(self, role: str, slot: int = 0) -> np.ndarray:
        return np.asarray(self.vectors[role][slot], dtype=float)


def load_models(models: DataFrame, model_vectors: DataFrame, kinds: list[str] | None = None, model_ids: list[str] | None = None) -> dict[str, Model]:
    """Collect the chosen models with their vectors (size-checked)."""
    m = models
    if kinds is not None:
        m = m.filter(F.col("kind").isin(kinds))
    if model_ids is not None:
        m = m.filter(F.col("model_id").isin(model_ids))
    out: dict[str, Model] = {}
    for r in collect_small(m, what="models"):
        out[r.model_id] = Model(
            r.model_id,
            r.kind,
            r.feature_set,
            int(r.n_outputs),
            r.kernel,
            None if r.gamma is None else float(r.gamma),
            None if r.bias is None else float(r.bias),
            None if r.seed is None else int(r.seed),
        )
    if not out:
        return out
    vecs = model_vectors.filter(F.col("model_id").isin(list(out))).dropDuplicates(["model_id", "role", "slot"])
    for r in collect_small(vecs, MODEL_ROW_LIMIT, what="model_vectors"):
        model = out[r.model_id]
        model.vectors.setdefault(r.role, {})[int(r.slot)] = [float(x) for x in r.vec]
        if r.role == "support":
            model.support.append((int(r.slot), [float(x) for x in r.vec], int(r.sv_label), float(r.alpha)))
    for model in out.values():
        model.support.sort()
    return out


def model_table(models: DataFrame, kinds: list[str]) -> DataFrame:
    return models.filter(F.col("kind").isin(kinds))


def load_tree_rows(tree_nodes: DataFrame, model_id: str) -> list[tuple]:
    """(tree_id, node_id, depth, feature, threshold, leaf_label) of one tree or forest model."""
    nodes = tree_nodes.filter(F.col("model_id") == model_id).dropDuplicates(["tree_id", "node_id"])
    rows = collect_small(nodes.select("tree_id", "node_id", "depth", "feature", "threshold", "leaf_label"), MODEL_ROW_LIMIT, what="tree_nodes")
    return [tuple(r) for r in rows]
