"""Grouped vector statistics: element-wise means and covariance (scatter) matrices.

Means explode each vector to (position, value) and aggregate by key and
position; Spark combines partial aggregates in every task before the shuffle,
so the exchange carries one row per key, position and task, whatever the row
count, and any dimension works.

Covariances use NumPy over Arrow batches: each task centres its rows on the
group means, accumulates ``Σ (x − μ)(x − μ)ᵀ`` with one matrix product per
group, and emits the upper triangle as long rows that Spark sums by
``(key, i, j)``. Centring before accumulating keeps the digits that
``E[xxᵀ] − μμᵀ`` would lose on data with large means.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.sources.registry import guarded_broadcast

HELD_VALUES = 4_000_000  # numbers that a task holds for all groups together


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on group keys, where null is a group like any other."""
    renamed = right.select(*[F.col(k).alias(f"_own_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_own_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_own_{k}" for k in keys])


def vector_mean(df: DataFrame, keys: list[str], features: str = "features", count_name: str = "n_rows") -> DataFrame:
    """Per key: row count and element-wise mean vector (``mean``)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    parts = (
        df.select(*keys, F.posexplode(features).alias("_j", "_x"))
        .groupBy(*keys, "_j")
        .agg(F.avg("_x").alias("_m"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("_j", "_m"))).alias("_p"))
        .select(*keys, F.transform("_p", lambda s: s["_m"]).alias("mean"))
    )
    return join_groups(counts, parts, keys, "left")


def vector_sum(df: DataFrame, keys: list[str], features: str = "features", weight: str | None = None) -> DataFrame:
    """Per key: element-wise (weighted) sum vector ``total`` and the summed weight ``n``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    parts = (
        df.select(*keys, w.alias("_w"), F.posexplode(features).alias("_j", "_x"))
        .groupBy(*keys, "_j")
        .agg(F.sum(F.col("_x") * F.col("_w")).alias("_s"), F.sum("_w").alias("_n"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("_j", "_s"))).alias("_p"), F.first("_n").alias("n"))
        .select(*keys, "n", F.transform("_p", lambda s: s["_s"]).alias("total"))
    )
    return parts


def _partial_scatter(keys: list[str]):
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, grp in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                x = np.stack(grp["_x"].to_numpy()).astype(float) - np.asarray(grp["_mu"].iloc[0], dtype=float)
                s = x.T @ x
                acc[key] = acc[key] + s if key in acc else s
        for key, s in acc.items():
            iu, ju = np.triu_indices(s.shape[0])
            out = pd.DataFrame({"_i": iu.astype("int32"), "_jj": ju.astype("int32"), "_s": s[iu, ju]})
            for name, value in zip(keys, key):
                out[name] = None if (value is None or (isinstance(value, float) and np.isnan(value))) else value
            yield out[[*keys, "_i", "_jj", "_s"]]

    return run


def scatter_sums(df: DataFrame, keys: list[str], features: str = "features", means: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Centred cross-product sums per key, in long form.

    Returns ``(stats, scatter)``: ``stats`` has per key ``n_rows`` and ``mean``;
    ``scatter`` has ``(keys…, i, j, s)`` with ``s = Σ (x_i − μ_i)(x_j − μ_j)``
    for every ``i, j`` (both triangles).
    """
    stats = means if means is not None else vector_mean(df, keys, features)
    mu = guarded_broadcast(stats.select(*keys, F.col("mean").alias("_mu")))
    rows = df.select(*keys, F.col(features).alias("_x"))
    rows = join_groups(rows, mu, keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("_i", T.IntegerType()), T.StructField("_jj", T.IntegerType()), T.StructField("_s", T.DoubleType())]
    )
    schema = T.StructType([schema[k] for k in keys] + [schema["_i"], schema["_jj"], schema["_s"]])
    partial = rows.mapInPandas(_partial_scatter(keys), schema)
    upper = partial.groupBy(*keys, "_i", "_jj").agg(F.sum("_s").alias("s"))
    lower = upper.filter(F.col("_i") != F.col("_jj")).select(*keys, F.col("_jj").alias("_i"), F.col("_i").alias("_jj"), "s")
    full = upper.unionByName(lower).select(*keys, F.col("_i").alias("i"), F.col("_jj").alias("j"), "s")
    return stats, full


def _reduced(x: np.ndarray) -> np.ndarray:
    """An array with the same cross-products ``xᵀx`` and no more rows than columns."""
    return x if len(x) <= x.shape[1] else np.linalg.qr(x, mode="r")


def centred_blocks(df: DataFrame, stats: DataFrame, keys: list[str], features: str = "features") -> DataFrame:
    """Each group's centred vectors, reduced to blocks: ``(keys…, n_rows, mean, block)``.

    A block lists the rows of an array with as many columns as the vectors. The cross-products of all blocks of a group add up to
    those of its rows. A group of few rows is no larger than these, a hot one has a small block for each task, and
    a task with many groups hands them on before it holds too much. ``stats``: keys, ``n_rows`` and ``mean``.
    """
    rows = join_groups(df.select(*keys, F.col(features).alias("_x")), guarded_broadcast(stats.select(*keys, "n_rows", "mean")), keys)
    vector = T.ArrayType(T.DoubleType())
    schema = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keys] + [T.StructField("n_rows", T.LongType()), T.StructField("mean", vector), T.StructField("block", vector)])

    def run(batches):
        held: dict = {}
        values = 0
        for pdf in batches:
            for key, own in pdf.groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in (key if isinstance(key, tuple) else (key,)))
                n, mean = own["n_rows"].iloc[0], own["mean"].iloc[0]
                x = np.stack(own["_x"].to_numpy()).astype(float) - np.asarray(mean, float)
                if key in held:
                    values -= held[key][2].size
                    x = np.vstack([held[key][2], x])
                held[key] = n, mean, _reduced(x)
                values += held[key][2].size
            if values > HELD_VALUES:
                yield pd.DataFrame([(*key, n, mean, x.ravel()) for key, (n, mean, x) in held.items()], columns=schema.names)
                held, values = {}, 0
        if held:
            yield pd.DataFrame([(*key, n, mean, x.ravel()) for key, (n, mean, x) in held.items()], columns=schema.names)

    return rows.mapInPandas(run, schema)
