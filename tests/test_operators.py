"""Operators on small rows built here, checked against worked examples and brute force."""

import math

import numpy as np
import pytest
from featurelab.operators.scoring import gaussian_matrix, KernelModel
from featurelab.plans.scoring_jobs import dual_objective_table


def rows_1d(spark, values, clusters=None):
    data = [(i, [float(v)], None if clusters is None else clusters[i]) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "obs_id long, features array<double>, cluster int")


def fld_rows(spark):
    c0 = [(0, 0), (2, 0), (0, 4), (2, 4)]
    c1 = [(a + 4, b + 4) for a, b in c0]
    data = [(i, [float(a), float(b)], 0, "s") for i, (a, b) in enumerate(c0)] + [(10 + i, [float(a), float(b)], 1, "s") for i, (a, b) in enumerate(c1)]
    return spark.createDataFrame(data, "obs_id long, features array<double>, label_code int, fs string")


def test_random_projection_matrix_check_value():
    r = gaussian_matrix(42, 2, 3)
    assert np.allclose(r @ np.array([1.0, 2.0, 3.0]), [1.529650, 0.249122], atol=1e-6)


def gains_rows(spark, values, labels):
    return spark.createDataFrame([(i, [float(v)], int(c), 1, "s") for i, (v, c) in enumerate(zip(values, labels))], "obs_id long, features array<double>, _cls int, _w long, fs string")


def test_svm_dual_objective_worked_example(spark):
    model = KernelModel("linear", None, 0.0, np.array([[0, 0], [1, 0], [3, 0], [4, 0]], dtype=float), np.array([0, -0.5, 0.5, 0]))
    support = spark.createDataFrame(
        [("m", float(a), int(y), [float(p), 0.0]) for p, y, a in [(0, -1, 0), (1, -1, 0.5), (3, 1, 0.5), (4, 1, 0)]],
        "model_id string, alpha double, sv_label int, vec array<double>",
    )
    r = dual_objective_table(spark, support, {"m": model}).collect()[0]
    assert abs(r.objective - 0.5) < 1e-12 and r.n_support == 2


# ---------------------------------------------------------------- sampling


# ---------------------------------------------------------------- trees


def brute_tree(x, y, names, depth=0, node=1, max_depth=10, min_split=2, out=None):
    """Reference exact-split entropy tree grown recursively in plain NumPy."""
    out = {} if out is None else out
    counts = [int((y == c).sum()) for c in range(len(names))]
    n = len(y)
    if sum(1 for c in counts if c) <= 1 or n <= min_split or depth >= max_depth:
        out[node] = ("leaf", min((-c, names[i]) for i, c in enumerate(counts) if c)[1])
        return out

    def ent(cs):
        t = sum(cs)
        return -sum((c / t) * math.log2(c / t) for c in cs if c) if t else 0.0

    best = None
    for j in range(x.shape[1]):
        vals = np.unique(x[:, j])
        for t in vals[:-1]:
            left = x[:, j] <= t
            cl = [int(((y == c) & left).sum()) for c in range(len(names))]
            cr = [counts[c] - cl[c] for c in range(len(names))]
            g = ent(counts) - left.sum() / n * ent(cl) - (n - left.sum()) / n * ent(cr)
            key = (-round(g, 12), j, t)
            if best is None or key < best[0]:
                best = (key, j, t)
    if best is None:
        out[node] = ("leaf", min((-c, names[i]) for i, c in enumerate(counts) if c)[1])
        return out
    _, j, t = best
    out[node] = ("split", j, float(t))
    left = x[:, j] <= t
    brute_tree(x[left], y[left], names, depth + 1, 2 * node, max_depth, min_split, out)
    brute_tree(x[~left], y[~left], names, depth + 1, 2 * node + 1, max_depth, min_split, out)
    return out
