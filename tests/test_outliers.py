"""Outliers by principal components against NumPy."""

import math

import numpy as np

from featurelab.plans.common import with_clean
from featurelab.plans.outlier_jobs import pca_outliers, residual_rows, value_at_percent
from table_compare import duck


def test_residual_is_what_the_components_leave(spark):
    rows = spark.createDataFrame([(1, "s", [5.0, 7.0, -2.0])], "obs_id long, fs string, features array<double>")
    model = spark.createDataFrame([("s", 0, [1.0, 0.0, 0.0], [0.0] * 3), ("s", 1, [0.0, 1.0, 0.0], [0.0] * 3)], "fs string, component int, loadings array<double>, mean array<double>")
    assert residual_rows(rows, model, ["fs"]).first().residual == 2.0


def test_value_at_percent_counts_ties(spark):
    rows = spark.createDataFrame([("a", float(v)) for v in range(1, 201)] + [("b", 7.0)] * 5 + [("c", 1.0), ("c", 2.0)], "fs string, v double")
    assert {r.fs: r.t for r in value_at_percent(rows, ["fs"], "v", 99, "t").collect()} == {"a": 198.0, "b": 7.0, "c": 2.0}


def test_outliers_equal_numpy(spark, sf001):
    got = pca_outliers(spark, sf001).toPandas()
    rows = duck(sf001, with_clean("SELECT obs_id, feature_set, features, observed_at < '2026-05-15' AS earlier FROM clean WHERE observed_at IS NOT NULL AND dim > 2"))
    want = {}
    for _, g in rows.groupby("feature_set"):
        x, earlier = np.stack(g.features), g.earlier.to_numpy(bool)
        mean = x[earlier].mean(0)
        top = np.linalg.eigh(np.cov(x[earlier], rowvar=False))[1][:, -2:]
        left = np.linalg.norm((x - mean) - (x - mean) @ top @ top.T, axis=1)
        limit = np.sort(left[earlier])[math.ceil(0.99 * earlier.sum()) - 1]
        want |= {i: r for i, r, e in zip(g.obs_id, left, earlier) if not e and r > limit}
    assert want and set(got.obs_id) == set(want)
    assert all(abs(r - want[i]) <= 1e-6 * max(1, r) for i, r in zip(got.obs_id, got.residual))
