"""SVM solvers against plain NumPy optima, and stream jobs across a restart."""

import os

import numpy as np
import datetime as dt
from pyspark.sql import functions as F
from featurelab.sources.tables import FEATURE_SETS, OBSERVATIONS
from featurelab.streaming.ingest import clean_table, run_ingest, versions_by_reading, versions_path


def svm_rows(spark, n=150, d=3, seed=0):
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, d)) * [1.0, 3.0, 0.5][:d] + 2.0
    y = np.where(x[:, 0] + 0.3 * x[:, 1] + rng.normal(scale=0.8, size=n) > 2.6, 1.0, -1.0)
    df = spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(n)], "obs_id long, features array<double>, y double")
    return df, x, y


def project_box_equality(v, y, c, iters=200):
    """The nearest point with ``0 ≤ α ≤ C`` and ``Σαy = 0``, by bisection."""
    lo, hi = -(np.abs(v).max() + c + 1.0), np.abs(v).max() + c + 1.0
    for _ in range(iters):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if y @ np.clip(v - mid * y, 0.0, c) > 0 else (lo, mid)
    return np.clip(v - (lo + hi) / 2 * y, 0.0, c)


def dual_optimum(q, y, c, rounds=6000):
    """Reference: accelerated projected gradient on the dual in plain NumPy."""
    step = 1.0 / np.linalg.eigvalsh(q).max()
    a = prev = np.zeros(len(y))
    t = 1.0
    for _ in range(rounds):
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        e = a + (t - 1) / t_next * (a - prev)
        prev, a, t = a, project_box_equality(e - step * (q @ e - 1.0), y, c, iters=80), t_next
    return a.sum() - 0.5 * a @ q @ a


def test_ingest_stream_survives_a_restart(spark, tmp_path):
    # Made-up observation versions: a correction loaded later and a broken vector.
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (1, "s", "r", t0, t0 + dt.timedelta(hours=1), [1.0, 2.0], None, None, None),
        (2, "s", "r", t0, t0 + dt.timedelta(hours=2), [3.0, 4.0], None, None, None),
        (1, "s", "r", t0, t0 + dt.timedelta(days=3), [5.0, 6.0], None, None, None),
        (3, "s", None, None, t0 + dt.timedelta(days=4), [1.0], None, None, None),
        (4, "s", "r", t0, t0 + dt.timedelta(days=5), [7.0, 8.0], None, None, None),
    ]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    sets = spark.createDataFrame([("s", 2, None, False, None, None)], "feature_set string, dim int, class_names array<string>, binary_target boolean, unit string, created_at timestamp_ntz")
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i in range(3):
        obs.filter(F.col("obs_id") == [1, 2, 1][i]).filter(F.col("loaded_at") == rows[i][4]).coalesce(1).write.mode("append").parquet(landing)
    assert run_ingest(spark, landing, state, ckpt) >= 3
    for i in (3, 4):
        obs.filter(F.col("obs_id") == rows[i][0]).coalesce(1).write.mode("append").parquet(landing)
    run_ingest(spark, landing, state, ckpt)
    run_ingest(spark, landing, state, ckpt)
    got = {r.obs_id: list(r.features) for r in clean_table(spark, state, sets).collect()}
    assert got == {1: [5.0, 6.0], 2: [3.0, 4.0], 4: [7.0, 8.0]}
    assert len(os.listdir(os.path.join(state, "versions"))) == 5


def test_large_version_tables_are_merged_in_more_tasks(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    rows = [(i % 50, "made_up", None, start, start + dt.timedelta(days=i), [float(i)], 0, "a", 1) for i in range(200)]
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.createDataFrame(rows, OBSERVATIONS).repartition(files).write.parquet(f"{versions_path(str(tmp_path))}/batch=0")
    sets = spark.createDataFrame([("made_up", 1, ["a"], True, None, start)], FEATURE_SETS)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # each file is read by a task of its own, as large ones are
    try:
        merged = versions_by_reading(spark, str(tmp_path))
        assert merged.rdd.getNumPartitions() == 2 * files
        assert merged.select("obs_id", F.spark_partition_id()).distinct().count() == 50
        assert sorted(r["features"][0] for r in clean_table(spark, str(tmp_path), sets).collect()) == list(range(150, 200))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
