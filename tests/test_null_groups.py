"""Null is a group like any other in grouped fits."""

import numpy as np

from featurelab.operators import moments


def test_components_do_not_depend_on_what_a_task_holds(spark, monkeypatch):
    rng = np.random.RandomState(5)
    x = rng.normal(size=(90, 3)) * [3, 2, 1]
    groups = ["many"] * 60 + [None] * 20 + ["a", "b", "c", "d", "e"] * 2
    rows = spark.createDataFrame([(i, g, v.tolist()) for i, (g, v) in enumerate(zip(groups, x))], "obs_id long, subject string, features array<double>")
    monkeypatch.setattr(moments, "HELD_VALUES", 0)
    stats = moments.vector_mean(rows, ["subject"])
    blocks = moments.centred_blocks(rows.repartition(3), stats, ["subject"]).toPandas()
    assert (blocks["block"].map(len) <= 9).all()
    for name in ("many", None):
        own = x[[g == name for g in groups]]
        parts = blocks[blocks["subject"].isna() if name is None else blocks["subject"] == name]
        block = np.concatenate(parts["block"].to_numpy()).reshape(-1, 3)
        np.testing.assert_allclose(block.T @ block / (len(own) - 1), np.cov(own.T), atol=1e-12)
