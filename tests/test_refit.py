"""Fitting the deployed models anew, publishing them and scoring from what was published."""

from datetime import datetime

import numpy as np
import pytest

from featurelab.operators.scoring import KernelModel, vote


def test_votes_and_margins_of_many_rows():
    labels = np.array([["b", "a", None], ["b", "b", "a"], [None, None, None]], object)
    names, votes = vote(labels)
    assert names.tolist() == ["a", "b", None] and votes.tolist() == [1, 2, 0]
    draw = np.random.default_rng(0)
    x, sv, coef = draw.normal(size=(700, 20)), draw.normal(size=(600, 20)), draw.normal(size=600)
    plain = np.exp(-0.1 * ((x[:, None] - sv[None]) ** 2).sum(2)) @ coef - 0.5
    assert np.allclose(KernelModel("rbf", 0.1, 0.5, sv, coef).margins(x), plain)
