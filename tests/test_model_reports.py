"""Reports on fitted models against dense and brute-force versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from clickwise.operators.models import TreeSettings
from clickwise.plans.encodings import model_matrix
from clickwise.plans.models import glm_full_statistics
from data_folders import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_full_statistics_equal_a_dense_fit(spark, folder):
    """Some coefficients grow without bound here, so the deviance is a limit."""
    rows = model_matrix(spark, folder).filter("split = 'fit'").drop("session_id", "split").toPandas()
    y, x = rows.pop("is_click").to_numpy(float), rows.to_numpy(float)
    x = x[:, x.std(0) > 0]
    u, size, _ = np.linalg.svd((x - x.mean(0)) / x.std(0), full_matrices=False)
    x = np.c_[np.ones(len(y)), u[:, size > 1e-8 * size[0]] * len(y) ** 0.5]
    deviance = lambda b: 2 * (np.logaddexp(0, x @ b) - y * (x @ b)).sum()
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(len(b)), x.T @ (y - p))
    r = glm_full_statistics(spark, folder).first()
    share = y.mean()
    assert (r.sessions, r.terms, r.df_null, r.df_residual) == (len(y), x.shape[1], len(y) - 1, len(y) - x.shape[1])
    assert r.null_deviance == pytest.approx(-2 * len(y) * (share * np.log(share) + (1 - share) * np.log(1 - share)))
    assert r.residual_deviance == pytest.approx(deviance(b), rel=1e-6) and r.aic == pytest.approx(r.residual_deviance + 2 * r.terms)
