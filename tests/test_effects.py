"""The penalised model with an effect for every level, against a dense solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators.effects import effect_probabilities


def dense_fit(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method on all coefficients at once; the first is the unpenalised intercept."""
    penalty = np.r_[0, np.ones(design.shape[1] - 1)]
    x = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ x))
        slope = design.T @ (p - y) + penalty * x
        x -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.diag(penalty), slope)
    return x


def test_reaches_the_minimum_of_a_dense_solver(spark):
    draw = np.random.default_rng(3)
    n = 400
    user = np.where(draw.random(n) < 0.3, 0, draw.integers(0, 60, n))  # one user holds a third of the rows
    rows = [(int(u), draw.choice(["A", "B", None]), int(draw.integers(0, 4)), int(y)) for u, y in zip(user, draw.random(n) < 0.2 + 0.3 * (user % 3 == 0))]
    fit = spark.createDataFrame(rows, "user long, product string, city int, y int").repartition(3)
    hot = [sorted({r[k] for r in rows}, key=str) for k in range(3)]
    design = np.array([[1.0] + [float(r[k] == v) for k in range(3) for v in hot[k]] for r in rows])
    x = dense_fit(design, np.array([r[3] for r in rows]))
    want = {r[:3]: 1 / (1 + np.exp(-d @ x)) for r, d in zip(rows, design)}
    got = effect_probabilities(fit, fit.select("user", "product", "city").distinct(), "user", ["product", "city"], "y", "p").collect()
    assert max(abs(r.p - want[r.user, r.product, r.city]) for r in got) < 1e-6
    unseen = spark.createDataFrame([(999, "Z", 77)], "user long, product string, city int")
    [r] = effect_probabilities(fit, unseen, "user", ["product", "city"], "y", "p").collect()
    assert abs(r.p - 1 / (1 + np.exp(-x[0]))) < 1e-6


def test_a_hundred_thousand_levels(spark):
    """Made-up clicks: every level of a column with as many gets its own effect."""
    user = F.col("id") % 100_000
    rows = spark.range(0, 300_000, numPartitions=8).select(user.alias("user"), (F.col("id") % 7).alias("group"), ((F.xxhash64("id") % 10 == 0) | (user % 50 == 0)).cast("int").alias("y"))
    got = effect_probabilities(rows, rows, "user", ["group"], "y", "p")
    r = got.agg(F.avg("p").alias("p"), F.avg("y").alias("y"), F.count_distinct("user").alias("n"), F.min(F.when(F.col("user") % 50 == 0, F.col("p"))).alias("high"), F.avg(F.when(F.col("user") % 50 != 0, F.col("p"))).alias("low")).first()
    assert abs(r.p - r.y) < 1e-8 and r.n == 100_000 and r.high > r.low


@pytest.mark.parametrize("label", [0, 1])
def test_no_probability_without_both_labels(spark, label):
    rows = spark.createDataFrame([(1, "A", label), (2, None, label)], "user long, product string, y int")
    for fit in (rows, rows.limit(0)):
        assert [r.p for r in effect_probabilities(fit, rows, "user", ["product"], "y", "p").collect()] == [None, None]
