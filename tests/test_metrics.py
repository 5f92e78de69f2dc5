"""AUC, binned AUC, blend and correlation against hand-worked values and brute force."""

from __future__ import annotations

import random

import pytest

from clickwise.operators.jackknife import auc_without_each
from clickwise.operators.metrics import binned_auc, blend, exact_auc, pearson
from clickwise.plans.scores import blend_gain

# Invented scores for six sessions; rows 2 and 3 tie on glm.
SCORES = [
    (1, 1, 0.9, 0.6),
    (2, 0, 0.6, 0.2),
    (3, 1, 0.6, 0.7),
    (4, 0, 0.3, 0.5),
    (5, 1, 0.2, 0.4),
    (6, 0, 0.1, 0.1),
]


@pytest.fixture(scope="module")
def scores(spark):
    df = spark.createDataFrame(SCORES, "session_id long, is_click int, glm double, gbt double")
    return df.withColumn("blend", blend("glm", "gbt"))


def _auc(df, score):
    return exact_auc(df, "is_click", score).first()["auc"]


def test_hand_worked_aucs(scores):
    assert _auc(scores, "glm") == pytest.approx(0.722222, abs=1e-6)
    assert _auc(scores, "gbt") == pytest.approx(0.888889, abs=1e-6)
    assert _auc(scores, "blend") == pytest.approx(0.777778, abs=1e-6)


def test_blend_values(scores):
    got = [round(r["blend"], 6) for r in scores.orderBy("session_id").collect()]
    assert got == [0.78, 0.44, 0.64, 0.38, 0.28, 0.10]


def test_pearson(scores):
    row = pearson(scores, "glm", "gbt").first()
    assert row["pairs"] == 6 and row["pearson"] == pytest.approx(0.558074, abs=1e-6)


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert pearson(df, "a", "b").first()["pearson"] is None


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.random() < 0.3 and 1 or 0, float(rnd.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame(rows, "is_click int, score double")
    got = exact_auc(df, "is_click", "score", partitions=7).first()
    assert got["positives"] == sum(y for y, _ in rows)
    assert got["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_grouped_auc_and_empty_class(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("a", 1, 0.1), ("b", 1, 0.5), ("b", 1, 0.6)]
    df = spark.createDataFrame(rows, "g string, is_click int, score double")
    got = {r["g"]: r["auc"] for r in exact_auc(df, "is_click", "score", ["g"]).collect()}
    assert got["a"] == pytest.approx(0.75) and got["b"] is None


def test_auc_is_rank_invariant_and_ignores_nulls(spark):
    rows = [(1, 0.9), (0, 0.4), (1, 0.4), (0, 0.2), (None, 0.5), (1, None)]
    df = spark.createDataFrame(rows, "is_click int, score double")
    base = exact_auc(df, "is_click", "score").first()["auc"]
    cubed = exact_auc(df.selectExpr("is_click", "score * score * score + 7 AS score"), "is_click", "score").first()["auc"]
    assert base == pytest.approx(cubed) == pytest.approx(_brute_auc([(1, 0.9), (0, 0.4), (1, 0.4), (0, 0.2)]))


def test_binned_auc_within_one_percent(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(5000):
        y = 1 if rnd.random() < 0.2 else 0
        rows.append((y, rnd.gauss(0.6 if y else 0.0, 1.0)))
    df = spark.createDataFrame(rows, "is_click int, score double")
    exact = exact_auc(df, "is_click", "score").first()["auc"]
    approx = binned_auc(df, "is_click", "score").first()
    assert approx["positives"] == sum(y for y, _ in rows)
    assert abs(approx["auc"] - exact) / exact < 0.01


def test_calibration_bins_match_brute_force(spark):
    import bisect
    import random

    from clickwise.operators.metrics import calibration_bins, quantile_edges

    rng = random.Random(3)
    # scores with heavy ties, a null score and a null label
    rows = [(rng.randrange(2), round(rng.random(), 1)) for _ in range(400)] + [(1, None), (None, 0.5)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = {r["bin"]: r for r in calibration_bins(df, "y", "s", bins=4).collect()}
    edges = quantile_edges(df.filter("y IS NOT NULL AND s IS NOT NULL"), "s", 4)
    kept = [(y, s) for y, s in rows if y is not None and s is not None]
    expect: dict[int, list] = {}
    for y, s in kept:
        expect.setdefault(bisect.bisect_right(edges, s) + 1, []).append((y, s))
    assert sorted(got) == sorted(expect)
    assert sum(r["sessions"] for r in got.values()) == len(kept)
    for b, members in expect.items():
        r = got[b]
        assert r["sessions"] == len(members)
        assert abs(r["observed_rate"] - sum(y for y, _ in members) / len(members)) < 1e-12
        assert abs(r["mean_score"] - sum(s for _, s in members) / len(members)) < 1e-12
        assert r["low"] <= r["mean_score"] <= r["high"]


def test_auc_without_each_user_matches_brute_force(spark):
    """One user holds a third of all rows; scores tie within and across users."""
    rnd = random.Random(8)
    rows = [(rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]), rnd.randrange(2), float(rnd.randrange(12))) for _ in range(300)]
    df = spark.createDataFrame([("a", *r) for r in rows] + [("b", 1, 1, 0.5), ("b", 2, 0, 0.1)], "g string, u int, y int, s double")
    got = {(r.g, r.u): r for r in auc_without_each(df, "y", "s", "u", ["g"]).collect()}
    for user in range(1, 8):
        r = got["a", user]
        assert r.rows == sum(u == user for u, *_ in rows)
        assert r.auc == pytest.approx(_brute_auc([p for _, *p in rows]), abs=1e-12)
        assert r.auc_without == pytest.approx(_brute_auc([p for u, *p in rows if u != user]), abs=1e-12)
    assert [(got["b", u].auc, got["b", u].auc_without) for u in (1, 2)] == [(1.0, None)] * 2


def test_blend_gain_of_no_sessions(spark):
    none = spark.createDataFrame([], "user_id long, is_click int, glm double, gbt double, blend double")
    assert sorted(tuple(r) for r in blend_gain(none).collect()) == [(n, 0, 0, None, None, None, None) for n in ("gbt", "glm")]
