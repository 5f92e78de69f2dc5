"""Logistic fits against closed forms, aliasing, early stopping and a small tree fit."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from clickwise.operators import models as mdl
from clickwise.operators.encoding import OneHotLevel, one_hot_encode
from clickwise.operators.metrics import exact_auc
from clickwise.plans import models as plans
from clickwise.plans.features import ModelMatrix


def _twenty_rows(spark):
    # Invented: 2 clicks in 10 rows at x = 0, 6 clicks in 10 rows at x = 1.
    rows = [(0.0, 1 if i < 2 else 0) for i in range(10)] + [(1.0, 1 if i < 6 else 0) for i in range(10)]
    return spark.createDataFrame(rows, "x double, is_click int").withColumn("x2", 1 - F.col("x"))


def test_closed_form_one_factor():
    rows = {r[0]: r for r in mdl.one_factor_logit(10, 2, 10, 6, name="x")}
    assert rows["intercept"][1] == pytest.approx(-1.386294, abs=1e-6)
    assert rows["intercept"][2] == pytest.approx(0.790569, abs=1e-6)
    assert rows["x"][1] == pytest.approx(1.791759, abs=1e-6)
    assert rows["x"][2] == pytest.approx(1.020621, abs=1e-6)
    z = rows["x"][1] / rows["x"][2]
    assert rows["x"][3] == pytest.approx(z) and rows["x"][4] == pytest.approx(math.erfc(z / math.sqrt(2)))


def test_closed_form_degenerate_cells():
    assert all(v is None for v in mdl.one_factor_logit(10, 0, 10, 6)[1][1:])
    assert all(v is None for r in mdl.one_factor_logit(0, 0, 10, 6) for v in r[1:])


def test_spark_glm_matches_closed_form_and_drops_alias(spark):
    df = _twenty_rows(spark)
    aliased = mdl.aliased_columns(df, ["x", "x2"])
    assert aliased == ["x2"]
    model = mdl.fit_glm(mdl.assemble(df, ["x"]))
    terms = {t[0]: t for t in mdl.glm_terms(model, ["x"], ["x", "x2"])}
    assert terms["intercept"][1] == pytest.approx(-1.386294, abs=1e-5)
    assert terms["intercept"][2] == pytest.approx(0.790569, abs=1e-5)
    assert terms["x"][1] == pytest.approx(1.791759, abs=1e-5)
    assert terms["x"][2] == pytest.approx(1.020621, abs=1e-5)
    assert terms["x2"][1:] == (None, None, None, None)
    null, fitted = (-2 * sum(n * math.log(p) for n, p in cells) for cells in ([(8, 0.4), (12, 0.6)], [(2, 0.2), (8, 0.8), (6, 0.6), (4, 0.4)]))
    assert mdl.glm_statistics(model) == pytest.approx((20, null, fitted, 19, 18, fitted + 4), abs=1e-5)


def test_constant_columns_are_aliased(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (1.0, 3.0, 1.0), (1.0, 5.0, 0.0)], "c double, a double, b double")
    assert mdl.aliased_columns(df, ["c", "a", "b"]) == ["c"]


def test_one_hot_columns_compare_whole_numbers_and_text(spark):
    # Invented codes: a null, a negative one, one not seen before, and text that looks like a number.
    df = spark.createDataFrame([(1, None, "07"), (2, -3, "7"), (3, 12, None), (4, 5, "x")], "i int, code long, word string")
    levels = [OneHotLevel("code", v, f"code_{k}") for k, v in enumerate([None, "-3", "12"])] + [OneHotLevel("word", v, f"word_{k}") for k, v in enumerate([None, "7", "x"])]
    assert [tuple(r) for r in one_hot_encode(df, levels).orderBy("i").collect()] == [
        (1, 1, 0, 0, 0, 0, 0), (2, 0, 1, 0, 0, 1, 0), (3, 0, 0, 1, 1, 0, 0), (4, 0, 0, 0, 0, 0, 1)
    ]


def test_logistic_fit_computes_its_rows_once(spark, monkeypatch):
    """However many iterations the fit takes, the stored features are unpacked once for all of them."""
    unpacked = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def day(value):
        unpacked.add(1)
        return value

    noisy = _noisy_clicks(spark).select(F.col("i").alias("session_id"), F.lit("fit").alias("split"), "is_click", (F.col("i") % 5).alias("day"), "a", "b", (2 * F.col("a")).alias("c"))
    matrix = ModelMatrix(noisy, ["a", "b", "c"], ["b", "a", "c", "day"])
    fit, read = mdl.fit_glm, []

    def counted(train):
        before = unpacked.value
        model = fit(train)
        read.append(unpacked.value - before)
        return model

    monkeypatch.setattr(mdl, "fit_glm", counted)
    run = plans.fit_logistic(plans.ModelRun(matrix, plans.assemble_trees(matrix).withColumn("day", day("day")), None, []))
    assert run.glm_used == ["b", "a", "day"] and run.aliased == ["c"]
    assert run.glm.coefficients.toArray() == pytest.approx(fit(mdl.assemble(noisy, ["b", "a", "day"])).coefficients.toArray(), abs=1e-6)
    assert read == [400]


def test_early_stopping_rule():
    aucs = [0.6, 0.7, 0.7, 0.69, 0.7, 0.65, 0.7, 0.9]
    trained, best = mdl.early_stopping_rounds(aucs, patience=5)
    assert (trained, best) == (7, 2)
    assert mdl.early_stopping_rounds([0.5, 0.6, 0.7], 5) == (3, 3)


def test_small_tree_fit_scores_in_unit_interval(spark):
    rows = [(float(i % 7), float(i % 3), 1 if (i % 7) > 3 else 0) for i in range(200)]
    df = mdl.assemble(spark.createDataFrame(rows, "a double, b double, is_click int"), ["a", "b"])
    model = mdl.fit_gbt(df, settings=mdl.TreeSettings(rounds=5, max_depth=2))
    scored = mdl.gbt_probability(model, df)
    probs = [r["gbt"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    margins = mdl.gbt_round_margins(model, df, ["is_click"])
    assert margins.count() == 200 * model.getNumTrees


def _noisy_clicks(spark):
    # Invented: clicks follow a and b in part; every fourth row is held back.
    draw = random.Random(8)
    rows = []
    for i in range(400):
        a, b = draw.randint(0, 9), draw.random()
        rows.append((i, float(a), b, int(a / 9 + b + draw.gauss(0, 0.6) > 1)))
    return mdl.assemble(spark.createDataFrame(rows, "i int, a double, b double, is_click int"), ["a", "b"])


def test_boosting_by_rounds_gives_the_trees_of_one_fit(spark):
    df, settings = _noisy_clicks(spark), mdl.TreeSettings(rounds=7, max_depth=3)
    run = mdl.boost_until_stale(df, F.lit(True), F.lit(True), settings=settings, patience=3)
    margins = mdl.gbt_round_margins(mdl.fit_gbt(df, settings=settings), df, ["is_click"])
    want = {r["round"]: r["auc"] for r in exact_auc(margins, "is_click", "margin", ["round"]).collect()}
    assert run.aucs == pytest.approx([want[k] for k in range(1, 8)], abs=1e-9)


def test_boosting_stops_in_the_round_where_patience_ends(spark):
    held_back = F.col("i") % 4 == 0
    run = mdl.boost_until_stale(_noisy_clicks(spark), ~held_back, held_back, settings=mdl.TreeSettings(rounds=60), patience=3)
    assert len(run.trees) == len(run.aucs) < 60
    assert (len(run.aucs), run.best) == mdl.early_stopping_rounds([*run.aucs, 1.0], 3)
    assert len(run.aucs) == run.best + 3 and run.aucs[run.best - 1] == max(run.aucs)


def test_boosting_without_clicks_to_watch(spark):
    run = mdl.boost_until_stale(_noisy_clicks(spark), F.lit(True), F.lit(False), patience=2)
    assert run.best == 1 and set(run.aucs) == {None} and len(run.aucs) == 3


def test_feature_importance_covers_every_tree_column(spark, sf0001):
    out = plans.feature_importance(spark, sf0001, mdl.TreeSettings(rounds=3)).collect()
    assert out
    assert abs(sum(r["importance"] for r in out) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    assert len({r["column_name"] for r in out}) == len(out)
    top = min(out, key=lambda r: r["rank"])
    assert top["importance"] == max(r["importance"] for r in out)
