"""Spark ML models: boosted trees and unpenalised logistic regression.

Training data is read through a ``VectorAssembler``; model fitting is done by
Spark ML (distributed tree building and IRLS normal equations). The driver
only ever holds model parameters and feature-by-feature matrices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.metrics import exact_auc
from clickwise.session import materialize

FEATURES = "features"


def assemble(df: DataFrame, cols: list[str], output: str = FEATURES) -> DataFrame:
    """Pack ``cols`` (in this order) into one vector column."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep").transform(df)


def pick(df: DataFrame, vector: str, positions: list[int], output: str) -> DataFrame:
    """Add a vector of some entries of ``vector``, in the order of ``positions``."""
    if not positions:
        return assemble(df, [], output)
    return VectorSlicer(inputCol=vector, outputCol=output, indices=positions).transform(df)


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings: logistic loss, every feature in every round."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    seed: int = 1
    max_bins: int = 32


def fit_gbt(train: DataFrame, label: str = "is_click", settings: TreeSettings = TreeSettings()) -> GBTClassificationModel:
    """Fit boosted trees on an assembled ``features`` column."""
    gbt = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=label,
        lossType="logistic",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
    )
    return gbt.fit(train.withColumn(label, F.col(label).cast("double")))


def gbt_probability(model: GBTClassificationModel, df: DataFrame, output: str = "gbt") -> DataFrame:
    """Add the click probability of the trees as ``output``."""
    scored = model.transform(df)
    return scored.withColumn(output, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def gbt_round_margins(model: GBTClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and round: the ensemble margin after that many rounds.

    The margin is monotone in the probability, so per-round AUCs computed from
    it equal those of the probabilities. Each tree scores in the JVM.
    """
    scored = df
    names = []
    for k, tree in enumerate(model.trees):
        name = f"_tree_{k}"
        tree = tree.copy()
        tree.setPredictionCol(name).setFeaturesCol(FEATURES)
        scored = tree.transform(scored)
        names.append(name)
    weights = model.treeWeights
    margins = []
    running = None
    for w, n in zip(weights, names):
        term = F.lit(float(w)) * F.col(n)
        running = term if running is None else running + term
        margins.append(running)
    return scored.select(*keep, F.posexplode(F.array(*margins)).alias("_round0", "margin")).select(
        *keep, (F.col("_round0") + 1).cast("int").alias("round"), "margin"
    )


def early_stopping_rounds(aucs: list[float | None], patience: int = 5) -> tuple[int, int]:
    """Rounds trained and the best round under AUC patience.

    Training stops after the first round that ends ``patience`` consecutive
    rounds without exceeding the best AUC so far. The best round is the
    earliest with the highest AUC among those trained.
    """
    best, best_round, stale = -math.inf, 0, 0
    trained = len(aucs)
    for i, a in enumerate(aucs, start=1):
        a = -math.inf if a is None else a
        if a > best:
            best, best_round, stale = a, i, 0
        else:
            stale += 1
            if stale >= patience:
                trained = i
                break
    return trained, best_round


@dataclass(frozen=True)
class BoostedRounds:
    """Trees of the rounds trained, the watched AUC after each, and the round to keep (from 1)."""

    trees: list[DecisionTreeRegressionModel]
    aucs: list[float | None]
    best: int


def boost_until_stale(
    rows: DataFrame,
    fit: Column,
    watched: Column,
    label: str = "is_click",
    settings: TreeSettings = TreeSettings(),
    patience: int = 5,
) -> BoostedRounds:
    """Boost trees round by round, and stop in the round that makes ``patience`` in a row without a better AUC.

    Each round fits one tree to the slope of the logistic loss at the rows' margins, as
    ``fit_gbt`` does for all rounds at once, and adds it to them. ``fit`` and ``watched`` say which
    of ``rows`` train the trees and which the exact AUC is taken on. Training cannot end sooner
    than ``patience`` rounds after the best so far, so the AUCs of the rounds up to there are
    taken together. Margins are written then, so a lost executor repeats few trees.
    An AUC is null when ``watched`` lacks a class; it is never better than another.
    """
    none = F.array().cast("array<double>")
    scored = rows.select(FEATURES, F.col(label).cast("double").alias("_y"), fit.alias("_fit"), watched.alias("_watched"), F.lit(0.0).alias("_margin"), none.alias("_margins"))
    side = 2 * F.col("_y") - 1
    slope = 4 * side / (1 + F.exp(2 * side * F.col("_margin")))
    trees, aucs, best = [], [], 1
    while len(trees) < min(settings.rounds, best + patience):
        while len(trees) < min(settings.rounds, best + patience):
            target, weight = (slope, settings.learning_rate) if trees else (side, 1.0)
            tree = DecisionTreeRegressor(
                featuresCol=FEATURES, labelCol="_target", predictionCol="_step", maxDepth=settings.max_depth, maxBins=settings.max_bins, seed=settings.seed
            ).fit(scored.filter("_fit").select(FEATURES, target.alias("_target")))
            trees.append(tree)
            scored = tree.transform(scored).withColumn("_margin", F.col("_margin") + weight * F.col("_step")).drop("_step")
            scored = scored.withColumn("_margins", F.array_append("_margins", F.col("_margin")))
        scored = materialize(rows.sparkSession, scored, "boosting")
        by_round = scored.filter("_watched").select("_y", F.posexplode("_margins").alias("_round", "_score"))
        found = {r["_round"]: r["auc"] for r in exact_auc(by_round, "_y", "_score", ["_round"]).collect()}
        aucs += [found.get(k) for k in range(len(trees) - len(aucs))]
        best = max(1, early_stopping_rounds(aucs, patience)[1])
        scored = scored.withColumn("_margins", none)
    return BoostedRounds(trees, aucs, best)


def constant_columns(df: DataFrame, cols: list[str], vector: str | None = None) -> list[str]:
    """Columns with one value (or none) on ``df``. ``vector`` names a column that holds them packed, if there is one."""
    packed = df if vector else assemble(df, cols, "_v")
    found = packed.agg(Summarizer.metrics("min", "max").summary(F.col(vector or "_v")).alias("s")).select("s.*").first()
    if found["min"] is None:
        return list(cols)
    return [c for c, low, high in zip(cols, found["min"].toArray(), found["max"].toArray()) if not low < high]


def aliased_columns(df: DataFrame, cols: list[str], tol: float = 1e-9, vector: str | None = None) -> list[str]:
    """Columns that are linear combinations of the intercept and earlier columns.

    Constant columns are aliased with the intercept. For the rest, the Pearson
    correlation matrix (one distributed pass, p x p on the driver) is reduced
    in column order: a column whose variance left unexplained by the kept
    earlier columns is below ``tol`` is aliased. ``vector`` is as in ``constant_columns``.
    """
    packed = df.select(vector) if vector else assemble(df.select(*cols), cols, "_v").select("_v")
    vector = vector or "_v"
    const = set(constant_columns(packed, cols, vector))
    varying = [c for c in cols if c not in const]
    if not varying:
        return list(cols)
    positions = [i for i, c in enumerate(cols) if c not in const]
    corr = Correlation.corr(pick(packed, vector, positions, "_varying"), "_varying").first()[0].toArray()
    kept: list[int] = []
    aliased = set(const)
    for j, c in enumerate(varying):
        if kept:
            r_ss = corr[np.ix_(kept, kept)]
            r_sj = corr[kept, j]
            coef = np.linalg.solve(r_ss, r_sj)
            residual = 1.0 - float(r_sj @ coef)
        else:
            residual = 1.0
        if residual < tol:
            aliased.add(c)
        else:
            kept.append(j)
    return [c for c in cols if c in aliased]


def fit_glm(train: DataFrame, label: str = "is_click", max_iter: int = 50, tol: float = 1e-8) -> GeneralizedLinearRegressionModel:
    """Unpenalised binomial GLM with logit link and intercept (IRLS)."""
    glm = GeneralizedLinearRegression(
        featuresCol=FEATURES,
        labelCol=label,
        family="binomial",
        link="logit",
        regParam=0.0,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return glm.fit(train.withColumn(label, F.col(label).cast("double")))


def glm_probability(model: GeneralizedLinearRegressionModel, df: DataFrame, output: str = "glm") -> DataFrame:
    return model.transform(df).withColumnRenamed("prediction", output)


def _normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def glm_terms(model: GeneralizedLinearRegressionModel, features: list[str], all_terms: list[str]):
    """Per term: estimate, standard error, z and two-sided p; unused terms get nulls.

    ``features`` are the columns the model was fitted on, ``all_terms`` every
    candidate column in order.

    Spark lists the intercept last in its summary arrays; here it comes first.
    """
    coefs = list(model.coefficients.toArray())
    se = zs = ps = [None] * (len(coefs) + 1)
    if model.hasSummary:
        s = model.summary
        se, zs, ps = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    by_name = {f: (coefs[i], se[i], zs[i], ps[i]) for i, f in enumerate(features)}
    rows = [("intercept", float(model.intercept), se[-1], zs[-1], ps[-1])]
    for t in all_terms:
        if t in by_name:
            e, s_, z, p = by_name[t]
            rows.append((t, float(e), _num(s_), _num(z), _num(p)))
        else:
            rows.append((t, None, None, None, None))
    return [tuple(_num(v) if i else v for i, v in enumerate(r)) for r in rows]


def glm_statistics(model: GeneralizedLinearRegressionModel) -> tuple:
    """Rows, null and residual deviance, their degrees of freedom, and AIC of a fresh fit."""
    s = model.summary
    return (s.numInstances, _num(s.nullDeviance), _num(s.deviance), s.residualDegreeOfFreedomNull, s.residualDegreeOfFreedom, _num(s.aic))


def _num(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


def one_factor_logit(n0: int, c0: int, n1: int, c1: int, name: str = "viewed_before_flag"):
    """Closed-form logistic fit of a binary factor: (term, estimate, se, z, p) rows.

    ``n0``/``c0`` are rows and clicks with the factor 0, ``n1``/``c1`` with 1.
    With one 0/1 feature the model is saturated: fitted probabilities are the
    two cell rates, the estimates are log odds (and the log odds ratio), and
    each standard error is the root of the summed reciprocal cell counts. A
    term whose estimate is infinite, or any term of a constant factor, is null.
    """
    empty = (None, None, None, None)
    if n0 == 0 or n1 == 0:
        return [("intercept", *empty), (name, *empty)]
    rows = []
    if 0 < c0 < n0:
        b0 = math.log(c0 / (n0 - c0))
        s0 = math.sqrt(1 / c0 + 1 / (n0 - c0))
        rows.append(("intercept", b0, s0, b0 / s0, _normal_two_sided_p(b0 / s0)))
    else:
        rows.append(("intercept", *empty))
    if 0 < c0 < n0 and 0 < c1 < n1:
        b1 = math.log(c1 / (n1 - c1)) - math.log(c0 / (n0 - c0))
        s1 = math.sqrt(1 / c0 + 1 / (n0 - c0) + 1 / c1 + 1 / (n1 - c1))
        rows.append((name, b1, s1, b1 / s1, _normal_two_sided_p(b1 / s1)))
    else:
        rows.append((name, *empty))
    return rows
