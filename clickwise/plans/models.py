"""Model jobs: fit boosted trees and a logistic model on the fit split, score, report.

The model matrix is built once per run and written as a Parquet table under
the shared folder named by ``spark.checkpoint.dir``. That cuts its long
lineage (history aggregates, fourteen lookups, one-hot columns) before the
iterative fits, and a lost executor re-reads stored rows instead of
recomputing the feature plan.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import models as mdl
from clickwise.operators.joins import left_join
from clickwise.operators.metrics import blend, calibration_bins, exact_auc, pearson
from clickwise.operators.splits import DEFAULT_CUTOFF, FIT, UNLABELLED, VALIDATION, fit_rows
from clickwise.plans.encodings import inputs
from clickwise.plans.engagement import ENGAGEMENT_CTES, impression_pair_features
from clickwise.plans.features import (
    MATRIX_KEYS,
    MATRIX_SOURCE_COLUMNS,
    FeatureState,
    ModelMatrix,
    apply_feature_state,
    fit_feature_state,
    matrix_levels,
    matrix_rows,
)
from clickwise.operators.encoding import OneHotLevel
from clickwise.session import materialize, run_dir
from clickwise.sources.sinks import write_submission
from clickwise.sources.tables import read_table

GLM_FEATURES = "glm_features"


@dataclass
class ModelRun:
    """A checkpointed model matrix with the models fitted on its fit split."""

    matrix: ModelMatrix
    rows: DataFrame
    state: FeatureState
    levels: list[OneHotLevel]
    gbt: GBTClassificationModel | None = None
    glm: GeneralizedLinearRegressionModel | None = None
    glm_used: list[str] = field(default_factory=list)
    aliased: list[str] = field(default_factory=list)

    def fit_rows(self) -> DataFrame:
        return self.rows.filter(F.col("split") == FIT)

    def scored(self) -> DataFrame:
        """Every row with ``gbt`` and ``glm`` probabilities (when fitted)."""
        return score_vectors(self.rows, self.gbt, self.glm)


def score_vectors(rows: DataFrame, gbt=None, glm=None) -> DataFrame:
    """Add ``gbt`` and ``glm`` probabilities to rows holding both feature vectors."""
    out = rows
    if gbt is not None:
        out = mdl.gbt_probability(gbt, out)
    if glm is not None:
        out = mdl.glm_probability(glm, out.withColumn(mdl.FEATURES, F.col(GLM_FEATURES))).withColumn(
            "glm", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("glm")))
        )
    return out.drop(mdl.FEATURES, GLM_FEATURES)


def assemble_trees(matrix: ModelMatrix) -> DataFrame:
    """Matrix rows with the tree vector, which with ``day`` holds every feature of both models once."""
    return mdl.assemble(matrix.rows, matrix.tree_features).select(*MATRIX_KEYS, mdl.FEATURES)


def add_logistic(rows: DataFrame, matrix: ModelMatrix, columns: list[str]) -> DataFrame:
    """Add the vector of the logistic model's ``columns`` to rows of ``assemble_trees``."""
    position = {c: i for i, c in enumerate([*matrix.tree_features, "day"])}
    packed = mdl.assemble(rows, [mdl.FEATURES, "day"], "_all")
    return mdl.pick(packed, "_all", [position[c] for c in columns], GLM_FEATURES).drop("_all")


def assemble_both(matrix: ModelMatrix, glm_columns: list[str]) -> DataFrame:
    """Matrix rows with the tree vector and the logistic vector side by side."""
    return add_logistic(assemble_trees(matrix), matrix, glm_columns)


def prepare_run(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> ModelRun:
    """Fit the feature state, build the model matrix and store it with the tree vector.

    Models are fitted on labelled sessions before ``cutoff``; with ``encode_on="fit"`` the
    click-rate encodings see no later label either.
    """
    ins = inputs(spark, data_dir)
    levels = matrix_levels(ins)
    state = fit_feature_state(ins, encode_on, cutoff)
    dense = apply_feature_state(ins.impressions, state, keep=MATRIX_SOURCE_COLUMNS)
    matrix = matrix_rows(dense, levels, cutoff)
    return ModelRun(matrix, materialize(spark, assemble_trees(matrix), "model_matrix"), state, levels)


def fit_trees(run: ModelRun, settings: mdl.TreeSettings = mdl.TreeSettings()) -> ModelRun:
    run.gbt = mdl.fit_gbt(run.fit_rows(), settings=settings)
    return run


def fit_logistic(run: ModelRun) -> ModelRun:
    """Fit the GLM on the fit split, leaving out aliased columns.

    Every iteration reads the whole fit split, so its vectors are kept, on disk where memory is short.
    """
    features = run.matrix.glm_features
    run.aliased = mdl.aliased_columns(add_logistic(run.fit_rows(), run.matrix, features), features, vector=GLM_FEATURES)
    run.glm_used = [c for c in features if c not in set(run.aliased)]
    run.rows = add_logistic(run.rows, run.matrix, run.glm_used)
    train = run.fit_rows().select("is_click", F.col(GLM_FEATURES).alias(mdl.FEATURES)).persist()
    run.glm = mdl.fit_glm(train)
    train.unpersist()
    return run


def fitted_run(
    spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF, trees: bool = True, logistic: bool = True
) -> ModelRun:
    run = prepare_run(spark, data_dir, encode_on, cutoff)
    if trees:
        fit_trees(run)
    if logistic:
        fit_logistic(run)
    return run


def _one_row(spark: SparkSession, schema: str, row: tuple) -> DataFrame:
    return spark.createDataFrame([row], schema)


def gbt_fit(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Boosted trees fitted on the fit split: rounds kept and exact fit/validation AUC."""
    run = fitted_run(spark, data_dir, encode_on, cutoff, logistic=False)
    scored = run.scored().filter(F.col("split").isin(FIT, VALIDATION))
    aucs = {r["split"]: r["auc"] for r in exact_auc(scored, "is_click", "gbt", ["split"]).collect()}
    return _one_row(
        spark,
        "trees int, fit_auc double, validation_auc double",
        (run.gbt.getNumTrees, aucs.get(FIT), aucs.get(VALIDATION)),
    )


def gbt_score(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Tree click probability of every session, fit, validation and unlabelled."""
    run = fitted_run(spark, data_dir, encode_on, cutoff, logistic=False)
    return run.scored().select("session_id", "gbt")


def gbt_early_stopping(spark: SparkSession, data_dir: str, monitored: str = FIT, patience: int = 5) -> DataFrame:
    """Per boosting round trained: exact AUC on the monitored split, and the round kept.

    Training ends in the round that is the last of ``patience`` in a row without a better AUC.
    """
    if monitored not in (FIT, VALIDATION):
        raise ValueError("monitored must be 'fit' or 'validation'")
    split = F.col("split")
    run = mdl.boost_until_stale(prepare_run(spark, data_dir).rows, split == FIT, split == monitored, patience=patience)
    rows = [(k, auc, k == run.best) for k, auc in enumerate(run.aucs, start=1)]
    return spark.createDataFrame(rows, "round int, monitored_auc double, is_best boolean")


def glm_fit(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per term of the logistic model: estimate, standard error, z and p (aliased terms null)."""
    run = fitted_run(spark, data_dir, encode_on, cutoff, trees=False)
    rows = mdl.glm_terms(run.glm, run.glm_used, run.matrix.glm_features)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, p_value double")


def glm_full_statistics(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Deviances, degrees of freedom and AIC of the logistic model on all its columns.

    ``terms`` counts the coefficients that can be estimated, the intercept among them.
    """
    run = fitted_run(spark, data_dir, encode_on, cutoff, trees=False)
    schema = "sessions long, terms int, null_deviance double, residual_deviance double, df_null long, df_residual long, aic double"
    sessions, *rest = mdl.glm_statistics(run.glm)
    return _one_row(spark, schema, (sessions, len(run.glm_used) + 1, *rest))


def glm_score(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Logistic click probability of every session, fit, validation and unlabelled."""
    run = fitted_run(spark, data_dir, encode_on, cutoff, trees=False)
    return run.scored().select("session_id", "glm")


def glm_aliased_columns(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Model-matrix columns with no logistic coefficient, and why."""
    run = prepare_run(spark, data_dir, encode_on, cutoff)
    cols = run.matrix.glm_features
    fit = add_logistic(run.fit_rows(), run.matrix, cols)
    const = set(mdl.constant_columns(fit, cols, GLM_FEATURES))
    aliased = mdl.aliased_columns(fit, cols, vector=GLM_FEATURES)
    rows = [
        (c, cols.index(c) + 1, "constant" if c in const else "linear combination of earlier columns")
        for c in aliased
    ]
    return spark.createDataFrame(rows, "column_name string, position int, reason string")


def _flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sessions of the fit split with their viewed-before flag."""
    return fit_rows(impression_pair_features(spark, data_dir).filter("is_train"))


def glm_one_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of clicks on whether the product was viewed before.

    The model is saturated, so one aggregation gives the four cell counts and
    the maximum-likelihood fit follows in closed form.
    """
    c = _cell_counts(spark, data_dir)
    rows = mdl.one_factor_logit(c["n0"], c["c0"], c["n1"], c["c1"])
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, p_value double")


def _cell_counts(spark: SparkSession, data_dir: str) -> dict:
    flag = F.col("viewed_before_flag")
    click = F.col("is_click") == 1
    r = _flag_rows(spark, data_dir).agg(
        F.sum((flag == 0).cast("long")).alias("n0"),
        F.sum(((flag == 0) & click).cast("long")).alias("c0"),
        F.sum((flag == 1).cast("long")).alias("n1"),
        F.sum(((flag == 1) & click).cast("long")).alias("c1"),
    ).first()
    return {k: int(r[k] or 0) for k in ("n0", "c0", "n1", "c1")}


def glm_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviances, degrees of freedom and AIC of the one-factor and null models.

    Fitted probabilities are the cell click shares (the overall share for the
    null model), so the log-likelihoods are sums over four cells.
    """
    flag = F.col("viewed_before_flag").cast("double")
    y = F.col("is_click").cast("double")
    rows = _flag_rows(spark, data_dir).select(flag.alias("x"), y.alias("y"))
    cells = rows.groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("c"))

    def xlogy(a, b):
        return F.when(a == 0, F.lit(0.0)).otherwise(a * F.log(b))

    def cell_ll(c, n, p):
        return xlogy(c, p) + xlogy(n - c, 1 - p)

    totals = cells.agg(F.sum("n").alias("N"), F.sum("c").alias("C"))
    ll_null = cell_ll(F.col("C"), F.col("N"), F.col("C") / F.col("N"))
    fitted = cells.agg(F.sum(cell_ll(F.col("c"), F.col("n"), F.col("c") / F.col("n"))).alias("ll"))
    null = totals.select("N", ll_null.alias("ll0"))
    out = null.select(
        F.col("N").cast("long").alias("sessions"),
        (-2 * F.col("ll0")).alias("null_deviance"),
        (-2 * fitted.select("ll").scalar()).alias("residual_deviance"),
        (F.col("N") - 1).cast("long").alias("df_null"),
        (F.col("N") - 2).cast("long").alias("df_residual"),
    )
    return out.withColumn("aic", F.col("residual_deviance") + 4)


def _xlogy_sql(a: str, b: str) -> str:
    return f"CASE WHEN {a} = 0 THEN 0.0 ELSE ({a}) * ln({b}) END"


GLM_FIT_STATISTICS_SQL = f"""{ENGAGEMENT_CTES}, f AS (
  SELECT viewed_before_flag AS x, is_click AS y FROM beh
  WHERE is_train AND date_time < TIMESTAMP '2026-03-06 00:00:00'
), cells AS (SELECT x, count(*) AS n, sum(y) AS c FROM f GROUP BY x),
t AS (SELECT sum(n) AS nn, sum(c) AS cc FROM cells),
ll AS (SELECT sum({_xlogy_sql('c', 'c / n')} + {_xlogy_sql('n - c', '1 - c / n')}) AS ll FROM cells)
SELECT CAST(nn AS BIGINT) AS sessions,
  -2 * ({_xlogy_sql('cc', 'cc / nn')} + {_xlogy_sql('nn - cc', '1 - cc / nn')}) AS null_deviance,
  -2 * ll AS residual_deviance, CAST(nn - 1 AS BIGINT) AS df_null, CAST(nn - 2 AS BIGINT) AS df_residual,
  -2 * ll + 4 AS aic
FROM t, ll"""


def model_report(spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """AUCs of both models and their blend on validation, and score correlation."""
    run = fitted_run(spark, data_dir, encode_on, cutoff)
    scored = run.scored().filter(F.col("split").isin(FIT, VALIDATION)).withColumn("blend", blend("glm", "gbt"))
    scored = materialize(spark, scored.select("split", "is_click", "gbt", "glm", "blend"), "model_report")
    judged = [("gbt_validation_auc", VALIDATION, "gbt"), ("glm_fit_auc", FIT, "glm"), ("glm_validation_auc", VALIDATION, "glm"), ("blend_validation_auc", VALIDATION, "blend")]
    scores = F.array(*[F.struct(F.lit(m).alias("metric"), F.when(F.col("split") == part, F.col(c)).alias("score")) for m, part, c in judged])
    long = scored.select("is_click", F.explode(scores).alias("s")).select("is_click", "s.*")  # other splits' scores are null, and not ranked
    names = spark.createDataFrame([(m,) for m, _, _ in judged], "metric string")
    aucs = names.join(exact_auc(long, "is_click", "score", ["metric"]), "metric", "left").select("metric", F.col("auc").alias("value"))
    corr = pearson(scored.filter(F.col("split") == VALIDATION), "glm", "gbt").select(
        F.lit("score_correlation").alias("metric"), F.col("pearson").alias("value")
    )
    return aucs.unionByName(corr)


def leak_free_model_report(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """``model_report`` with encodings fitted before the cutoff, so no validation label feeds a feature."""
    return model_report(spark, data_dir, "fit", cutoff)


def feature_importance(spark: SparkSession, data_dir: str, settings: mdl.TreeSettings = mdl.TreeSettings()) -> DataFrame:
    """Per model-matrix column: the trees' impurity-gain importance and its rank.

    Importances are Spark's gain-based values averaged over the trees and
    scaled to sum to 1; columns never split on get 0. The table has one row per
    model column, so it is built from the fitted model's parameters.
    """
    run = prepare_run(spark, data_dir)
    fit_trees(run, settings)
    values = run.gbt.featureImportances.toArray()
    names = run.matrix.tree_features
    order = sorted(range(len(names)), key=lambda i: (-float(values[i]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(i + 1, names[i], float(values[i]), rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, "position int, column_name string, importance double, rank int")


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of the 0.6/0.4 blend on validation: per score decile, mean score against click share.

    The two models are fitted on the fit split; the blend is not a fitted
    probability, so this shows how far its values can be read as one.
    """
    run = fitted_run(spark, data_dir)
    scored = run.scored().filter(F.col("split") == VALIDATION).withColumn("blend", blend("glm", "gbt"))
    scored = materialize(spark, scored.select("is_click", "blend"), "score_calibration")
    return calibration_bins(scored, "is_click", "blend", bins)


def click_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Tree, logistic and blended probabilities per template session; three CSV files.

    Template IDs are paired with scores by ID, never by position; a repeated
    template ID is an error. The files hold ``session_id,is_click``.
    """
    template = read_table(spark, data_dir, "submission_template")
    check_unique_ids(template)
    run = fitted_run(spark, data_dir, encode_on, cutoff)
    scores = (
        run.scored()
        .filter(F.col("split") == UNLABELLED)
        .select("session_id", "gbt", "glm")
        .withColumn("blend", blend("glm", "gbt"))
    )
    out = materialize(spark, left_join(template.select("session_id"), scores, ["session_id"]), "click_propensity")
    folder = output_dir or run_dir(spark, "click_propensity")
    for name in ("gbt", "glm", "blend"):
        write_submission(out, os.path.join(folder, f"{name}_submission"), score_col=name)
    return out


def check_unique_ids(template: DataFrame, id_col: str = "session_id") -> None:
    """Raise when an ID occurs more than once (one aggregation, at most one row read)."""
    dup = template.groupBy(id_col).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"repeated {id_col} in the template: {dup[0][id_col]}")

