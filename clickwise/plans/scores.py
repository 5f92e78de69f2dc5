"""Score metrics and submission jobs driven by click-rate encodings.

These jobs measure ranking quality without a fitted model: a click-rate
encoding, fitted on the fit split only, serves as the score. That makes the
metrics themselves (exact and binned AUC, blends, correlation, submission
alignment) checkable on any data. Every job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.encoding import RATE_COLUMNS
from clickwise.operators.jackknife import auc_without_each
from clickwise.operators.joins import left_join
from clickwise.operators.metrics import binned_auc, blend, exact_auc, pearson
from clickwise.operators.splits import DEFAULT_CUTOFF, wall_clock
from clickwise.plans.encodings import FIT_SPLIT_FILTER, rate_join_ctes, rated_sessions
from clickwise.plans.impressions import labelled_sessions, sessions
from clickwise.plans.models import check_unique_ids
from clickwise.plans.sql_parts import CLEAN_IMPRESSIONS_CTE, CLEAN_LABELLED_CTE
from clickwise.session import run_dir
from clickwise.sources.sinks import write_submission
from clickwise.sources.tables import read_table

#: Score given to a session whose encoding key was never seen (a rate of -111 / 100).
UNSEEN_SCORE = -1.11



def _validation():
    return F.col("is_train") & (F.col("date_time") >= wall_clock(DEFAULT_CUTOFF))


def _leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_sessions(spark, data_dir, "fit", DEFAULT_CUTOFF, keep=("is_train", "date_time", "is_click"))


def _validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = _leak_free(spark, data_dir).filter(_validation())
    return rated.select("is_click", F.coalesce(F.col("product_event_rate") / 100, F.lit(UNSEEN_SCORE)).alias("score"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the product click rate (fit split only) on validation sessions."""
    return exact_auc(_validation_scores(spark, data_dir), "is_click", "score")


_VALIDATION_SQL = "is_train AND date_time >= TIMESTAMP '2026-03-06 00:00:00'"


def auc_sql(scores_cte: str) -> str:
    """Exact AUC over a CTE ``v(y, s)``: positives, negatives, auc."""
    return f"""WITH {scores_cte},
g AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS n
      FROM v WHERE y IS NOT NULL AND s IS NOT NULL GROUP BY s),
c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g)
SELECT CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c"""


ROC_AUC_SQL = auc_sql(
    f"{rate_join_ctes(FIT_SPLIT_FILTER)}, v AS (SELECT is_click AS y, "
    f"coalesce(product_event_rate / 100, {UNSEEN_SCORE}) AS s FROM rated WHERE {_VALIDATION_SQL})"
)


def approx_auc(spark: SparkSession, data_dir: str, bins: int = 2000) -> DataFrame:
    """AUC from score bins (approximate quantiles) for very large validation sets."""
    return binned_auc(_validation_scores(spark, data_dir), "is_click", "score", bins=bins)


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = _leak_free(spark, data_dir).filter(_validation() | ~F.col("is_train"))
    return rated.select(
        "session_id",
        "is_train",
        "is_click",
        (F.col("campaign_id_event_rate") / 100).alias("glm"),
        (F.col("product_event_rate") / 100).alias("gbt"),
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.6/0.4 blend of two stand-in scores, for validation and unlabelled sessions."""
    return _stand_in_scores(spark, data_dir).select("session_id", "glm", "gbt", blend("glm", "gbt").alias("blend"))


BLEND_SCORES_SQL = f"""WITH {rate_join_ctes(FIT_SPLIT_FILTER)}, b AS (
  SELECT session_id, campaign_id_event_rate / 100 AS glm, product_event_rate / 100 AS gbt FROM rated
  WHERE ({_VALIDATION_SQL}) OR NOT is_train
)
SELECT session_id, glm, gbt, 0.6 * glm + 0.4 * gbt AS blend FROM b"""


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the two stand-in scores on validation sessions."""
    return pearson(_stand_in_scores(spark, data_dir).filter("is_train"), "glm", "gbt")


SCORE_CORRELATION_SQL = f"""WITH {rate_join_ctes(FIT_SPLIT_FILTER)}, b AS (
  SELECT campaign_id_event_rate / 100 AS glm, product_event_rate / 100 AS gbt FROM rated
  WHERE {_VALIDATION_SQL} AND campaign_id_event_rate IS NOT NULL AND product_event_rate IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(glm) > 0 AND stddev_samp(gbt) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(glm, gbt) / (stddev_samp(glm) * stddev_samp(gbt)))) END
         AS pearson
FROM b"""


def blend_gain(scored: DataFrame, user: str = "user_id") -> DataFrame:
    """Per single score (``glm``, ``gbt``): how much better their ``blend`` ranks, with its standard error.

    ``scored`` holds ``is_click`` and the three scores of each session. Sessions of one user are alike, so
    the error comes from leaving out whole users, one at a time. It is null where that empties a class.
    """
    names = ["glm", "gbt", "blend"]
    long = scored.select(user, "is_click", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("score")) for n in names])).alias("s"))
    units = auc_without_each(long.select(user, "is_click", "s.*"), "is_click", "score", user, ["name"])
    of = lambda name, column: F.max(F.when(F.col("name") == name, F.col(column)))
    users = units.groupBy(user).agg(F.max("rows").alias("rows"), *[of(n, c).alias(f"{n}_{c}") for n in names for c in ("auc", "auc_without")])
    compared = [
        F.struct(
            F.lit(n).alias("compared_with"),
            F.col("blend_auc"),
            F.col(f"{n}_auc").alias("other_auc"),
            (F.col("blend_auc_without") - F.col(f"{n}_auc_without")).alias("gain_without"),
        )
        for n in names[:2]
    ]
    gains = users.select("rows", F.explode(F.array(*compared)).alias("c")).select("rows", "c.*").groupBy("compared_with").agg(
        F.sum("rows").alias("sessions"),
        F.count("*").alias("users"),
        F.max("blend_auc").alias("blend_auc"),
        F.max("other_auc").alias("other_auc"),
        F.when(F.count("gain_without") == F.count("*"), F.sqrt((F.count("*") - 1) * F.var_pop("gain_without"))).alias("standard_error"),
    )
    both = scored.sparkSession.createDataFrame([(n,) for n in names[:2]], "compared_with string")
    return both.join(gains, "compared_with", "left").select(
        "compared_with",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sessions", "users")],
        "blend_auc",
        "other_auc",
        (F.col("blend_auc") - F.col("other_auc")).alias("gain"),
        "standard_error",
    )


def blend_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the blend of the two stand-in scores ranks validation sessions better than either alone."""
    rated = rated_sessions(spark, data_dir, "fit", DEFAULT_CUTOFF, keep=("user_id", "is_train", "date_time", "is_click")).filter(_validation())
    scores = {"glm": "campaign_id_event_rate", "gbt": "product_event_rate"}
    scored = rated.select("user_id", "is_click", *[F.coalesce(F.col(c) / 100, F.lit(UNSEEN_SCORE)).alias(n) for n, c in scores.items()])
    scored = scored.withColumn("blend", blend("glm", "gbt"))
    return blend_gain(scored.select("user_id", "is_click", *[F.round(n, 12).alias(n) for n in ("glm", "gbt", "blend")]))


BLEND_GAIN_TEST_SQL = f"""WITH {rate_join_ctes(FIT_SPLIT_FILTER)}, v AS (
  SELECT user_id, is_click, coalesce(campaign_id_event_rate / 100, {UNSEEN_SCORE}) AS glm,
         coalesce(product_event_rate / 100, {UNSEEN_SCORE}) AS gbt FROM rated WHERE {_VALIDATION_SQL}
), l AS (
  SELECT user_id, is_click, 'glm' AS name, round(glm, 12) AS s FROM v
  UNION ALL SELECT user_id, is_click, 'gbt', round(gbt, 12) FROM v
  UNION ALL SELECT user_id, is_click, 'blend', round(0.6 * glm + 0.4 * gbt, 12) FROM v
), gone AS (
  SELECT DISTINCT user_id AS u FROM v UNION ALL SELECT NULL
), g AS (
  SELECT u, name, s, count(*) FILTER (WHERE is_click = 1) AS p, count(*) FILTER (WHERE is_click = 0) AS n
  FROM gone JOIN l ON u IS NULL OR user_id <> u GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY u, name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g
), a AS (
  SELECT u, name, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END AS auc FROM c GROUP BY ALL
), w AS (
  SELECT o.name AS compared_with, o.u, max(b.auc) AS blend_auc, max(o.auc) AS other_auc
  FROM a o JOIN a b ON b.name = 'blend' AND b.u IS NOT DISTINCT FROM o.u WHERE o.name <> 'blend' GROUP BY ALL
), e AS (
  SELECT compared_with, count(*) AS users, var_pop(blend_auc - other_auc) AS spread, count(blend_auc) AS known
  FROM w WHERE u IS NOT NULL GROUP BY ALL
)
SELECT compared_with, (SELECT count(*) FROM v) AS sessions, users, blend_auc, other_auc, blend_auc - other_auc AS gain,
       CASE WHEN known = users THEN sqrt((users - 1) * spread) END AS standard_error
FROM w JOIN e USING (compared_with) WHERE u IS NULL"""


def rate_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each click rate alone, fitted on all labelled rows and on the fit split.

    The 28 scores are stacked into one long table and all AUCs come from one
    grouped exact-AUC job.
    """
    parts = []
    for fitted_on, encode_on in (("all", "all"), ("fit", "fit")):
        rated = rated_sessions(spark, data_dir, encode_on, DEFAULT_CUTOFF, keep=("is_train", "date_time", "is_click"))
        val = rated.filter(_validation())
        stacked = val.select(
            "is_click",
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("rate_name"), F.col(r).alias("score")) for r in RATE_COLUMNS])
            ).alias("r"),
        ).select("is_click", "r.rate_name", F.coalesce("r.score", F.lit(-111.0)).alias("score"))
        parts.append(stacked.withColumn("fitted_on", F.lit(fitted_on)))
    long = parts[0].unionByName(parts[1])
    return exact_auc(long, "is_click", "score", ["rate_name", "fitted_on"]).select("rate_name", "fitted_on", "auc")


def _rate_auc_sql() -> str:
    unions = []
    for fitted_on in ("all", "fit"):
        for r in RATE_COLUMNS:
            unions.append(
                f"SELECT '{r}' AS rate_name, '{fitted_on}' AS fitted_on, is_click AS y, "
                f"coalesce({r}, -111) AS s FROM {fitted_on}_rated WHERE {_VALIDATION_SQL}"
            )
    all_ctes = rate_join_ctes("", prefix="all_")
    fit_ctes = rate_join_ctes(FIT_SPLIT_FILTER, prefix="fit_", with_clean=False)
    return f"""WITH {all_ctes}, {fit_ctes}, v AS (
{chr(10).join(" UNION ALL " + u if i else u for i, u in enumerate(unions))}
), g AS (
  SELECT rate_name, fitted_on, s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS n
  FROM v GROUP BY ALL
), c AS (
  SELECT rate_name, fitted_on, p, n,
         coalesce(sum(n) OVER (PARTITION BY rate_name, fitted_on ORDER BY s
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM g
)
SELECT rate_name, fitted_on,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY rate_name, fitted_on"""


RATE_FEATURE_AUC_SQL = _rate_auc_sql()


def campaign_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: click share (0 to 1) among distinct labelled sessions."""
    return labelled_sessions(spark, data_dir).groupBy("campaign_id").agg(
        F.avg(F.col("is_click").cast("double")).alias("share")
    )


CAMPAIGN_CLICK_SHARE_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LABELLED_CTE}
SELECT campaign_id, avg(is_click) AS share FROM lab GROUP BY campaign_id"""


def submission_alignment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pair each template ID with its campaign's click share, by ID; write the CSV.

    A repeated template ID is an error; a template ID with no request row gets
    a null score. The join is a left join from the template, so output rows
    equal template rows.
    """
    template = read_table(spark, data_dir, "submission_template")
    check_unique_ids(template)
    requests = sessions(spark, data_dir).filter(~F.col("is_train")).select("session_id", "campaign_id")
    scored = left_join(requests, campaign_click_share(spark, data_dir), ["campaign_id"]).select(
        "session_id", F.col("share").alias("is_click")
    )
    out = left_join(template.select("session_id"), scored, ["session_id"])
    write_submission(out, os.path.join(output_dir or run_dir(spark, "submission_alignment"), "submission"))
    return out


SUBMISSION_ALIGNMENT_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LABELLED_CTE},
share AS (SELECT campaign_id, avg(is_click) AS share FROM lab GROUP BY campaign_id),
req AS (SELECT i.session_id, s.share FROM imp i LEFT JOIN share s USING (campaign_id) WHERE NOT i.is_train)
SELECT t.session_id, r.share AS is_click FROM submission_template t LEFT JOIN req r USING (session_id)"""
