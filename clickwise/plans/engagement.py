"""Jobs that attach browsing history to impressions and report on it.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import behaviour as bh
from clickwise.operators.ingest import clean_browse_log
from clickwise.operators.joins import left_join
from clickwise.operators.metrics import rate_by
from clickwise.operators.point_in_time import browsing_after, history_before
from clickwise.plans.features import behaviour_table, history_tables
from clickwise.plans.history import clean_log
from clickwise.plans.impressions import sessions
from clickwise.plans.sql_parts import (
    BEHAVIOUR_CTE,
    CLEAN_IMPRESSIONS_CTE,
    CLEAN_LOG_CTE,
    HISTORY_CTE,
    behaviour_cte,
)
from clickwise.sources.tables import read_table

ENGAGEMENT_CTES = _ALL = f"WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, {HISTORY_CTE}, {BEHAVIOUR_CTE}"


def behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions with their history features (and ``last_viewed_date``)."""
    return behaviour_table(sessions(spark, data_dir), clean_log(spark, data_dir))


def impression_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each impression: the user's views and interests on the product, and recency.

    Only the per-(user, product) history is needed, so the per-user summary is
    never built; the join is a shuffle join on (user_id, product), with
    adaptive execution splitting a skewed user's partition.
    """
    pairs = bh.user_product_activity(bh.daily_rollup(clean_log(spark, data_dir)))
    imp = sessions(spark, data_dir).select("session_id", "user_id", "product", "date_time")
    joined = left_join(imp, pairs, bh.PAIR_KEYS)
    return bh.derive_engagement(joined).select(
        "session_id", "view_counts", "interested_counts", "interested_fraction", "days_since_last_viewed"
    )


IMPRESSION_ENGAGEMENT_SQL = f"""{_ALL}
SELECT session_id, view_counts, interested_counts, interested_fraction, days_since_last_viewed FROM beh"""


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with the fifteen history features of its user and product."""
    return behaviour(spark, data_dir).select("session_id", "is_train", *bh.BEHAVIOUR_COLUMNS)


BEHAVIOUR_FEATURES_SQL = f"""{_ALL}
SELECT session_id, is_train, view_counts, interested_counts, days_viewed, max_frequent_views,
       max_frequent_interests, number_of_products, tot_views, tot_interests, days_spent_online,
       interested_fraction, user_interest_fraction, views_per_day, days_since_last_viewed,
       viewed_before_flag, interested_flag
FROM beh"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen history features as they stood when each ad was shown.

    Only log rows strictly before the impression count, so a model trained on these
    features sees what live scoring will see. A user or pair that browsed only later is
    treated as new, and recency is never negative.
    """
    imp = sessions(spark, data_dir).select("session_id", "is_train", *bh.PAIR_KEYS, "date_time")
    known = history_before(imp, clean_browse_log(read_table(spark, data_dir, "browse_log")))
    return bh.derive_engagement(known).select("session_id", "is_train", *bh.BEHAVIOUR_COLUMNS)


POINT_IN_TIME_FEATURES_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, seen AS (
  SELECT i.session_id, l.product, CAST(l.date_time AS DATE) AS day,
         CAST(count(*) FILTER (WHERE l.action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE l.action = 'interest') AS BIGINT) AS interests, max(l.date_time) AS last_time
  FROM imp i JOIN clean_log l ON l.user_id = i.user_id AND l.date_time < i.date_time GROUP BY ALL
), pairs AS (
  SELECT session_id, product, CAST(sum(views) AS BIGINT) AS view_counts, CAST(sum(interests) AS BIGINT) AS interested_counts,
         count(*) AS days_viewed, max(last_time) AS last_viewed_date,
         max(views) AS max_frequent_views, max(interests) AS max_frequent_interests
  FROM seen GROUP BY ALL
), users AS (
  SELECT session_id, count(DISTINCT coalesce(product, '')) AS number_of_products, CAST(sum(views) AS BIGINT) AS tot_views,
         CAST(sum(interests) AS BIGINT) AS tot_interests, count(DISTINCT day) AS days_spent_online
  FROM seen GROUP BY ALL
), {behaviour_cte("session_id")}
SELECT session_id, is_train, {", ".join(bh.BEHAVIOUR_COLUMNS)} FROM beh"""


def browsing_after_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ad shown: its user's views and interests on the product until the next ad for it.

    Judges ads by what they lead to beyond the click. Most ads have nothing after them.
    """
    imp = sessions(spark, data_dir).select("session_id", *bh.PAIR_KEYS, "date_time")
    return browsing_after(imp, clean_browse_log(read_table(spark, data_dir, "browse_log")))


BROWSING_AFTER_AD_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, ranked AS (
  SELECT i.session_id, l.action, l.date_time,
         row_number() OVER (PARTITION BY l.user_id, l.product, l.date_time, l.action ORDER BY i.date_time DESC, i.session_id DESC) AS place
  FROM clean_log l JOIN imp i ON i.user_id IS NOT DISTINCT FROM l.user_id
    AND i.product IS NOT DISTINCT FROM l.product AND i.date_time < l.date_time
)
SELECT i.session_id, count(*) FILTER (WHERE r.action = 'view') AS views_after,
       count(*) FILTER (WHERE r.action = 'interest') AS interests_after, min(r.date_time) AS first_action_after
FROM imp i LEFT JOIN ranked r ON r.session_id = i.session_id AND r.place = 1 GROUP BY i.session_id"""


def user_product_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its pair's history columns, null without pair history."""
    pairs = bh.user_product_history(bh.daily_rollup(clean_log(spark, data_dir)))
    imp = sessions(spark, data_dir).select("session_id", "user_id", "product")
    return bh.attach_pair_history(imp, pairs).select("session_id", *bh.PAIR_FEATURES)


USER_PRODUCT_FEATURE_JOIN_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT i.session_id, p.view_counts, p.interested_counts, p.days_viewed, p.last_viewed_date,
       p.max_frequent_views, p.max_frequent_interests
FROM imp i LEFT JOIN pairs p ON p.user_id IS NOT DISTINCT FROM i.user_id AND p.product IS NOT DISTINCT FROM i.product"""


def user_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its user's browsing summary, null without log rows."""
    hist = history_tables(clean_log(spark, data_dir))
    imp = sessions(spark, data_dir).select("session_id", "user_id")
    return bh.attach_user_history(imp, hist.users).select("session_id", *bh.USER_FEATURES)


USER_FEATURE_JOIN_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT i.session_id, u.number_of_products, u.tot_views, u.tot_interests, u.days_spent_online
FROM imp i LEFT JOIN users u ON u.user_id IS NOT DISTINCT FROM i.user_id"""


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: interest share of views, user interest share, views per day."""
    return behaviour(spark, data_dir).select(
        "session_id", "interested_fraction", "user_interest_fraction", "views_per_day"
    )


ENGAGEMENT_RATIOS_SQL = f"""{_ALL}
SELECT session_id, interested_fraction, user_interest_fraction, views_per_day FROM beh"""


def engagement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: viewed the product before, and showed interest in it."""
    return impression_pair_features(spark, data_dir).select("session_id", "viewed_before_flag", "interested_flag")


ENGAGEMENT_FLAGS_SQL = f"""{_ALL}
SELECT session_id, viewed_before_flag, interested_flag FROM beh"""


def impression_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with the pair-level history features only (no user summary)."""
    pairs = bh.user_product_activity(bh.daily_rollup(clean_log(spark, data_dir)))
    imp = sessions(spark, data_dir).select("session_id", "is_train", "user_id", "product", "date_time", "is_click")
    return bh.derive_engagement(left_join(imp, pairs, bh.PAIR_KEYS))


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: last activity on the product and calendar days since it."""
    return impression_pair_features(spark, data_dir).select(
        "session_id", F.col("last_viewed_date").alias("last_activity"), "days_since_last_viewed"
    )


RECENCY_DAYS_SQL = f"""{_ALL}
SELECT session_id, last_viewed_date AS last_activity, days_since_last_viewed FROM beh"""


def negative_recency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: sessions whose features see browsing after the impression.

    ``later_history`` only needs the pair's latest action, already in the pair
    table, so no per-row comparison against the log is made.
    """
    feats = impression_pair_features(spark, data_dir)
    later = F.coalesce(F.col("last_viewed_date") > F.col("date_time"), F.lit(False))
    return feats.groupBy("is_train").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(later.cast("long")).alias("later_history"),
        F.sum((F.col("days_since_last_viewed") < 0).cast("long")).alias("negative_recency"),
    )


NEGATIVE_RECENCY_AUDIT_SQL = f"""{_ALL}
SELECT is_train, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE last_viewed_date > date_time) AS BIGINT) AS later_history,
       CAST(count(*) FILTER (WHERE days_since_last_viewed < 0) AS BIGINT) AS negative_recency
FROM beh GROUP BY is_train"""


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: sessions without user or pair history, or with unseen codes.

    Each coverage test is a left join of the sessions to a distinct key list
    (log users, log pairs, labelled users, campaigns, pages); the key lists of
    codes are tiny and are broadcast by adaptive execution at run time.
    """
    imp = sessions(spark, data_dir)
    log = clean_log(spark, data_dir)
    labelled = imp.filter("is_train")
    marks = {
        "no_history": (log.select("user_id").distinct(), ["user_id"]),
        "no_pair_history": (log.select("user_id", "product").distinct(), ["user_id", "product"]),
        "unseen_user": (labelled.select("user_id").distinct(), ["user_id"]),
        "unseen_campaign": (labelled.select("campaign_id").distinct(), ["campaign_id"]),
        "unseen_webpage": (labelled.select("webpage_id").distinct(), ["webpage_id"]),
    }
    out = imp.select("session_id", "is_train", "user_id", "product", "campaign_id", "webpage_id")
    for name, (keys, on) in marks.items():
        out = left_join(out, keys.withColumn(f"_{name}", F.lit(True)), on)
    counts = out.groupBy("is_train").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(F.col(f"_{n}").isNull().cast("long")).alias(n) for n in marks],
    )
    table = F.when(F.col("is_train"), F.lit("ad_impressions")).otherwise(F.lit("score_requests"))
    return counts.select(table.alias("table_name"), "sessions", *marks)


COVERAGE_REPORT_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE},
lu AS (SELECT DISTINCT user_id FROM clean_log),
lp AS (SELECT DISTINCT user_id, product FROM clean_log),
tu AS (SELECT DISTINCT user_id FROM imp WHERE is_train),
tc AS (SELECT DISTINCT campaign_id FROM imp WHERE is_train),
tw AS (SELECT DISTINCT webpage_id FROM imp WHERE is_train)
SELECT CASE WHEN is_train THEN 'ad_impressions' ELSE 'score_requests' END AS table_name,
  CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM lu)) AS BIGINT) AS no_history,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lp WHERE lp.user_id = imp.user_id
                                          AND lp.product IS NOT DISTINCT FROM imp.product)) AS BIGINT)
    AS no_pair_history,
  CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM tu)) AS BIGINT) AS unseen_user,
  CAST(count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM tc)) AS BIGINT) AS unseen_campaign,
  CAST(count(*) FILTER (WHERE webpage_id NOT IN (SELECT webpage_id FROM tw)) AS BIGINT) AS unseen_webpage
FROM imp GROUP BY is_train"""


def engagement_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of labelled sessions by prior view and prior interest."""
    feats = impression_pair_features(spark, data_dir).filter("is_train")
    return rate_by(feats, ["viewed_before_flag", "interested_flag"]).select(
        "viewed_before_flag", "interested_flag", "sessions", "clicks", "click_rate"
    )


ENGAGEMENT_CLICK_LIFT_SQL = f"""{_ALL}
SELECT viewed_before_flag, interested_flag, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       100.0 * sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM beh WHERE is_train GROUP BY 1, 2"""


def approx_recency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of recency for sessions with pair history, per table.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    sorted in one task; rank error is at most 1/accuracy of the group size.
    """
    feats = impression_pair_features(spark, data_dir).filter(F.col("days_viewed") > 0)
    qs = [0.25, 0.5, 0.75]
    agg = feats.groupBy("is_train").agg(F.percentile_approx("days_since_last_viewed", qs, accuracy).alias("v"))
    quantile = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1)
    return agg.select("is_train", F.posexplode("v").alias("i", "value")).select(
        "is_train", quantile.alias("q"), F.col("value").cast("int").alias("value")
    )
