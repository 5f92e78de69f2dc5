"""Browsing-history aggregates and their attachment to impressions.

Everything is derived from one daily rollup of the de-duplicated log: one row
per (user, product, calendar day) with that day's views, interests and latest
action time. The rollup is a partial-then-final aggregation, so a crawler-like
user or a hot product costs one partial row per task in the shuffle, and the
pair-level and user-level tables below only ever read the (much smaller)
rollup, never the raw log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.cleaning import exact_indicator, guarded_ratio
from clickwise.functions.timeparts import calendar_day, month_day_label, recency_days
from clickwise.operators.joins import left_join

# Action values counted as a view and as an interest (exact text, case kept).
VIEW_ACTION = "view"
INTEREST_ACTION = "interest"

PAIR_KEYS = ["user_id", "product"]


def action_indicators(log: DataFrame, action: str = "action") -> DataFrame:
    """Add ``viewed`` and ``interested`` 0/1 columns; other actions and null give 0."""
    return log.withColumns(
        {
            "viewed": exact_indicator(action, VIEW_ACTION),
            "interested": exact_indicator(action, INTEREST_ACTION),
        }
    )


def daily_rollup(log: DataFrame) -> DataFrame:
    """Per (user_id, product, day): views, interests, latest action time and rows.

    ``log`` is the cleaned, de-duplicated log. A day exists when the pair has any
    row that day, whatever the action.
    """
    marked = action_indicators(log).withColumn("day", calendar_day("date_time"))
    return marked.groupBy("user_id", "product", "day").agg(
        F.sum("viewed").cast("long").alias("frequent_views"),
        F.sum("interested").cast("long").alias("frequent_interests"),
        F.max("date_time").alias("last_time"),
        F.count(F.lit(1)).alias("day_rows"),
    )


def daily_activity(daily: DataFrame) -> DataFrame:
    """The daily rollup with its ``MM-dd`` label."""
    return daily.select(
        "user_id",
        "product",
        "day",
        month_day_label("day").alias("month_day"),
        "frequent_views",
        "frequent_interests",
    )


def user_product_history(daily: DataFrame) -> DataFrame:
    """Per (user_id, product): counts, active days, last activity and daily peaks."""
    return daily.groupBy(*PAIR_KEYS).agg(
        F.sum("frequent_views").alias("view_counts"),
        F.sum("frequent_interests").alias("interested_counts"),
        F.count(F.lit(1)).alias("days_viewed"),
        F.max("last_time").alias("last_viewed_date"),
        F.max("frequent_views").alias("max_frequent_views"),
        F.max("frequent_interests").alias("max_frequent_interests"),
    )


def user_product_activity(daily: DataFrame) -> DataFrame:
    return user_product_history(daily).select(
        *PAIR_KEYS, "view_counts", "interested_counts", "days_viewed", "last_viewed_date"
    )


def peak_daily_activity(daily: DataFrame) -> DataFrame:
    return user_product_history(daily).select(*PAIR_KEYS, "max_frequent_views", "max_frequent_interests")


def user_active_days(daily: DataFrame) -> DataFrame:
    """Per user: distinct calendar days with any action on any product."""
    return (
        daily.select("user_id", "day")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("days_spent_online"))
    )


def user_history_summary(pairs: DataFrame, daily: DataFrame) -> DataFrame:
    """Per user: product breadth, total views and interests, active days, interest share.

    ``pairs`` is :func:`user_product_history`. Both inputs end hash-partitioned
    by ``user_id``, so the join below adds no shuffle of its own.
    """
    per_user = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("number_of_products"),
        F.sum("view_counts").alias("tot_views"),
        F.sum("interested_counts").alias("tot_interests"),
    )
    summary = per_user.join(user_active_days(daily), "user_id", "inner")
    return summary.select(
        "user_id",
        "number_of_products",
        "tot_views",
        "tot_interests",
        "days_spent_online",
        guarded_ratio("tot_interests", "tot_views").alias("user_interest_fraction"),
    )


PAIR_FEATURES = [
    "view_counts",
    "interested_counts",
    "days_viewed",
    "last_viewed_date",
    "max_frequent_views",
    "max_frequent_interests",
]
USER_FEATURES = ["number_of_products", "tot_views", "tot_interests", "days_spent_online"]
ZERO_FILLED = [
    "view_counts",
    "interested_counts",
    "days_viewed",
    "max_frequent_views",
    "max_frequent_interests",
    "days_spent_online",
]

BEHAVIOUR_COLUMNS = [
    "view_counts",
    "interested_counts",
    "days_viewed",
    "max_frequent_views",
    "max_frequent_interests",
    "number_of_products",
    "tot_views",
    "tot_interests",
    "days_spent_online",
    "interested_fraction",
    "user_interest_fraction",
    "views_per_day",
    "days_since_last_viewed",
    "viewed_before_flag",
    "interested_flag",
]


def attach_pair_history(impressions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left-join per-(user, product) history; pairs without log rows get nulls."""
    return left_join(impressions, pairs.select(*PAIR_KEYS, *PAIR_FEATURES), PAIR_KEYS)


def attach_user_history(impressions: DataFrame, users: DataFrame, columns=USER_FEATURES) -> DataFrame:
    """Left-join per-user history; users without log rows get nulls."""
    return left_join(impressions, users.select("user_id", *columns), ["user_id"])


def derive_engagement(df: DataFrame, ts: str = "date_time") -> DataFrame:
    """Zero-fill, fall back, and derive ratios, recency and flags, in that order.

    Columns of the per-user summary are optional. The six zero-filled columns
    become 0 without history; the user totals stay
    null, so ``user_interest_fraction`` is null for users without log rows. The
    last activity falls back to the impression time, giving a recency of 0.
    """
    filled = df.fillna(0, subset=[c for c in ZERO_FILLED if c in df.columns])
    filled = filled.withColumn("last_viewed_date", F.coalesce("last_viewed_date", ts))
    derived = {
        "interested_fraction": guarded_ratio("interested_counts", "view_counts"),
        "views_per_day": guarded_ratio("view_counts", "days_viewed"),
        "days_since_last_viewed": recency_days(ts, "last_viewed_date"),
        "viewed_before_flag": (F.col("view_counts") != 0).cast("int"),
        "interested_flag": (F.col("interested_counts") > 0).cast("int"),
    }
    if "tot_views" in df.columns:
        derived["user_interest_fraction"] = guarded_ratio("tot_interests", "tot_views")
    return filled.withColumns(derived)


def behaviour_features(impressions: DataFrame, pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Every impression with its fifteen history features (and ``last_viewed_date``)."""
    joined = attach_user_history(attach_pair_history(impressions, pairs), users)
    return derive_engagement(joined)
