"""Jobs over the browsing log: cleaning, de-duplication and per-user summaries.

Every job takes ``(spark, data_dir)``, reads the tables of ``data_dir`` and
returns a DataFrame. ``*_SQL`` constants state the same result in DuckDB SQL
over the input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import behaviour as bh
from clickwise.operators.ingest import LOG_KEYS, clean_browse_log, dedup_browse_log
from clickwise.plans.features import history_tables
from clickwise.plans.sql_parts import CLEAN_LOG_CTE, HISTORY_CTE, clean_sql
from clickwise.session import run_dir
from clickwise.sources.sinks import write_table
from clickwise.sources.tables import read_table


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_browse_log(read_table(spark, data_dir, "browse_log"))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return bh.daily_rollup(clean_log(spark, data_dir))


def browse_log_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the log with its fixed schema, clean it, de-duplicate it and write it.

    The table is written partitioned by calendar day, so later jobs that need
    only some days prune the rest; the returned DataFrame reads it back.
    """
    out = output_dir or os.path.join(run_dir(spark, "browse_log_ingest"), "browse_log_clean")
    deduped = clean_log(spark, data_dir).withColumn("day", F.to_date("date_time"))
    write_table(deduped, out, partition_by=["day"])
    return spark.read.parquet(out).select(*LOG_KEYS)


BROWSE_LOG_INGEST_SQL = f"WITH {CLEAN_LOG_CTE} SELECT * FROM clean_log"


def action_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each de-duplicated log row marked as a view, an interest, or neither."""
    return bh.action_indicators(clean_log(spark, data_dir))


ACTION_INDICATORS_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT *, CAST(coalesce(action = 'view', FALSE) AS INTEGER) AS viewed,
          CAST(coalesce(action = 'interest', FALSE) AS INTEGER) AS interested
FROM clean_log"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, product and calendar day: views and interests."""
    return bh.daily_activity(daily(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, product, day, strftime(day, '%m-%d') AS month_day, frequent_views, frequent_interests
FROM daily"""


def user_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: views, interests, active days and last activity."""
    return bh.user_product_activity(daily(spark, data_dir))


USER_PRODUCT_ACTIVITY_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, product, view_counts, interested_counts, days_viewed, last_viewed_date FROM pairs"""


def peak_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: the largest views and interests on any one day."""
    return bh.peak_daily_activity(daily(spark, data_dir))


PEAK_DAILY_ACTIVITY_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, product, max_frequent_views, max_frequent_interests FROM pairs"""


def user_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: counts, active days, last activity and daily peaks."""
    return bh.user_product_history(daily(spark, data_dir))


USER_PRODUCT_HISTORY_SQL = f"WITH {CLEAN_LOG_CTE}, {HISTORY_CTE} SELECT * FROM pairs"


def user_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: product breadth, total views and interests, active days, interest share."""
    return history_tables(clean_log(spark, data_dir)).users


USER_HISTORY_SUMMARY_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT *, CASE WHEN tot_views = 0 THEN 0.0 ELSE CAST(tot_interests AS DOUBLE) / tot_views END
          AS user_interest_fraction
FROM users"""


def user_product_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct products acted on."""
    d = daily(spark, data_dir)
    return (
        d.select("user_id", "product")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("number_of_products"))
    )


USER_PRODUCT_BREADTH_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, number_of_products FROM users"""


def user_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: total views and interests across all products."""
    d = daily(spark, data_dir)
    return d.groupBy("user_id").agg(
        F.sum("frequent_views").alias("tot_views"), F.sum("frequent_interests").alias("tot_interests")
    )


USER_ACTION_TOTALS_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, tot_views, tot_interests FROM users"""


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct calendar days with any browsing."""
    return bh.user_active_days(daily(spark, data_dir))


USER_ACTIVE_DAYS_SQL = f"""WITH {CLEAN_LOG_CTE}, {HISTORY_CTE}
SELECT user_id, days_spent_online FROM users"""


def browsing_visits(spark: SparkSession, data_dir: str, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's browsing cut into visits, wherever more than ``pause`` passes between two actions.

    Per visit: its first and last time, its actions, views and interests, and how many products
    it touched, null counting as one. A user's actions without a time are one visit without times.
    Each day of a user is first cut on its own, so the log moves once and the most active user is
    spread over many tasks; then visits that run past midnight are put together.
    """
    time, user = F.col("date_time"), Window.partitionBy("user_id")
    so_far, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    begun = lambda time, previous, order: F.max(F.when(previous.isNull() | (time - previous > F.lit(pause)), time)).over(order.rowsBetween(*so_far))
    log = clean_browse_log(read_table(spark, data_dir, "browse_log")).withColumn("day", F.to_date("date_time"))
    log = log.repartition("user_id", "day").dropDuplicates([*LOG_KEYS, "day"])
    in_day = Window.partitionBy("user_id", "day").orderBy("date_time")
    log = log.withColumn("previous", F.lag("date_time").over(in_day)).withColumn("part", begun(time, F.col("previous"), in_day))
    count = lambda action: F.count_if(F.col("action") == action)
    parts = log.groupBy("user_id", "day", "part", "product").agg(
        F.max("date_time").alias("ended_at"), F.count("*").alias("actions"), count("view").alias("views"), count("interest").alias("interests")
    )
    parts = parts.drop("day").repartition("user_id").withColumn("previous", F.max("ended_at").over(user.orderBy("part").rowsBetween(*before)))
    visits = parts.withColumn("started_at", begun(F.col("part"), F.col("previous"), user.orderBy("part")))
    per_product = visits.groupBy("user_id", "started_at", "product").agg(
        F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in ("actions", "views", "interests")]
    )
    return per_product.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in ("actions", "views", "interests")], F.count("*").alias("products")
    )


BROWSING_VISITS_SQL = f"""WITH {CLEAN_LOG_CTE}, gaps AS (
  SELECT *, date_time - lag(date_time) OVER (PARTITION BY user_id, date_time IS NULL ORDER BY date_time) AS gap FROM clean_log
), visits AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id, date_time IS NULL ORDER BY date_time) AS visit FROM gaps)
SELECT user_id, min(date_time) AS started_at, max(date_time) AS ended_at, count(*) AS actions,
  count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'interest') AS interests,
  count(DISTINCT product) + max(CAST(product IS NULL AS BIGINT)) AS products
FROM visits GROUP BY user_id, date_time IS NULL, visit"""


def browse_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned action value: rows as delivered, distinct rows and users.

    Delivered rows are counted per distinct cleaned row first, so one
    aggregation over the raw log feeds both counts.
    """
    cleaned = clean_browse_log(read_table(spark, data_dir, "browse_log"))
    per_row = cleaned.groupBy(*LOG_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    counted_as = (
        F.when(F.col("action") == bh.VIEW_ACTION, F.lit("view"))
        .when(F.col("action") == bh.INTEREST_ACTION, F.lit("interest"))
        .otherwise(F.lit("neither"))
    )
    return (
        per_row.groupBy("action")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("action", counted_as.alias("counted_as"), "raw_rows", "distinct_rows", "users")
    )


BROWSE_LOG_QUALITY_SQL = f"""WITH raw AS (
  SELECT date_time, user_id, {clean_sql('product')} AS product, {clean_sql('action')} AS action FROM browse_log
)
SELECT action,
       CASE WHEN action = 'view' THEN 'view' WHEN action = 'interest' THEN 'interest' ELSE 'neither' END
         AS counted_as,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT (date_time, user_id, product, action)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM raw GROUP BY action"""


def log_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` de-duplicated log rows in a repeatable order, ranked.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own n best
    rows and only those reach the final step.
    """
    order = [F.col(c).asc_nulls_first() for c in LOG_KEYS]
    top = clean_log(spark, data_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *LOG_KEYS)


LOG_PREVIEW_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY date_time, user_id, product, action NULLS FIRST) AS INTEGER) AS rank,
       date_time, user_id, product, action
FROM clean_log ORDER BY date_time, user_id, product, action NULLS FIRST LIMIT 6"""


def top_browsing_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most de-duplicated log rows, and their share.

    Per-user counts come from the daily rollup (one row per user, product and
    day), so no step reads a user's raw rows in one task.
    """
    d = daily(spark, data_dir)
    per_user = d.groupBy("user_id").agg(
        F.sum("day_rows").alias("rows"),
        F.count_distinct("product").alias("products"),
        F.sum("frequent_views").alias("views"),
    )
    total = d.agg(F.sum("day_rows")).scalar()
    order = [F.col("rows").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "rows",
        (F.col("rows") / total).alias("share"),
        "products",
        "views",
    )


TOP_BROWSING_USERS_SQL = f"""WITH {CLEAN_LOG_CTE}, per_user AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT product) AS BIGINT) AS products,
         CAST(sum(CASE WHEN action = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS views
  FROM clean_log GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM clean_log) AS share, products, views
FROM per_user ORDER BY rows DESC, user_id LIMIT 10"""


def approx_daily_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per product and day (HyperLogLog++ sketches)."""
    log = clean_log(spark, data_dir)
    return log.groupBy("product", F.to_date("date_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate")
    )
