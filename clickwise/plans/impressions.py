"""Jobs over the impression tables: ingest, imputation, holdout and profiles.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.cleaning import clean_text
from clickwise.functions.timeparts import hour_of_day, minute_of_hour
from clickwise.operators.imputation import impute_constants as impute_constant_values
from clickwise.operators.imputation import impute_mode as impute_mode_values
from clickwise.operators.imputation import missing_flags as add_missing_flags
from clickwise.operators.ingest import (
    CLEAN_IMPRESSION_COLUMNS,
    clean_impressions,
    clean_labelled,
    ingest_impressions,
    stack_impressions,
)
from clickwise.operators.metrics import class_balance as split_class_balance
from clickwise.operators.metrics import rate_by
from clickwise.operators.running import prior_totals
from clickwise.operators.splits import DEFAULT_CUTOFF
from clickwise.operators.splits import temporal_holdout as add_holdout
from clickwise.plans.sql_parts import CLEAN_IMPRESSIONS_CTE, CLEAN_LABELLED_CTE, IMPUTED_COLS, clean_sql
from clickwise.session import run_dir
from clickwise.sources.sinks import write_table
from clickwise.sources.tables import TABLE_SCHEMAS, read_table


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, one-row-per-session impressions of both tables."""
    return clean_impressions(read_table(spark, data_dir, "ad_impressions"), read_table(spark, data_dir, "score_requests"))


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, one-row-per-session labelled impressions."""
    return clean_labelled(read_table(spark, data_dir, "ad_impressions"))


def impression_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and validate both impression tables and write one clean table.

    Writes ``impressions_clean`` and ``impressions_quarantine`` (rows with a
    reason) under ``output_dir`` and returns the clean table read back.
    """
    out = output_dir or run_dir(spark, "impression_ingest")
    result = ingest_impressions(read_table(spark, data_dir, "ad_impressions"), read_table(spark, data_dir, "score_requests"))
    clean_path = os.path.join(out, "impressions_clean")
    write_table(result.clean, clean_path)
    write_table(result.quarantine, os.path.join(out, "impressions_quarantine"))
    return spark.read.parquet(clean_path).select(*CLEAN_IMPRESSION_COLUMNS)


IMPRESSION_INGEST_SQL = f"WITH {CLEAN_IMPRESSIONS_CTE} SELECT * FROM imp"


def train_test_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables stacked by name, rows as delivered, with ``is_train``."""
    return stack_impressions(read_table(spark, data_dir, "ad_impressions"), read_table(spark, data_dir, "score_requests"))


TRAIN_TEST_UNION_SQL = """SELECT *, TRUE AS is_train FROM ad_impressions
UNION ALL
SELECT *, CAST(NULL AS INTEGER) AS is_click, FALSE AS is_train FROM score_requests"""


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: which demographic columns are missing before imputation."""
    flagged = add_missing_flags(sessions(spark, data_dir))
    return flagged.select("session_id", *[c for c in flagged.columns if c.endswith("_miss_flag")])


MISSING_FLAGS_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}
SELECT session_id,
  CAST(user_group_id IS NULL AS INTEGER) AS user_group_id_miss_flag,
  CAST(gender IS NULL AS INTEGER) AS gender_miss_flag,
  CAST(age_level IS NULL AS INTEGER) AS age_level_miss_flag,
  CAST(user_depth IS NULL AS INTEGER) AS user_depth_miss_flag,
  CAST(city_development_index IS NULL AS INTEGER) AS city_development_index_miss_flag
FROM imp"""


def impute_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: demographics with fixed replacements for missing values."""
    return impute_constant_values(sessions(spark, data_dir)).select(
        "session_id", "user_group_id", "gender", "age_level", "user_depth", "city_development_index", "product_category_1"
    )


IMPUTE_CONSTANTS_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}
SELECT session_id, {IMPUTED_COLS}, product_category_1 FROM imp"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: four numeric demographics with each column's mode for gaps."""
    return impute_mode_values(sessions(spark, data_dir)).select(
        "session_id", "user_group_id", "age_level", "user_depth", "city_development_index"
    )


def _mode_sql(c: str) -> str:
    return (
        f"(SELECT {c} FROM imp WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)"
    )


IMPUTE_MODE_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}
SELECT session_id,
  coalesce(user_group_id, {_mode_sql('user_group_id')}) AS user_group_id,
  coalesce(age_level, {_mode_sql('age_level')}) AS age_level,
  coalesce(user_depth, {_mode_sql('user_depth')}) AS user_depth,
  coalesce(city_development_index, {_mode_sql('city_development_index')}) AS city_development_index
FROM imp"""


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: hour of day and minute, read without time-zone conversion."""
    return sessions(spark, data_dir).select(
        "session_id", hour_of_day("date_time").alias("hour_of_day"), minute_of_hour("date_time").alias("minute")
    )


TIME_OF_DAY_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}
SELECT session_id, CAST(hour(date_time) AS INTEGER) AS hour_of_day, CAST(minute(date_time) AS INTEGER) AS minute
FROM imp"""


def temporal_holdout(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per labelled session: day of month and 'fit' or 'validation' by the cutoff."""
    return add_holdout(labelled_sessions(spark, data_dir), cutoff=cutoff).select("session_id", "day", "split", "is_click")


TEMPORAL_HOLDOUT_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT session_id, CAST(day(date_time) AS INTEGER) AS day,
       CASE WHEN date_time < TIMESTAMP '2026-03-06 00:00:00' THEN 'fit' ELSE 'validation' END AS split,
       is_click
FROM lab"""


def class_balance(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Share of each label value on each side of the time split."""
    return split_class_balance(add_holdout(labelled_sessions(spark, data_dir), cutoff=cutoff), "split", "is_click")


CLASS_BALANCE_SQL = f"""WITH {CLEAN_LABELLED_CTE}, s AS (
  SELECT CASE WHEN date_time < TIMESTAMP '2026-03-06 00:00:00' THEN 'fit' ELSE 'validation' END AS split, is_click
  FROM lab
)
SELECT split, is_click, CAST(count(*) AS BIGINT) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s GROUP BY split, is_click"""


def _null_shares(df: DataFrame, name: str) -> DataFrame:
    cols = df.columns
    nulls = {
        c: F.sum((clean_text(c) if t == "string" else F.col(c)).isNull().cast("long")) for c, t in df.dtypes
    }
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *[v.alias(c) for c, v in nulls.items()])
    long = wide.unpivot(["rows"], cols, "column_name", "null_rows")
    return long.select(
        F.lit(name).alias("table_name"),
        "column_name",
        "rows",
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("null_rows") / F.col("rows")).alias("null_share"),
    )


def column_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression table and column: rows as delivered and the share missing."""
    parts = [_null_shares(read_table(spark, data_dir, t), t) for t in ("ad_impressions", "score_requests")]
    return parts[0].unionByName(parts[1])


def _null_share_sql(table: str) -> str:
    schema = TABLE_SCHEMAS[table]
    parts = []
    for f in schema.fields:
        expr = clean_sql(f.name) if f.dataType.simpleString() == "string" else f.name
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({expr}) AS BIGINT) AS null_rows, "
            f"(count(*) - count({expr})) / count(*) AS null_share FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_SHARES_SQL = _null_share_sql("ad_impressions") + "\nUNION ALL\n" + _null_share_sql("score_requests")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as delivered and column count of each input table."""
    parts = []
    for name in TABLE_SCHEMAS:
        df = read_table(spark, data_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({len(s.fields)} AS INTEGER) AS column_count "
    f"FROM {n}"
    for n, s in TABLE_SCHEMAS.items()
)


def _session_profile(df: DataFrame) -> DataFrame:
    return df.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*df.columns)).alias("variants")
    )


def repeated_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression table: rows, sessions, repeated, conflicting and shared sessions."""
    profiles = {t: _session_profile(read_table(spark, data_dir, t)) for t in ("ad_impressions", "score_requests")}
    shared = (
        profiles["ad_impressions"].select("session_id")
        .join(profiles["score_requests"].select("session_id"), "session_id", "inner")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    parts = [
        p.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum((F.col("n") > 1).cast("long")).alias("repeated"),
            F.sum((F.col("variants") > 1).cast("long")).alias("conflicting"),
        ).select(
            F.lit(t).alias("table_name"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "sessions", "repeated", "conflicting")],
            shared.cast("long").alias("shared"),
        )
        for t, p in profiles.items()
    ]
    return parts[0].unionByName(parts[1])


def _repeat_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated,
  CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT session_id FROM ad_impressions)
     JOIN (SELECT DISTINCT session_id FROM score_requests) USING (session_id)) AS shared
FROM (SELECT session_id, count(*) AS n, count(DISTINCT t) AS variants FROM {table} t GROUP BY session_id)"""


REPEATED_SESSION_REPORT_SQL = _repeat_sql("ad_impressions") + "\nUNION ALL\n" + _repeat_sql("score_requests")


def submission_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the template lists each session to score exactly once, and nothing else."""
    template = read_table(spark, data_dir, "submission_template").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    requests = read_table(spark, data_dir, "score_requests").select("session_id").distinct()
    j = template.join(requests.withColumn("requested", F.lit(True)), "session_id", "full_outer")
    in_t = F.col("n").isNotNull()
    in_r = F.col("requested").isNotNull()
    out = j.agg(
        F.sum("n").alias("template_rows"),
        F.count("n").alias("template_ids"),
        F.count("requested").alias("request_sessions"),
        F.sum((in_r & ~in_t).cast("long")).alias("missing"),
        F.sum((in_t & ~in_r).cast("long")).alias("extra"),
        F.sum((F.col("n") > 1).cast("long")).alias("repeated"),
    )
    return out.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in out.columns])


SUBMISSION_COVERAGE_CHECK_SQL = """WITH t AS (SELECT session_id, count(*) AS n FROM submission_template GROUP BY session_id),
r AS (SELECT DISTINCT session_id FROM score_requests)
SELECT CAST((SELECT count(*) FROM submission_template) AS BIGINT) AS template_rows,
       CAST((SELECT count(*) FROM t) AS BIGINT) AS template_ids,
       CAST((SELECT count(*) FROM r) AS BIGINT) AS request_sessions,
       CAST((SELECT count(*) FROM r ANTI JOIN t USING (session_id)) AS BIGINT) AS missing,
       CAST((SELECT count(*) FROM t ANTI JOIN r USING (session_id)) AS BIGINT) AS extra,
       CAST((SELECT count(*) FROM t WHERE n > 1) AS BIGINT) AS repeated"""


def hourly_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of labelled sessions by hour of day."""
    lab = labelled_sessions(spark, data_dir).withColumn("hour_of_day", hour_of_day("date_time"))
    return rate_by(lab, ["hour_of_day"]).select("hour_of_day", "sessions", "clicks", "click_rate")


HOURLY_CLICK_RATES_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT CAST(hour(date_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       100.0 * sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM lab GROUP BY 1"""


def campaign_daily_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of labelled sessions per campaign and calendar day."""
    lab = labelled_sessions(spark, data_dir).withColumn("day", F.to_date("date_time"))
    out = rate_by(lab, ["campaign_id", "day"], extra={"users": F.count_distinct("user_id")})
    return out.select("campaign_id", "day", "sessions", "clicks", "click_rate", "users")


CAMPAIGN_DAILY_CLICK_RATES_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT campaign_id, CAST(date_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       100.0 * sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) / count(*) AS click_rate,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM lab GROUP BY 1, 2"""


def approx_campaign_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per campaign: exact sessions and approximate distinct users (HyperLogLog++)."""
    return sessions(spark, data_dir).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")
    )


def campaign_hour_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of labelled sessions per campaign and hour of day.

    Shows whether a campaign's pull depends on the time of day, beyond the
    campaign's overall rate and the hour's overall rate.
    """
    lab = labelled_sessions(spark, data_dir).withColumn("hour_of_day", hour_of_day("date_time"))
    return rate_by(lab, ["campaign_id", "hour_of_day"]).select(
        "campaign_id", "hour_of_day", "sessions", "clicks", "click_rate"
    )


CAMPAIGN_HOUR_CLICK_RATES_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT campaign_id, CAST(hour(date_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       100.0 * sum(CASE WHEN is_click = 1 THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM lab GROUP BY 1, 2"""


def user_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: the user's labelled sessions and clicks at strictly earlier times.

    Covers labelled and to-be-scored sessions alike. Only labelled sessions
    count as history, and only those before the session's own time, so the
    rate never sees the session's own label or any later one: a click-rate
    feature that is free of leakage by event time. ``prior_click_rate`` is in
    percent and null without earlier labelled sessions.
    """
    imp = sessions(spark, data_dir)
    events = imp.select(
        "user_id",
        "date_time",
        F.col("is_train").cast("long").alias("prior_sessions"),
        F.when(F.col("is_train"), F.col("is_click")).otherwise(0).cast("long").alias("prior_clicks"),
    )
    totals = prior_totals(
        events, ["user_id"], "date_time", {"prior_sessions": F.col("prior_sessions"), "prior_clicks": F.col("prior_clicks")}
    )
    joined = imp.select("session_id", "user_id", "date_time", "is_train", "is_click").join(
        totals, ["user_id", "date_time"], "left"
    )
    rate = F.when(F.col("prior_sessions") > 0, F.lit(100.0) * F.col("prior_clicks") / F.col("prior_sessions"))
    return joined.select(
        "session_id",
        "user_id",
        "date_time",
        "is_train",
        "is_click",
        F.coalesce("prior_sessions", F.lit(0)).alias("prior_sessions"),
        F.coalesce("prior_clicks", F.lit(0)).alias("prior_clicks"),
        rate.alias("prior_click_rate"),
    )


USER_CLICK_HISTORY_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, per_time AS (
  SELECT user_id, date_time,
         sum(CASE WHEN is_train THEN 1 ELSE 0 END) AS n,
         sum(CASE WHEN is_train THEN is_click ELSE 0 END) AS c
  FROM imp WHERE date_time IS NOT NULL GROUP BY 1, 2
), prior AS (
  SELECT user_id, date_time,
         CAST(coalesce(sum(n) OVER w, 0) AS BIGINT) AS prior_sessions,
         CAST(coalesce(sum(c) OVER w, 0) AS BIGINT) AS prior_clicks
  FROM per_time
  WINDOW w AS (PARTITION BY user_id ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT i.session_id, i.user_id, i.date_time, i.is_train, i.is_click,
       coalesce(p.prior_sessions, 0) AS prior_sessions, coalesce(p.prior_clicks, 0) AS prior_clicks,
       CASE WHEN p.prior_sessions > 0 THEN 100.0 * p.prior_clicks / p.prior_sessions END AS prior_click_rate
FROM imp i LEFT JOIN prior p ON p.user_id = i.user_id AND p.date_time = i.date_time"""
