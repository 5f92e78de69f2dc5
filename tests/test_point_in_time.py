"""Browsing before and after an impression."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise.operators.point_in_time import browsing_after, history_before
from clickwise.plans import engagement
from clickwise.plans.history import clean_log
from clickwise.plans.impressions import sessions
from data_folders import data_root
from oracle import assert_matches

LOG = "date_time timestamp_ntz, user_id long, product string, action string"


def test_history_stops_at_the_impression(spark):
    """A made-up log: the row of the same minute, later rows and other products' rows stay out."""
    log = spark.sql(
        """SELECT CAST(t AS TIMESTAMP_NTZ) AS date_time, 1L AS user_id, p AS product, a AS action FROM VALUES
        ('2026-03-01 23:00', 'A', 'view'), ('2026-03-02 08:00', 'A', 'view'), ('2026-03-02 09:00', 'A', 'view'),
        ('2026-03-02 10:00', 'A', 'interest'), ('2026-03-02 11:00', 'B', 'view'), ('2026-03-03 00:00', 'A', 'view') AS v(t, p, a)"""
    )
    imp = spark.sql(
        """SELECT i AS session_id, u AS user_id, 'A' AS product, CAST(t AS TIMESTAMP_NTZ) AS date_time FROM VALUES
        (1, 1L, '2026-03-01 23:00'), (2, 1L, '2026-03-02 09:00'), (3, 1L, '2026-03-02 10:01'), (4, 1L, '2026-03-03 00:00'),
        (5, 1L, '2026-03-09 00:00'), (6, 2L, '2026-03-09 00:00') AS v(i, u, t)"""
    )
    got = history_before(imp, log).orderBy("session_id")
    pair = [tuple(r) for r in got.select("view_counts", "interested_counts", "days_viewed", "max_frequent_views").collect()]
    assert pair == [(0, 0, 0, 0), (2, 0, 2, 1), (3, 1, 2, 2), (3, 1, 2, 2), (4, 1, 3, 2), (0, 0, 0, 0)]
    user = [tuple(r) for r in got.select("number_of_products", "tot_views", "days_spent_online").collect()]
    assert user == [(None, None, 0), (1, 2, 2), (1, 3, 2), (2, 4, 2), (2, 5, 3), (None, None, 0)]
    last = [str(r[0]) for r in got.select("last_viewed_date").collect()]
    assert last == ["None", "2026-03-02 08:00:00", "2026-03-02 10:00:00", "2026-03-02 10:00:00", "2026-03-03 00:00:00", "None"]


def test_later_rows_change_nothing(spark):
    """Only what came before an impression counts; once all rows lie before it, its row is that of the whole log."""
    folder = os.path.join(data_root(), "odd")
    log = clean_log(spark, folder)
    imp = sessions(spark, folder).select("session_id", "user_id", "product", "date_time")
    columns = ["session_id", "view_counts", "number_of_products", "days_spent_online", "max_frequent_interests"]
    early = imp.filter("date_time < '2026-03-02'")
    cut = history_before(early, log.filter("date_time < '2026-03-02'")).select(*columns)
    assert sorted(cut.collect()) == sorted(history_before(early, log).select(*columns).collect())
    late = imp.withColumn("date_time", F.lit("2027-01-01").cast("timestamp_ntz"))
    whole = engagement.behaviour_features(spark, folder).select(*columns)
    assert history_before(late, log).select(*columns).fillna(0).exceptAll(whole.fillna(0)).count() == 0


def test_empty_log(spark):
    folder = os.path.join(data_root(), "odd")
    imp = sessions(spark, folder).select("session_id", "user_id", "product", "date_time").limit(5)
    got = history_before(imp, spark.createDataFrame([], LOG)).collect()
    assert len(got) == 5 and {(r.view_counts, r.tot_views, r.last_viewed_date) for r in got} == {(0, None, None)}


def test_matches_sql_at_small_scale(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert_matches(engagement.point_in_time_features(spark, folder), engagement.POINT_IN_TIME_FEATURES_SQL, folder)


def test_browsing_follows_the_latest_ad(spark):
    """Made-up rows: two ads at one time, a row of the same minute as an ad, another product, a null action."""
    imp = spark.sql(
        """SELECT i AS session_id, 1L AS user_id, p AS product, CAST(t AS TIMESTAMP_NTZ) AS date_time FROM VALUES
        (1, 'A', '2026-03-01 10:00'), (2, 'A', '2026-03-01 10:00'), (3, 'A', '2026-03-02 10:00'), (4, 'B', '2026-03-01 09:00') AS v(i, p, t)"""
    )
    log = spark.sql(
        """SELECT CAST(t AS TIMESTAMP_NTZ) AS date_time, 1L AS user_id, 'A' AS product, a AS action FROM VALUES
        ('2026-03-01 10:00', 'view'), ('2026-03-01 10:01', CAST(NULL AS STRING)), ('2026-03-01 12:00', 'view'), ('2026-03-02 10:00', 'interest'),
        ('2026-03-02 10:05', 'view'), ('2026-03-02 10:05', 'interest') AS v(t, a)"""
    )
    rows = [tuple(map(str, r)) for r in browsing_after(imp, log).orderBy("session_id").collect()]
    assert rows == [("1", "0", "0", "None"), ("2", "1", "1", "2026-03-01 10:01:00"), ("3", "1", "1", "2026-03-02 10:05:00"), ("4", "0", "0", "None")]
    assert browsing_after(imp, log.limit(0)).agg(F.sum("views_after")).first()[0] == 0


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _made_up(spark):
    imp = spark.sql("SELECT id AS session_id, id % 3 AS user_id, 'A' AS product, CAST('2026-03-01 10:00' AS TIMESTAMP_NTZ) AS date_time FROM range(9)")
    return imp, imp.select("date_time", "user_id", "product", F.lit("view").alias("action"))


def test_history_moves_the_log_twice_at_most(spark):
    """Once by user and day; then only one row per user, product and day."""
    df = history_before(*_made_up(spark))
    assert _shuffles(df) == 2 and df.count() == 9


def test_browsing_after_stores_no_copy_of_the_log(spark):
    """Each day of a user is worked on as it arrives."""
    df = browsing_after(*_made_up(spark))
    assert "Scan parquet" not in df._jdf.queryExecution().executedPlan().toString() and df.count() == 9
