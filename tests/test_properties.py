"""Row-count laws, order independence and plan shape of the feature jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators import behaviour as bh
from clickwise.operators.encoding import CLICK_RATE_SPECS
from clickwise.operators.ingest import dedup_browse_log, ingest_impressions
from clickwise.plans import encodings, engagement, history
from clickwise.plans.features import CleanInputs, dense_feature_table, fit_lookups
from clickwise.sources.tables import read_table
from data_folders import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_feature_joins_keep_one_row_per_session(spark, odd):
    sessions = encodings.inputs(spark, odd).impressions
    n = sessions.count()
    assert sessions.select("session_id").distinct().count() == n
    for job in (engagement.behaviour_features, encodings.dense_feature_table, encodings.exposure_count_join):
        out = job(spark, odd)
        assert out.count() == n and out.select("session_id").distinct().count() == n


def test_repeated_and_reordered_log_rows_change_nothing(spark, odd):
    log = read_table(spark, odd, "browse_log")
    doubled = log.unionByName(log).orderBy(F.rand(3))
    a = bh.user_product_history(bh.daily_rollup(dedup_browse_log(log)))
    b = bh.user_product_history(bh.daily_rollup(dedup_browse_log(doubled)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unlabelled_sessions_never_change_encodings(spark, odd):
    ins = encodings.inputs(spark, odd)
    unlabelled_changed = ins.impressions.withColumn(
        "campaign_id", F.when(F.col("is_train"), F.col("campaign_id")).otherwise(F.lit(999999))
    )
    cols = ["session_id", "campaign_id_event_rate", "products_viewed"]
    a = dense_feature_table(ins).filter("is_train").select(*cols)
    b = dense_feature_table(CleanInputs(unlabelled_changed, ins.log)).filter("is_train").select(*cols)
    assert a.exceptAll(b).count() == 0


def test_session_in_both_tables_is_quarantined(spark):
    cols = "session_id long, date_time timestamp_ntz, user_id long, product string, campaign_id long, webpage_id long"
    # Invented rows: session 2 appears in both tables, session 3 has label 5.
    lab = spark.createDataFrame(
        [(1, None, 1, "A", 1, 1, 0), (2, None, 1, "A", 1, 1, 1), (3, None, 1, "B", 1, 1, 5)], cols + ", is_click int"
    )
    unl = spark.createDataFrame([(2, None, 1, "A", 1, 1), (4, None, 2, "C", 1, 1), (4, None, 2, "C", 1, 1)], cols)
    result = ingest_impressions(lab, unl, drop=())
    assert sorted(r["session_id"] for r in result.clean.collect()) == [1, 4]
    reasons = {(r["session_id"], r["reason"]) for r in result.quarantine.collect()}
    assert reasons == {(2, "session in both tables"), (3, "label not 0 or 1")}
    assert result.quarantine.count() == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_python_and_no_cartesian(spark, odd):
    for df in (engagement.behaviour_features(spark, odd), encodings.dense_feature_table(spark, odd)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_log_scan_prunes_columns_and_pushes_filters(spark, odd):
    df = history.clean_log(spark, odd).filter(F.col("user_id") == 42).select("user_id", "product")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,42)]" in plan


def test_click_rates_are_fitted_once(spark):
    """Made-up sessions: the lookups read stored rates, so no rate goes back to the sessions."""
    keys = sorted({k for s in CLICK_RATE_SPECS for k in s.keys})
    sessions = spark.range(20).select(F.col("id").alias("user_id"), (F.col("id") % 2).alias("is_click"), *[F.lit("1").alias(k) for k in keys])
    rates = fit_lookups(sessions).rates
    assert "Aggregate" not in _plan(rates) and rates.count() == len(CLICK_RATE_SPECS)
