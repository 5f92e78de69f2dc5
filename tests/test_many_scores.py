"""Exact AUC over many distinct scores, and results that no session setting may move."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.operators.metrics import exact_auc
from clickwise.plans.engagement import impression_engagement
from clickwise.plans.encodings import leak_free_click_rates
from clickwise.plans.impressions import temporal_holdout


def _auc(rows):
    """Rank-sum AUC of one group in pandas, ties at their mean rank."""
    ranks, positive = rows["score"].rank(), rows["y"] == 1
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_auc_of_many_distinct_scores(spark, groups):
    # Scores are a made-up mix of a hash and the label, so that the AUC is not one half.
    noise = F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e9
    df = spark.range(300_000).select((F.col("id") % 3).alias("g"), F.when(F.pmod(F.hash("id"), F.lit(5)) == 0, 1).otherwise(0).alias("y"), noise.alias("s"))
    df = df.select("g", "y", (F.col("s") + 0.1 * F.col("y")).alias("score"))
    got = {tuple(r[g] for g in groups): r["auc"] for r in exact_auc(df, "y", "score", groups).collect()}
    rows = df.toPandas()
    want = {(k,): _auc(part) for k, part in rows.groupby("g")} if groups else {(): _auc(rows)}
    assert got == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("job", [temporal_holdout, leak_free_click_rates])
def test_session_time_zone_changes_nothing(spark, sf0001, job):
    before, seen = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(sorted(map(str, job(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]


def test_scan_reads_only_used_columns(spark, sf0001):
    plan = impression_engagement(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    reads = [line for line in plan.splitlines() if "ad_impressions" in line]
    assert reads and not any("webpage_id" in line or "city_development_index" in line for line in reads)
