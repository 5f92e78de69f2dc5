"""Checks on the features before impressions are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators.metrics import distribution_distance
from clickwise.plans.encodings import DENSE_FEATURE_TABLE_SQL, dense_feature_table
from clickwise.plans.features import DENSE_FEATURES, SENTINEL


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far impressions to be scored differ from the labelled ones.

    ``distance`` runs from 0 (equal distributions) to 1; a large one warns that the models
    will meet values they were not fitted on. ``labelled_gaps`` and ``request_gaps`` are the
    shares of sessions without a value.
    """
    dense = dense_feature_table(spark, data_dir)
    drift = distribution_distance(dense, "is_train", DENSE_FEATURES, SENTINEL)
    return drift.withColumnsRenamed({"first_gaps": "labelled_gaps", "other_gaps": "request_gaps"})


FEATURE_DRIFT_SQL = f"""WITH dense AS ({DENSE_FEATURE_TABLE_SQL}), long AS (
  UNPIVOT (SELECT is_train, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DENSE_FEATURES)} FROM dense)
  ON {", ".join(DENSE_FEATURES)} INTO NAME feature_name VALUE value
), counts AS (
  SELECT feature_name, value, count(*) FILTER (WHERE is_train) AS n, count(*) FILTER (WHERE NOT is_train) AS m FROM long GROUP BY ALL
), shares AS (
  SELECT feature_name, value, n, m, sum(n) OVER upto / nullif(sum(n) OVER whole, 0) AS p, sum(m) OVER upto / nullif(sum(m) OVER whole, 0) AS q
  FROM counts WINDOW whole AS (PARTITION BY feature_name), upto AS (PARTITION BY feature_name ORDER BY value)
)
SELECT feature_name, max(abs(p - q)) AS distance,
       coalesce(sum(n) FILTER (WHERE value = {SENTINEL}), 0) / nullif(sum(n), 0) AS labelled_gaps,
       coalesce(sum(m) FILTER (WHERE value = {SENTINEL}), 0) / nullif(sum(m), 0) AS request_gaps
FROM shares GROUP BY feature_name"""
