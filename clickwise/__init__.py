"""clickwise: click-propensity features, models and reports on Apache Spark.

The library turns ad impressions and a browsing log into one feature row per
impression, fits boosted trees and a logistic model with Spark ML, measures
them by exact AUC and blends them into one click probability per session.

Subpackages:

* ``sources``   - fixed-schema readers for Parquet and CSV inputs, and sinks.
* ``functions`` - column expressions (null tokens, clock parts, guarded ratios).
* ``operators`` - DataFrame-to-DataFrame steps (ingest, history aggregates,
  imputation, click-rate and one-hot encodings, models, metrics, profiles).
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of the log and scoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
