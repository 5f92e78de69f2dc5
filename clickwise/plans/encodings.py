"""Jobs for the click-rate, exposure and one-hot encodings and the feature tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.encoding import (
    CLICK_RATE_SPECS,
    CROSSED_SPECS,
    EXPOSURE_COUNTS,
    ONE_HOT_COLUMNS,
    RATE_COLUMNS,
    SINGLE_KEY_SPECS,
    apply_click_rates,
    exposure_counts as fit_exposure_counts,
    fit_click_rates,
    one_hot_encode,
    rates_long,
)
from clickwise.operators.encoding import one_hot_levels as levels_of
from clickwise.operators.imputation import impute_constants
from clickwise.operators.joins import left_join
from clickwise.operators.splits import DEFAULT_CUTOFF
from clickwise.plans.features import (
    SENTINEL,
    CleanInputs,
    FittedLookups,
    dense_feature_table as build_dense,
    encoding_rows,
    fill_sentinel,
    matrix_levels,
    model_matrix as build_matrix,
)
from clickwise.plans.history import clean_log
from clickwise.plans.impressions import labelled_sessions, sessions
from clickwise.plans.sql_parts import (
    BEHAVIOUR_CTE,
    CLEAN_IMPRESSIONS_CTE,
    CLEAN_LABELLED_CTE,
    CLEAN_LOG_CTE,
    HISTORY_CTE,
    IMPUTED_COLS,
)
from clickwise.session import materialize, run_dir
from clickwise.sources.sinks import write_table


def inputs(spark: SparkSession, data_dir: str) -> CleanInputs:
    """Clean sessions and log. The sessions are stored, as levels, lookups and features each read them."""
    return CleanInputs(materialize(spark, sessions(spark, data_dir), "clean-sessions"), clean_log(spark, data_dir))


def exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, over labelled sessions: distinct products, campaigns and pages shown."""
    return fit_exposure_counts(labelled_sessions(spark, data_dir))


EXPOSURE_COUNTS_SQL = f"""WITH {CLEAN_LABELLED_CTE}
SELECT user_id,
  CAST(count(DISTINCT product) + max(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS products_viewed,
  CAST(count(DISTINCT campaign_id) AS BIGINT) AS number_of_campaigns,
  CAST(count(DISTINCT webpage_id) AS BIGINT) AS number_of_webpages
FROM lab GROUP BY user_id"""


def exposure_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its user's exposure counts from labelled sessions."""
    imp = sessions(spark, data_dir)
    counts = fit_exposure_counts(imp.filter("is_train"))
    return left_join(imp.select("session_id", "user_id"), counts, ["user_id"]).select(
        "session_id", *EXPOSURE_COUNTS
    )


EXPOSURE_COUNT_JOIN_SQL = f"""WITH {CLEAN_IMPRESSIONS_CTE}, e AS (
  SELECT user_id, CAST(count(DISTINCT product) AS BIGINT) AS products_viewed,
         CAST(count(DISTINCT campaign_id) AS BIGINT) AS number_of_campaigns,
         CAST(count(DISTINCT webpage_id) AS BIGINT) AS number_of_webpages
  FROM imp WHERE is_train GROUP BY user_id
)
SELECT i.session_id, e.products_viewed, e.number_of_campaigns, e.number_of_webpages
FROM imp i LEFT JOIN e USING (user_id)"""


def _imputed_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_constants(labelled_sessions(spark, data_dir))


def single_key_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate in percent per value of each of nine single columns."""
    fitted = fit_click_rates(_imputed_labelled(spark, data_dir), SINGLE_KEY_SPECS)
    return rates_long(fitted, SINGLE_KEY_SPECS, 1).withColumnRenamed("key_1", "key_value")


def crossed_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate in percent per combination of five column pairs and triples."""
    fitted = fit_click_rates(_imputed_labelled(spark, data_dir), CROSSED_SPECS)
    return rates_long(fitted, CROSSED_SPECS, 3)


_IMPUTED_LAB = f"""{CLEAN_LABELLED_CTE}, li AS (
  SELECT session_id, date_time, user_id, product, campaign_id, webpage_id, product_category_1, {IMPUTED_COLS}, is_click
  FROM lab
)"""


def _rate_sql(spec, width: int) -> str:
    keys = [f"CAST({k} AS VARCHAR)" for k in spec.keys] + ["CAST(NULL AS VARCHAR)"] * (width - len(spec.keys))
    names = ["key_value"] if width == 1 else [f"key_{i + 1}" for i in range(width)]
    key_sel = ", ".join(f"{k} AS {n}" for k, n in zip(keys, names))
    return (
        f"SELECT '{spec.name}' AS rate_name, {key_sel}, CAST(count(*) AS BIGINT) AS sessions, "
        f"100.0 * avg(is_click) AS rate FROM li GROUP BY {', '.join(spec.keys)}"
    )


SINGLE_KEY_CLICK_RATES_SQL = f"WITH {_IMPUTED_LAB}\n" + "\nUNION ALL\n".join(_rate_sql(s, 1) for s in SINGLE_KEY_SPECS)
CROSSED_CLICK_RATES_SQL = f"WITH {_IMPUTED_LAB}\n" + "\nUNION ALL\n".join(_rate_sql(s, 3) for s in CROSSED_SPECS)


def rated_sessions(
    spark: SparkSession, data_dir: str, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF, keep=()
) -> DataFrame:
    """Clean, imputed sessions with their fourteen click rates (null when unseen)."""
    imp = impute_constants(sessions(spark, data_dir))
    fitted = materialize(spark, fit_click_rates(encoding_rows(imp, encode_on, cutoff), CLICK_RATE_SPECS), "click-rates")
    keys = sorted({k for s in CLICK_RATE_SPECS for k in s.keys})
    extra = [c for c in keep if c not in keys and c != "session_id"]
    kept = [c for c in keep if c != "session_id"]
    return apply_click_rates(imp.select("session_id", *keys, *extra), fitted).select(
        "session_id", *kept, *RATE_COLUMNS
    )


def _rates_for_sessions(spark: SparkSession, data_dir: str, encode_on: str, cutoff: dt.datetime) -> DataFrame:
    return rated_sessions(spark, data_dir, encode_on, cutoff)


def target_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its fourteen click rates, fitted on all labelled sessions."""
    return _rates_for_sessions(spark, data_dir, "all", DEFAULT_CUTOFF)


def leak_free_click_rates(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every session with its fourteen click rates, fitted on the fit split only."""
    return _rates_for_sessions(spark, data_dir, "fit", cutoff)


def rate_join_ctes(where: str = "", prefix: str = "", with_clean: bool = True) -> str:
    """CTEs ending in ``{prefix}rated``: clean imputed sessions with their fourteen rates.

    ``where`` restricts the labelled rows the rates are fitted on; ``prefix``
    keeps CTE names apart when two fits appear in one query.
    """
    ii = f"{prefix}ii"
    lookups = []
    joins = []
    for i, s in enumerate(CLICK_RATE_SPECS):
        r = f"{prefix}r{i}"
        lookups.append(
            f"{r} AS (SELECT {', '.join(s.keys)}, 100.0 * avg(is_click) AS {s.name} FROM {ii} "
            f"WHERE is_train {where} GROUP BY {', '.join(s.keys)})"
        )
        cond = " AND ".join(f"{r}.{k} IS NOT DISTINCT FROM {ii}.{k}" for k in s.keys)
        joins.append(f"LEFT JOIN {r} ON {cond}")
    head = f"{CLEAN_IMPRESSIONS_CTE}, " if with_clean else ""
    return (
        f"{head}{ii} AS (\n"
        f"  SELECT session_id, date_time, user_id, product, campaign_id, webpage_id, product_category_1, "
        f"{IMPUTED_COLS}, is_click, is_train FROM imp\n), "
        + ",\n".join(lookups)
        + f",\n{prefix}rated AS (SELECT {ii}.*, {', '.join(RATE_COLUMNS)} FROM {ii}\n"
        + "\n".join(joins)
        + ")"
    )


FIT_SPLIT_FILTER = "AND date_time < TIMESTAMP '2026-03-06 00:00:00'"
TARGET_RATE_JOIN_SQL = f"WITH {rate_join_ctes()} SELECT session_id, {', '.join(RATE_COLUMNS)} FROM rated"
LEAK_FREE_CLICK_RATES_SQL = (
    f"WITH {rate_join_ctes(FIT_SPLIT_FILTER)} SELECT session_id, {', '.join(RATE_COLUMNS)} FROM rated"
)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the six one-hot columns over all sessions, with column names."""
    return levels_of(impute_constants(sessions(spark, data_dir)), ONE_HOT_COLUMNS)


def _levels_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, CAST(count(*) AS BIGINT) AS sessions "
        f"FROM ii GROUP BY {c}"
        for c in ONE_HOT_COLUMNS
    ]
    return (
        f"WITH {CLEAN_IMPRESSIONS_CTE}, ii AS (SELECT session_id, product, campaign_id, webpage_id, {IMPUTED_COLS} FROM imp),\n"
        f"lv AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"
        "SELECT column_name, level, column_name || '_' || regexp_replace(level, '[^A-Za-z0-9_]', '_', 'g') AS feature_name,"
        " sessions FROM lv\n"
        "WHERE column_name IN (SELECT column_name FROM lv GROUP BY column_name HAVING count(*) > 1)"
    )


ONE_HOT_LEVELS_SQL = _levels_sql()


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with one 0/1 column per level of the six one-hot columns."""
    ins = inputs(spark, data_dir)
    levels = matrix_levels(ins)
    imputed = impute_constants(ins.impressions).select("session_id", *ONE_HOT_COLUMNS)
    return one_hot_encode(imputed, levels, drop_source=True)


def encoding_apply(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit rate and exposure lookups on labelled sessions, store them, apply them to requests.

    The lookups are written as Parquet tables and read back, so scoring new
    impressions needs only the stored tables, never the labelled data.
    """
    out = output_dir or run_dir(spark, "encoding_apply")
    lab = impute_constants(labelled_sessions(spark, data_dir))
    rates_path, exposure_path = os.path.join(out, "click_rates"), os.path.join(out, "exposure_counts")
    write_table(fit_click_rates(lab, CLICK_RATE_SPECS), rates_path)
    write_table(fit_exposure_counts(lab), exposure_path)
    stored = FittedLookups(spark.read.parquet(rates_path), spark.read.parquet(exposure_path))
    return apply_stored_lookups(spark, data_dir, stored)


def apply_stored_lookups(spark: SparkSession, data_dir: str, lookups: FittedLookups) -> DataFrame:
    """Rates and exposure counts of every clean request session from stored lookups."""
    imp = sessions(spark, data_dir)
    requests = impute_constants(imp.filter(~F.col("is_train")))
    with_exposure = left_join(requests, lookups.exposure, ["user_id"])
    applied = apply_click_rates(with_exposure, lookups.rates, CLICK_RATE_SPECS)
    cols = RATE_COLUMNS + list(EXPOSURE_COUNTS)
    return fill_sentinel(applied, cols, SENTINEL).select("session_id", *cols)


def dense_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with all named numeric features; remaining gaps are -111."""
    return build_dense(inputs(spark, data_dir))


def _dense_sql() -> str:
    from clickwise.operators.behaviour import BEHAVIOUR_COLUMNS
    from clickwise.plans.features import MISS_FLAG_COLUMNS

    lookups, joins = [], []
    for i, s in enumerate(CLICK_RATE_SPECS):
        lookups.append(
            f"r{i} AS (SELECT {', '.join(s.keys)}, 100.0 * avg(is_click) AS {s.name} FROM ii "
            f"WHERE is_train GROUP BY {', '.join(s.keys)})"
        )
        cond = " AND ".join(f"r{i}.{k} IS NOT DISTINCT FROM ii.{k}" for k in s.keys)
        joins.append(f"LEFT JOIN r{i} ON {cond}")
    flags = ", ".join(
        f"CAST({c[: -len('_miss_flag')]} IS NULL AS INTEGER) AS {c}" for c in MISS_FLAG_COLUMNS
    )
    features = (
        MISS_FLAG_COLUMNS
        + ["ii.age_level", "ii.user_depth", "hour_of_day", "minute"]
        + [f"b.{c}" for c in BEHAVIOUR_COLUMNS]
        + list(EXPOSURE_COUNTS)
        + RATE_COLUMNS
    )
    select = ", ".join(f"coalesce({c}, {SENTINEL}) AS {c.split('.')[-1]}" for c in features)
    return (
        f"WITH {CLEAN_IMPRESSIONS_CTE}, {CLEAN_LOG_CTE}, {HISTORY_CTE}, {BEHAVIOUR_CTE},\n"
        f"ii AS (SELECT session_id, date_time, user_id, product, campaign_id, webpage_id, product_category_1, "
        f"{IMPUTED_COLS}, is_click, is_train, {flags}, CAST(hour(date_time) AS INTEGER) AS hour_of_day, "
        f"CAST(minute(date_time) AS INTEGER) AS minute, CAST(day(date_time) AS INTEGER) AS day FROM imp),\n"
        "e AS (SELECT user_id, CAST(count(DISTINCT product) AS BIGINT) AS products_viewed, "
        "CAST(count(DISTINCT campaign_id) AS BIGINT) AS number_of_campaigns, "
        "CAST(count(DISTINCT webpage_id) AS BIGINT) AS number_of_webpages FROM ii WHERE is_train GROUP BY user_id),\n"
        + ",\n".join(lookups)
        + f"\nSELECT ii.session_id, ii.is_train, ii.is_click, ii.day, {select}\n"
        "FROM ii JOIN beh b ON b.session_id = ii.session_id LEFT JOIN e ON e.user_id = ii.user_id\n"
        + "\n".join(joins)
    )


DENSE_FEATURE_TABLE_SQL = _dense_sql()


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-numeric rows: dense features and one-hot columns, split by time."""
    return build_matrix(inputs(spark, data_dir)).rows


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's tree features packed into one vector, beside session, label and split."""
    from clickwise.operators.models import assemble

    m = build_matrix(inputs(spark, data_dir))
    return assemble(m.rows, m.tree_features).select("session_id", "split", "is_click", "features")

