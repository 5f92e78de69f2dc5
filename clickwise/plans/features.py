"""The click-propensity feature preset: from clean inputs to the model matrix.

Order of the steps (each changes values if moved): flag missing demographics,
impute them, join browsing history, zero-fill and derive ratios, join exposure
counts and click rates, then set every remaining gap to the sentinel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.timeparts import day_of_month, hour_of_day, minute_of_hour
from clickwise.operators import behaviour as bh
from clickwise.operators.encoding import (
    CLICK_RATE_SPECS,
    EXPOSURE_COUNTS,
    ONE_HOT_COLUMNS,
    RATE_COLUMNS,
    OneHotLevel,
    apply_click_rates,
    collect_levels,
    exposure_counts,
    fit_click_rates,
    one_hot_encode,
    one_hot_levels,
)
from clickwise.operators.imputation import FLAGGED_COLUMNS, impute_constants, missing_flags
from clickwise.operators.ingest import clean_impressions, dedup_browse_log
from clickwise.operators.joins import left_join
from clickwise.operators.splits import DEFAULT_CUTOFF, split_column, wall_clock
from clickwise.session import materialize
from clickwise.sources.tables import RawInputs

#: Value given to every feature still missing after all joins.
SENTINEL = -111

MISS_FLAG_COLUMNS = [f"{c}_miss_flag" for c in FLAGGED_COLUMNS]
EXPOSURE_COLUMNS = list(EXPOSURE_COUNTS)
DENSE_FEATURES = (
    MISS_FLAG_COLUMNS
    + ["age_level", "user_depth", "hour_of_day", "minute"]
    + bh.BEHAVIOUR_COLUMNS
    + EXPOSURE_COLUMNS
    + RATE_COLUMNS
)
DENSE_COLUMNS = ["session_id", "is_train", "is_click", "day"] + DENSE_FEATURES


@dataclass(frozen=True)
class CleanInputs:
    """Clean one-row-per-session impressions and the de-duplicated log."""

    impressions: DataFrame
    log: DataFrame


def clean_inputs(raw: RawInputs) -> CleanInputs:
    return CleanInputs(clean_impressions(raw.ad_impressions, raw.score_requests), dedup_browse_log(raw.browse_log))


@dataclass(frozen=True)
class HistoryTables:
    daily: DataFrame
    pairs: DataFrame
    users: DataFrame


def history_tables(log: DataFrame) -> HistoryTables:
    """Daily rollup, per-pair history and per-user summary of a de-duplicated log.

    The rollup is stored, so the log is read once however many tables are used.
    """
    daily = materialize(log.sparkSession, bh.daily_rollup(log), "daily-activity")
    pairs = bh.user_product_history(daily)
    return HistoryTables(daily, pairs, bh.user_history_summary(pairs, daily))


def prepared_impressions(impressions: DataFrame) -> DataFrame:
    """Missing flags, constant imputation, clock parts and day of month."""
    flagged = missing_flags(impressions)
    return impute_constants(flagged).withColumns(
        {
            "hour_of_day": hour_of_day("date_time"),
            "minute": minute_of_hour("date_time"),
            "day": day_of_month("date_time"),
        }
    )


def behaviour_table(impressions: DataFrame, log: DataFrame) -> DataFrame:
    """Clean impressions with the fifteen history features attached."""
    hist = history_tables(log)
    return bh.behaviour_features(impressions, hist.pairs, hist.users)


def encoding_rows(prepared: DataFrame, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The labelled rows encodings are fitted on: all of them, or the fit split only."""
    labelled = prepared.filter("is_train")
    if encode_on == "all":
        return labelled
    if encode_on == "fit":
        return labelled.filter(F.col("date_time") < wall_clock(cutoff))
    raise ValueError("encode_on must be 'all' or 'fit'")


@dataclass(frozen=True)
class FittedLookups:
    """Encodings learned from labelled sessions, applied to any impressions."""

    rates: DataFrame
    exposure: DataFrame


def fit_lookups(labelled_prepared: DataFrame) -> FittedLookups:
    """Rates and exposure counts; the rates are stored, so the sessions are read once for all fourteen."""
    rates = materialize(labelled_prepared.sparkSession, fit_click_rates(labelled_prepared, CLICK_RATE_SPECS), "click-rates")
    return FittedLookups(rates, exposure_counts(labelled_prepared))


def apply_lookups(df: DataFrame, lookups: FittedLookups) -> DataFrame:
    with_exposure = left_join(df, lookups.exposure, ["user_id"])
    return apply_click_rates(with_exposure, lookups.rates, CLICK_RATE_SPECS)


def fill_sentinel(df: DataFrame, cols: list[str], value: int = SENTINEL) -> DataFrame:
    return df.fillna(value, subset=cols)


@dataclass(frozen=True)
class FeatureState:
    """Everything learned from the data that feature rows are built from.

    ``pairs`` is the per-(user, product) history; ``users`` joins the per-user
    history summary with the per-user exposure counts (both come out of their
    aggregations partitioned by ``user_id``, so the full outer join adds no
    shuffle); ``rates`` holds the fourteen fitted click-rate lookups.
    """

    pairs: DataFrame
    users: DataFrame
    rates: DataFrame


def fit_feature_state(
    inputs: CleanInputs, encode_on: str = "all", cutoff: dt.datetime = DEFAULT_CUTOFF
) -> FeatureState:
    hist = history_tables(inputs.log)
    lookups = fit_lookups(encoding_rows(prepared_impressions(inputs.impressions), encode_on, cutoff))
    users = hist.users.select("user_id", *bh.USER_FEATURES).join(lookups.exposure, "user_id", "full_outer")
    return FeatureState(hist.pairs.select(*bh.PAIR_KEYS, *bh.PAIR_FEATURES), users, lookups.rates)


def apply_feature_state(impressions: DataFrame, state: FeatureState, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dense features of clean impressions from a fitted state; gaps become -111.

    Each impression is joined once on the pair and once on the user, then with each
    click-rate lookup.
    """
    prepared = prepared_impressions(impressions)
    joined = bh.attach_pair_history(prepared, state.pairs)
    joined = left_join(joined, state.users, ["user_id"])
    features = bh.derive_engagement(joined)
    features = apply_click_rates(features, state.rates, CLICK_RATE_SPECS)
    features = fill_sentinel(features, DENSE_FEATURES)
    return features.select(*DENSE_COLUMNS, *keep)


def dense_feature_table(
    inputs: CleanInputs,
    encode_on: str = "all",
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every session with all named numeric features and the day; gaps become -111."""
    return apply_feature_state(inputs.impressions, fit_feature_state(inputs, encode_on, cutoff), keep)


MATRIX_KEYS = ["session_id", "split", "is_click", "day"]


def matrix_levels(inputs: CleanInputs) -> list[OneHotLevel]:
    """One-hot levels over every clean session (labelled and unlabelled)."""
    return collect_levels(one_hot_levels(impute_constants(inputs.impressions), ONE_HOT_COLUMNS), ONE_HOT_COLUMNS)


@dataclass(frozen=True)
class ModelMatrix:
    """All-numeric rows with the feature lists of each model."""

    rows: DataFrame
    tree_features: list[str]
    glm_features: list[str]


def matrix_rows(
    dense: DataFrame, levels: list[OneHotLevel], cutoff: dt.datetime = DEFAULT_CUTOFF
) -> ModelMatrix:
    """One-hot encode dense rows (kept with their category columns and time) and split them."""
    encoded = one_hot_encode(dense, levels, drop_source=True)
    onehot = [lv.feature for lv in levels]
    rows = encoded.withColumn("split", split_column("date_time", "is_train", cutoff))
    feats = DENSE_FEATURES + onehot
    casted = rows.select(*MATRIX_KEYS, *[F.col(c).cast("double").alias(c) for c in feats])
    return ModelMatrix(casted, feats, onehot + DENSE_FEATURES + ["day"])


MATRIX_SOURCE_COLUMNS = tuple(ONE_HOT_COLUMNS) + ("date_time",)


def model_matrix(
    inputs: CleanInputs,
    encode_on: str = "all",
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    levels: list[OneHotLevel] | None = None,
) -> ModelMatrix:
    """Dense features plus one-hot columns, identifiers dropped, split by time.

    ``split`` is 'fit', 'validation' or 'unlabelled'. The trees use every
    feature but ``day``; the logistic model also gets ``day``.
    """
    levels = levels if levels is not None else matrix_levels(inputs)
    dense = dense_feature_table(inputs, encode_on, cutoff, keep=MATRIX_SOURCE_COLUMNS)
    return matrix_rows(dense, levels, cutoff)
