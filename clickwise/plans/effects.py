"""Click probability from the effects of every user and category level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators.effects import effect_probabilities
from clickwise.operators.encoding import ONE_HOT_COLUMNS
from clickwise.operators.imputation import impute_constants
from clickwise.operators.splits import DEFAULT_CUTOFF, fit_rows
from clickwise.plans.impressions import sessions


def user_effect_click_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each session's click probability from a penalised logistic model without a limit on levels.

    The model is fitted on labelled sessions before ``cutoff``. It has an effect for every
    user and for every level of the one-hot columns, so it learns who clicks, not only which kind
    of user does; the penalty keeps the effects of users with few sessions near 0.
    """
    imp = impute_constants(sessions(spark, data_dir)).select("session_id", "user_id", *ONE_HOT_COLUMNS, "date_time", "is_train", "is_click")
    scored = effect_probabilities(fit_rows(imp.filter("is_train"), cutoff=cutoff), imp, "user_id", ONE_HOT_COLUMNS, "is_click", "click_probability")
    return scored.select("session_id", "click_probability")
