"""Stack, clean and de-duplicate the impression tables and the browsing log.

Impressions: both tables are stacked by column name with an ``is_train``
marker, text is trimmed and null tokens become null, and each session is kept
once. A session found in both tables, or a labelled row whose label is not 0
or 1, is quarantined with a reason instead of being output.

Browsing log: the same text cleaning, then one row per distinct
``(date_time, user_id, product, action)``, nulls equal to each other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.cleaning import clean_text

LOG_KEYS = ["date_time", "user_id", "product", "action"]

CLEAN_IMPRESSION_COLUMNS = [
    "session_id",
    "date_time",
    "user_id",
    "product",
    "campaign_id",
    "webpage_id",
    "product_category_1",
    "user_group_id",
    "gender",
    "age_level",
    "user_depth",
    "city_development_index",
    "is_click",
    "is_train",
]


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_text` to every string column of ``df``."""
    return df.withColumns({c: clean_text(c) for c, t in df.dtypes if t == "string"})


def stack_impressions(labelled: DataFrame, unlabelled: DataFrame, marker: str = "is_train") -> DataFrame:
    """Stack labelled and unlabelled impressions by column name, keeping every row.

    ``marker`` is true for labelled rows; unlabelled rows get a null label, never
    a placeholder value.
    """
    return labelled.withColumn(marker, F.lit(True)).unionByName(
        unlabelled.withColumn(marker, F.lit(False)), allowMissingColumns=True
    )


class IngestResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def ingest_impressions(
    labelled: DataFrame | None,
    unlabelled: DataFrame | None,
    drop: tuple[str, ...] = ("product_category_2",),
    label: str = "is_click",
) -> IngestResult:
    """One clean row per valid session, plus the quarantined rows with a reason.

    Copies of a session are collapsed by one ``groupBy(session_id)``; its partial
    aggregation runs map-side, so a session delivered very often still costs one
    row per task in the shuffle. Copies agree; should they not, each column keeps its
    smallest value, so the result does not depend on row order. Columns are reduced one
    by one, so that only those a job uses are read.
    Either table may be None when only the other kind of session is wanted.
    """
    if unlabelled is None:
        stacked = labelled.withColumn("is_train", F.lit(True))
    elif labelled is None:
        stacked = unlabelled.withColumns({label: F.lit(None).cast("int"), "is_train": F.lit(False)})
    else:
        stacked = stack_impressions(labelled, unlabelled)
    stacked = clean_strings(stacked).drop(*drop)
    value_cols = [c for c in CLEAN_IMPRESSION_COLUMNS if c in stacked.columns and c != "session_id"]
    bad_label = F.col("is_train") & ~F.coalesce(F.col(label).isin(0, 1), F.lit(False))
    per_session = stacked.groupBy("session_id").agg(
        *(F.min(c).alias(c) for c in value_cols),
        F.bool_or("is_train").alias("in_labelled"),
        F.bool_or(~F.col("is_train")).alias("in_unlabelled"),
        F.bool_or(bad_label).alias("bad_label"),
    )
    reason = F.when(
        F.col("in_labelled") & F.col("in_unlabelled"), F.lit("session in both tables")
    ).when(F.col("bad_label"), F.lit("label not 0 or 1"))
    per_session = per_session.withColumn("reason", reason)
    clean = per_session.filter(F.col("reason").isNull()).select("session_id", *value_cols)
    bad = per_session.filter(F.col("reason").isNotNull()).select("session_id", "reason")
    quarantine = stacked.join(bad, "session_id", "inner")
    return IngestResult(clean, quarantine)


def clean_impressions(labelled: DataFrame | None, unlabelled: DataFrame | None) -> DataFrame:
    """The clean, one-row-per-session impressions of :func:`ingest_impressions`."""
    return ingest_impressions(labelled, unlabelled).clean


def clean_labelled(labelled: DataFrame) -> DataFrame:
    """Clean, one-row-per-session labelled impressions, reading no other table."""
    return clean_impressions(labelled, None)


def clean_unlabelled(unlabelled: DataFrame) -> DataFrame:
    """Clean, one-row-per-session impressions to be scored, reading no other table."""
    return clean_impressions(None, unlabelled)


def clean_browse_log(log: DataFrame) -> DataFrame:
    """Trim text and map null tokens to null; every row is kept."""
    return clean_strings(log.select(*LOG_KEYS))


def dedup_browse_log(log: DataFrame) -> DataFrame:
    """Clean the log and keep one row per distinct ``(date_time, user_id, product, action)``.

    Nulls compare equal. The shuffle is hashed on all four columns, so a very
    active user is spread over many tasks.
    """
    return clean_browse_log(log).dropDuplicates(LOG_KEYS)
