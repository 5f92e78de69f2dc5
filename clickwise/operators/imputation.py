"""Missing-value flags and imputation of the demographic columns.

Order matters: flags are taken from the cleaned values *before* imputing, and
imputed values feed the click-rate encodings and one-hot levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.cleaning import null_flag

# Fixed replacements for missing demographics (column -> value).
DEMOGRAPHIC_DEFAULTS = {
    "user_group_id": 3,
    "gender": "Unknown",
    "age_level": 3,
    "user_depth": 3,
    "city_development_index": 2,
}
FLAGGED_COLUMNS = list(DEMOGRAPHIC_DEFAULTS)
MODE_COLUMNS = ["user_group_id", "age_level", "user_depth", "city_development_index"]


def missing_flags(df: DataFrame, cols: list[str] = FLAGGED_COLUMNS, suffix: str = "_miss_flag") -> DataFrame:
    """Add ``<col>_miss_flag`` = 1 when the column is null, else 0."""
    return df.withColumns({f"{c}{suffix}": null_flag(c) for c in cols})


def impute_constants(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill nulls of the given columns with fixed values."""
    return df.fillna(values or DEMOGRAPHIC_DEFAULTS)


def fit_modes(df: DataFrame, cols: list[str] = MODE_COLUMNS) -> dict:
    """Most frequent non-null value of each column; ties go to the smallest value.

    One aggregate over the population; only one value per column reaches the
    driver.
    """
    row = df.agg(*[F.mode(c, deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols if row[c] is not None}


def impute_mode(df: DataFrame, cols: list[str] = MODE_COLUMNS, population: DataFrame | None = None) -> DataFrame:
    """Fill each column's nulls with its mode over ``population`` (default ``df``)."""
    return df.fillna(fit_modes(population if population is not None else df, cols))
