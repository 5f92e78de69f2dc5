"""Time-based holdout of labelled impressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default holdout cutoff: labelled sessions before it are fitted on, the rest validate.
DEFAULT_CUTOFF = dt.datetime(2026, 3, 6, 0, 0)

FIT, VALIDATION, UNLABELLED = "fit", "validation", "unlabelled"


def wall_clock(time: dt.datetime) -> Column:
    """A wall-clock literal. It is built from text, as a datetime literal would first pass
    through the session's time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def split_column(ts: str = "date_time", marker: str = "is_train", cutoff: dt.datetime = DEFAULT_CUTOFF):
    """'fit' before the cutoff, 'validation' from it on, 'unlabelled' for unlabelled rows."""
    labelled = F.col(marker) if marker else F.lit(True)
    return (
        F.when(~labelled, F.lit(UNLABELLED))
        .when(F.col(ts) < wall_clock(cutoff), F.lit(FIT))
        .otherwise(F.lit(VALIDATION))
    )


def temporal_holdout(df: DataFrame, ts: str = "date_time", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``day`` (day of month) and ``split`` to labelled rows."""
    return df.withColumns({"day": F.dayofmonth(ts), "split": split_column(ts, None, cutoff)})


def fit_rows(df: DataFrame, ts: str = "date_time", cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return df.filter(F.col(ts) < wall_clock(cutoff))
