"""Null-token handling, indicators and guarded division as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the delivered files, compared after the
# surrounding spaces are trimmed (so a single space becomes the empty string).
NULL_TOKENS = ("", "NA", "NAN", "NULL")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trim surrounding spaces, then map the null tokens (exact case) to null.

    Case is kept, so ``'View'`` stays ``'View'`` and ``'Male '`` becomes ``'Male'``.
    """
    trimmed = F.trim(_col(c))
    return F.when(~trimmed.isin(*tokens), trimmed)


def exact_indicator(c: str | Column, value: str) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (null gives 0)."""
    return F.coalesce((_col(c) == F.lit(value)).cast("int"), F.lit(0))


def null_flag(c: str | Column) -> Column:
    """1 when the column is null, else 0."""
    return _col(c).isNull().cast("int")


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; a zero denominator gives 0, a null one null."""
    n, d = _col(num), _col(den)
    return F.when(d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(0.0)).otherwise(
        n.cast("double") / d.cast("double")
    )
