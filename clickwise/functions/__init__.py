"""Column expressions shared by the operators; all run inside the JVM."""

from clickwise.functions.cleaning import (
    NULL_TOKENS,
    clean_text,
    exact_indicator,
    guarded_ratio,
    null_flag,
)
from clickwise.functions.timeparts import (
    calendar_day,
    day_of_month,
    hour_of_day,
    minute_of_hour,
    month_day_label,
    recency_days,
)

__all__ = [
    "NULL_TOKENS",
    "calendar_day",
    "clean_text",
    "day_of_month",
    "exact_indicator",
    "guarded_ratio",
    "hour_of_day",
    "minute_of_hour",
    "month_day_label",
    "null_flag",
    "recency_days",
]
