"""Column expressions shared by the reports and operators."""

from souk.functions.columns import (
    ENGLISH_DAYS,
    ENGLISH_MONTHS,
    KNOWN_STATUSES,
    OUTCOMES,
    exact_mean_2dp,
    month_name,
    seconds_between,
    whole_seconds,
)

__all__ = [
    "ENGLISH_DAYS", "ENGLISH_MONTHS", "KNOWN_STATUSES", "OUTCOMES",
    "exact_mean_2dp", "month_name", "seconds_between", "whole_seconds",
]
