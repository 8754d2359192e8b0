"""Column expressions shared by the operators; all JVM-side built-ins."""

from cohortscope.functions.dates import (
    days_between,
    month_boundaries,
    month_index,
    month_start,
    month_text,
    month_text_from_index,
    month_text_index,
)
from cohortscope.functions.numbers import ratio, ratio_or_infinity
from cohortscope.functions.text import MISSING_MARKERS, is_missing, null_if_missing

__all__ = [
    "days_between",
    "month_boundaries",
    "month_index",
    "month_start",
    "month_text",
    "month_text_from_index",
    "month_text_index",
    "ratio",
    "ratio_or_infinity",
    "MISSING_MARKERS",
    "is_missing",
    "null_if_missing",
]
