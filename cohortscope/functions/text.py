"""Text cleaning for raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that export files use for a missing value (compared after trimming spaces).
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is NULL or, trimmed, one of :data:`MISSING_MARKERS`."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin(*MISSING_MARKERS)


def null_if_missing(c: Column | str) -> Column:
    """The text unchanged, or NULL when it is a missing marker."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)
