"""Month and day arithmetic on zone-less timestamps.

Cohorts are keyed by ``yyyy-MM`` text, which sorts chronologically, and ages
count calendar month boundaries (31 January to 1 February is one month).  All
expressions work on ``TIMESTAMP_NTZ`` and ``DATE`` without touching the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_text(c: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """First day of the month as a DATE."""
    return F.trunc(_col(c).cast("date"), "MM")


def month_index(c: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``) as a long."""
    c = _col(c)
    return (F.year(c) * 12 + F.month(c) - 1).cast("long")


def month_text_index(c: Column | str) -> Column:
    """Month index of ``yyyy-MM`` text (see :func:`month_index`)."""
    c = _col(c)
    return (F.substring(c, 1, 4).cast("long") * 12 + F.substring(c, 6, 2).cast("long") - 1)


def month_text_from_index(c: Column | str) -> Column:
    """Inverse of :func:`month_text_index`."""
    c = _col(c)
    return F.format_string("%04d-%02d", F.floor(c / 12), F.pmod(c, F.lit(12)) + 1)


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (long).

    ``(year(end) - year(start)) * 12 + month(end) - month(start)``; NULL when
    either side is NULL.  Unlike ``months_between`` it ignores the day.
    """
    return (month_index(end) - month_index(start)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, as an exact-microsecond double."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (long)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
