"""Media spend: monthly totals, cleaning and reconciliation with the cohorts.

Spend is keyed by month text and channel exactly as invoiced; it is matched to
cohorts as text, so ``2023-3`` or ``2023-03-01`` match no cohort until
:func:`clean_media_spend` normalizes them.  Spend tables grow with campaigns,
not with orders, and every aggregate here is bounded by months x channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_key(spend: DataFrame) -> DataFrame:
    """Spend with ``month`` as text: a DATE or TIMESTAMP month is written ``yyyy-MM`` so it can match cohorts."""
    dtype = dict(spend.dtypes).get("month")
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return spend.withColumn("month", F.date_format("month", "yyyy-MM"))
    return spend


def spend_by_month(spend: DataFrame) -> DataFrame:
    """Spend summed over channels and campaigns per month text (``cohort_month, spend_total``)."""
    return month_key(spend).groupBy(F.col("month").alias("cohort_month")).agg(F.sum("spend").alias("spend_total"))


def spend_by_channel_month(spend: DataFrame) -> DataFrame:
    """Spend and invoice row count per (month, channel), text as written."""
    return spend.groupBy("month", "channel").agg(
        F.sum("spend").alias("spend_total"),
        F.count(F.lit(1)).alias("spend_rows"),
    )


def unmatched_spend(spend: DataFrame, counts: DataFrame) -> DataFrame:
    """Spend months whose text equals no acquisition cohort: the spend blended CAC drops."""
    cohorts = counts.where(F.col("cohort_month").isNotNull()).select(F.col("cohort_month").alias("month"))
    monthly = spend.groupBy("month").agg(F.sum("spend").alias("spend_total"), F.count(F.lit(1)).alias("spend_rows"))
    return monthly.join(F.broadcast(cohorts), "month", "left_anti")


# Accepted month spellings: YYYY-MM, YYYY-M, and YYYY-MM-DD (two-digit month with a day).
_MONTH_SHAPE = r"^(\d{4})-(\d{1,2})(?:-(\d{2}))?$"


def _clean_month():
    """``(valid, yyyy-MM text)`` for the raw month column."""
    m = F.trim(F.col("month"))
    whole = F.regexp_extract(m, _MONTH_SHAPE, 0)
    month_digits = F.regexp_extract(m, _MONTH_SHAPE, 2)
    year = F.regexp_extract(m, _MONTH_SHAPE, 1).try_cast("int")
    month = month_digits.try_cast("int")
    day_text = F.regexp_extract(m, _MONTH_SHAPE, 3)
    day = F.when(day_text == "", F.lit(1)).otherwise(day_text.try_cast("int"))
    shape_ok = (whole != "") & ((day_text == "") | (F.length(month_digits) == 2))
    valid = shape_ok & F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    return valid, F.format_string("%04d-%02d", year, month)


def clean_media_spend(spend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardize spend so it matches the orders; returns ``(clean, rejected)``.

    Months are trimmed and accepted as ``YYYY-MM``, ``YYYY-M`` or ``YYYY-MM-DD``
    naming a real month (and day), then written ``yyyy-MM``.  Channels are
    trimmed and lower-cased; campaign and spend are kept (zero, negative and
    NULL spend included).  Rows equal in all four cleaned values collapse to
    one.  Rows with any other month go to ``rejected`` with a ``reason``.
    """
    valid, month = _clean_month()
    checked = spend.withColumn("_valid", valid)
    clean = (
        checked.where(F.col("_valid"))
        .select(
            month.alias("month"),
            F.lower(F.trim(F.col("channel"))).alias("channel"),
            F.col("spend"),
            F.col("campaign"),
        )
        .distinct()
    )
    rejected = checked.where(~F.col("_valid")).drop("_valid").withColumn("reason", F.lit("bad_month"))
    return clean, rejected


def spend_quality_report(spend: DataFrame) -> DataFrame:
    """One-row validation report: repeats, NULL/zero/negative spend, malformed months, untidy channels."""
    versions = spend.groupBy("month", "channel", "spend", "campaign").agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    month_ok = F.col("month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$")
    untidy = (F.col("channel") != F.trim(F.col("channel"))) | (F.col("channel") != F.lower(F.col("channel")))
    return versions.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.sum(c), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("exact_repeat_rows"),
        F.coalesce(F.sum(F.when(F.col("spend").isNull(), c)), F.lit(0)).cast("long").alias("null_spend"),
        F.coalesce(F.sum(F.when(F.col("spend") == 0, c)), F.lit(0)).cast("long").alias("zero_spend"),
        F.coalesce(F.sum(F.when(F.col("spend") < 0, c)), F.lit(0)).cast("long").alias("negative_spend"),
        F.coalesce(F.sum(F.when(~F.coalesce(month_ok, F.lit(False)), c)), F.lit(0)).cast("long").alias("malformed_month"),
        F.coalesce(F.sum(F.when(F.coalesce(untidy, F.lit(False)), c)), F.lit(0)).cast("long").alias("untidy_channel"),
    )
