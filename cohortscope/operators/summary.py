"""Cohort summaries: latest LTV against CAC, and decisions derived from them.

Two notions of "latest" exist:

* :func:`summary_cumulative` (the SQL summary, the flagship): cumulative LTV at
  each cohort's own highest observed age, against blended CAC.
* :func:`report_summary` (the report sheet): cumulative LTV at the highest age
  seen in any cohort, which carries young cohorts flat, against zero-filled CAC
  (or channel-matched CAC in :func:`summary_channel_matched`).

"Latest" always means the highest age, never the highest value: refunds can
make the curve fall.  All inputs are cohort-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text_index
from cohortscope.functions.numbers import ratio, ratio_or_infinity
from cohortscope.operators.cac import cac_channel_matched, channel_spend
from cohortscope.operators.ltv import channel_ages
from cohortscope.operators.spend import spend_by_month


def _cohort_join(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right, "cohort_month", "left")


def _with_month_spend(per_cohort: DataFrame, spend: DataFrame) -> DataFrame:
    """Attach the month's total spend (``_spend``, NULL when no spend row matches)."""
    monthly = spend_by_month(spend).withColumnRenamed("spend_total", "_spend")
    return _cohort_join(per_cohort, monthly)


def _per_cohort(ages: DataFrame) -> DataFrame:
    """Per non-NULL cohort: size, revenue over non-NULL ages, and whether any age is non-NULL."""
    age = F.col("months_since_cohort")
    return (
        ages.where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(
            F.max("new_customers").alias("_size"),
            F.sum(F.when(age.isNotNull(), F.col("revenue"))).alias("_revenue"),
            F.count(age).alias("_dated_ages"),
        )
    )


def summary_cumulative(ages: DataFrame, spend: DataFrame) -> DataFrame:
    """Flagship summary: ``cohort_month, LTV_latest_cumulative, CAC, LTV_to_CAC``.

    ``ages`` is :func:`~cohortscope.operators.cohorts.cohort_ages`.  The running
    LTV at a cohort's highest age includes every dated order, so it is the
    cohort's exact revenue over all non-NULL ages divided by its size (NULL
    when all that revenue is NULL).  CAC is blended (NULL without matching
    spend); the ratio is NULL when CAC is NULL or 0.  Value and cost come from
    the same cohort rows, so the orders are read once.
    """
    per = _with_month_spend(_per_cohort(ages).where(F.col("_dated_ages") > 0), spend)
    ltv_col = ratio("_revenue", "_size")
    cac = ratio("_spend", "_size")
    return per.select(
        "cohort_month",
        ltv_col.alias("LTV_latest_cumulative"),
        cac.alias("CAC"),
        ratio(ltv_col, cac).alias("LTV_to_CAC"),
    )


def ltv_latest_vs_cac(ages: DataFrame, spend: DataFrame) -> DataFrame:
    """Non-cumulative LTV at each cohort's highest age, blended CAC and their ratio."""
    dated = ages.where(F.col("cohort_month").isNotNull() & F.col("months_since_cohort").isNotNull())
    latest = dated.groupBy("cohort_month").agg(
        F.max_by(ratio("revenue", "new_customers"), "months_since_cohort").alias("ltv_latest_non_cumulative"),
        F.max("new_customers").alias("_size"),
    )
    per = _with_month_spend(latest, spend)
    cac = ratio("_spend", "_size")
    return per.select(
        "cohort_month",
        "ltv_latest_non_cumulative",
        cac.alias("CAC"),
        ratio("ltv_latest_non_cumulative", cac).alias("LTV_to_CAC_non_cum"),
    )


def _divide(zero_cac: str):
    if zero_cac not in ("null", "inf"):
        raise ValueError("zero_cac must be 'null' or 'inf'")
    return ratio_or_infinity if zero_cac == "inf" else ratio


def _report_ltv():
    """Cumulative grid value at the highest age of any cohort: all dated revenue over the size, 0 if none."""
    return F.coalesce(ratio("_revenue", "_size"), F.lit(0.0))


def report_summary(ages: DataFrame, spend: DataFrame, zero_cac: str = "null") -> DataFrame:
    """Report ``Summary`` sheet: ``cohort_month, LTV_latest, CAC, LTV_to_CAC``.

    LTV is the cumulative grid value at the highest age seen in any cohort
    (never NULL); CAC is zero-filled.  A zero CAC gives a NULL ratio, or
    +/- infinity with ``zero_cac="inf"``.
    """
    divide = _divide(zero_cac)
    per = _with_month_spend(_per_cohort(ages), spend)
    cac = ratio(F.coalesce(F.col("_spend"), F.lit(0)), "_size")
    return per.select("cohort_month", _report_ltv().alias("LTV_latest"), cac.alias("CAC"), divide(_report_ltv(), cac).alias("LTV_to_CAC"))


def summary_channel_matched(ages: DataFrame, firsts: DataFrame, spend: DataFrame, zero_cac: str = "null") -> DataFrame:
    """The report summary with channel-matched CAC (spend counted once per customer)."""
    divide = _divide(zero_cac)
    cac = cac_channel_matched(firsts, spend).where(F.col("cohort_month").isNotNull())
    per = _cohort_join(_per_cohort(ages), cac)
    return per.select("cohort_month", _report_ltv().alias("LTV_latest"), "CAC", divide(_report_ltv(), "CAC").alias("LTV_to_CAC"))


def summary_by_channel(months: DataFrame, spend: DataFrame) -> DataFrame:
    """Latest cumulative LTV, channel CAC and LTV:CAC per (cohort_month, acquisition_channel).

    CAC is the channel's spend in the cohort month (0 when none matches; a NULL
    channel matches no spend) over the customers it acquired, as in
    :func:`~cohortscope.operators.cac.cac_by_channel`.  Value and size come from
    :func:`~cohortscope.operators.ltv.channel_ages`, so the orders are read once.
    """
    latest = channel_ages(months).groupBy("cohort_month", "acquisition_channel").agg(
        F.max_by(ratio("revenue_cumulative", "new_customers"), "months_since_cohort").alias("LTV_latest"),
        F.max("new_customers").alias("_size"),
    )
    joined = latest.join(channel_spend(spend), ["cohort_month", "acquisition_channel"], "left")
    cac = ratio(F.coalesce(F.col("_channel_spend"), F.lit(0).cast("decimal(28,4)")), "_size")
    return joined.select(
        "cohort_month",
        "acquisition_channel",
        "LTV_latest",
        cac.alias("CAC"),
        ratio("LTV_latest", cac).alias("LTV_to_CAC"),
    )


def months_to_breakeven(ages: DataFrame, spend: DataFrame) -> DataFrame:
    """First age at which cumulative LTV reaches blended CAC (a later dip does not undo it)."""
    sized = ages.where(F.col("cohort_month").isNotNull()).select(
        "cohort_month", "months_since_cohort", "new_customers",
        ratio(
            F.sum("revenue").over(
                Window.partitionBy("cohort_month")
                .orderBy(F.asc_nulls_last("months_since_cohort"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "new_customers",
        ).alias("ltv_cumulative"),
    )
    per = _with_month_spend(sized.withColumnRenamed("new_customers", "_size"), spend)
    cac = ratio("_spend", "_size")
    dated = per.where(F.col("months_since_cohort").isNotNull()).withColumn("CAC", cac)
    reached = F.when(F.col("ltv_cumulative") >= F.col("CAC"), F.col("months_since_cohort"))
    return dated.groupBy("cohort_month").agg(
        F.first("CAC").alias("CAC"),
        F.min(reached).alias("breakeven_age"),
        F.max("months_since_cohort").alias("latest_age"),
    )


def contribution_payback(contribution: DataFrame, spend: DataFrame) -> DataFrame:
    """Latest contribution value against blended CAC, and the payback age in months.

    ``contribution`` is :func:`~cohortscope.operators.ltv.contribution_ltv`,
    which carries each cohort's size, so CAC needs only the month's spend.
    """
    dated = _with_month_spend(contribution.where(F.col("months_since_cohort").isNotNull()), spend)
    cac = ratio("_spend", "new_customers")
    paid = F.when(F.col("contribution_cumulative") >= cac, F.col("months_since_cohort"))
    agg = dated.groupBy("cohort_month").agg(
        F.max_by("contribution_cumulative", "months_since_cohort").alias("contribution_latest"),
        F.first(cac).alias("CAC"),
        F.min(paid).alias("payback_age"),
    )
    return agg.select(
        "cohort_month",
        "contribution_latest",
        "CAC",
        ratio("contribution_latest", "CAC").alias("ratio"),
        "payback_age",
    )


def summary_at_age(ages: DataFrame, spend: DataFrame, latest_month: str | None, age: int = 6) -> DataFrame:
    """Cohorts compared at the same maturity: cumulative LTV at ``age`` against blended CAC.

    ``mature`` is true when the cohort month plus ``age`` months is not after
    ``latest_month``, the last month with orders.
    """
    a = F.col("months_since_cohort")
    per = ages.where(F.col("cohort_month").isNotNull()).groupBy("cohort_month").agg(
        F.max("new_customers").alias("_size"), F.sum(F.when(a <= age, F.col("revenue"))).alias("_revenue")
    )
    per = _with_month_spend(per, spend)
    value = F.coalesce(ratio("_revenue", "_size"), F.lit(0.0))
    cac = ratio("_spend", "_size")
    last = month_text_index(F.lit(latest_month))
    mature = F.coalesce(month_text_index("cohort_month") + age <= last, F.lit(False))
    return per.select(
        "cohort_month", value.alias("ltv_at_age"), cac.alias("CAC"), ratio(value, cac).alias("LTV_to_CAC"), mature.alias("mature")
    )


def ltv_cac_series(summary: DataFrame) -> DataFrame:
    """Chart-ready long series: two rows per cohort, ``series`` LTV or CAC with the value in ``usd``."""
    return summary.select(
        "cohort_month", F.col("LTV_latest").alias("LTV"), F.col("CAC").alias("CAC")
    ).unpivot("cohort_month", ["LTV", "CAC"], "series", "usd")


def cohort_ltv_cac_trend(summary: DataFrame) -> DataFrame:
    """Cohort-over-cohort change in LTV:CAC.

    The window orders the summary's rows, one per cohort month, so its single
    partition is bounded by the calendar.
    """
    ordered = Window.orderBy("cohort_month")
    dated = summary.where(F.col("cohort_month").isNotNull())
    return dated.select(
        "cohort_month",
        F.lag("cohort_month").over(ordered).alias("prev_cohort_month"),
        "LTV_to_CAC",
        F.lag("LTV_to_CAC").over(ordered).alias("prev_LTV_to_CAC"),
    ).withColumn("change", F.col("LTV_to_CAC") - F.col("prev_LTV_to_CAC"))


def scale_or_pause(summary: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Flag each cohort month ``scale`` (LTV:CAC above ``threshold``), ``pause``, or ``unknown``."""
    r = F.col("LTV_to_CAC")
    decision = F.when(r.isNull(), "unknown").when(r > threshold, "scale").otherwise("pause")
    return summary.select("cohort_month", "LTV_to_CAC", decision.alias("decision"))
