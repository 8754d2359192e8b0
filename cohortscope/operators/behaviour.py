"""Customer behaviour after acquisition: repeat purchases, channel switching,
RFM scores and reactivation.

Channel switching needs each order next to its customer's first order time and
uses the cohort-tagged orders (one join on ``customer_id``, skew-split by adaptive
execution); month-level measures use the per-customer-month rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import MICROS_PER_DAY, days_between, micros_between, month_text
from cohortscope.functions.numbers import ratio
from cohortscope.operators.cohorts import cohort_orders, customer_months
from cohortscope.operators.ranking import lower_median, value_ranks


def second_orders(orders: DataFrame) -> DataFrame:
    """Per known customer with a dated order: cohort, first order time and second order time.

    The second order time is the earliest order strictly later than the first
    (NULL when there is none); a later order on the first day counts.

    Only the two earliest times of a customer are kept, and Spark drops the
    others before the shuffle, so an account with a large part of all orders is
    no more work than others.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date")
    nth = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date"))
    firsts = dated.withColumn("nth", nth).where("nth <= 2").groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max(F.when(F.col("nth") == 2, F.col("order_date"))).alias("second_order_date")
    )
    return firsts.select("customer_id", month_text("first_order_date").alias("cohort_month"), "first_order_date", "second_order_date")


def repeat_rate_by_cohort(orders: DataFrame, windows: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """New customers per cohort and how many ordered again within 30, 90 and 365 days of their first order."""
    seconds = second_orders(orders)
    gap = micros_between("first_order_date", "second_order_date")
    aggs = [F.count(F.lit(1)).alias("new_customers")]
    for d in windows:
        aggs.append(F.count(F.when(gap <= d * MICROS_PER_DAY, True)).alias(f"repeat_{d}d"))
    per_cohort = seconds.groupBy("cohort_month").agg(*aggs)
    return per_cohort.withColumn(f"rate_{windows[-1]}d", ratio(f"repeat_{windows[-1]}d", "new_customers"))


def time_to_second_order(orders: DataFrame) -> DataFrame:
    """Per cohort: customers with a second order, and the lower median and mean days it took.

    The median is exact and distributed (:func:`~cohortscope.operators.ranking.lower_median`):
    no cohort's gaps are gathered in one buffer.
    """
    seconds = second_orders(orders).where(F.col("second_order_date").isNotNull())
    gaps = seconds.select("cohort_month", days_between("first_order_date", "second_order_date").alias("gap_days"))
    stats = gaps.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers_with_second"), F.avg("gap_days").alias("mean_gap_days")
    )
    medians = lower_median(gaps, "gap_days", ("cohort_month",))
    # Both sides have one row per cohort month.
    return stats.join(F.broadcast(medians), "cohort_month", "left").select(
        "cohort_month", "customers_with_second", F.col("median_gap_days"), "mean_gap_days"
    )


def channel_switching(orders: DataFrame) -> DataFrame:
    """Per acquisition channel: later orders, how many came through another channel, and the share."""
    tagged = cohort_orders(orders, keep_first_date=True)
    later = tagged.where(
        (F.col("order_date") > F.col("first_order_date"))
        & F.col("channel").isNotNull()
        & F.col("acquisition_channel").isNotNull()
    )
    agg = later.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("later_orders"),
        F.count(F.when(F.col("channel") != F.col("acquisition_channel"), True)).alias("switched_orders"),
    )
    return agg.withColumn("switch_share", ratio("switched_orders", "later_orders"))


def rfm_scores(orders: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer as of a time.

    Only dated orders before ``as_of`` count.  Each measure is ranked over all
    scored customers (ties share the smallest rank ``r``) and scored
    ``1 + floor(5 (r - 1) / n)``; recency ranks the most recent buyers highest.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") < cutoff))
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,4)"))).alias("monetary"),
    )
    measures = per_customer.select(
        "customer_id",
        F.floor(micros_between("_last", cutoff) / F.lit(MICROS_PER_DAY)).cast("long").alias("recency_days"),
        "frequency",
        "monetary",
    )
    # One long table of (customer, measure, value) so all three are ranked in one pass.
    exact = "decimal(38,4)"
    long = measures.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("measure"), (-F.col("recency_days")).cast(exact).alias("value")),
                F.struct(F.lit("f").alias("measure"), F.col("frequency").cast(exact).alias("value")),
                F.struct(F.lit("m").alias("measure"), F.col("monetary").cast(exact).alias("value")),
            )
        ).alias("_m"),
    ).select("customer_id", "_m.measure", "_m.value")
    ranks = value_ranks(long, "value", ("measure",), "_r")
    score = F.floor(F.lit(5) * (F.col("_r") - 1) / F.col("group_rows")) + 1
    # Scores grow with the value, so the smallest value of each score is all that customers are compared with.
    cut = lambda m, k: F.min(F.when((F.col("measure") == m) & (score >= k), F.col("value"))).alias(f"_{m}{k}")
    cuts = ranks.agg(*[cut(m, k) for m in ("r", "f", "m") for k in range(2, 6)])
    value = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}

    def scored(m: str) -> Column:
        reached = [F.coalesce((value[m].cast(exact) >= F.col(f"_{m}{k}")).cast("int"), F.lit(0)) for k in range(2, 6)]
        return sum(reached, F.lit(1)).cast("int").alias(f"{m}_score")

    return measures.crossJoin(F.broadcast(cuts)).select(
        "customer_id", "recency_days", "frequency", F.col("monetary").cast("decimal(28,4)").alias("monetary"), *[scored(m) for m in ("r", "f", "m")]
    ).withColumn("rfm", F.concat(*[F.col(f"{m}_score").cast("string") for m in ("r", "f", "m")]))


def customer_reactivation(orders: DataFrame, dormancy_days: int = 180) -> DataFrame:
    """Per order month: active customers split into new, returning and reactivated.

    Reactivated customers are not new and their first order of the month comes
    at least ``dormancy_days`` x 24 hours after their previous order.  Built on
    the customer-month rollup, so the window runs over a few rows per customer.
    """
    months = customer_months(orders).where(F.col("customer_id").isNotNull() & F.col("order_month").isNotNull())
    prev_last = F.lag("month_last_date").over(Window.partitionBy("customer_id").orderBy("order_month"))
    flagged = months.withColumn("_prev", prev_last).select(
        "order_month",
        F.col("_prev").isNull().alias("_new"),
        (
            F.col("_prev").isNotNull()
            & (micros_between("_prev", "month_first_date") >= F.lit(dormancy_days * MICROS_PER_DAY))
        ).alias("_reactivated"),
    )
    agg = flagged.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_new"), True)).alias("new_customers"),
        F.count(F.when(F.col("_reactivated"), True)).alias("reactivated_customers"),
    )
    return agg.select(
        "order_month",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers") - F.col("reactivated_customers")).alias("returning_customers"),
        "reactivated_customers",
    )
