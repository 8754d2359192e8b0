"""What each customer cost to acquire, has brought in, and when they paid back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text
from cohortscope.functions.frames import checkpointed

SMALL = 500_000  # rows that every worker can hold


def acquired_customers(history: DataFrame) -> DataFrame:
    """Per customer: cohort month, acquisition channel and revenue.

    The channel is that of the earliest order that has one, ties by order id
    (none last), then channel.
    """
    first_channel = F.when(
        F.col("channel").isNotNull(), F.struct("order_date", F.col("order_id").isNull(), "order_id", "channel")
    )
    known = history.dropna(subset=["customer_id", "order_date"])
    return known.groupBy("customer_id").agg(
        month_text(F.min("order_date")).alias("cohort_month"), F.min(first_channel)["channel"].alias("acquisition_channel"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
    )


def shared_spend(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Per month and channel: ``spend`` and the number ``acquired`` there, 0 where nobody was."""
    acquired = customers.groupBy("cohort_month", "acquisition_channel").agg(F.count(F.lit(1)).alias("acquired"))
    invoiced = spend.groupBy(F.col("month").alias("cohort_month"), F.col("channel").alias("acquisition_channel")).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,4)").alias("spend")
    )
    return invoiced.join(acquired, ["cohort_month", "acquisition_channel"], "left").fillna(0, ["acquired"])


def payback_dates(history: DataFrame, costs: DataFrame) -> DataFrame:
    """``(customer_id, payback_date)`` of customers whose revenue has ever reached their share of spend.

    ``costs`` holds ``spend`` and ``acquired`` per customer.  Revenue is added up
    by day, which tells the day of payback.  Only where that day has orders at
    several times are they looked at one by one, so an account with a large part
    of all orders is worked on by many tasks.  Amounts are compared as exact
    decimals.
    """
    known = history.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id", F.to_date("order_date").alias("day"), "order_date", F.coalesce("revenue", F.lit(0)).alias("revenue")
    )
    days = known.groupBy("customer_id", "day").agg(
        F.sum("revenue").cast("decimal(24,4)").alias("total"), F.sum(F.greatest("revenue", F.lit(0))).cast("decimal(24,4)").alias("gained"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
    ).select("customer_id", "day", "total", "gained", "first", (F.col("first") < F.col("last")).alias("several"))
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    reached = lambda amount: amount.cast("decimal(24,4)") * F.col("acquired").cast("decimal(12,0)") >= F.col("spend")
    before = F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).cast("decimal(24,4)")
    running = days.withColumn("before", before).join(costs, "customer_id").withColumn("paid", reached(F.col("before") + F.col("total")))
    # Refunds may take back within the day what had been reached, so a day is possible by its gains alone.
    possible = running.withColumn("paid_before", F.coalesce(F.max("paid").over(earlier_days), F.lit(False))).where(
        ~F.col("paid_before") & reached(F.col("before") + F.col("gained")) & (F.col("several") | F.col("paid"))
    )
    possible = checkpointed(possible.select("customer_id", "day", "first", "several", "before", "spend", "acquired"))
    busy = possible.where("several").drop("first", "several")
    busy = F.broadcast(busy) if busy.count() <= SMALL else busy
    moments = known.join(busy, ["customer_id", "day"]).groupBy("customer_id", "day", "order_date", "before", "spend", "acquired").agg(
        F.sum("revenue").cast("decimal(24,4)").alias("revenue")
    )
    so_far = F.sum("revenue").over(Window.partitionBy("customer_id", "day").orderBy("order_date"))
    within_day = moments.withColumn("so_far", so_far).where(reached(F.col("before") + F.col("so_far"))).select("customer_id", "order_date")
    dates = possible.where("NOT several").select("customer_id", F.col("first").alias("order_date")).union(within_day)
    return dates.groupBy("customer_id").agg(F.min("order_date").alias("payback_date"))


def customer_payback_ledger(history: DataFrame, customers: DataFrame, shared: DataFrame) -> DataFrame:
    """One row per customer with cost, revenue, profit and the time they first paid back.

    ``customers`` comes from :func:`acquired_customers` and ``shared`` from
    :func:`shared_spend`.  All customers of a month and channel share its spend
    equally; without spend a customer costs nothing.  Later refunds don't undo
    a payback.
    """
    one = F.lit(1).cast("long")
    costed = customers.join(shared, ["cohort_month", "acquisition_channel"], "left").withColumns({
        "spend": F.coalesce("spend", F.lit(0)).cast("decimal(28,4)"), "acquired": F.coalesce("acquired", one),
    })
    dates = payback_dates(history, costed.select("customer_id", "spend", "acquired"))
    cost = F.col("spend").cast("double") / F.col("acquired")
    return costed.join(dates, "customer_id", "left").select(
        "customer_id", "cohort_month", "acquisition_channel", cost.alias("acquisition_cost"), "revenue",
        (F.col("revenue").cast("double") - cost).alias("profit"), "payback_date",
    )
