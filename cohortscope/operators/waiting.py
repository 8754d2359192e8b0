"""How long customers take to order again, counting those still waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_order_curve(history: DataFrame, until: str = "2025-01-01") -> DataFrame:
    """Kaplan-Meier estimate of the share still waiting after each order day.

    Only orders dated before ``until`` count.  A customer's order days are
    numbered from 1; after each, the customer waits for the next.  Those without
    one are observed up to the day before ``until`` and count as at risk until
    then, so that recent customers don't make waits look short.  One row per
    order day number and wait after which somebody ordered.
    """
    last_day = F.date_sub(F.lit(until).cast("date"), 1)
    days = history.where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(until).cast("timestamp_ntz"))
    ).select("customer_id", F.to_date("order_date").alias("day")).distinct()
    by_day = Window.partitionBy("customer_id").orderBy("day")  # at most one row per calendar day
    following = F.lead("day").over(by_day)
    waits = days.select(
        F.row_number().over(by_day).cast("long").alias("order_number"), following.isNotNull().alias("ended"),
        F.datediff(F.coalesce(following, last_day), "day").cast("long").alias("wait_days"),
    )
    counts = waits.groupBy("order_number", "wait_days").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("ended").alias("ordered_again")
    )
    longest_first = Window.partitionBy("order_number").orderBy(F.desc("wait_days"))
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(longest_first)).where("ordered_again > 0")
    shortest_first = Window.partitionBy("order_number").orderBy("wait_days")
    still_waiting = F.product(1 - F.col("ordered_again") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("order_number", "wait_days", "at_risk", "ordered_again", still_waiting.alias("share_waiting"))
