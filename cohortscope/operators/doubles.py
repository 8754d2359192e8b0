"""Orders a customer probably placed twice by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import micros_between
from cohortscope.functions.frames import checkpointed


def probable_double_orders(history: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Pairs of orders of one customer with the same amount and different ids, at most ``within_seconds`` apart.

    Most orders have no other of the same amount near them and are dropped first,
    by their neighbours in time.  Time is cut into slots of that length.  An order
    that is left looks for partners in its own slot and the two beside it, so the
    join is on equal values.  Neighbours are sought within 24 slots at a time, from
    noon to noon for an hour, and orders next to such a limit stay: even a customer
    with a large part of all orders is spread over many tasks.
    Refunds, free orders and orders without id, customer or date are left out.
    """
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("SECOND", start, F.col("order_date")) / within_seconds)
    orders = history.dropna(subset=["order_id", "customer_id", "order_date"]).where("revenue > 0").select(
        "customer_id", "revenue", "order_id", "order_date", slot.alias("slot")
    )
    stretch = Window.partitionBy("customer_id", "revenue", F.floor((F.col("slot") + 12) / 24)).orderBy("order_date")
    limit = within_seconds * 1_000_000
    near = (
        (micros_between(F.lag("order_date").over(stretch), "order_date") <= limit)
        | (micros_between("order_date", F.lead("order_date").over(stretch)) <= limit)
        | F.pmod(F.col("slot") + 12, F.lit(24)).isin(0, 23)
    )
    orders = checkpointed(orders.withColumn("near", near).where("near").drop("near").distinct())
    later = orders.select(
        "customer_id", "revenue", F.col("order_id").alias("double_order_id"), F.col("order_date").alias("double_date"),
        F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"),
    )
    apart = F.abs(micros_between("order_date", "double_date"))
    pairs = orders.join(later, ["customer_id", "revenue", "slot"]).where(
        (F.col("order_id") < F.col("double_order_id")) & (apart <= limit)
    )
    return pairs.groupBy("customer_id", "revenue", "order_id", "double_order_id").agg((F.min(apart) / 1e6).alias("seconds_apart"))
