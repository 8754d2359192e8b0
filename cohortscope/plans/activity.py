"""Customers gained and lost between any two months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text

# 2^14 values per month keep every answer within 5 percent of the customers of both months,
# six standard errors away, in about 128 KB.
SKETCH_SIZE = 14


def write_monthly_customers(history: DataFrame, path: str) -> None:
    """Stores a theta sketch of the customers active in each month under ``path``, replacing earlier ones."""
    active = history.dropna(subset=["customer_id", "order_date"])
    active.groupBy(month_text("order_date").alias("month")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    ).write.mode("overwrite").parquet(path)


def customers_gained_lost(spark: SparkSession, path: str) -> DataFrame:
    """Roughly how many customers were kept, lost and gained between every two months stored under ``path``.

    Sketches can be intersected and subtracted, so no order is read.
    """
    months = spark.read.parquet(path)
    before = months.select(F.col("month").alias("from_month"), F.col("customers").alias("a"))
    after = months.select(F.col("month").alias("to_month"), F.col("customers").alias("b"))
    about = lambda sketch, name: F.theta_sketch_estimate(sketch).alias(name)
    return before.join(after, F.col("from_month") < F.col("to_month")).select(
        "from_month", "to_month", about(F.theta_intersection("a", "b"), "kept_approx"),
        about(F.theta_difference("a", "b"), "lost_approx"), about(F.theta_difference("b", "a"), "gained_approx"),
    )
