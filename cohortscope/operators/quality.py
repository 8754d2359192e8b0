"""Validation reports on the order history and the raw feed.

Reports are single aggregations over grouped rows: rows are first grouped by
all their columns (exact copies collapse, with a copy count), then by order
id, then summed, so each step is a hash aggregation with map-side combining and
no report needs a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_ROW_COLUMNS = ("order_id", "order_date", "customer_id", "channel", "revenue", "cost")


def _versions(orders: DataFrame) -> DataFrame:
    """Distinct order rows over all six columns (NULLs equal) with their copy counts."""
    return orders.groupBy(*ORDER_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _count_if(cond, weight="copies"):
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def orders_quality_report(orders: DataFrame) -> DataFrame:
    """One-row report: repeats, repeated order ids, missing values, refunds and odd dates."""
    per_id = (
        _versions(orders)
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            _count_if(F.col("customer_id").isNull()).alias("null_customer"),
            _count_if(F.col("customer_id") == "").alias("empty_customer"),
            _count_if(F.col("order_date").isNull()).alias("null_order_date"),
            _count_if(F.col("channel").isNull()).alias("null_channel"),
            _count_if(F.col("revenue").isNull()).alias("null_revenue"),
            _count_if(F.col("revenue") < 0).alias("negative_revenue"),
            _count_if(F.col("order_date") < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")).alias("dates_before_2000"),
        )
    )
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_id.agg(
        total("copies").alias("rows"),
        (total("copies") - total("versions")).alias("exact_repeat_rows"),
        F.count(F.when(F.col("copies") > 1, True)).alias("repeated_order_ids"),
        *[
            total(c).alias(c)
            for c in (
                "null_customer",
                "empty_customer",
                "null_order_date",
                "null_channel",
                "null_revenue",
                "negative_revenue",
                "dates_before_2000",
            )
        ],
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows: copies, distinct versions and their revenue total."""
    per_id = (
        _versions(orders)
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.sum(F.col("revenue") * F.col("copies")).cast("decimal(28,4)").alias("revenue_total"),
        )
    )
    return per_id.where(F.col("copies") >= 2)


def heavy_customers(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all order rows, with their row counts.

    Counts are exact: a per-customer count is a hash aggregation combined on the
    map side, so a hot account costs no more than any other.  Only the total row
    count (one number) reaches the driver.
    """
    n = orders.count()
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_approx"))
    return counts.where(F.col("orders_approx") >= F.lit(min_share * n))


def _render(df: DataFrame, name: str):
    """Text of a value as a user sees it: strings as is, numbers in decimal, timestamps ISO."""
    return F.col(name).cast("string")


def column_length_profile(df: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per column: 90th percentile text length and a display width (``column_name, p90_length, width``).

    Lengths are characters of the rendered value, NULLs ignored.  The exact
    percentile interpolates linearly between closest ranks; its buffer holds
    one counter per distinct length, so it stays small however many rows there
    are.  ``exact=False`` uses ``percentile_approx`` instead.  All columns are
    measured in one pass and the one-row result is turned into rows.
    """
    aggs = []
    for name in df.columns:
        length = F.length(_render(df, name))
        p90 = F.percentile(length, 0.9) if exact else F.percentile_approx(length, 0.9, accuracy).cast("double")
        aggs.append(p90.alias(name))
    wide = df.agg(*aggs)
    long = wide.unpivot([], list(df.columns), "column_name", "p90_length")
    width = F.greatest(
        F.lit(12),
        F.least(F.lit(40), F.length("column_name") + 4, F.floor("p90_length").cast("long") + 2),
    ).cast("long")
    return long.select("column_name", F.col("p90_length").cast("double").alias("p90_length"), width.alias("width"))
