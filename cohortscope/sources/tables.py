"""Parquet inputs.

A tables folder holds ``shop_orders.parquet`` (order history),
``media_spend.parquet`` (monthly spend invoices) and ``order_feed.parquet`` (raw
export lines).  Readers select the columns the metrics use by name, so the scan
reads only those columns, and cast to the canonical types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "channel", "revenue")
SPEND_COLUMNS = ("month", "channel", "spend")
FEED_COLUMNS = (
    "ingested_at",
    "file_name",
    "line_no",
    "order_id",
    "order_date",
    "customer_id",
    "channel",
    "revenue",
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("revenue", T.DecimalType(18, 4)),
    ]
)
SPEND_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend", T.DecimalType(18, 4)),
    ]
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("revenue", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns by name (plus ``extra``) and cast to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(c) for c in extra])


def read_orders(spark: SparkSession, tables_dir: str, with_cost: bool = False) -> DataFrame:
    """The order history as ``order_id, order_date, customer_id, channel, revenue`` (+ ``cost``)."""
    raw = spark.read.parquet(table_path(tables_dir, "shop_orders"))
    df = conform(raw, ORDER_SCHEMA, extra=("cost",) if with_cost else ())
    if with_cost:
        df = df.withColumn("cost", F.col("cost").cast(T.DecimalType(18, 4)))
    return df


def read_spend(spark: SparkSession, tables_dir: str, with_campaign: bool = False) -> DataFrame:
    """Media spend as ``month, channel, spend`` (+ ``campaign``)."""
    raw = spark.read.parquet(table_path(tables_dir, "media_spend"))
    extra = ("campaign",) if with_campaign else ()
    return conform(raw, SPEND_SCHEMA, extra)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order feed lines, every value still text."""
    return conform(spark.read.parquet(table_path(tables_dir, "order_feed")), FEED_SCHEMA)
