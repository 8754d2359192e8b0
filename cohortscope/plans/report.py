"""Report jobs: the cumulative value grid and Summary tables, CSV export and dated snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.frames import checkpointed
from cohortscope.operators import cohorts, ltv, summary
from cohortscope.plans.mart import materialize_mart
from cohortscope.sources.csv import read_orders_csv, read_spend_csv

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("cohort_month", T.StringType()),
        T.StructField("LTV_latest_cumulative", T.DoubleType()),
        T.StructField("CAC", T.DoubleType()),
        T.StructField("LTV_to_CAC", T.DoubleType()),
    ]
)


def write_report(grid: DataFrame, summary_df: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Write the ``LTV_cumulative`` grid and the ``Summary`` table under ``out_dir``, replacing earlier ones.

    Both tables have one row per cohort month; CSV output has a header row.
    """
    for name, df in (("LTV_cumulative", grid), ("Summary", summary_df)):
        writer = df.orderBy("cohort_month").coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(f"{out_dir}/{name}")
        else:
            writer.format(fmt).save(f"{out_dir}/{name}")


def read_report_table(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(f"{out_dir}/{name}")
    return spark.read.format(fmt).load(f"{out_dir}/{name}")


def run_cohort_report(spark: SparkSession, orders_csv: str, spend_csv: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Command-line report job: orders and spend CSVs to the grid and Summary tables.

    Reads both files by header name, builds the cumulative grid over every age
    observed in any cohort and the Summary (grid value at the highest age
    against zero-filled CAC), writes them to ``out_dir`` and returns the stored
    Summary.
    """
    orders = read_orders_csv(spark, orders_csv)
    spend = read_spend_csv(spark, spend_csv)
    ages = cohorts.cohort_ages(orders)
    grid = ltv.ltv_cumulative_matrix_observed(ages)
    write_report(grid, summary.report_summary(ages, spend), out_dir, fmt)
    return read_report_table(spark, out_dir, "Summary", fmt)


def run_notebook_report(orders: DataFrame, spend: DataFrame, out_dir: str, preview_rows: int = 10) -> DataFrame:
    """Notebook report job: mart, a preview of the earliest orders, grid and channel-matched Summary.

    The mart goes to ``out_dir/mart``, the preview of the ``preview_rows``
    earliest cohort-tagged orders to ``out_dir/preview`` (and is printed), and
    the report tables to ``out_dir``.  Returns the stored Summary.
    """
    spark = orders.sparkSession
    mart = materialize_mart(orders, f"{out_dir}/mart")
    preview = cohorts.earliest_orders(orders, preview_rows, tagged=mart["fct"])
    preview.write.mode("overwrite").parquet(f"{out_dir}/preview")
    spark.read.parquet(f"{out_dir}/preview").orderBy(F.asc_nulls_last("order_date"), "order_id").show(preview_rows, truncate=False)
    fact = mart["fact_orders"].select("order_id", "order_date", "customer_id", "channel", "revenue")
    # Both tables come from these few rows, so the orders are rolled up once.
    ages = checkpointed(cohorts.cohort_ages(fact))
    grid = ltv.ltv_cumulative_matrix_observed(ages)
    result = summary.summary_channel_matched(ages, mart["first_orders"], spend)
    write_report(grid, result, out_dir)
    return read_report_table(spark, out_dir, "Summary")


def write_summary_csv(summary_df: DataFrame, path: str) -> DataFrame:
    """Write the cumulative summary as one headed CSV file sorted by cohort month; return it read back.

    The summary has one row per cohort month, so a single output partition is
    bounded by the calendar.  NULL is written as an empty field.
    """
    spark = summary_df.sparkSession
    ordered = summary_df.select(*[f.name for f in SUMMARY_SCHEMA.fields]).orderBy(F.asc_nulls_last("cohort_month"))
    ordered.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
    return spark.read.schema(SUMMARY_SCHEMA).option("header", True).csv(path)


def append_snapshot(summary_df: DataFrame, as_of: dt.date, table_path: str) -> DataFrame:
    """Store ``summary_df`` as the snapshot of ``as_of`` in a table keeping one snapshot per date.

    The table is partitioned by ``as_of`` and written with dynamic partition
    overwrite: a rerun for the same date replaces that snapshot only, and other
    dates stay untouched.  Returns the stored snapshot of ``as_of``.
    """
    spark = summary_df.sparkSession
    dated = summary_df.withColumn("as_of", F.lit(as_of).cast("date"))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(table_path)
    )
    schema = T.StructType([T.StructField("as_of", T.DateType()), *SUMMARY_SCHEMA.fields])
    stored = spark.read.schema(schema).parquet(table_path)
    return stored.where(F.col("as_of") == F.lit(as_of).cast("date")).select(*[f.name for f in schema.fields])
