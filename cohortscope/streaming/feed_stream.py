"""The order feed as a stream.

Export files land in a folder.  :func:`run_ingest` validates the lines as they
arrive and appends accepted orders and the quarantine, one folder per
micro-batch.  A replayed micro-batch overwrites its own folder, which together
with the checkpointed offsets gives exactly-once results.

Current orders follow the rules of the static feed: lines of the same file and
line number are one delivery, and the latest delivery of an order counts.  A line that comes back in another form, without
its order id for instance, therefore replaces nothing and counts once, in
whatever order files arrive.

Current metrics are kept as totals per day and per customer and month.  Reading
one first adds what newly ingested lines have changed (:func:`order_changes`);
orders that no new line concerns are not added up again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text
from cohortscope.operators import cohorts
from cohortscope.operators.feed import (
    ACCEPTED_COLUMNS,
    accepted_lines,
    dedupe_order_feed,
    feed_orders,
    rejected_lines,
    validate_feed,
)
from cohortscope.plans.storage import publish_run, published_runs
from cohortscope.sources.tables import FEED_SCHEMA, ORDER_COLUMNS


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines from Parquet export files landing in ``landing_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_ingest(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Validate all landed lines not yet processed; append accepted orders and quarantined lines.

    Runs until the landed files are consumed (``availableNow``) and can be
    rerun at any time: it resumes from its checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_feed(batch).persist()
        accepted_lines(checked).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/accepted", batch_id))
        rejected_lines(checked).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        checked.unpersist()

    query = (
        read_feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` tables written by :func:`run_ingest`."""
    accepted = spark.read.option("basePath", f"{out_dir}/accepted").parquet(f"{out_dir}/accepted")
    quarantine = spark.read.option("basePath", f"{out_dir}/quarantine").parquet(f"{out_dir}/quarantine")
    return accepted.select(*ACCEPTED_COLUMNS), quarantine.drop("batch_id")


def current_feed_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current version of every feed order that :func:`run_ingest` has accepted so far."""
    return dedupe_order_feed(read_ingested(spark, out_dir)[0])


def last_ingested_batch(spark: SparkSession, out_dir: str) -> int:
    """The highest micro-batch with accepted lines; -1 if there is none."""
    newest = spark.read.parquet(f"{out_dir}/accepted").agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else newest


def order_changes(spark: SparkSession, out_dir: str, after: int, upto: int) -> DataFrame:
    """How the micro-batches after ``after``, up to ``upto``, changed the current feed orders.

    Rows have the order columns and ``copies``: above 0 for orders that came in,
    below 0 for versions that a new line corrected or took the place of.

    Of the older lines, only those that share an order or a delivery with a new
    one are folded again.  They are found by semi-joins on their keys, so what is
    shuffled depends on the new lines, not on the age of the feed.
    """
    lines = spark.read.parquet(f"{out_dir}/accepted")
    new = lines.where((F.col("batch_id") > after) & (F.col("batch_id") <= upto))
    old = lines.where(F.col("batch_id") <= after)
    delivery = ["file_name", "line_no"]
    replaced = old.join(new.select(*delivery).distinct(), delivery, "left_semi")
    order_ids = new.select("order_id").union(replaced.select("order_id")).distinct()
    concerned = new.select(*delivery).union(old.join(order_ids, "order_id", "left_semi").select(*delivery)).distinct()
    known = old.join(concerned, delivery, "left_semi")
    now, before = (
        feed_orders(dedupe_order_feed(side.select(*ACCEPTED_COLUMNS))).withColumn("copies", F.lit(sign))
        for side, sign in ((known.union(new), 1), (known, -1))
    )
    return now.union(before).groupBy(*ORDER_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def _added_up(changes: DataFrame, *keys) -> DataFrame:
    amount = F.col("copies").cast("decimal(10,0)") * F.col("revenue")
    return changes.groupBy(*keys).agg(
        F.sum("copies").alias("orders"),
        F.sum(F.coalesce(amount, F.lit(0))).cast("decimal(38,4)").alias("revenue"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("copies")).otherwise(0)).alias("revenue_rows"),
    )


def _totals(spark: SparkSession, out_dir: str, table: str, *keys: str) -> DataFrame:
    """Orders and revenue per ``keys``, brought up to date with everything ingested."""
    path = f"{out_dir}/totals"
    runs = published_runs(spark, path)
    after, upto = runs[-1]["last_batch"] if runs else -1, last_ingested_batch(spark, out_dir)
    if not runs or upto > after:
        folder = f"{path}/{uuid.uuid4().hex}"
        order_changes(spark, out_dir, after, upto).write.parquet(f"{folder}/orders")
        changes = spark.read.parquet(f"{folder}/orders")
        _added_up(changes, F.col("order_date").cast("date").alias("order_day")).write.parquet(f"{folder}/days")
        _added_up(changes, "customer_id", month_text("order_date").alias("order_month")).write.parquet(f"{folder}/months")
        publish_run(spark, path, len(runs), folder, upto)
        runs = published_runs(spark, path)
    signed = spark.read.parquet(*[f"{run['folder']}/{table}" for run in runs])
    summed = signed.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("orders", "revenue", "revenue_rows")])
    return summed.where("orders > 0").withColumn("revenue", F.when(F.col("revenue_rows") > 0, F.col("revenue")))


def daily_order_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders and revenue per order day over the current feed orders."""
    days = _totals(spark, out_dir, "days", "order_day").where("order_day IS NOT NULL")
    return days.select("order_day", "orders", F.col("revenue").cast("decimal(28,4)").alias("revenue"))


def current_customer_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current feed orders per customer and order month, tagged with cohorts.

    Has the columns of :func:`~cohortscope.operators.cohorts.customer_months`
    that cohort metrics read, without the exact dates.
    """
    return cohorts.tag_cohorts(_totals(spark, out_dir, "months", "customer_id", "order_month"))
