"""Cohort figures kept current as feed lines arrive, and a log of what changed them.

The figures of a cohort are its new customers and their revenue.  A run looks at
newly ingested lines only.  Each adds an order and takes back the version it
corrects, as signed amounts per customer and month.  Only customers with such
amounts are placed in their cohort again, so a late order costs no more than the
months of its own customer.

Every run writes a folder of its own and publishes it in one last step, with the
ingest batches it covers.  A run that stops before that leaves no trace in the
results, and the next one does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_text
from cohortscope.plans.storage import publish_run, published_runs

VERSION_SCHEMA = (
    "file_name string, line_no long, ingested_at timestamp_ntz, order_id long, order_date timestamp_ntz, "
    "customer_id string, revenue decimal(18,4)"
)
CHANGE_SCHEMA = "arrival_month string, cohort_month string, new_customers_change long, revenue_change decimal(38,4)"
BEFORE = ""  # arrival month of everything known before a run; sorts first


def _signed_months(orders: DataFrame, arrival_month: Column, sign: Column) -> DataFrame:
    """Orders of known customers added up by customer, arrival month and order month."""
    return orders.where("customer_id IS NOT NULL").groupBy(
        "customer_id", arrival_month.alias("arrival_month"), month_text("order_date").alias("order_month")
    ).agg(F.sum(sign).alias("orders"), F.sum(sign * F.coalesce("revenue", F.lit(0))).cast("decimal(38,4)").alias("revenue"))


def _customer_changes(months: DataFrame) -> DataFrame:
    """What every arrival month changed in the cohorts, from the signed months of the customers concerned.

    A customer leaves the cohort they were in with all their revenue and enters
    the one they are in now, usually the same.
    """
    line = F.struct("arrival_month", "order_month", "orders", "revenue")
    amount = lambda x: x.cast("decimal(38,4)")

    def placed(lines: Column, at: Column) -> Column:
        """Cohort and revenue of a customer once the lines of month ``at`` have arrived."""
        known = F.filter(lines, lambda x: x["arrival_month"] <= at)
        orders = lambda month: F.aggregate(
            F.filter(known, lambda x: x["order_month"] == month), F.lit(0).cast("long"), lambda total, x: total + x["orders"]
        )
        return F.struct(
            at.alias("at"), F.array_min(F.filter(F.array_distinct(known["order_month"]), lambda month: orders(month) > 0)).alias("cohort"),
            F.aggregate(known, amount(F.lit(0)), lambda total, x: amount(total + x["revenue"])).alias("revenue"),
        )

    entry = lambda at, sign, place: F.struct(
        at.alias("arrival_month"), place["cohort"].alias("cohort_month"), F.lit(sign).cast("long").alias("customers"),
        amount(sign * place["revenue"]).alias("revenue"),
    )
    # A customer has at most one line per pair of months, so they fit in one row.
    customers = months.groupBy("customer_id").agg(F.collect_list(line).alias("lines")).select(
        "lines", F.array_sort(F.array_distinct("lines.arrival_month")).alias("moments")
    ).select(F.transform("moments", lambda at: placed(F.col("lines"), at)).alias("places"))
    moved = customers.select(F.explode(F.transform("places", lambda now, i: F.struct(
        now.alias("now"), F.when(i > 0, F.get("places", i - 1)).alias("before")
    ))).alias("move")).select("move.*")
    return moved.where(F.col("now.at") != BEFORE).select(
        F.inline(F.array(entry(F.col("now.at"), 1, F.col("now")), entry(F.col("now.at"), -1, F.col("before"))))
    ).where("cohort_month IS NOT NULL").groupBy("arrival_month", "cohort_month").agg(
        F.sum("customers").alias("new_customers_change"), F.sum("revenue").cast("decimal(38,4)").alias("revenue_change")
    )


class ChangeLog:
    """The tables kept under ``path``: signed customer months, order versions, changes and figures."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _runs(self) -> list[Row]:
        return published_runs(self.spark, self.path)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{run['folder']}/{table}" for run in self._runs()])

    def changes(self) -> DataFrame:
        """Per arrival month and cohort: by how much new customers and revenue changed."""
        totals = self._read("changes").groupBy("arrival_month", "cohort_month").agg(
            F.sum("new_customers_change").alias("new_customers_change"),
            F.sum("revenue_change").cast("decimal(28,4)").alias("revenue_change"),
        )
        return totals.where("new_customers_change <> 0 OR revenue_change <> 0")

    def figures(self) -> DataFrame:
        """Current ``cohort_month, new_customers, revenue``, as the latest run stored them."""
        return self.spark.read.parquet(f"{self._runs()[-1]['folder']}/figures")

    def _publish(self, run: int, folder: str, last_batch: int) -> None:
        publish_run(self.spark, self.path, run, folder, last_batch)

    def start(self, history: DataFrame) -> None:
        """Stores the figures of the order history alone; does nothing if that has been done."""
        if self._runs():
            return
        folder = f"{self.path}/{uuid.uuid4().hex}"
        _signed_months(history, F.lit(BEFORE), F.lit(1)).write.parquet(f"{folder}/months")
        months = self.spark.read.parquet(f"{folder}/months")
        figures = (
            months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"), F.sum("revenue").alias("revenue"))
            .where("cohort_month IS NOT NULL").groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
        )
        figures.write.parquet(f"{folder}/figures")
        self.spark.createDataFrame([], VERSION_SCHEMA).write.parquet(f"{folder}/versions")
        self.spark.createDataFrame([], CHANGE_SCHEMA).write.parquet(f"{folder}/changes")
        self._publish(0, folder, -1)

    def update(self, feed_dir: str) -> None:
        """Takes in the lines that :func:`~cohortscope.streaming.feed_stream.run_ingest` has accepted since the last run.

        Runs must follow the order of arrival; how lines are dealt to them makes
        no difference then.
        """
        latest = self._runs()[-1]
        accepted = self.spark.read.parquet(f"{feed_dir}/accepted").where(F.col("batch_id") > latest["last_batch"])
        last_batch = accepted.agg(F.max("batch_id")).first()[0]
        if last_batch is None:
            return
        folder = f"{self.path}/{uuid.uuid4().hex}"
        known = self._read("versions")
        values = ["ingested_at", "order_id", "order_date", "customer_id", "revenue"]
        # The first delivery of a line counts, in this run or an earlier one.
        accepted.groupBy("file_name", "line_no").agg(F.min(F.struct(values)).alias("line")).select(
            "file_name", "line_no", "line.*"
        ).join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").write.parquet(f"{folder}/versions")
        versions = self.spark.read.parquet(f"{folder}/versions")

        place = F.struct("ingested_at", "file_name", "line_no")
        current = known.join(versions.select("order_id").distinct(), "order_id", "left_semi").groupBy("order_id").agg(
            F.max(F.struct("ingested_at", "file_name", "line_no", "order_date", "customer_id", "revenue")).alias("line")
        ).select("order_id", "line.*", F.lit(False).alias("new"))
        order = Window.partitionBy("order_id")
        line = F.struct("order_date", "customer_id", "revenue")
        chain = (
            versions.where("order_id IS NOT NULL").withColumn("new", F.lit(True)).unionByName(current).withColumn("place", place)
            .withColumn("published", F.max(F.when(~F.col("new"), F.col("place"))).over(order))
            .where(F.col("published").isNull() | (F.col("place") >= F.col("published")))  # versions older than the current one
            .withColumn("corrected", F.lag(line).over(order.orderBy("place")))
        ).where("new")
        arrived = month_text("ingested_at").alias("arrival_month")
        added = chain.select(arrived, F.lit(1).alias("sign"), line.alias("line")).union(
            versions.where("order_id IS NULL").select(arrived, F.lit(1), line)
        )
        signed = added.union(chain.where("corrected IS NOT NULL").select(arrived, F.lit(-1), "corrected"))
        _signed_months(signed.select("arrival_month", "sign", "line.*"), F.col("arrival_month"), F.col("sign")).write.parquet(f"{folder}/months")

        months = self.spark.read.parquet(f"{folder}/months")
        earlier = self._read("months").join(months.select("customer_id"), "customer_id", "left_semi").groupBy(
            "customer_id", F.lit(BEFORE).alias("arrival_month"), "order_month"
        ).agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
        _customer_changes(earlier.unionByName(months)).write.parquet(f"{folder}/changes")
        changes = self.spark.read.parquet(f"{folder}/changes").select("cohort_month", "new_customers_change", "revenue_change")
        self.figures().union(changes).groupBy("cohort_month").agg(
            F.sum("new_customers").alias("new_customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
        ).where("new_customers <> 0 OR revenue <> 0").write.parquet(f"{folder}/figures")
        self._publish(latest["run"] + 1, folder, last_batch)
