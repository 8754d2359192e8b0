"""Plan shape: cohort metrics read the order history once and validate the feed in one scan."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from cohortscope.operators import doubles, payback
from cohortscope.plans import change_log
from cohortscope.plans import table_queries as q
from cohortscope.sources.tables import read_orders
from tests.conftest import data_dir

TABLES = "sf0.001"


def _scans(df, table: str) -> int:
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan parquet [^\n]*" + re.escape(table), plan))


@pytest.mark.parametrize(
    "query",
    [
        q.summary_cumulative,
        q.blended_vs_matched_cac,
        q.contribution_ltv,
        q.contribution_payback,
        q.ltv_cumulative_by_channel,
        q.summary_by_channel,
    ],
)
def test_orders_are_read_once(spark, query):
    assert _scans(query(spark, data_dir(TABLES)), "shop_orders.parquet") == 1


def test_projection_reads_a_checkpoint_not_the_orders(spark):
    assert _scans(q.ltv_projection_chain_ladder(spark, data_dir(TABLES)), "shop_orders.parquet") == 0


def test_feed_dedupe_reads_the_feed_once(spark):
    assert _scans(q.dedupe_order_feed(spark, data_dir(TABLES)), "order_feed.parquet") == 1


def _plan(df) -> str:
    df.collect()  # small tables; the plan is final after it
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_scores_come_from_cut_values_not_from_a_join_on_values(spark):
    assert "BroadcastNestedLoopJoin" in _plan(q.rfm_scores(spark, data_dir(TABLES)))


def test_cohort_changes_need_no_join(spark):
    months = spark.createDataFrame(
        [("C1", "", "2023-02", 1, 5), ("C1", "2023-03", "2023-01", 1, 7)],
        "customer_id string, arrival_month string, order_month string, orders long, revenue int",
    ).withColumn("revenue", F.col("revenue").cast("decimal(38,4)"))
    changes = change_log._customer_changes(months)
    assert "Join" not in _plan(changes)
    assert {(r["cohort_month"], r["new_customers_change"], int(r["revenue_change"])) for r in changes.collect()} == {
        ("2023-01", 1, 12), ("2023-02", -1, -5)
    }


def test_forecast_joins_a_checkpoint_not_the_orders(spark):
    assert _scans(q.revenue_forecast(spark, data_dir(TABLES)), "shop_orders.parquet") == 0


def test_paybacks_are_found_by_day(spark):
    costs = spark.createDataFrame([("C000000000", 100, 1)], "customer_id string, spend int, acquired long")
    costs = costs.withColumn("spend", F.col("spend").cast("decimal(28,4)"))
    assert _scans(payback.payback_dates(read_orders(spark, data_dir(TABLES)), costs), "shop_orders.parquet") == 1


def test_only_orders_near_another_are_paired(spark):
    assert _scans(doubles.probable_double_orders(read_orders(spark, data_dir(TABLES))), "shop_orders.parquet") == 0
