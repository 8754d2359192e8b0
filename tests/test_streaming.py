"""The streamed feed ends in the same state as the batch functions, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import cohorts, feed
from cohortscope.sources.tables import FEED_SCHEMA
from cohortscope.streaming import feed_stream


def _line(day, file, no, oid, odate, cust, ch, rev, hour=9):
    return (dt.datetime(2023, 1, day, hour), file, no, oid, odate, cust, ch, rev)


# Made-up export lines: a re-delivered file, a correction, a late line that moves a
# customer to an earlier cohort, a header line, bad values and missing markers.
BATCHES = [
    [
        _line(2, "d1.csv", 2, "1", "2023-01-01 10:00:00", "C1", "email", "10.5"),
        _line(2, "d1.csv", 3, "2", "2023-01-01", "C2", "search", "20"),
        _line(2, "d1.csv", 4, "order_id", "order_date", "customer_id", "channel", "revenue"),
        _line(2, "d1.csv", 5, "3", "2023-02-30", "C3", "search", "1"),
    ],
    [
        _line(3, "d1.csv", 2, "1", "2023-01-01 10:00:00", "C1", "email", "10.5"),
        _line(3, "d1.csv", 3, None, "2023-01-01", "C2", "search", "20"),
        _line(3, "d2.csv", 2, "2", "2023-01-01", "C2", "search", "15"),
        _line(3, "d2.csv", 3, "NA", "2023-01-02T08:00:00", "C4", "social", "$5"),
        _line(3, "d2.csv", 4, None, "2023-01-02", " C4 ", "social", "7"),
    ],
    [
        _line(20, "d3.csv", 2, "4", "2022-12-15 12:00:00", "C1", "email", "3"),
        _line(20, "d3.csv", 3, "5", "NULL", "C5", "email", "null"),
    ],
]


@pytest.fixture()
def landing(spark, scratch):
    path = os.path.join(scratch, "landing")
    return path


def _land(spark, path, i):
    spark.createDataFrame(BATCHES[i], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _all(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], FEED_SCHEMA)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_matches_batch_after_restarts(spark, scratch, landing):
    out = os.path.join(scratch, "out")
    for i in range(len(BATCHES)):
        _land(spark, landing, i)
        feed_stream.run_ingest(spark, landing, out, 1)
    feed_stream.run_ingest(spark, landing, out, 1)  # nothing new: no change
    accepted, rejected = feed.ingest_order_feed(_all(spark))
    got_accepted, got_rejected = feed_stream.read_ingested(spark, out)
    assert _bag(got_accepted) == _bag(accepted)
    assert _bag(got_rejected.select(*rejected.columns)) == _bag(rejected)
    current = feed.dedupe_order_feed(accepted)
    assert _bag(feed_stream.current_feed_orders(spark, out)) == _bag(current)
    orders = feed.feed_orders(current)
    months = feed_stream.current_customer_months(spark, out)
    assert _bag(cohorts.acquisition_counts(None, months)) == _bag(cohorts.acquisition_counts(orders))
    assert _bag(cohorts.cohort_revenue(None, months)) == _bag(cohorts.cohort_revenue(orders))
    daily = feed_stream.daily_order_totals(spark, out)
    expected = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
    )
    assert _bag(daily) == _bag(expected)
    # Line 3 of d1.csv came back without its order id: still one delivery.
    assert {str(r["order_day"]): r["orders"] for r in daily.collect()}["2023-01-01"] == 2


def test_totals_follow_every_batch(spark, scratch, landing):
    out = os.path.join(scratch, "out")
    for i in (2, 0, 1):  # files out of order
        _land(spark, landing, i)
        feed_stream.run_ingest(spark, landing, out, 1)
        current = feed_stream.current_feed_orders(spark, out)
        days = current.where("order_date IS NOT NULL").groupBy(F.to_date("order_date")).agg(
            F.count(F.lit(1)), F.sum("revenue").cast("decimal(28,4)")
        )
        assert _bag(feed_stream.daily_order_totals(spark, out)) == _bag(days)
        months = feed_stream.current_customer_months(spark, out)
        assert _bag(cohorts.cohort_revenue(None, months)) == _bag(cohorts.cohort_revenue(feed.feed_orders(current)))
