"""Payback ledger, gained and lost customers, value bands and the revenue forecast."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.operators import bands, cohorts, forecast
from cohortscope.plans import activity
from cohortscope.sources.tables import read_orders
from tests.conftest import data_dir
from tests.test_journeys import SCHEMA

SPEND_SCHEMA = "month string, channel string, spend decimal(18,4), campaign string"


def test_customers_gained_and_lost(spark, scratch):
    start = dt.datetime(2023, 1, 15)
    ids = {0: range(40_000), 1: range(30_000, 90_000), 3: range(5), 4: range(3, 9)}
    orders = None
    for month, customers in ids.items():
        part = spark.range(customers.start, customers.stop).select(
            F.lit(start + dt.timedelta(days=30 * month)).cast("timestamp_ntz").alias("order_date"), F.concat(F.lit("C"), "id").alias("customer_id")
        )
        orders = part if orders is None else orders.union(part).union(part.limit(3))
    activity.write_monthly_customers(orders, scratch)
    rows = {(r["from_month"], r["to_month"]): r[2:] for r in activity.customers_gained_lost(spark, scratch).collect()}
    name = lambda month: f"2023-{(start + dt.timedelta(days=30 * month)).month:02d}"
    assert len(rows) == 6
    for a, b in itertools.combinations(ids, 2):
        x, y = set(ids[a]), set(ids[b])
        allowed = max(0.05 * len(x | y), 1)
        for got, exact in zip(rows[name(a), name(b)], (x & y, x - y, y - x)):
            assert got >= 0 and abs(got - len(exact)) <= allowed


def test_bands_hold_the_right_share_of_draws(spark):
    rng = np.random.default_rng(3)
    sizes, rows = {"2022-01": 1, "2022-02": 2, "2022-03": 40, "2022-04": 400}, []
    for cohort, n in sizes.items():
        for c in range(n):
            for age in sorted({0, *rng.integers(0, 5, rng.integers(0, 4))}):
                amount = 50_000 if (cohort, c) == ("2022-03", 0) else float(np.round(rng.lognormal(3, 1), 2))
                when = dt.datetime(2022, int(cohort[-2:]) + int(age), 5)
                rows.append((len(rows), when, f"{cohort}-{c}", "a", None if rng.random() < 0.05 else Decimal(str(amount))))
    months = cohorts.customer_months(spark.createDataFrame(rows, SCHEMA))
    found = bands.ltv_curve_bands(months)
    got = found.collect()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, got))
    for r in got:
        assert r["customers"] == sizes[r["cohort_month"]]
        value = defaultdict(float)
        for _, when, customer, _, revenue in rows:
            if customer.startswith(r["cohort_month"]):
                value[customer] += float(revenue or 0) * (when.month - int(r["cohort_month"][-2:]) <= r["months_since_cohort"])
        values = np.array(list(value.values()))
        assert r["ltv"] == pytest.approx(values.mean())
        weights = rng.poisson(1.0, (20_000, len(values)))
        weights = weights[weights.sum(axis=1) > 0]
        draws = weights @ values / weights.sum(axis=1)
        slack = 1e-9 * np.abs(draws)
        for beyond, reached in (
            (draws < r["ltv_low"] - slack, draws <= r["ltv_low"] + slack), (draws > r["ltv_high"] + slack, draws >= r["ltv_high"] - slack)
        ):
            assert beyond.mean() <= 0.05 and reached.mean() >= 0.005


def test_poisson_numbers_have_mean_and_variance_one():
    weights = bands.draw_weights(np.arange(2000, dtype=np.int64) * 7919, bands.poisson_table())
    assert weights.shape == (2000, bands.DRAWS)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.01
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.1


def test_forecast_beats_last_year_and_ignores_the_future(spark):
    orders = read_orders(spark, data_dir("sf0.01")).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    rows = {r["order_month"]: r for r in forecast.revenue_forecast(cohorts.customer_months(orders)).collect()}
    assert sorted(rows) == [f"{y}-{m:02d}" for y in (2024, 2025) for m in range(1, 13)]
    months = cohorts.customer_months(orders).groupBy("order_month").agg(
        F.sum("revenue").alias("all"), F.sum(F.when(F.substring("cohort_month", 1, 4) < F.substring("order_month", 1, 4), F.col("revenue"))).alias("known")
    )
    actual = {r["order_month"]: (float(r["all"] or 0), float(r["known"] or 0)) for r in months.collect()}
    error = {"forecast": np.zeros(3), "repeat": np.zeros(3)}
    for m in range(1, 13):
        now, last, r = (actual[f"{y}-{m:02d}"] for y in (2024, 2023)), None, rows[f"2024-{m:02d}"]
        (total, known), (last_total, last_known) = now
        truth = np.array([total, known, total - known])
        error["forecast"] += np.abs(np.array([r["revenue_forecast"], r["revenue_known"], r["revenue_new"]]) - truth)
        error["repeat"] += np.abs(np.array([last_total, last_known, last_total - last_known]) - truth)
    assert (error["forecast"] <= error["repeat"] * [1, 1.5, 1.5]).all()

    early = cohorts.customer_months(orders.where("order_date < '2024-01-01'"))
    for r in forecast.revenue_forecast(early, years=(2024,)).collect():
        assert r["revenue_forecast"] == pytest.approx(rows[r["order_month"]]["revenue_forecast"])


def test_forecast_without_history(spark):
    months = cohorts.customer_months(spark.createDataFrame([], SCHEMA))
    assert {r["revenue_forecast"] for r in forecast.revenue_forecast(months).collect()} == {0.0}
