"""Hand-checked values on the sample and edge inputs, one test per rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import cohorts, ltv, summary
from tests.fixtures import edge_orders, edge_spend, sample_orders, sample_spend


def _by(df, key="cohort_month"):
    return {r[key]: r.asDict() for r in df.collect()}


def _inputs(orders):
    months = cohorts.customer_months(orders)
    return cohorts.cohort_ages(orders, months), cohorts.acquisition_counts(orders, months)


@pytest.fixture(scope="module")
def sample(spark):
    return sample_orders(spark), sample_spend(spark)


@pytest.fixture(scope="module")
def edge(spark):
    return edge_orders(spark), edge_spend(spark)


def test_ltv_cumulative_matrix_unit_case(spark):
    revenue = spark.createDataFrame([("2023-01", 0, 100.0), ("2023-01", 1, 50.0)], "cohort_month string, months_since_cohort bigint, revenue double")
    counts = spark.createDataFrame([("2023-01", 10)], "cohort_month string, new_customers bigint")
    ages = revenue.join(counts, "cohort_month")
    row = ltv.ltv_cumulative_matrix(ages, [0, 1]).collect()[0]
    assert row["m0"] == 10.0 and row["m1"] == 15.0


def test_sample_summary_matches_the_published_report(sample):
    orders, spend = sample
    revenue, counts = _inputs(orders)
    got = _by(summary.summary_cumulative(revenue, spend))
    expected = {
        "2023-01": (68.995, 800.0, 0.08624375000000001),
        "2023-02": (89.0, 1840.0, 0.0483695652173913),
        "2023-03": (82.5, 985.0, 0.08375634517766498),
        "2023-04": (67.5, 1045.0, 0.0645933014354067),
        "2023-05": (140.0, 2220.0, 0.06306306306306306),
    }
    assert set(got) == set(expected)
    for month, (value, cost, r) in expected.items():
        g = got[month]
        assert math.isclose(g["LTV_latest_cumulative"], value, rel_tol=1e-12)
        assert math.isclose(g["CAC"], cost, rel_tol=1e-12)
        assert math.isclose(g["LTV_to_CAC"], r, rel_tol=1e-12)


def test_edge_cohorts_and_channels(edge):
    orders, _ = edge
    firsts = _by(cohorts.first_orders(orders), "customer_id")
    assert firsts["A"]["cohort_month"] == "2022-12" and firsts["A"]["acquisition_channel"] == "search"
    assert firsts["D"]["acquisition_channel"] == "email"  # same-day tie goes to the lower order id
    assert firsts[None]["cohort_month"] == "2023-04"
    counts = _by(cohorts.acquisition_counts(orders))
    assert {m: r["new_customers"] for m, r in counts.items()} == {
        "2022-12": 2, "2023-02": 1, "2023-03": 1, "2023-04": 0, "2023-05": 1
    }
    tagged = cohorts.cohort_orders(orders).collect()
    assert len(tagged) == 10  # the duplicate row counts twice, the NULL customer is left out
    assert {r["order_id"]: r["months_since_cohort"] for r in tagged if r["customer_id"] == "A"} == {1: 1, 2: 0, 3: None}


def test_edge_ltv_and_summaries(edge):
    orders, spend = edge
    revenue, counts = _inputs(orders)
    s = _by(summary.summary_cumulative(revenue, spend))
    assert set(s) == {"2022-12", "2023-02", "2023-03", "2023-05"}
    assert s["2022-12"]["LTV_latest_cumulative"] == 20.5
    assert math.isclose(s["2022-12"]["LTV_to_CAC"], 0.3416666666666667, rel_tol=1e-12)
    assert s["2023-03"]["LTV_to_CAC"] is None and s["2023-05"]["LTV_latest_cumulative"] is None
    latest = _by(summary.ltv_latest_vs_cac(revenue, spend))
    assert latest["2022-12"]["ltv_latest_non_cumulative"] == -2.0
    grid = _by(ltv.ltv_cumulative_matrix(revenue, [0, 1, 3]))
    assert (grid["2022-12"]["m0"], grid["2022-12"]["m1"], grid["2022-12"]["m3"]) == (20.0, 22.5, 20.5)
    assert (grid["2023-05"]["m0"], grid["2023-05"]["m3"]) == (0.0, 0.0)
    report = _by(summary.report_summary(revenue, spend))
    assert report["2023-05"]["LTV_to_CAC"] == 0.0 and report["2023-02"]["LTV_to_CAC"] is None
    inf = _by(summary.report_summary(revenue, spend, zero_cac="inf"))
    assert inf["2023-02"]["LTV_to_CAC"] == math.inf and inf["2023-03"]["LTV_to_CAC"] == math.inf


def test_results_do_not_depend_on_partitioning(edge):
    orders, spend = edge
    base = sorted(map(tuple, summary.summary_cumulative(_inputs(orders)[0], spend).collect()))
    for n in (1, 3, 7):
        shuffled = orders.repartition(n)
        assert sorted(map(tuple, summary.summary_cumulative(_inputs(shuffled)[0], spend).collect())) == base


def test_date_typed_spend_months_match_cohorts(sample, spark):
    orders, spend = sample
    dated = spend.withColumn("month", F.to_date(F.concat("month", F.lit("-01"))))
    ages = cohorts.cohort_ages(orders)
    text = _by(summary.summary_cumulative(ages, spend))
    as_dates = _by(summary.summary_cumulative(ages, dated))
    assert text == as_dates


def test_empty_input_gives_empty_typed_results(spark, sample):
    orders, spend = sample
    empty = orders.limit(0)
    ages = cohorts.cohort_ages(empty)
    assert summary.summary_cumulative(ages, spend).count() == 0
    assert summary.report_summary(ages, spend).columns == ["cohort_month", "LTV_latest", "CAC", "LTV_to_CAC"]
    assert ltv.ltv_cumulative_matrix_observed(ages).count() == 0
