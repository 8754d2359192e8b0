"""Sources, sinks and whole jobs: CSV reading, mart, views, reports, snapshots and merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import cohorts, summary
from cohortscope.plans import  report
from tests.fixtures import edge_orders, edge_spend


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_summary_csv_is_one_sorted_file(spark, scratch):
    orders, spend = edge_orders(spark), edge_spend(spark)
    s = summary.summary_cumulative(cohorts.cohort_ages(orders), spend)
    out = os.path.join(scratch, "summary_csv")
    back = report.write_summary_csv(s, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines[0] == "cohort_month,LTV_latest_cumulative,CAC,LTV_to_CAC"
    assert [line.split(",")[0] for line in lines[1:]] == sorted(line.split(",")[0] for line in lines[1:])
    assert _bag(back) == _bag(s)


def test_snapshots_replace_only_their_date(spark, scratch):
    orders, spend = edge_orders(spark), edge_spend(spark)
    s = summary.summary_cumulative(cohorts.cohort_ages(orders), spend)
    table = os.path.join(scratch, "snapshots")
    report.append_snapshot(s, dt.date(2024, 1, 1), table)
    report.append_snapshot(s, dt.date(2024, 2, 1), table)
    report.append_snapshot(s.where(F.col("cohort_month") == "2022-12"), dt.date(2024, 2, 1), table)
    stored = spark.read.parquet(table)
    assert stored.where(F.col("as_of") == "2024-01-01").count() == 4
    assert stored.where(F.col("as_of") == "2024-02-01").count() == 1


def test_report_job_from_csv_files(spark, scratch):
    orders, spend = edge_orders(spark), edge_spend(spark)
    o_path, s_path = os.path.join(scratch, "o.csv"), os.path.join(scratch, "s.csv")
    orders.select([F.col(c).cast("string") for c in orders.columns]).coalesce(1).write.option("header", True).csv(o_path)
    spend.select([F.col(c).cast("string") for c in spend.columns]).coalesce(1).write.option("header", True).csv(s_path)
    out = os.path.join(scratch, "report")
    result = report.run_cohort_report(spark, o_path, s_path, out)
    expected = summary.report_summary(cohorts.cohort_ages(orders), spend)
    assert _bag(result) == _bag(expected)
    grid = report.read_report_table(spark, out, "LTV_cumulative")
    assert [c for c in grid.columns if c.startswith("m")] == ["m0", "m1", "m3"]  # no order at age 2


def test_notebook_report_rolls_the_orders_up_once(spark, scratch, monkeypatch):
    plans = []

    def write(grid, *rest):
        plans.append(grid._jdf.queryExecution().executedPlan().toString())
        return write_report(grid, *rest)

    write_report = report.write_report
    monkeypatch.setattr(report, "write_report", write)
    report.run_notebook_report(edge_orders(spark), edge_spend(spark), os.path.join(scratch, "notebook"))
    assert len(plans) == 1 and "FileScan" not in plans[0]
