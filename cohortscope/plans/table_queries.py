"""Every metric as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder with ``shop_orders.parquet``, ``media_spend.parquet``
and ``order_feed.parquet``.  Each function reads what it needs (only the
columns it uses reach the scan) and returns a lazy DataFrame; nothing is
collected unless the metric's shape depends on the data (the observed-age grid)
or an iterative fit needs a few numbers per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import (
    bands,
    behaviour,
    breaks,
    cac,
    cohorts,
    doubles,
    feed,
    forecast,
    journeys,
    ltv,
    quality,
    spend,
    summary,
    waiting,
)
from cohortscope.sources.tables import read_feed, read_orders, read_spend


class _Inputs:
    """Lazily built shared intermediates of one job, so Spark can reuse their exchanges."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.orders = read_orders(spark, tables_dir)
        self.spend = read_spend(spark, tables_dir)
        self.months = cohorts.customer_months(self.orders)
        self.ages = cohorts.cohort_ages(self.orders, self.months)
        self.counts = cohorts.acquisition_counts(self.orders, self.months)

    @property
    def firsts(self) -> DataFrame:
        return cohorts.first_orders(self.orders)

    def latest_order_month(self, known_customers_only: bool = False) -> str | None:
        """The last non-NULL order month (one value), optionally over orders with a customer only."""
        orders = self.orders.where(F.col("customer_id").isNotNull()) if known_customers_only else self.orders
        row = orders.agg(F.max("order_date").alias("m")).collect()[0]
        return None if row["m"] is None else row["m"].strftime("%Y-%m")


# --- mart -------------------------------------------------------------------------------------


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.fact_orders(read_orders(spark, tables_dir))


def first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.first_orders(read_orders(spark, tables_dir))


def cohort_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_orders(read_orders(spark, tables_dir))


def earliest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.earliest_orders(read_orders(spark, tables_dir), 10)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_value(read_orders(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.top_customers_by_revenue(read_orders(spark, tables_dir), 20)


def revenue_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.revenue_by_channel_month(read_orders(spark, tables_dir))


# --- cohorts ----------------------------------------------------------------------------------


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(read_orders(spark, tables_dir))


def acquisition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _Inputs(spark, tables_dir).counts


def cohort_calendar_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_calendar_revenue(read_orders(spark, tables_dir))


def cohort_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_active_customers(read_orders(spark, tables_dir))


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    active = cohorts.cohort_active_customers(read_orders(spark, tables_dir))
    ages = (0, 1, 2, 3, 6, 12, 24)
    age = F.col("months_since_cohort")
    return active.groupBy("cohort_month").agg(
        *[F.coalesce(F.max(F.when(age == k, F.col("retention"))), F.lit(0.0)).alias(f"r{k}") for k in ages]
    )


def acquisition_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.acquisition_channel_mix(read_orders(spark, tables_dir))


def cohort_revenue_rollup_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_rollup_yearly(read_orders(spark, tables_dir))


def new_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.new_customers_approx(read_orders(spark, tables_dir))


def revenue_quantiles_by_cohort_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.revenue_quantiles_by_cohort_approx(read_orders(spark, tables_dir))


# --- spend and CAC ----------------------------------------------------------------------------


def spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_month(read_spend(spark, tables_dir))


def spend_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_channel_month(read_spend(spark, tables_dir))


def unmatched_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return spend.unmatched_spend(i.spend, i.counts)


def clean_media_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.ingest import write_clean_spend
    from cohortscope.plans.storage import job_dir

    clean, _quarantine = write_clean_spend(
        read_spend(spark, tables_dir, with_campaign=True), job_dir(spark, "clean_spend", tables_dir)
    )
    return clean


def spend_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_quality_report(read_spend(spark, tables_dir, with_campaign=True))


def cac_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.cac_by_cohort(i.counts, i.spend)


def cac_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.cac_zero_filled(i.counts, i.spend)


def cac_channel_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.cac_channel_matched(i.firsts, i.spend)


def cac_channel_matched_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.cac_channel_matched(i.firsts, i.spend, spend_once=True)


def cac_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.cac_by_channel(i.firsts, i.spend)


def blended_vs_matched_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_orders(spark, tables_dir)
    return cac.blended_vs_matched_cac(cohorts.first_orders(orders), read_spend(spark, tables_dir))


def channel_spend_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _rejected = spend.clean_media_spend(read_spend(spark, tables_dir, with_campaign=True))
    return cac.channel_spend_response(acquisition_channel_mix(spark, tables_dir), clean)


def ltv_cac_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return cac.ltv_cac_confidence(i.months, i.spend)


# --- LTV --------------------------------------------------------------------------------------


def ltv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_by_cohort(i.ages)


def ltv_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_cumulative(i.ages)


def ltv_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_matrix(i.ages, ltv.DEFAULT_AGES)


def ltv_cumulative_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_cumulative_matrix(i.ages, ltv.DEFAULT_AGES)


def ltv_cumulative_matrix_observed_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_cumulative_matrix_observed(i.ages)


def ltv_target_at_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_at_age(i.ages, age=2, uplift=0.10)


def ltv_cumulative_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = cohorts.customer_months(read_orders(spark, tables_dir), with_channel=True)
    return ltv.ltv_cumulative_by_channel(months)


def contribution_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_orders(spark, tables_dir, with_cost=True)
    months = cohorts.customer_months(orders, with_contribution=True)
    return ltv.contribution_ltv(months).select("cohort_month", "months_since_cohort", "contribution_cumulative")


def ltv_projection_chain_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return ltv.ltv_projection_chain_ladder(i.ages, horizon=24)


def ltv_projection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_projection_backtest(_Inputs(spark, tables_dir).ages, horizon=12)


def ltv_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv.ltv_change_drivers(cohorts.customer_months(read_orders(spark, tables_dir), with_channel=True), age=2)


def ltv_curve_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.ltv_curve_bands(_Inputs(spark, tables_dir).months)


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.revenue_forecast(_Inputs(spark, tables_dir).months, years=(2024, 2025))


# --- summaries --------------------------------------------------------------------------------


def summary_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.summary_cumulative(i.ages, i.spend)


def ltv_latest_vs_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.ltv_latest_vs_cac(i.ages, i.spend)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.report_summary(i.ages, i.spend)


def report_summary_inf(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.report_summary(i.ages, i.spend, zero_cac="inf")


def summary_channel_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.summary_channel_matched(i.ages, i.firsts, i.spend)


def summary_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_orders(spark, tables_dir)
    months = cohorts.customer_months(orders, with_channel=True)
    return summary.summary_by_channel(months, read_spend(spark, tables_dir))


def ltv_cac_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.ltv_cac_series(report_summary(spark, tables_dir))


def months_to_breakeven(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.months_to_breakeven(i.ages, i.spend)


def cohort_ltv_cac_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.cohort_ltv_cac_trend(summary_cumulative(spark, tables_dir))


def scale_or_pause(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.scale_or_pause(summary_cumulative(spark, tables_dir))


def summary_at_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _Inputs(spark, tables_dir)
    return summary.summary_at_age(i.ages, i.spend, i.latest_order_month(), age=6)


def contribution_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_orders(spark, tables_dir, with_cost=True)
    months = cohorts.customer_months(orders, with_contribution=True)
    return summary.contribution_payback(ltv.contribution_ltv(months), read_spend(spark, tables_dir))


# --- behaviour --------------------------------------------------------------------------------


def repeat_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.repeat_rate_by_cohort(read_orders(spark, tables_dir))


def time_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.time_to_second_order(read_orders(spark, tables_dir))


def channel_switching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.channel_switching(read_orders(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.rfm_scores(read_orders(spark, tables_dir), as_of="2025-01-01 00:00:00")


def customer_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_reactivation(read_orders(spark, tables_dir), dormancy_days=180)


# --- quality ----------------------------------------------------------------------------------


def orders_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orders_quality_report(read_orders(spark, tables_dir, with_cost=True))


def duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_orders(read_orders(spark, tables_dir, with_cost=True))


def heavy_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.heavy_customers(read_orders(spark, tables_dir), min_share=0.01)


def column_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_length_profile(read_feed(spark, tables_dir), exact=True)


def column_length_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_length_profile(read_feed(spark, tables_dir), exact=False)


# --- order feed -------------------------------------------------------------------------------


def ingest_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.ingest import write_ingested_feed
    from cohortscope.plans.storage import job_dir

    accepted, _quarantine = write_ingested_feed(read_feed(spark, tables_dir), job_dir(spark, "ingest", tables_dir))
    return accepted


def feed_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    _accepted, rejected = feed.ingest_order_feed(read_feed(spark, tables_dir))
    return feed.feed_rejects_by_reason(rejected)


def dedupe_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _rejected = feed.ingest_order_feed(read_feed(spark, tables_dir))
    return feed.dedupe_order_feed(accepted)


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _rejected = feed.ingest_order_feed(read_feed(spark, tables_dir))
    return feed.feed_arrival_lag(accepted)


# --- jobs that store tables (outputs go under the cluster's shared folder) ---------------------


def register_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.mart import register_inputs as publish

    publish(read_orders(spark, tables_dir), read_spend(spark, tables_dir))
    return spark.table("orders")


def sql_mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.mart import materialize_mart
    from cohortscope.plans.storage import job_dir

    return materialize_mart(read_orders(spark, tables_dir), job_dir(spark, "mart", tables_dir))["fct"]


def sql_views_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.mart import publish_sql_views
    from cohortscope.plans.storage import job_dir

    return publish_sql_views(
        read_orders(spark, tables_dir), read_spend(spark, tables_dir), job_dir(spark, "sql_views", tables_dir)
    )


def notebook_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.report import run_notebook_report
    from cohortscope.plans.storage import job_dir

    return run_notebook_report(
        read_orders(spark, tables_dir), read_spend(spark, tables_dir), job_dir(spark, "notebook_report", tables_dir)
    )


def summary_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.report import write_summary_csv
    from cohortscope.plans.storage import job_dir

    return write_summary_csv(summary_cumulative(spark, tables_dir), job_dir(spark, "summary_csv", tables_dir))


def summary_snapshot_append(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    import datetime as dt

    from cohortscope.plans.report import append_snapshot
    from cohortscope.plans.storage import job_dir

    day = dt.date.fromisoformat(as_of) if as_of else dt.date.today()
    return append_snapshot(summary_cumulative(spark, tables_dir), day, job_dir(spark, "summary_snapshots", tables_dir))


def order_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.merge import write_merged_orders
    from cohortscope.plans.storage import job_dir

    return write_merged_orders(
        read_orders(spark, tables_dir), dedupe_order_feed(spark, tables_dir), job_dir(spark, "merged_orders", tables_dir)
    )


def clean_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.ingest import write_clean_orders
    from cohortscope.plans.storage import job_dir

    merged = order_upsert_merge(spark, tables_dir)
    clean, _quarantine = write_clean_orders(merged, job_dir(spark, "clean_orders", tables_dir))
    return clean.drop("copies")


def probable_double_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doubles.probable_double_orders(clean_order_history(spark, tables_dir))


def next_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waiting.next_order_curve(clean_order_history(spark, tables_dir), until="2025-01-01")


def channel_revenue_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.channel_revenue_breaks(clean_order_history(spark, tables_dir))


def channel_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.channel_credit(clean_order_history(spark, tables_dir))


def frequent_channel_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.frequent_channel_paths(clean_order_history(spark, tables_dir), min_share=0.01)


def customers_gained_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans import activity
    from cohortscope.plans.storage import job_dir

    path = job_dir(spark, "monthly_customers", tables_dir)
    activity.write_monthly_customers(clean_order_history(spark, tables_dir), path)
    return activity.customers_gained_lost(spark, path)


def customer_payback_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.ingest import write_payback_ledger
    from cohortscope.plans.storage import job_dir

    return write_payback_ledger(
        clean_order_history(spark, tables_dir), clean_media_spend(spark, tables_dir), job_dir(spark, "payback_ledger", tables_dir)
    )


def summary_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.plans.merge import summary_restatement as restate

    return restate(read_orders(spark, tables_dir), feed.feed_orders(dedupe_order_feed(spark, tables_dir)), read_spend(spark, tables_dir))


# --- models -----------------------------------------------------------------------------------


def bgnbd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.operators.models import bgnbd_fit as fit

    return fit(read_orders(spark, tables_dir), as_of="2025-01-01")


def customer_expected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.operators.models import customer_expected_orders as expect

    return expect(read_orders(spark, tables_dir), as_of="2025-01-01", days=365)


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.operators.models import customer_value_forecast as forecast

    return forecast(read_orders(spark, tables_dir))


def repeat_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortscope.operators.models import repeat_propensity as propensity

    return propensity(read_orders(spark, tables_dir))
