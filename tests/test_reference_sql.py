"""Each table query equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from cohortscope.plans import table_queries as q
from cohortscope.plans import table_queries_sql as s
from tests.conftest import data_dir
from tests.rowcompare import diff_rows

CASES = {
    "fact_orders": (q.fact_orders, s.FACT_ORDERS_SQL),
    "first_orders": (q.first_orders, s.FIRST_ORDERS_SQL),
    "cohort_orders": (q.cohort_orders, s.COHORT_ORDERS_SQL),
    "cohort_revenue": (q.cohort_revenue, s.COHORT_REVENUE_SQL),
    "acquisition_counts": (q.acquisition_counts, s.ACQUISITION_COUNTS_SQL),
    "spend_by_month": (q.spend_by_month, s.SPEND_BY_MONTH_SQL),
    "cac_by_cohort": (q.cac_by_cohort, s.CAC_BY_COHORT_SQL),
    "cac_zero_filled": (q.cac_zero_filled, s.CAC_ZERO_FILLED_SQL),
    "cac_channel_matched": (q.cac_channel_matched, s.CAC_CHANNEL_MATCHED_SQL),
    "cac_channel_matched_once": (q.cac_channel_matched_once, s.CAC_CHANNEL_MATCHED_ONCE_SQL),
    "ltv_by_cohort": (q.ltv_by_cohort, s.LTV_BY_COHORT_SQL),
    "ltv_cumulative": (q.ltv_cumulative, s.LTV_CUMULATIVE_SQL),
    "ltv_matrix": (q.ltv_matrix, s.LTV_MATRIX_SQL),
    "ltv_cumulative_matrix": (q.ltv_cumulative_matrix, s.LTV_CUMULATIVE_MATRIX_SQL),
    "ltv_latest_vs_cac": (q.ltv_latest_vs_cac, s.LTV_LATEST_VS_CAC_SQL),
    "summary_cumulative": (q.summary_cumulative, s.SUMMARY_CUMULATIVE_SQL),
    "report_summary": (q.report_summary, s.REPORT_SUMMARY_SQL),
    "report_summary_inf": (q.report_summary_inf, s.REPORT_SUMMARY_INF_SQL),
    "summary_channel_matched": (q.summary_channel_matched, s.SUMMARY_CHANNEL_MATCHED_SQL),
    "ltv_cac_series": (q.ltv_cac_series, s.LTV_CAC_SERIES_SQL),
    "customer_value": (q.customer_value, s.CUSTOMER_VALUE_SQL),
    "top_customers_by_revenue": (q.top_customers_by_revenue, s.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "revenue_by_channel_month": (q.revenue_by_channel_month, s.REVENUE_BY_CHANNEL_MONTH_SQL),
    "spend_by_channel_month": (q.spend_by_channel_month, s.SPEND_BY_CHANNEL_MONTH_SQL),
    "cohort_calendar_revenue": (q.cohort_calendar_revenue, s.COHORT_CALENDAR_REVENUE_SQL),
    "cohort_active_customers": (q.cohort_active_customers, s.COHORT_ACTIVE_CUSTOMERS_SQL),
    "retention_matrix": (q.retention_matrix, s.RETENTION_MATRIX_SQL),
    "acquisition_channel_mix": (q.acquisition_channel_mix, s.ACQUISITION_CHANNEL_MIX_SQL),
    "cac_by_channel": (q.cac_by_channel, s.CAC_BY_CHANNEL_SQL),
    "ltv_cumulative_by_channel": (q.ltv_cumulative_by_channel, s.LTV_CUMULATIVE_BY_CHANNEL_SQL),
    "summary_by_channel": (q.summary_by_channel, s.SUMMARY_BY_CHANNEL_SQL),
    "contribution_ltv": (q.contribution_ltv, s.CONTRIBUTION_LTV_SQL),
    "contribution_payback": (q.contribution_payback, s.CONTRIBUTION_PAYBACK_SQL),
    "blended_vs_matched_cac": (q.blended_vs_matched_cac, s.BLENDED_VS_MATCHED_CAC_SQL),
    "months_to_breakeven": (q.months_to_breakeven, s.MONTHS_TO_BREAKEVEN_SQL),
    "cohort_ltv_cac_trend": (q.cohort_ltv_cac_trend, s.COHORT_LTV_CAC_TREND_SQL),
    "scale_or_pause": (q.scale_or_pause, s.SCALE_OR_PAUSE_SQL),
    "ltv_target_at_age": (q.ltv_target_at_age, s.LTV_TARGET_AT_AGE_SQL),
    "summary_at_age": (q.summary_at_age, s.SUMMARY_AT_AGE_SQL),
    "unmatched_spend": (q.unmatched_spend, s.UNMATCHED_SPEND_SQL),
    "orders_quality_report": (q.orders_quality_report, s.ORDERS_QUALITY_REPORT_SQL),
    "duplicate_orders": (q.duplicate_orders, s.DUPLICATE_ORDERS_SQL),
    "spend_quality_report": (q.spend_quality_report, s.SPEND_QUALITY_REPORT_SQL),
    "repeat_rate_by_cohort": (q.repeat_rate_by_cohort, s.REPEAT_RATE_BY_COHORT_SQL),
    "time_to_second_order": (q.time_to_second_order, s.TIME_TO_SECOND_ORDER_SQL),
    "channel_switching": (q.channel_switching, s.CHANNEL_SWITCHING_SQL),
    "customer_reactivation": (q.customer_reactivation, s.CUSTOMER_REACTIVATION_SQL),
    "rfm_scores": (q.rfm_scores, s.RFM_SCORES_SQL),
    "cohort_revenue_rollup_yearly": (q.cohort_revenue_rollup_yearly, s.COHORT_REVENUE_ROLLUP_YEARLY_SQL),
    "ingest_order_feed": (q.ingest_order_feed, s.INGEST_ORDER_FEED_SQL),
    "feed_rejects_by_reason": (q.feed_rejects_by_reason, s.FEED_REJECTS_BY_REASON_SQL),
    "dedupe_order_feed": (q.dedupe_order_feed, s.DEDUPE_ORDER_FEED_SQL),
    "feed_arrival_lag": (q.feed_arrival_lag, s.FEED_ARRIVAL_LAG_SQL),
    "clean_media_spend": (q.clean_media_spend, s.CLEAN_MEDIA_SPEND_SQL),
    "ltv_change_drivers": (q.ltv_change_drivers, s.LTV_CHANGE_DRIVERS_SQL),
    "ltv_cac_confidence": (q.ltv_cac_confidence, s.LTV_CAC_CONFIDENCE_SQL),
    "channel_spend_response": (q.channel_spend_response, s.CHANNEL_SPEND_RESPONSE_SQL),
    "column_length_profile": (q.column_length_profile, s.COLUMN_LENGTH_PROFILE_SQL),
}

TABLE_SETS = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for t in ("shop_orders", "media_spend", "order_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    yield d, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    fn, sql = CASES[name]
    actual = [tuple(r) for r in fn(spark, d).collect()]
    expected = con.execute(sql).fetchall()
    assert diff_rows(actual, expected) == []
