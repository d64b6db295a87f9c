"""Test that every exact revenue report matches its reference SQL query."""

import pytest

from tallymill.plans.revenue import reports, sql
from tests.support import assert_matches_sql, collect_rows, run_sql

REFERENCE_QUERIES = {
    reports.mrr_report: sql.REVENUE_REPORT,
    reports.payments_ingest: sql.PAYMENT_OUTCOMES,
    reports.mrr_restatements: sql.RESTATEMENTS,
    reports.mrr_user_timeline: sql.USER_TIMELINE,
    reports.mrr_movements: sql.MOVEMENTS,
    reports.mrr_movement_cube: sql.MOVEMENT_CUBE,
    reports.mrr_join_reconciliation: sql.JOIN_RECONCILIATION,
    reports.mrr_bridge: sql.REVENUE_BRIDGE,
    reports.mrr_game_kpis: sql.GAME_KPIS,
    reports.mrr_top_movers: sql.TOP_MOVERS,
    reports.mrr_lifetime_value: sql.LIFETIME_VALUE,
    reports.mrr_cohort_retention: sql.COHORT_RETENTION,
    reports.mrr_paying_streaks: sql.PAYING_STREAKS,
    reports.mrr_survival_curve: sql.SURVIVAL_CURVE,
    reports.mrr_payer_projection: sql.PAYER_PROJECTION,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_report_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, REFERENCE_QUERIES[query])


@pytest.mark.parametrize(
    "query", [reports.mrr_report, reports.payments_ingest, reports.mrr_lifetime_value]
)
def test_salting_hot_keys_preserves_results(spark, awkward, many_hot_keys, query):
    assert_matches_sql(query(spark, awkward), awkward, REFERENCE_QUERIES[query])


def test_approximate_trailing_payer_counts_are_within_tolerance(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(folder, sql.EXACT_TRAILING_PAYERS))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(reports.mrr_trailing_payers_approx(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - payer_count) <= 0.03 * payer_count
        for key, payer_count in exact.items()
    )
