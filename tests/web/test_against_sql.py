"""Tests that every exact web report matches its reference SQL query."""

import pytest

from tallymill.plans.web import reports, sql
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    reports.web_event_params: sql.EVENT_PARAMS,
    reports.web_param_audit: sql.PARAM_AUDIT,
    reports.web_repeated_keys: sql.DUPLICATE_PARAM_KEY_COUNTS,
    reports.web_shard_ingest: sql.SHARD_INVENTORY,
    reports.web_delivery_delays: sql.DELIVERY_DELAYS,
    reports.web_session_facts: sql.SESSION_FACTS,
    reports.web_sessions: sql.SESSIONS,
    reports.web_gap_sessions: sql.GAP_VISITS,
    reports.web_ordered_funnel: sql.ORDERED_FUNNEL,
    reports.web_page_transitions: sql.PAGE_TRANSITIONS,
    reports.web_campaign_attribution: sql.CAMPAIGN_ATTRIBUTION,
    reports.landing_page_report: sql.LANDING_REPORT,
    reports.landing_channel_conversion: sql.CHANNEL_CONVERSION,
    reports.landing_fanout_audit: sql.FANOUT_AUDIT,
    reports.landing_top_pages: sql.TOP_PAGES,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_report_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, REFERENCE_QUERIES[query])


@pytest.mark.parametrize(
    "query",
    [
        reports.web_param_audit,
        reports.web_page_transitions,
        reports.landing_channel_conversion,
        reports.landing_top_pages,
    ],
)
def test_hot_key_splitting_preserves_results(spark, awkward, many_hot_keys, query):
    assert_matches_sql(query(spark, awkward), awkward, REFERENCE_QUERIES[query])
