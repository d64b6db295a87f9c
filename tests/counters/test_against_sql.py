"""Check every exact counter report against its reference SQL query."""

import pytest

from tallymill.plans.counters import reports, sql
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    reports.counter_headers: sql.HEADER_CATALOGUE,
    reports.counter_header_drift: sql.HEADER_DRIFT,
    reports.counter_mapping_coverage: sql.MAPPING_COVERAGE,
    reports.counter_load_status: sql.LOAD_STATUS,
    reports.counter_latest_load: sql.LAST_LINE_STATUS,
    reports.counter_errors: sql.ERRORS,
    reports.counter_duplicates: sql.DUPLICATES,
    reports.counter_fact_jobs: sql.JOB_FACTS,
    reports.counter_rolling_metrics: sql.ROLLING_METRICS,
    reports.counter_rolling_as_loaded: sql.METRICS_AS_LOADED,
    reports.counter_time_rollup: sql.TIME_ROLLUP,
    reports.counter_delivery_lag: sql.DELIVERY_LAG,
    reports.counter_increments: sql.HOURLY_INCREMENTS,
    reports.counter_outages: sql.OUTAGES,
    reports.counter_overload_episodes: sql.OVERLOAD_EPISODES,
    reports.counter_anomalies: sql.ANOMALIES,
    reports.counter_correlations: sql.CORRELATIONS,
    reports.counter_disk_forecast: sql.DISK_FORECAST,
    reports.counter_cpu_model: sql.CPU_MODEL,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_report_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, REFERENCE_QUERIES[query])


@pytest.mark.parametrize(
    "query",
    [reports.counter_duplicates, reports.counter_outages, reports.counter_increments],
)
def test_hot_key_splitting_preserves_results(spark, awkward, many_hot_keys, query):
    assert_matches_sql(query(spark, awkward), awkward, REFERENCE_QUERIES[query])
