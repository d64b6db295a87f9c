"""Tests for the sketch-based reports against exact results and for the purchase model on held-out sessions."""

from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallymill.plans.web import estimates, reports, sql
from tallymill.sources.inputs import WEB_EVENTS
from tests.support import (
    area_under_roc,
    assert_close_in_rank,
    assert_same_rows,
    make_event,
    log_loss,
    to_epoch_micros,
    collect_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture
def crowd(spark, tmp_path):
    """Generate 300,000 session starts with 20 heavy hitters and visitor cardinality far above sketch capacity."""
    template_df = WEB_EVENTS.read_in(
        spark, write_inputs(tmp_path, web_events=[make_event("u", 1, "session_start")])
    )
    replicated_df = template_df.withColumn(
        "id", F.expr("explode(sequence(1, 300000))")
    ).repartition(6, "id")
    return replicated_df.withColumn(
        "user_pseudo_id", F.expr("if(id % 49 = 0, 'kiosk' || id % 20, string(id))")
    )


def test_landing_reach_is_close_to_exact_counts(spark, folder):
    exact = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(folder, sql.EXACT_LANDING_REACH))
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(reports.landing_sessions_approx(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(counts, rel=0.03)
        for key, counts in exact.items()
    )


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(crowd):
    sketches_df = estimates.build_daily_landing_sketches(crowd)
    sample_sketches_df = estimates.build_daily_landing_sketches(
        crowd.filter("id % 10 = 0")
    )
    assert (
        len(sketches_df.first().visitors)
        == len(sample_sketches_df.first().visitors)
        < 33_000
    )
    visitor_count = crowd.select("user_pseudo_id").distinct().count()
    assert estimates.estimate_landing_reach(
        sketches_df
    ).first().visitors == pytest.approx(visitor_count, rel=0.03)


def test_engagement_quantiles_are_within_rank_error(spark, folder):
    engagement_times = defaultdict(list)
    started_sessions_sql = f"SELECT landing_page, purchased, engagement_time_msec FROM ({sql.SESSIONS}) WHERE has_start"
    for page, purchased, engagement_ms in collect_rows(
        run_sql(folder, started_sessions_sql)
    ):
        engagement_times[page, purchased].append(engagement_ms)
    result = collect_rows(reports.web_engagement_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(values)) for group, values in engagement_times.items()],
    )
    for page, purchased, _, *estimated in result:
        assert_close_in_rank(
            engagement_times[page, purchased], dict(zip([0.5, 0.9, 0.99], estimated))
        )


def assert_heavy_hitters(report_rows: list[tuple], kind: str, items: list) -> None:
    exact_counts = Counter(item for item in items if item is not None)
    total = exact_counts.total()
    reported_counts = {
        item: event_count
        for row_kind, item, event_count, _ in report_rows
        if row_kind == kind
    }
    assert all(row[3] == total for row in report_rows if row[0] == kind)
    assert {
        item for item, count in exact_counts.items() if count >= 0.001 * total
    } <= reported_counts.keys()
    assert all(
        abs(event_count - exact_counts[item]) <= 0.0005 * total <= exact_counts[item]
        for item, event_count in reported_counts.items()
    )


def test_finds_heavy_hitters(spark, folder):
    flattened_events = run_sql(folder, sql.EVENT_PARAMS)
    report_rows = collect_rows(reports.web_heavy_hitters(spark, folder))
    assert_heavy_hitters(
        report_rows, "visitor", flattened_events["user_pseudo_id"].to_pylist()
    )
    assert_heavy_hitters(report_rows, "page", flattened_events["page"].to_pylist())


def test_finds_heavy_hitters_at_high_cardinality(crowd):
    report_rows = collect_rows(estimates.find_heavy_hitters(crowd))
    assert len(report_rows) == 20
    assert_heavy_hitters(
        report_rows,
        "visitor",
        [visitor_id for (visitor_id,) in collect_rows(crowd.select("user_pseudo_id"))],
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.65)])
def test_purchase_model_beats_baseline_on_holdout_sessions(
    spark, data_dir, tmp_path, size, least_area
):
    input_dir = f"{data_dir}/{size}"
    examples_sql = f"SELECT *, start_timestamp >= {to_epoch_micros('2021-11-01')} AS is_later FROM ({sql.SESSIONS}) WHERE has_start"
    predictions = collect_rows(
        reports.web_purchase_model(spark, input_dir, str(tmp_path))
    )
    holdout_sessions = run_sql(
        input_dir,
        f"SELECT user_pseudo_id, session_id, purchased FROM ({examples_sql}) WHERE is_later",
    )
    assert_same_rows([row[:3] for row in predictions], collect_rows(holdout_sessions))

    _, _, labels, scores = zip(*predictions)
    ((base_rate,),) = collect_rows(
        run_sql(
            input_dir,
            f"SELECT avg(purchased::INT) FROM ({examples_sql}) WHERE NOT is_later",
        )
    )
    assert area_under_roc(labels, scores) >= least_area
    assert log_loss(labels, scores) < log_loss(labels, [base_rate] * len(labels))
    assert PipelineModel.load(f"{tmp_path}/purchase_model").stages


def test_purchase_model_scores_without_training_examples(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        web_events=[
            make_event("u", 1, "session_start", "2021-11-01 00:00", medium=None)
        ],
    )
    assert_same_rows(
        reports.web_purchase_model(spark, input_dir), [("u", 1, False, 0.5)]
    )
