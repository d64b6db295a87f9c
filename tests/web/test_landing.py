"""Tests for the landing page report on hand-computed cases and for the jobs that publish and refresh it."""

from math import nan

import pytest

from tallymill.plans.web import reports, sql
from tallymill.plans.web.landing import (
    DuplicateParamKeyError,
    build_landing_report,
    publish_landing_report,
)
from tallymill.plans.web.refresh import refresh_landing_report
from tallymill.sources.inputs import WEB_EVENTS
from tallymill.sources.shards import read_shards
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_file_mtimes,
    make_event,
    failing_write,
    get_physical_plan,
    collect_rows,
    write_inputs,
)

VISIT_EVENTS = [
    make_event("u1", 1, "session_start", page_location="https://h/a?x=1"),
    make_event("u1", 1, "session_start", page_location="https://h/a"),
    make_event("u1", 1, "purchase", session_engaged=1, engagement_time_msec=100),
    make_event(
        "u2", 2, "session_start", page_location="https://h/a", session_engaged="1"
    ),
    make_event("u3", 3, "session_start", page_location="https://h/"),
    make_event("u4", None, "session_start", page_location="https://h/z"),
]


@pytest.fixture
def events_of(spark, tmp_path_factory):
    return lambda rows: WEB_EVENTS.read_in(
        spark, write_inputs(tmp_path_factory.mktemp("events"), web_events=rows)
    )


def test_duplicate_starts_double_count_purchase_and_single_pair_has_null_correlation(
    events_of,
):
    assert_same_rows(
        build_landing_report(events_of(VISIT_EVENTS)),
        [("a", 2, 2, 1.0, 1.0), (None, 1, 0, None, None)],
    )


def test_correlation_is_nan_for_constant_values(events_of):
    events_df = events_of(
        [
            *VISIT_EVENTS,
            make_event("u5", 5, "session_start", page_location="https://h/"),
        ]
    )
    assert_same_rows(
        build_landing_report(events_df).filter("page IS NULL"), [(None, 2, 0, nan, nan)]
    )


def test_correlation_is_numerically_stable_for_large_low_variance_times(events_of):
    rows = [
        make_event(
            "u",
            n,
            "session_start",
            session_engaged=n % 2,
            engagement_time_msec=10**12 + n % 2,
        )
        for n in range(8)
    ]
    assert_same_rows(
        build_landing_report(events_of(rows)).select("corr_engage"),
        [(1.0,)],
        tolerance=1e-4,
    )


@pytest.mark.parametrize(("exact_sessions", "expected"), [(False, 1), (True, 2)])
def test_session_count_with_colliding_concatenated_keys(
    events_of, exact_sessions, expected
):
    events_df = events_of(
        [make_event("3.4", 12, "session_start"), make_event("23.4", 1, "session_start")]
    )
    assert (
        build_landing_report(events_df, exact_sessions=exact_sessions)
        .first()
        .count_of_session
        == expected
    )


def test_start_event_is_configurable(events_of):
    assert_same_rows(
        build_landing_report(events_of(VISIT_EVENTS), start_event="purchase"),
        [(None, 1, 1, None, None)],
    )


def test_report_scans_events_once_without_joins(events_of):
    plan = get_physical_plan(build_landing_report(events_of(VISIT_EVENTS)))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_flattening_needs_no_shuffle_and_no_lambda(spark, typical):
    plan = get_physical_plan(reports.web_event_params(spark, typical))
    assert not any(
        operator in plan for operator in ("Exchange", "Generate", "Join", "lambda")
    )


def test_strict_mode_fails_on_duplicate_keys_and_preserves_existing_report(
    spark, awkward, typical, tmp_path, caplog
):
    publish_landing_report(spark, WEB_EVENTS.path_in(typical), str(tmp_path))
    stored_df = publish_landing_report(
        spark, WEB_EVENTS.path_in(awkward), str(tmp_path)
    )
    assert "events repeat a looked-up parameter" in caplog.text
    with pytest.raises(DuplicateParamKeyError):
        publish_landing_report(
            spark, WEB_EVENTS.path_in(typical), str(tmp_path), strict=True
        )
    assert_matches_sql(stored_df, awkward, sql.LANDING_REPORT)


def test_strict_mode_accepts_clean_events(spark, tmp_path):
    events_path = WEB_EVENTS.path_in(write_inputs(tmp_path, web_events=VISIT_EVENTS))
    assert (
        publish_landing_report(
            spark, events_path, f"{tmp_path}/out", strict=True
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "stopped_at", ["page_summaries", "session_parts", "landing_page_report"]
)
def test_refresh_retry_after_failure_matches_full_report(
    spark, awkward, tmp_path, stopped_at
):
    output_dir = str(tmp_path)
    events_df = read_shards(spark, WEB_EVENTS.path_in(awkward))
    refresh_landing_report(events_df.filter("table_suffix <= '20210413'"), output_dir)
    with failing_write(stopped_at):
        refresh_landing_report(
            events_df.filter("table_suffix >= '20210413'"), output_dir
        )
    refresh_landing_report(events_df.filter("table_suffix >= '20210413'"), output_dir)
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/landing_page_report"),
        awkward,
        sql.LANDING_REPORT,
    )


def test_reingested_shard_retracts_removed_events(events_of, tmp_path):
    def run_refresh(*rows):
        return collect_rows(
            refresh_landing_report(events_of(rows), str(tmp_path)).drop(
                "corr_engage", "corr_purchase"
            )
        )

    session_start = make_event(
        "u", 111111, "session_start", "2021-06-01 23:59", page_location="https://h/a"
    )
    other_session_start = make_event(
        "v", 222222, "session_start", "2021-06-02 09:00", page_location="https://h/b"
    )
    purchase = make_event("u", 111111, "purchase", "2021-06-02 00:01")
    assert_same_rows(
        run_refresh(session_start, other_session_start, purchase),
        [("a", 0, 0, 1, 1), ("b", 0, 0, 1, 0)],
    )
    assert run_refresh(make_event(None, None, "scroll", "2021-06-02 09:00")) == [
        ("a", 1, 1, 1, 0)
    ]
    assert run_refresh(session_start) == [("a", 1, 0, 1, 0)]


def test_incremental_refresh_does_not_rewrite_unaffected_session_files(
    events_of, tmp_path
):
    def refresh_and_get_mtimes(session_id: int, day: str) -> dict:
        session_start = make_event(
            "u", session_id, "session_start", day, page_location="https://h/a"
        )
        refresh_landing_report(events_of([session_start]), str(tmp_path))
        return get_parquet_file_mtimes(
            tmp_path / "session_parts"
        ) | get_parquet_file_mtimes(tmp_path / "page_summaries")

    assert (
        refresh_and_get_mtimes(1622505600, "2021-06-01").items()
        < refresh_and_get_mtimes(1625097600, "2021-07-01").items()
    )
