"""Tests that each stream matches the batch result despite restarts between micro-batches and a mid-batch failure."""

import pytest
from pyspark.sql import functions as F
from tallymill.plans.revenue import sql as revenue_sql
from tallymill.plans.web import sql as web_sql
from tallymill.sources.inputs import LOG_FILES, LOG_LINES, PAYMENTS, WEB_EVENTS
from tallymill.streaming import events, payments
from tallymill.streaming.counters import (
    start_current_values_stream,
    read_current_values,
)
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    failing_write,
    killed_while_appending,
)


def replay_batches_with_failure(
    source, batches, start_query, landing_dir, failing_table: str
) -> None:
    """Append each batch and run the stream. The first attempt at the second batch fails writing ``failing_table``."""
    for batch_index, batch_df in enumerate(batches):
        batch_df.write.mode("append").parquet(str(landing_dir))
        stream_df = source.stream(batch_df.sparkSession, str(landing_dir))
        if batch_index == 1:
            with failing_write(failing_table):
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()


def split_out_of_order(df):
    """Split rows into three out-of-order batches to simulate late data and duplicates across batches."""
    return [
        df.filter(F.monotonically_increasing_id() % 3 == batch_index)
        for batch_index in range(3)
    ]


def split_by_load_order(spark, input_dir: str, *boundaries: tuple[str, int, int]):
    lines_df = LOG_LINES.read_in(spark, input_dir).join(
        LOG_FILES.read_in(spark, input_dir), "file_id"
    )
    past_boundary_exprs = [
        "int((landed_at, file_id, line_no) > (timestamp_ntz'{}', {}L, {}L))".format(
            *boundary
        )
        for boundary in boundaries
    ]
    return [
        lines_df.filter(f"{' + '.join(past_boundary_exprs)} = {batch_index}")
        for batch_index in range(len(boundaries) + 1)
    ]


def test_monthly_revenue_stream_matches_batch_result(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "out")

    def start_query(stream_df):
        return payments.start_monthly_revenue_stream(stream_df, output_dir)

    replay_batches_with_failure(
        PAYMENTS,
        split_out_of_order(PAYMENTS.read_in(spark, awkward)),
        start_query,
        tmp_path / "in",
        "monthly_revenue",
    )
    # Delete the last batch's commit file from the checkpoint so Spark replays that batch.
    for commit_file in (
        tmp_path / "out" / "_progress" / "monthly_revenue" / "commits"
    ).glob("*2*"):
        commit_file.unlink()
    restarted_query = start_query(PAYMENTS.stream(spark, str(tmp_path / "in")))
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0]["batchId"] == 2
    assert_matches_sql(
        payments.get_monthly_revenue_table(spark, output_dir).read(),
        awkward,
        revenue_sql.MONTHLY_REVENUE,
    )


EVENT_STREAMS = {
    "live_session_facts": (
        events.keep_session_facts,
        events.stored_session_facts,
        web_sql.SESSION_FACTS_OF_ALL_SHARDS,
    ),
    "starts_and_purchases": (
        events.keep_purchase_landings,
        events.stored_purchase_landings,
        web_sql.PURCHASE_LANDINGS,
    ),
    "hourly_funnel": (
        events.keep_hourly_funnel,
        events.stored_hourly_funnel,
        web_sql.HOURLY_FUNNEL,
    ),
    "funnel_events": (
        events.keep_hourly_funnel,
        events.stored_hourly_funnel,
        web_sql.HOURLY_FUNNEL,
    ),
}


@pytest.mark.parametrize("grain", ["day", "month"])
@pytest.mark.parametrize("last_table", EVENT_STREAMS)
def test_event_streams_match_batch_results(spark, awkward, tmp_path, last_table, grain):
    (start_query, read_result, reference_sql), output_dir = EVENT_STREAMS[
        last_table
    ], str(tmp_path / "out")
    batches = split_out_of_order(WEB_EVENTS.read_in(spark, awkward))
    replay_batches_with_failure(
        WEB_EVENTS,
        batches,
        lambda stream_df: start_query(stream_df, output_dir, grain=grain),
        tmp_path / "in",
        last_table,
    )
    assert_matches_sql(read_result(spark, output_dir), awkward, reference_sql)


def test_purchase_landings_recover_from_interrupted_append_with_hot_keys(
    spark, awkward, tmp_path, many_hot_keys
):
    def run_stream() -> None:
        stream_df = WEB_EVENTS.stream(spark, f"{tmp_path}/in")
        events.keep_purchase_landings(
            stream_df, output_dir, grain="month"
        ).awaitTermination()

    output_dir = str(tmp_path / "out")
    WEB_EVENTS.read_in(spark, awkward).write.parquet(f"{tmp_path}/in")
    with killed_while_appending("purchase_landings"):
        run_stream()
    run_stream()
    assert_matches_sql(
        events.stored_purchase_landings(spark, output_dir),
        awkward,
        web_sql.PURCHASE_LANDINGS,
    )
