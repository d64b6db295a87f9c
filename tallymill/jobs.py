"""Job entry points for schedulers. Each takes the Spark session, followed by paths and scalar options."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import SparkSession

from tallymill.plans.counters import reports as counter_reports
from tallymill.plans.counters.loader import load_counters, open_star, poll_counters
from tallymill.plans.counters.mapping import read_mapping
from tallymill.plans.counters.metrics import LOOKBACK_MINUTES
from tallymill.plans.counters.repair import backfill_field, load_and_repair
from tallymill.plans.revenue import reports as revenue_reports
from tallymill.plans.revenue.ingest import ingest_payments
from tallymill.plans.revenue.refresh import refresh_revenue_report
from tallymill.plans.revenue.report import publish_revenue_report
from tallymill.plans.web import reports as web_reports
from tallymill.plans.web.landing import publish_landing_report
from tallymill.plans.web.refresh import refresh_landing_report
from tallymill.sources.inputs import (
    FIELD_MAPPING,
    LOG_LINES,
    PAID_USERS,
    PAYMENTS,
    WEB_EVENTS,
)
from tallymill.sources.logs import read_logs
from tallymill.sources.shards import ShardRange, read_shards, write_shards
from tallymill.sources.tables import publish_table
from tallymill.streaming.counters import (
    start_current_values_stream,
    start_star_load_stream,
)
from tallymill.streaming.events import (
    keep_hourly_funnel,
    keep_purchase_landings,
    keep_session_facts,
)
from tallymill.streaming.payments import start_monthly_revenue_stream

REPORTS = {
    name: query
    for module in (revenue_reports, web_reports, counter_reports)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_report(spark: SparkSession, name: str, inputs: str, output: str) -> None:
    """Run the named report on a directory of input tables and write the result to <output>/results/<name>."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name}; choose from {', '.join(sorted(REPORTS))}"
        )
    query = REPORTS[name]
    writes_tables = "output" in inspect.signature(query).parameters
    publish_table(
        query(spark, inputs, output) if writes_tables else query(spark, inputs),
        f"{output}/results",
        name,
    )


def refresh_revenue(
    spark: SparkSession, payments: str, users: str, output: str
) -> None:
    """Merge newly loaded payments into the stored revenue report."""
    refresh_revenue_report(
        PAYMENTS.read(spark, payments), PAID_USERS.read(spark, users), output
    )


def ingest_shards(spark: SparkSession, events: str, output: str) -> None:
    """Write web events as daily shards to <output>/event_shards."""
    write_shards(WEB_EVENTS.read(spark, events), output)


def refresh_landing(
    spark: SparkSession, events: str, output: str, first_shard: str, last_shard: str
) -> None:
    """Merge a range of new or redelivered shards into the stored landing-page report."""
    refresh_landing_report(
        read_shards(spark, events, ShardRange(first_shard, last_shard)), output
    )


def repair_counters(
    spark: SparkSession,
    logs: str,
    mapping: str,
    output: str,
    lookback: int = LOOKBACK_MINUTES,
    formulas: str | None = None,
) -> None:
    """Load late-arriving logs, repair the affected metrics, and record the repairs in <output>/metric_repairs."""
    star = open_star(spark, mapping, output, lookback, formulas)
    publish_table(
        load_and_repair(read_logs(spark, logs), star), output, "metric_repairs"
    )


def backfill_counter(
    spark: SparkSession,
    logs: str,
    mapping: str,
    output: str,
    field: str,
    lookback: int = LOOKBACK_MINUTES,
    formulas: str | None = None,
) -> None:
    """Backfill a newly mapped field from the raw logs and write change counts to <output>/backfill_changes."""
    star = open_star(spark, mapping, output, lookback, formulas)
    publish_table(
        backfill_field(read_logs(spark, logs), star, field), output, "backfill_changes"
    )


def compact_counters(
    spark: SparkSession,
    mapping: str,
    output: str,
    day: str | None = None,
    formulas: str | None = None,
) -> None:
    """Compact the counter star schema, optionally for one day (yyyy-mm-dd), and write stats to <output>/compaction."""
    star = open_star(spark, mapping, output, formulas=formulas)
    publish_table(
        star.compact([date.fromisoformat(day)] if day else None), output, "compaction"
    )


def stream_revenue(
    spark: SparkSession, payments: str, output: str, every: str | None = None
) -> None:
    """Stream payment files from a directory and update each user's monthly revenue."""
    start_monthly_revenue_stream(
        PAYMENTS.stream(spark, payments), output, every
    ).awaitTermination()


def stream_session_facts(
    spark: SparkSession,
    events: str,
    output: str,
    every: str | None = None,
    grain: str = "day",
) -> None:
    """Stream event files from a directory and update the session facts."""
    keep_session_facts(
        WEB_EVENTS.stream(spark, events), output, every, grain
    ).awaitTermination()


def stream_purchases(
    spark: SparkSession,
    events: str,
    output: str,
    every: str | None = None,
    grain: str = "day",
) -> None:
    """Stream event files from a directory and attribute purchases to their landing pages."""
    keep_purchase_landings(
        WEB_EVENTS.stream(spark, events), output, every, grain
    ).awaitTermination()


def stream_funnel(
    spark: SparkSession,
    events: str,
    output: str,
    every: str | None = None,
    grain: str = "day",
) -> None:
    """Stream event files from a directory and count funnel events per hour."""
    keep_hourly_funnel(
        WEB_EVENTS.stream(spark, events), output, every, grain
    ).awaitTermination()


def stream_counters(
    spark: SparkSession,
    lines: str,
    files: str,
    mapping: str,
    output: str,
    every: str | None = None,
    formulas: str | None = None,
) -> None:
    """Stream log-line files from a directory into the counter star schema."""
    star = open_star(spark, mapping, output, formulas=formulas)
    start_star_load_stream(
        LOG_LINES.stream(spark, lines), files, star, every
    ).awaitTermination()


def stream_current_values(
    spark: SparkSession,
    lines: str,
    files: str,
    mapping: str,
    output: str,
    every: str | None = None,
) -> None:
    """Stream log-line files from a directory and maintain the latest reading for each counter."""
    fields = read_mapping(FIELD_MAPPING.read(spark, mapping))
    start_current_values_stream(
        LOG_LINES.stream(spark, lines), files, fields, output, every
    ).awaitTermination()


JOBS = {
    "revenue-report": publish_revenue_report,
    "refresh-revenue": refresh_revenue,
    "ingest-payments": ingest_payments,
    "stream-revenue": stream_revenue,
    "landing-report": publish_landing_report,
    "refresh-landing": refresh_landing,
    "ingest-shards": ingest_shards,
    "stream-session-facts": stream_session_facts,
    "stream-purchases": stream_purchases,
    "stream-funnel": stream_funnel,
    "load-counters": load_counters,
    "poll-counters": poll_counters,
    "repair-counters": repair_counters,
    "backfill-counter": backfill_counter,
    "compact-counters": compact_counters,
    "stream-counters": stream_counters,
    "stream-current-values": stream_current_values,
    "report": run_report,
}
