"""Entry points for the web reports. Each runs on an input folder that contains ``web_events``.

Reports that persist tables or models write them under ``output``, or to scratch space if it is omitted. The
landing-page report, its conversion and fan-out reports and the session facts cover the report's shard range; the
others read all shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.web import (
    attribution,
    estimates,
    events,
    journeys,
    landing,
    models,
    sessions,
)
from tallymill.sources.inputs import WEB_EVENTS
from tallymill.sources.scratch import resolve_output_folder
from tallymill.sources.shards import read_shards, write_shards
from tallymill.sources.tables import publish_table


def _read_report_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_shards(spark, WEB_EVENTS.path_in(folder))


def landing_page_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish sessions, purchases and engagement correlations per landing page."""
    return landing.publish_landing_report(
        spark, WEB_EVENTS.path_in(folder), resolve_output_folder(spark, output)
    )


def landing_channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each landing page's conversion rate, overall and by day, source, medium and campaign."""
    return landing.compute_channel_conversion(_read_report_events(spark, folder))


def landing_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how multiple starts, split sessions and label collisions distort the landing-page report."""
    return landing.audit_join_fanout(_read_report_events(spark, folder))


def landing_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten landing pages by sessions per month and medium, with their rank in the previous month."""
    return landing.rank_top_pages(web_sessions(spark, folder))


def landing_sessions_approx(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches per landing page and estimate monthly and overall sessions and visitors from them."""
    sketches = estimates.build_daily_landing_sketches(WEB_EVENTS.read_in(spark, folder))
    return estimates.estimate_landing_reach(
        publish_table(
            sketches, resolve_output_folder(spark, output), "landing_sketches"
        )
    )


def web_shard_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all events as daily shards and return an inventory of the shards in the report's range."""
    path = write_shards(
        WEB_EVENTS.read_in(spark, folder), resolve_output_folder(spark, output)
    )
    return events.build_shard_inventory(read_shards(spark, path))


def web_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery delays and duplicate counts per event date."""
    return events.compute_delivery_delays(WEB_EVENTS.read_in(spark, folder))


def web_event_params(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each event's nested parameters into typed columns."""
    return events.flatten(WEB_EVENTS.read_in(spark, folder))


def web_param_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the coverage, value types and duplicates of every parameter key, per event name."""
    return events.audit_event_params(WEB_EVENTS.read_in(spark, folder))


def web_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count events whose duplicate parameter keys would fail a strict landing-page report, per shard and key."""
    return events.count_duplicate_param_keys(WEB_EVENTS.read_in(spark, folder))


def web_session_facts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish funnel flags and engagement per session, day, channel and campaign."""
    return sessions.publish_session_facts(
        _read_report_events(spark, folder), resolve_output_folder(spark, output)
    )


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session, with a single landing page, channel and outcome."""
    return sessions.build_sessions(WEB_EVENTS.read_in(spark, folder))


def web_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap and compare the visits with the tracker's sessions."""
    return sessions.sessionize_by_gap(WEB_EVENTS.read_in(spark, folder))


def web_ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per channel that reach cart, checkout and purchase in order."""
    return journeys.compute_ordered_funnel(WEB_EVENTS.read_in(spark, folder))


def web_page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count page-to-page transitions and exits from each page."""
    return journeys.count_page_transitions(WEB_EVENTS.read_in(spark, folder))


def web_page_purchase_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that navigation from each page ends in a purchase."""
    return journeys.compute_page_purchase_probability(WEB_EVENTS.read_in(spark, folder))


def web_campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute purchases to campaigns using first-touch, last-touch and linear models."""
    return attribution.compute_campaign_attribution(WEB_EVENTS.read_in(spark, folder))


def web_channel_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute purchases to each medium by its removal effect across all journeys."""
    return attribution.compute_channel_removal_effect(web_sessions(spark, folder))


def web_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate engagement time quantiles per landing page and outcome."""
    return estimates.estimate_engagement_quantiles(web_sessions(spark, folder))


def web_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the visitors and pages that account for the largest share of events."""
    return estimates.find_heavy_hitters(WEB_EVENTS.read_in(spark, folder))


def web_purchase_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a purchase model, then score the sessions that started after the training period."""
    return models.train_and_score_purchase_model(
        web_sessions(spark, folder), resolve_output_folder(spark, output)
    )
