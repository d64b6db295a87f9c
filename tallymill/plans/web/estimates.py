"""Approximate reports built on mergeable sketches, whose memory usage does not grow with the number of events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.aggregates import (
    estimate_distinct_count,
    distinct_sketch,
    percentiles,
)
from tallymill.plans.web.events import HAS_SESSION_KEY, SESSION_KEY, START, flatten

_MERGE_TASKS = 256


def build_daily_landing_sketches(events: DataFrame) -> DataFrame:
    """Count session starts and build distinct-count sketches of sessions and visitors, per landing page and day."""
    return (
        flatten(events)
        .filter(F.col("event_name") == START)
        .filter(HAS_SESSION_KEY)
        .groupBy("page", "event_date")
        .agg(
            F.count("*").alias("starts"),
            distinct_sketch(*SESSION_KEY).alias("sessions"),
            distinct_sketch("user_pseudo_id").alias("visitors"),
        )
    )


def estimate_landing_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct sessions and visitors per landing page, by month and ``all`` time."""
    return (
        daily_sketches.selectExpr(
            "*",
            "explode(array(substring_index(string(event_date), '-', 2), 'all')) AS period",
        )
        .groupBy("page", "period")
        .agg(
            F.sum("starts").alias("starts"),
            estimate_distinct_count("sessions").alias("sessions"),
            estimate_distinct_count("visitors").alias("visitors"),
        )
    )


def estimate_engagement_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 engagement time per landing page, for sessions with and without a purchase."""
    return (
        sessions.filter("has_start")
        .groupBy("landing_page", "purchased")
        .agg(
            F.count("*").alias("sessions"),
            *percentiles("engagement_time_msec", 50, 90, 99),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find visitors and pages that account for at least ``min_share`` of events.

    Frequent-item sketches are built in a single scan and merged in two stages. They are sized to overcount by less
    than ``min_share / 4`` and the cutoff is ``0.75 * min_share``, so items below ``min_share / 2`` are never returned.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    items = flatten(events).selectExpr(
        "stack(2, 'visitor', user_pseudo_id, 'page', page) AS (kind, item)"
    )
    return (
        items.filter("item IS NOT NULL")
        .groupBy("kind", F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)))
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("kind")
        .agg(
            F.sum("events").alias("total_events"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, events)",
            "total_events",
        )
        .filter(F.col("events") >= 0.75 * min_share * F.col("total_events"))
    )
