"""Session aggregates at three grains: facts by day and channel, tracker sessions, and visits split by inactivity gap.

All use partial aggregation before the shuffle, so a hot key (a kiosk or bot with a third of all events) is not a
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.aggregates import first_in_order
from tallymill.functions.calendar import MICROS_PER_MINUTE, month_start, period_index
from tallymill.plans.web.events import (
    CART,
    CHECKOUT,
    HAS_SESSION_KEY,
    PURCHASE,
    SESSION_KEY,
    START,
    flatten,
)
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import publish_table

FACT_DIMENSIONS = ("event_date", "source", "medium", "campaign")
FACT_KEY = (*FACT_DIMENSIONS, *SESSION_KEY)
_FUNNEL_FLAGS = (CART, CHECKOUT, PURCHASE)
_FACT_MEASURES = {
    "events": F.sum,
    **dict.fromkeys(_FUNNEL_FLAGS, F.max),
    "session_engaged": F.max,
    "engagement_time_msec": F.sum,
}


def build_single_event_facts(events: DataFrame) -> DataFrame:
    """Flatten events into one partial fact row each, with an event count of 1 and funnel flags."""
    flags = {name: (F.col("event_name") == name).cast("int") for name in _FUNNEL_FLAGS}
    return flatten(events).withColumns({"events": F.lit(1).cast("bigint"), **flags})


def combine_facts(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial facts by key. Measures with only null inputs stay null, so the result can be merged again."""
    measures = [agg_func(name).alias(name) for name, agg_func in _FACT_MEASURES.items()]
    return facts.groupBy(*FACT_KEY, *extra_keys).agg(*measures)


def with_default_engagement(facts: DataFrame) -> DataFrame:
    """Fill null engagement measures with 0. Apply after the facts are fully merged."""
    return facts.withColumns(
        {
            name: F.coalesce(name, F.lit(0))
            for name in ("session_engaged", "engagement_time_msec")
        }
    )


def build_session_facts(events: DataFrame) -> DataFrame:
    """Aggregate funnel flags and engagement per session, UTC day, channel and campaign, keeping null-key groups."""
    return with_default_engagement(
        combine_facts(build_single_event_facts(events))
    ).drop("events")


def publish_session_facts(events: DataFrame, output: str) -> DataFrame:
    """Write the facts to ``output/session_facts``, partitioned by month, and return the stored table."""
    facts = build_session_facts(events).withColumn(
        "event_month", month_start("event_date")
    )
    return publish_table(facts, output, "session_facts", "event_month").drop(
        "event_month"
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, with the page of its first start and the channel and device of its first event."""
    event_name = F.col("event_name")
    first_start = first_in_order("event_timestamp", "page", where=event_name == START)
    first_event = first_in_order(
        "event_timestamp", "source", "medium", "device_category"
    )
    return (
        flatten(events, "device_category")
        .withColumn("page", F.when(event_name == START, F.col("page")))
        .filter(HAS_SESSION_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_timestamp").alias("start_timestamp"),
            F.max("event_timestamp").alias("end_timestamp"),
            F.count("*").alias("events"),
            F.bool_or(event_name == START).alias("has_start"),
            first_start["page"].alias("landing_page"),
            *[
                first_event[column].alias(column)
                for column in ("source", "medium", "device_category")
            ],
            F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).alias(
                "engagement_time_msec"
            ),
            F.bool_or(event_name == PURCHASE).alias("purchased"),
        )
    )


def sessionize_by_gap(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each visitor's events, starting a new visit after more than ``gap_minutes`` of inactivity.

    Events are pre-aggregated into time buckets as wide as the gap, so a bucket never spans two visits. The window
    runs over a visitor's buckets rather than their events, so its size is bounded by the time range.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    bucket_key = ["user_pseudo_id", "slice"]
    partials = materialize(
        flatten(events)
        .filter("user_pseudo_id IS NOT NULL")
        .groupBy(
            *SESSION_KEY,
            period_index(F.col("event_timestamp"), gap_micros).alias("slice"),
        )
        .agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
            F.count("*").alias("events"),
            F.bool_or(F.col("event_name") == PURCHASE).alias("purchased"),
        )
    )
    visitor_window = Window.partitionBy("user_pseudo_id").orderBy("slice")
    visit_numbers = (
        partials.groupBy(*bucket_key)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("pause", F.col("first") - F.lag("last").over(visitor_window))
        .select(
            *bucket_key,
            (F.count_if(F.col("pause") > gap_micros).over(visitor_window) + 1).alias(
                "visit_no"
            ),
        )
    )
    return (
        partials.join(visit_numbers, bucket_key)
        .groupBy("user_pseudo_id", "visit_no")
        .agg(
            F.min("first").alias("start_timestamp"),
            F.max("last").alias("end_timestamp"),
            F.sum("events").alias("events"),
            F.count_distinct("session_id").alias("session_ids"),
            F.expr("sum(if(session_id IS NULL, events, 0))").alias("events_without_id"),
            F.bool_or("purchased").alias("purchased"),
        )
    )
