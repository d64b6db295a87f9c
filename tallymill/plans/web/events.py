"""Event-level processing: flattening nested parameters and auditing the export's data quality."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import utc_date
from tallymill.functions.event_params import (
    number,
    extract_page_path,
    param,
    has_duplicate_key,
    param_as_bigint,
)
from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import materialize

START, CART, CHECKOUT, PURCHASE = FUNNEL_STEPS = (
    "session_start",
    "add_to_cart",
    "begin_checkout",
    "purchase",
)
EXTRACTED_PARAM_KEYS = (
    "campaign",
    "ga_session_id",
    "session_engaged",
    "engagement_time_msec",
    "page_location",
)

# Session IDs are only unique per visitor, so sessions need a composite key.
SESSION_KEY = ("user_pseudo_id", "session_id")
HAS_SESSION_KEY = "user_pseudo_id IS NOT NULL AND session_id IS NOT NULL"


def flatten(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten each event into one row of typed columns. Values are not trimmed, decoded or case-normalised."""
    params = F.col("event_params")
    return events.select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        utc_date(F.col("event_timestamp")).alias("event_date"),
        "traffic_source.source",
        "traffic_source.medium",
        param(params, "campaign")["string_value"].alias("campaign"),
        param_as_bigint(param(params, "ga_session_id")).alias("session_id"),
        number(param(params, "session_engaged")).alias("session_engaged"),
        param(params, "engagement_time_msec")["int_value"].alias(
            "engagement_time_msec"
        ),
        extract_page_path(param(params, "page_location")["string_value"]).alias("page"),
        *passthrough_cols,
    )


def count_duplicate_param_keys(events: DataFrame) -> DataFrame:
    """Count events per shard in which an extracted parameter key is duplicated, so only its first value is used.

    Only the key field of ``event_params`` is read.
    """
    duplicate_flags = {
        key: has_duplicate_key(F.col("event_params"), key)
        for key in EXTRACTED_PARAM_KEYS
    }
    flagged_events = events.select(
        "table_suffix", *[flag.alias(key) for key, flag in duplicate_flags.items()]
    )
    return flagged_events.groupBy("table_suffix").agg(
        F.count("*").alias("events"),
        F.count_if(reduce(operator.or_, map(F.col, EXTRACTED_PARAM_KEYS))).alias(
            "ambiguous_events"
        ),
        *[F.count_if(key).alias(f"repeated_{key}") for key in EXTRACTED_PARAM_KEYS],
    )


def build_shard_inventory(events: DataFrame) -> DataFrame:
    """Compute summary statistics per shard, including the number of events whose UTC date differs from the shard's."""
    event_day = F.translate(utc_date(F.col("event_timestamp")).cast("string"), "-", "")
    return events.groupBy("table_suffix").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.expr("sum(coalesce(array_size(event_params.key), 0))").alias("params"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
        F.count_if(event_day != F.col("table_suffix")).alias("other_day_events"),
    )


def compute_delivery_delays(events: DataFrame) -> DataFrame:
    """Count events and duplicate deliveries by UTC event date and days until the event first appears in a shard.

    This shows how long late-arriving data keeps changing a day's metrics. Events are identified by visitor, timestamp
    and name. ``days_late`` is -1 where a shard's day begins after midnight UTC, and null if none of the event's shards
    has a date suffix.
    """
    date_suffix = F.regexp_extract("table_suffix", r"\d{8}\z", 0)
    shard_date = F.regexp_replace(date_suffix, r"(\d{4})(\d\d)", "$1-$2-").try_cast(
        "date"
    )
    event_date = utc_date(F.col("event_timestamp"))
    return (
        events.groupBy("user_pseudo_id", "event_timestamp", "event_name")
        .agg(
            F.min(shard_date).alias("first_day"),
            F.max(shard_date).alias("last_day"),
            F.count("*").alias("deliveries"),
        )
        .groupBy(
            event_date.alias("event_date"),
            F.datediff("first_day", event_date).alias("days_late"),
        )
        .agg(
            F.count("*").alias("events"),
            F.expr("sum(deliveries - 1)").alias("extra_copies"),
            F.expr("count_if(last_day > first_day)").alias("redelivered_later"),
        )
    )


def audit_event_params(events: DataFrame) -> DataFrame:
    """Profile coverage, duplicates within an event and populated value fields per event name and parameter key.

    Each parameter is classified by its position in the event's array, so one scan and one aggregation produce all
    counts, including the totals per event name used as the coverage denominator.
    """
    value_fields = ("string_value", "int_value", "float_value", "double_value")
    is_empty = " AND ".join(f"element.value.{field} IS NULL" for field in value_fields)
    exploded_params = events.selectExpr(
        "event_name",
        "event_params.key AS keys",
        "posexplode_outer(event_params) AS (place, element)",
    ).withColumn(
        "earlier_uses",
        F.expr("place - array_size(array_remove(slice(keys, 1, place), element.key))"),
    )
    param_counts = materialize(
        exploded_params.groupBy(
            "event_name", F.col("element.key").alias("param_key")
        ).agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS lists_begun"),
            F.expr("count_if(earlier_uses = 0) AS events"),
            F.expr("count_if(earlier_uses = 1) AS repeated_events"),
            *[
                F.count(f"element.value.{field}").alias(f"{field}s")
                for field in value_fields
            ],
            F.expr(f"count_if({is_empty}) AS empty_values"),
        )
    )
    event_totals = param_counts.groupBy("event_name").agg(
        F.sum("lists_begun").alias("named_events")
    )
    non_null_key_counts = param_counts.filter("param_key IS NOT NULL")
    return skew_join(
        non_null_key_counts, event_totals, ["event_name"], spread_by=["param_key"]
    ).selectExpr(
        "event_name",
        "param_key",
        "events",
        "repeated_events",
        "events / named_events AS coverage",
        *[f"{field}s" for field in value_fields],
        "empty_values",
    )
