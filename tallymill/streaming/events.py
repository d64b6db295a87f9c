"""Streaming jobs that update session facts, purchase landings and the hourly funnel from web events.

Each job partitions its tables by event time at the given ``grain``. ``day`` suits high-volume daily shards; ``month``
avoids small files when daily volume is low or a batch spans many days. The grain must not change for an existing output
folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.calendar import (
    MICROS_PER_HOUR,
    month_start,
    period_index,
    utc_date,
    utc_hour,
)
from tallymill.operators.skew import skew_join
from tallymill.plans.web.events import (
    FUNNEL_STEPS,
    HAS_SESSION_KEY,
    PURCHASE,
    SESSION_KEY,
    START,
    flatten,
)
from tallymill.plans.web.sessions import (
    combine_facts,
    build_single_event_facts,
    with_default_engagement,
)
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import Table, collect_distinct_values
from tallymill.streaming.batches import start_foreach_batch

_SESSION_SCHEMA = "user_pseudo_id string, session_id bigint"
_HOT_HOUR_START_THRESHOLD = 100
_FUNNEL_COUNTS = dict(zip(("starts", "carts", "checkouts", "purchases"), FUNNEL_STEPS))


def _truncate_to_period(date_col: Column, grain: str) -> Column:
    return {"day": date_col, "month": month_start(date_col)}[grain]


def _get_session_facts_table(spark: SparkSession, output: str) -> Table:
    schema = (
        f"event_date date, source string, medium string, campaign string, {_SESSION_SCHEMA}, events bigint, "
        "add_to_cart int, begin_checkout int, purchase int, session_engaged double, engagement_time_msec bigint, "
        "period date"
    )
    return Table(spark, output, "live_session_facts", schema, "period")


def keep_session_facts(
    events: DataFrame, output: str, every: str | None = None, grain: str = "day"
) -> StreamingQuery:
    """Merge each batch of events into the stored session facts; read them with :func:`stored_session_facts`."""
    table = _get_session_facts_table(events.sparkSession, output)

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        facts = combine_facts(build_single_event_facts(batch_df)).withColumn(
            "period", _truncate_to_period(F.col("event_date"), grain)
        )
        table.merge(
            scratch.keep(facts),
            lambda stored, updates: combine_facts(
                stored.unionByName(updates), "period"
            ),
            change_id=f"batch-{batch_id}",
        )

    return start_foreach_batch(events, process_batch, output, table.name, every)


def stored_session_facts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current session facts, filling in default engagement values.

    Unreported engagement is stored as null because a later event may still provide it.
    """
    return with_default_engagement(_get_session_facts_table(spark, output).read()).drop(
        "period"
    )


def _get_purchase_landings_table(spark: SparkSession, output: str) -> Table:
    schema = f"{_SESSION_SCHEMA}, purchase_timestamp bigint, start_timestamp bigint, page string, period date"
    return Table(spark, output, "purchase_landings", schema, "period")


def keep_purchase_landings(
    events: DataFrame, output: str, every: str | None = None, grain: str = "day"
) -> StreamingQuery:
    """Join each purchase to its session's start events in the preceding hour, regardless of arrival order.

    Starts and purchases are persisted so they can be matched with late-arriving events. Read the results with
    :func:`stored_purchase_landings`.
    """
    spark = events.sparkSession
    landings_table = _get_purchase_landings_table(spark, output)
    dedup_keys = [*SESSION_KEY, "event_timestamp", "event_name", "page"]
    schema = f"{_SESSION_SCHEMA}, event_timestamp bigint, event_name string, page string, period date"
    state_table = Table(spark, output, "starts_and_purchases", schema, "period")
    event_time = F.col("event_timestamp")
    event_name = F.col("event_name")

    def process_batch(batch_df: DataFrame, _: int, scratch: ScratchSpace) -> None:
        starts_and_purchases = (
            flatten(batch_df)
            .filter(event_name.isin(START, PURCHASE))
            .filter(HAS_SESSION_KEY)
        )
        batch_events = scratch.keep(
            starts_and_purchases.withColumn(
                "page", F.when(event_name == START, F.col("page"))
            )
            .select(
                *dedup_keys,
                _truncate_to_period(utc_date(event_time), grain).alias("period"),
            )
            .distinct()
        )
        candidate_periods = F.array(
            *[
                _truncate_to_period(utc_date(event_time + offset), grain)
                for offset in (-MICROS_PER_HOUR, MICROS_PER_HOUR)
            ]
        )
        periods = collect_distinct_values(
            batch_events.select(F.explode(candidate_periods).alias("period")), "period"
        )
        stored_events = state_table.read(periods)
        matches = (
            _links(batch_events, stored_events.union(batch_events))
            .union(_links(stored_events, batch_events))
            .distinct()
        )
        landings = matches.withColumn(
            "period", _truncate_to_period(utc_date(F.col("purchase_timestamp")), grain)
        )
        landings_table.insert_absent(landings, matches.columns, periods)
        state_table.insert_absent(batch_events, dedup_keys, periods)

    return start_foreach_batch(
        events, process_batch, output, landings_table.name, every
    )


def _links(purchase_candidates: DataFrame, start_candidates: DataFrame) -> DataFrame:
    """Join purchases in ``purchase_candidates`` to same-session starts in ``start_candidates`` up to an hour earlier.

    Including the hour bucket in the join key avoids pairing every purchase with every start in a long session.
    """
    event_time = F.col("event_timestamp")
    event_name = F.col("event_name")
    hour = period_index(event_time, MICROS_PER_HOUR)
    purchases = purchase_candidates.filter(event_name == PURCHASE).select(
        *SESSION_KEY, event_time.alias("purchase_timestamp"), hour.alias("hour")
    )
    starts = start_candidates.filter(event_name == START).select(
        *SESSION_KEY,
        event_time.alias("start_timestamp"),
        "page",
        F.explode(F.array(hour, hour + 1)).alias("hour"),
    )
    pairs = skew_join(
        purchases,
        starts,
        [*SESSION_KEY, "hour"],
        ["purchase_timestamp"],
        _HOT_HOUR_START_THRESHOLD,
    ).drop("hour")
    return pairs.filter(
        f"purchase_timestamp - start_timestamp BETWEEN 0 AND {MICROS_PER_HOUR}"
    )


def stored_purchase_landings(spark: SparkSession, output: str) -> DataFrame:
    return _get_purchase_landings_table(spark, output).read().drop("period")


def _get_hourly_funnel_table(spark: SparkSession, output: str) -> Table:
    counts_schema = ", ".join(f"{column} bigint" for column in _FUNNEL_COUNTS)
    return Table(
        spark,
        output,
        "hourly_funnel",
        f"hour_start timestamp_ntz, {counts_schema}, period date",
        "period",
    )


def keep_hourly_funnel(
    events: DataFrame, output: str, every: str | None = None, grain: str = "day"
) -> StreamingQuery:
    """Count funnel events per UTC hour; read the counts with :func:`stored_hourly_funnel`.

    Events are deduplicated by user, timestamp and name, so redelivered events count once. A batch adds its new events
    to the stored counts before marking them as seen, so a retried batch identifies the same events as new.
    """
    spark = events.sparkSession
    funnel_table = _get_hourly_funnel_table(spark, output)
    dedup_keys = ["user_pseudo_id", "event_timestamp", "event_name"]
    schema = (
        "user_pseudo_id string, event_timestamp bigint, event_name string, period date"
    )
    state_table = Table(spark, output, "funnel_events", schema, "period")
    event_time = F.col("event_timestamp")
    event_name = F.col("event_name")

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        funnel_events = batch_df.filter(event_name.isin(*FUNNEL_STEPS)).select(
            *dedup_keys,
            _truncate_to_period(utc_date(event_time), grain).alias("period"),
        )
        distinct_events = scratch.keep(funnel_events.distinct())
        new_events = scratch.keep(
            state_table.absent(
                distinct_events,
                dedup_keys,
                collect_distinct_values(distinct_events, "period"),
            )
        )
        count_aggs = [
            F.count_if(event_name == step).alias(column)
            for column, step in _FUNNEL_COUNTS.items()
        ]
        batch_counts = new_events.groupBy(
            utc_hour(event_time).alias("hour_start"), "period"
        ).agg(*count_aggs)
        funnel_table.merge(
            batch_counts, _merge_funnel_counts, change_id=f"batch-{batch_id}"
        )
        state_table.append(new_events)

    return start_foreach_batch(events, process_batch, output, funnel_table.name, every)


def _merge_funnel_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    sum_aggs = [F.sum(column).alias(column) for column in _FUNNEL_COUNTS]
    return stored.unionByName(added).groupBy("hour_start", "period").agg(*sum_aggs)


def stored_hourly_funnel(spark: SparkSession, output: str) -> DataFrame:
    return _get_hourly_funnel_table(spark, output).read().drop("period")
