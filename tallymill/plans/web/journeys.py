"""User journey analysis: the ordered funnel, page transitions, and purchase probability per page.

Sessions are processed in time buckets, so even an unbounded session is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.aggregates import first_in_order
from tallymill.functions.calendar import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    period_index,
)
from tallymill.operators.markov import hitting_chances
from tallymill.operators.ordered import with_next, with_running_aggregates
from tallymill.operators.skew import with_share
from tallymill.plans.web.events import (
    FUNNEL_STEPS,
    HAS_SESSION_KEY,
    PURCHASE,
    SESSION_KEY,
    flatten,
)
from tallymill.sources.scratch import materialize

PAGE_VIEW = "page_view"


def time_slice(micros_col: str) -> Column:
    """Return a timestamp's 30-minute bucket, which fits most sessions while limiting skew from the busiest visitor."""
    return period_index(F.col(micros_col), 30 * MICROS_PER_MINUTE)


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per channel that reach start, cart, checkout and purchase in order, with mean time to convert.

    Within a time bucket, an event is a funnel candidate only if it is the first of its step, or the first at or after
    a candidate of the previous step. That leaves at most ten timestamps per bucket to order at the session level.
    """
    event_ts = F.col("event_timestamp")
    time_buckets = (
        flatten(events)
        .filter(HAS_SESSION_KEY)
        .groupBy(*SESSION_KEY, time_slice("event_timestamp").alias("slice"))
        .agg(
            first_in_order("event_timestamp", "source", "medium").alias("first_event"),
            *[
                F.collect_set(F.when(F.col("event_name") == step, event_ts)).alias(step)
                for step in FUNNEL_STEPS
            ],
        )
    )
    for prev_step, step in zip(("array(bigint(null))", *FUNNEL_STEPS), FUNNEL_STEPS):
        next_times_sql = f"transform({prev_step}, since -> {_build_first_time_since_sql(step, 'since')})"
        time_buckets = time_buckets.withColumn(
            step,
            F.expr(
                f"array_compact(array_union(array(array_min({step})), {next_times_sql}))"
            ),
        )

    funnels = time_buckets.groupBy(*SESSION_KEY).agg(
        F.min("first_event").alias("first_event"),
        *[F.flatten(F.collect_list(step)).alias(step) for step in FUNNEL_STEPS],
    )
    stages = ("started", "carted", "checked_out", "completed")
    funnels = funnels.withColumn(stages[0], F.array_min(FUNNEL_STEPS[0]))
    for prev_stage, stage, step in zip(stages, stages[1:], FUNNEL_STEPS[1:]):
        funnels = funnels.withColumn(
            stage, F.expr(_build_first_time_since_sql(step, prev_stage))
        )

    return funnels.groupBy("first_event.source", "first_event.medium").agg(
        F.count("*").alias("sessions"),
        *[F.count(stage).alias(stage) for stage in stages],
        F.expr(f"count_if(array_size({PURCHASE}) > 0 AND completed IS NULL)").alias(
            "other_buyers"
        ),
        (F.expr("avg(completed - started)") / MICROS_PER_SECOND).alias("avg_seconds"),
    )


def _build_first_time_since_sql(timestamps_col: str, since_col: str) -> str:
    return f"array_min(filter({timestamps_col}, time -> time >= {since_col}))"


def _deduplicate_steps(events: DataFrame, *event_names: str) -> DataFrame:
    """Select and deduplicate the named events. ``page`` is empty for home page views and null for non-view events."""
    page = F.when(F.col("event_name") == PAGE_VIEW, F.coalesce("page", F.lit("")))
    filtered_events = (
        flatten(events)
        .filter(F.col("event_name").isin(*event_names))
        .filter(HAS_SESSION_KEY)
    )
    return filtered_events.select(
        *SESSION_KEY, "event_timestamp", page.alias("page")
    ).distinct()


def _with_next_page(steps: DataFrame) -> DataFrame:
    with_tiebreaker = steps.withColumn("is_last_of_tie", F.isnull("page"))
    order_cols = ["event_timestamp", "is_last_of_tie", "page"]
    return with_next(
        with_tiebreaker,
        SESSION_KEY,
        order_cols,
        time_slice("event_timestamp"),
        ["page"],
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views. A null ``to_page`` means the session ended."""
    transitions = (
        _with_next_page(_deduplicate_steps(events, PAGE_VIEW))
        .groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
        .agg(F.count("*").alias("moves"))
    )
    return with_share(materialize(transitions), ["from_page"], "moves", "share")


def compute_page_purchase_probability(events: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching a purchase from each page, based on observed transitions.

    Sessions are truncated at their first purchase. Pages are the states of a Markov chain whose absorbing states are
    ``buy`` and ``leave``.
    """
    event_ts = F.col("event_timestamp")
    steps = with_running_aggregates(
        materialize(_deduplicate_steps(events, PAGE_VIEW, PURCHASE)),
        SESSION_KEY,
        ["event_timestamp"],
        time_slice("event_timestamp"),
        {"first_purchase": (F.min, F.when(F.isnull("page"), event_ts))},
    )
    steps_until_purchase = steps.filter(
        event_ts <= F.coalesce("first_purchase", event_ts)
    ).drop("first_purchase")
    destination = F.expr(
        "CASE WHEN next IS NULL THEN 'leave' ELSE coalesce('/' || next.page, 'buy') END"
    )
    transitions = materialize(
        _with_next_page(steps_until_purchase)
        .filter("page IS NOT NULL")
        .groupBy(
            F.expr("'/' || page").alias("origin"), destination.alias("destination")
        )
        .agg(F.count("*").alias("moves"))
    )
    return (
        transitions.groupBy(F.col("origin").alias("state"))
        .agg(F.sum("moves").alias("views"))
        .join(hitting_chances(transitions, "destination = 'buy'"), "state", "left")
        .selectExpr(
            "substring(state, 2) AS page",
            "views",
            "coalesce(chance, 0) AS purchase_chance",
        )
    )
