"""Purchase attribution by campaign and traffic medium."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.calendar import MICROS_PER_DAY, period_index
from tallymill.operators.ordered import with_next, with_running_aggregates
from tallymill.operators.visits import EXIT, GOAL, compute_visits_and_probabilities
from tallymill.plans.web.events import PURCHASE, flatten
from tallymill.plans.web.journeys import time_slice
from tallymill.sources.scratch import materialize

_VISITOR_KEY = ["user_pseudo_id"]


def compute_campaign_attribution(
    events: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of purchases to campaigns. Purchases with no touchpoint
    in the preceding ``lookback_days`` days are attributed to the null campaign.

    Joining purchases to touchpoints would explode the row count for shared devices. Running aggregates over each
    visitor's timeline are used instead, so the work is linear in the number of events.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY
    attribution_events = materialize(
        flatten(events)
        .selectExpr(
            "user_pseudo_id",
            "event_timestamp AS time",
            "campaign",
            f"event_name = '{PURCHASE}' AS buys",
        )
        .filter("user_pseudo_id IS NOT NULL AND (buys OR campaign IS NOT NULL)")
    )
    events_by_timestamp = attribution_events.groupBy(*_VISITOR_KEY, "time").agg(
        F.min("campaign").alias("touch"), F.bool_or("buys").alias("buys")
    )
    touchpoint = F.when(F.isnotnull("touch"), F.struct("time", "touch"))

    timeline = materialize(
        events_by_timestamp.unionByName(
            _build_attribution_window_edges(attribution_events, lookback_micros),
            allowMissingColumns=True,
        )
    )
    running_aggs = {"campaigns": (F.sum, F.col("edge")), "latest": (F.max, touchpoint)}
    purchases_and_edges = materialize(
        with_running_aggregates(
            timeline, _VISITOR_KEY, ["time"], time_slice("time"), running_aggs
        ).filter("buys OR edge IS NOT NULL")
    )
    last_touches = purchases_and_edges.filter("buys").selectExpr(
        "if(campaigns > 0, latest.touch, null) AS campaign",
        "1 AS last_touch",
        "if(campaigns > 0, 0, 1d) AS credit",
    )

    lookback_starts = timeline.filter("buys").selectExpr(
        "user_pseudo_id", f"time - {lookback_micros} AS time", "string(null) touch"
    )
    first_touches = (
        with_running_aggregates(
            timeline.filter("touch IS NOT NULL")
            .select(*lookback_starts.columns)
            .union(lookback_starts),
            _VISITOR_KEY,
            ["time"],
            time_slice("time"),
            {"earliest": (F.min, touchpoint)},
            descending=True,
        )
        .filter("touch IS NULL")
        .selectExpr(
            f"if(earliest.time <= time + {lookback_micros}, earliest.touch, null) AS campaign",
            "1 AS first_touch",
        )
    )

    return (
        first_touches.unionByName(last_touches, allowMissingColumns=True)
        .unionByName(
            _compute_linear_attribution(purchases_and_edges), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("campaign")
        .agg(
            F.sum("first_touch").alias("first_touch"),
            F.sum("last_touch").alias("last_touch"),
            F.sum("credit").alias("shared_credit"),
            F.sum("reached").alias("reached"),
        )
        .filter("reached > 0 OR campaign IS NULL")
        .drop("reached")
    )


def _build_attribution_window_edges(
    attribution_events: DataFrame, lookback_micros: int
) -> DataFrame:
    """Return the times at which attribution windows open (``edge`` 1) and close (-1), per visitor and campaign.

    Touchpoints are bucketed into periods of the lookback length. Their windows leave no gaps within a period, so only
    each period's first and last touchpoints are needed.
    """
    campaign_window = Window.partitionBy(*_VISITOR_KEY, "campaign").orderBy("first")
    periods = (
        attribution_events.filter("campaign IS NOT NULL")
        .groupBy(
            *_VISITOR_KEY,
            "campaign",
            period_index(F.col("time"), lookback_micros + 1).alias("period"),
        )
        .agg(
            F.min("time").alias("first"),
            (F.max("time") + lookback_micros + 1).alias("expiry"),
        )
        .withColumn(
            "is_continued", F.col("first") <= F.lag("expiry").over(campaign_window)
        )
        .withColumn(
            "continues", F.lead("first").over(campaign_window) <= F.col("expiry")
        )
    )
    return (
        periods.selectExpr(
            *_VISITOR_KEY,
            "campaign",
            "stack(2, first, 1, is_continued, expiry, -1, continues) AS (time, edge, is_inner)",
        )
        .filter("is_inner IS NOT TRUE")
        .drop("is_inner")
    )


def _compute_linear_attribution(purchases_and_edges: DataFrame) -> DataFrame:
    """Split each purchase equally among the campaigns with an open attribution window. A campaign's credit is the
    visitor's running total when its window closes, minus the total when it opened."""
    is_purchase = F.isnull("edge")
    running_aggs = {
        "credit": (F.sum, F.when(is_purchase, F.try_divide(F.lit(1), "campaigns"))),
        "reached": (F.sum, is_purchase.cast("bigint")),
    }
    flagged_timeline = purchases_and_edges.withColumn("is_purchase", is_purchase)
    return (
        with_running_aggregates(
            flagged_timeline,
            _VISITOR_KEY,
            ["time", "is_purchase"],
            time_slice("time"),
            running_aggs,
        )
        .filter("NOT is_purchase")
        .selectExpr(
            "campaign", "-edge * credit AS credit", "-edge * reached AS reached"
        )
    )


def compute_channel_removal_effect(sessions: DataFrame) -> DataFrame:
    """Attribute purchases to each medium by its removal effect: the drop in conversion probability without it.

    A journey is a visitor's sequence of sessions up to a purchase. Removing a medium loses exactly the paths that
    visit it and then convert, so the effect follows from the visit and conversion probabilities of the original
    Markov chain. The chain does not need to be solved again for each medium.
    """
    journey_steps = materialize(
        sessions.selectExpr(
            *_VISITOR_KEY,
            "start_timestamp",
            "session_id",
            "purchased",
            "concat_ws(':', 'medium', medium) AS origin",
        )
    )
    transitions = materialize(
        with_next(
            journey_steps,
            _VISITOR_KEY,
            ["start_timestamp", "session_id"],
            time_slice("start_timestamp"),
            ["origin"],
        )
        .groupBy(
            "origin",
            F.expr(f"if(purchased, '{GOAL}', coalesce(next.origin, '{EXIT}'))").alias(
                "destination"
            ),
        )
        .agg(F.count("*").alias("moves"))
    )
    channel_totals = transitions.groupBy(F.col("origin").alias("state")).agg(
        F.sum("moves").alias("sessions"),
        F.expr(f"sum(if(destination = '{GOAL}', moves, 0)) AS purchases"),
    )
    lost_conversions = materialize(
        channel_totals.join(
            compute_visits_and_probabilities(transitions), "state"
        ).withColumn("lost", F.expr("walks * chance"))
    )
    totals = lost_conversions.selectExpr(
        "struct(sum(purchases) AS purchases, sum(lost) AS lost)"
    ).scalar()
    return lost_conversions.withColumn("totals", totals).selectExpr(
        "if(state = 'medium', null, substring(state, length('medium:') + 1)) AS medium",
        "sessions",
        "coalesce(try_divide(lost, totals.purchases), 0) AS removal_effect",
        "coalesce(try_divide(totals.purchases * lost, totals.lost), 0) AS credited_purchases",
    )
