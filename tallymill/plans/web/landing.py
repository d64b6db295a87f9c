"""The landing-page report and related reports.

The report is defined over *pairs*: the join of every fact row of a session with every start event of that session.
This join fans out: two starts double-count a purchase, and a session that crosses midnight has double weight in a
correlation. Report consumers are used to these figures, so the behaviour is preserved, and :func:`audit_join_fanout`
quantifies its effect.

The pairs are never materialized. Each session's facts are aggregated once, and the result is weighted by the
session's number of starts on each page.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.calendar import month_start, utc_date
from tallymill.operators.moments import Moments
from tallymill.operators.skew import skew_join
from tallymill.plans.web.events import (
    HAS_SESSION_KEY,
    SESSION_KEY,
    START,
    count_duplicate_param_keys,
)
from tallymill.plans.web.sessions import (
    FACT_DIMENSIONS,
    combine_facts,
    build_single_event_facts,
    with_default_engagement,
)
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize
from tallymill.sources.shards import REPORT_SHARDS, ShardRange, read_shards
from tallymill.sources.tables import publish_table

log = logging.getLogger(__name__)

_ENGAGED_AND_TIME = ("session_engaged", "engagement_time_msec")
_PURCHASE_AND_TIME = ("purchase", "engagement_time_msec")
_MOMENTS = Moments(_ENGAGED_AND_TIME, _PURCHASE_AND_TIME)
_COUNT_COLUMNS = ("count_of_session", "purchase_count")
_HOT_SESSION_PAGE_THRESHOLD = 100


class DuplicateParamKeyError(ValueError):
    """Events hold a looked-up parameter more than once, and the job was asked to be strict."""


def session_label() -> Column:
    """Concatenate session ID and visitor ID for session counts. With no separator, 12|3.4 collides with 1|23.4."""
    return F.concat(F.col("session_id").cast("string"), "user_pseudo_id")


def session_parts(
    events: DataFrame, *extra_keys: str, start_event: str = START
) -> DataFrame:
    """Build partial aggregates for both sides of the fact-to-start join in a single scan.

    Rows with ``is_start`` hold the number of starts per ``page`` in ``events``. The other rows hold session facts.
    """
    is_start_event = F.col("event_name") == start_event
    is_start = F.col("is_start")
    join_sides = (
        build_single_event_facts(events)
        .withColumn("page", F.when(is_start_event, F.col("page")))
        .filter(HAS_SESSION_KEY)
        .withColumn(
            "is_start",
            F.explode(
                F.when(is_start_event, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("page", F.when(is_start, F.col("page")))
        .withColumns({name: F.when(~is_start, F.col(name)) for name in FACT_DIMENSIONS})
    )
    return combine_session_partials(join_sides, *extra_keys)


def combine_session_partials(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge :func:`session_parts` results computed from disjoint sets of events."""
    return combine_facts(partials, "is_start", "page", *extra_keys)


def _build_session_landings(partials: DataFrame) -> DataFrame:
    """Return one row per session and start page, with its ``starts`` count and the session's aggregated facts.

    The window that propagates the aggregates holds one row per distinct start page of a session, plus one.
    """
    is_start = F.col("is_start")
    join_sides = (
        with_default_engagement(partials)
        .groupBy(*SESSION_KEY, "is_start", "page")
        .agg(
            F.sum("events").alias("starts"),
            F.sum("purchase").alias("purchases"),
            *_MOMENTS.summarise(),
        )
        .withColumn("label", session_label())
        .repartition("label")
    )
    session_window = Window.partitionBy("label", *SESSION_KEY)
    summary_cols = ["size", "purchases", *_MOMENTS.columns]
    fact_aggs = {
        name: F.expr(f"max(if(is_start, null, {name}))").over(session_window)
        for name in summary_cols
    }
    is_first_for_label = (
        F.row_number().over(Window.partitionBy("label", "page").orderBy("session_id"))
        == 1
    )
    return (
        join_sides.withColumns(
            {
                **fact_aggs,
                "all_starts": F.sum(F.when(is_start, F.col("starts"))).over(
                    session_window
                ),
            }
        )
        .filter(is_start)
        .withColumnRenamed("size", "facts")
        .withColumns(
            {
                "size": F.col("facts") * F.col("starts"),
                "purchase_count": F.col("purchases") * F.col("starts"),
                "count_of_session": is_first_for_label.cast("int"),
            }
        )
    )


def page_summaries(
    partials: DataFrame,
    group_cols: dict[str, Column] | None = None,
    exact_sessions: bool = False,
) -> DataFrame:
    """Aggregate counts and moments of the fact-start pairs by page and ``group_cols``.

    ``group_cols`` must not split a session label across groups.
    """
    group_cols = group_cols or {}
    landings = _build_session_landings(partials).withColumns(group_cols)
    if exact_sessions:
        landings = landings.withColumn("count_of_session", F.lit(1))
    return _MOMENTS.pool(landings, ["page", *group_cols], _COUNT_COLUMNS)


def combine_summaries(
    summaries: DataFrame, keys: Sequence[str] = ("page",)
) -> DataFrame:
    """Merge :func:`page_summaries` results computed from disjoint groups of sessions."""
    return _MOMENTS.pool(summaries, keys, _COUNT_COLUMNS)


def build_report_from_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "page",
        *_COUNT_COLUMNS,
        Moments.correlation(*_ENGAGED_AND_TIME).alias("corr_engage"),
        Moments.correlation(*_PURCHASE_AND_TIME).alias("corr_purchase"),
    )


def build_landing_report(
    events: DataFrame, start_event: str = START, exact_sessions: bool = False
) -> DataFrame:
    """Compute sessions, purchases and engagement time correlations per landing page. A null page is the home page.

    With ``exact_sessions``, sessions are counted by visitor ID and session ID instead of by :func:`session_label`.
    """
    partials = session_parts(events, start_event=start_event)
    return build_report_from_summaries(
        page_summaries(partials, exact_sessions=exact_sessions)
    )


def publish_landing_report(
    spark: SparkSession,
    events: str,
    output: str,
    first_shard: str = REPORT_SHARDS.first,
    last_shard: str = REPORT_SHARDS.last,
    strict: bool = False,
) -> DataFrame:
    """Write the report over a shard range to ``output/landing_page_report`` and return it as stored.

    Events that repeat a looked-up key are counted in ``output/repeated_keys`` and in the log. Their first value is
    used; with ``strict`` the job fails instead and leaves the earlier report in place.
    """
    events_in_range = read_shards(spark, events, ShardRange(first_shard, last_shard))

    def check_duplicate_keys() -> None:
        duplicate_counts = publish_table(
            count_duplicate_param_keys(events_in_range), output, "repeated_keys"
        )
        (ambiguous_count,) = duplicate_counts.agg(F.sum("ambiguous_events")).first()
        message = f"{ambiguous_count or 0} events repeat a looked-up parameter; see {output}/repeated_keys"
        if ambiguous_count and strict:
            raise DuplicateParamKeyError(message)
        log.log(logging.WARNING if ambiguous_count else logging.INFO, message)

    def write_report() -> DataFrame:
        return publish_table(
            build_landing_report(events_in_range), output, "landing_page_report"
        )

    if strict:
        check_duplicate_keys()
        return write_report()
    _, report = run_concurrently(spark, [check_duplicate_keys, write_report])
    return report


def audit_join_fanout(events: DataFrame) -> DataFrame:
    """Compare reported figures with true session counts per landing page, and count the causes of the difference."""
    return (
        _build_session_landings(session_parts(events))
        .groupBy("page")
        .agg(
            F.sum("count_of_session").alias("reported_sessions"),
            F.sum("purchase_count").alias("reported_purchases"),
            F.sum("size").alias("pairs"),
            F.count("*").alias("true_sessions"),
            F.expr("count_if(purchases > 0)").alias("buying_sessions"),
            F.expr("count_if(all_starts > 1)").alias("multi_start_sessions"),
            F.expr("count_if(facts > 1)").alias("split_sessions"),
        )
    )


def compute_channel_conversion(events: DataFrame) -> DataFrame:
    """Compute purchases per 100 sessions for each landing page, overall and by day, source, medium and campaign.

    Each fact row is joined once to every distinct start page of its session, as each match has its own output row.
    """
    partials = materialize(session_parts(events))
    facts = partials.filter("NOT is_start").select(
        *SESSION_KEY, *FACT_DIMENSIONS, "purchase"
    )
    start_pages = partials.filter("is_start").select(
        *SESSION_KEY, "page", F.col("events").alias("starts")
    )
    page_counts = (
        _build_session_landings(partials)
        .groupBy("page")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    detail_counts = (
        skew_join(
            facts,
            start_pages,
            SESSION_KEY,
            spread_by=FACT_DIMENSIONS,
            fan_out=_HOT_SESSION_PAGE_THRESHOLD,
        )
        .groupBy("page", *FACT_DIMENSIONS)
        .agg(
            F.count_distinct(session_label()).alias("count_of_session"),
            F.expr("sum(purchase * starts)").alias("purchase_count"),
        )
    )
    return (
        detail_counts.selectExpr("'detail' AS grain", "*")
        .unionByName(
            page_counts.selectExpr("'page' AS grain", "*"), allowMissingColumns=True
        )
        .withColumn(
            "purchase_convers",
            F.expr("100BD * purchase_count / count_of_session").cast("decimal(18,2)"),
        )
    )


def rank_top_pages(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` landing pages by sessions per month and medium, with their rank in the previous month.

    This avoids sorting all of a month's pages in a single task. Spark applies the top-N limit before the shuffle, and
    a page's previous rank is computed by counting the pages ranked above it.
    """
    pages = materialize(
        sessions.filter("has_start")
        .groupBy(
            month_start(utc_date(F.col("start_timestamp"))).alias("period_month"),
            "medium",
            "landing_page",
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("purchased").alias("buying_sessions"),
        )
    ).selectExpr(
        "*",
        "struct(period_month, medium) AS chart",
        "struct(landing_page) AS page",
        "struct(-sessions, isnull(landing_page), landing_page) AS standing",
    )
    top_pages = materialize(
        pages.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("chart").orderBy("standing")),
        )
        .filter(F.col("place") <= top_n)
        .withColumn(
            "earlier_chart",
            F.expr("struct(add_months(period_month, -1) AS period_month, medium)"),
        )
    )
    prev_sort_keys = top_pages.selectExpr("earlier_chart AS chart", "page").join(
        pages, ["chart", "page"]
    )
    all_sort_keys = pages.selectExpr("chart", "standing AS rival")
    prev_ranks = (
        skew_join(
            all_sort_keys, prev_sort_keys, ["chart"], spread_by=["rival"], fan_out=top_n
        )
        .groupBy(F.col("chart").alias("earlier_chart"), "page")
        .agg(F.expr("int(count_if(rival <= standing))").alias("previous_place"))
    )
    totals = pages.groupBy("chart").agg(F.sum("sessions").alias("all_sessions"))
    return (
        top_pages.join(totals, "chart")
        .join(prev_ranks, ["earlier_chart", "page"], "left")
        .withColumn("share", F.col("sessions") / F.col("all_sessions"))
        .select(
            "period_month",
            "medium",
            "place",
            "landing_page",
            "sessions",
            "buying_sessions",
            "share",
            "previous_place",
        )
    )
