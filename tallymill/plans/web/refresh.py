"""Incrementally refresh the stored landing-page report as daily shards arrive or are redelivered.

Raw events are read once, when their shard is delivered. In addition to the report, the output folder contains

* ``session_parts``: per-shard partial aggregates of session facts and start counts;
* ``page_summaries``: mergeable counts and moments per page;
* ``shard_buckets``: an index of every bucket that each shard has ever contributed to.

The first two are partitioned by session bucket, and a refresh reads and rewrites only the buckets its shards affect.
A session's bucket is a hash of its label's prefix. Session IDs are start times in seconds, so a five-digit prefix
spans about a day and a delivery affects only a few buckets. Other ID formats hurt performance, but not correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.web import landing
from tallymill.sources.scratch import ScratchSpace, materialize
from tallymill.sources.tables import Table, collect_distinct_values

_NUM_BUCKETS = 4096


def refresh_landing_report(
    events: DataFrame, output: str, prefix_length: int = 5
) -> DataFrame:
    """Ingest the events of complete shards and return the refreshed report with each page's previous counts.

    The first refresh builds the report. To recover from a failed refresh, rerun it with the same shards. A smaller
    ``prefix_length`` avoids small files when daily volume is low; it must not change for an existing output folder.
    """
    with ScratchSpace(events.sparkSession) as scratch:
        summaries = _refresh_summaries(events, output, prefix_length, scratch)
    new_report = landing.build_report_from_summaries(
        landing.combine_summaries(summaries)
    )
    report_table = Table(
        events.sparkSession, output, "landing_page_report", new_report.schema
    )
    prev_report = materialize(report_table.read()).alias("before")
    report_table.replace(new_report)
    return (
        report_table.read()
        .alias("after")
        .join(prev_report, F.expr("after.page <=> before.page"), "left")
        .selectExpr(
            "after.page",
            "coalesce(before.count_of_session, 0) AS sessions_before",
            "coalesce(before.purchase_count, 0) AS purchases_before",
            *[f"after.{name}" for name in new_report.columns[1:]],
        )
    )


def _refresh_summaries(
    events: DataFrame, output: str, prefix_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Recompute the affected buckets and return the summaries of all buckets."""
    spark = events.sparkSession
    bucket_cols = {
        "bucket": F.pmod(
            F.hash(F.substring(landing.session_label(), 1, prefix_length)), _NUM_BUCKETS
        )
    }
    new_partials = scratch.keep(
        landing.session_parts(events, "table_suffix").withColumns(bucket_cols)
    )
    shards = scratch.keep(events.select("table_suffix").distinct())

    # The index is append-only and written first, so a retry covers at least the buckets that the failed run affected.
    index_table = Table(
        spark, output, "shard_buckets", "table_suffix string, bucket int"
    )
    index_table.insert_absent(
        new_partials.select("table_suffix", "bucket").distinct(),
        ["table_suffix", "bucket"],
    )
    # A placeholder row per affected bucket ensures that its partition is overwritten even if no sessions remain.
    placeholders = (
        index_table.read()
        .join(shards, "table_suffix", "left_semi")
        .select("bucket")
        .distinct()
    )
    affected_buckets = collect_distinct_values(placeholders, "bucket")

    partials_table = Table(
        spark, output, "session_parts", new_partials.schema, "bucket"
    )
    partials_table.recover()
    retained_partials = (
        partials_table.read(affected_buckets)
        .filter("events IS NOT NULL")
        .join(shards, "table_suffix", "left_anti")
    )
    partials_table.rewrite(
        new_partials.unionByName(retained_partials).unionByName(
            placeholders, allowMissingColumns=True
        )
    )

    new_summaries = landing.page_summaries(
        landing.combine_session_partials(
            partials_table.read(affected_buckets).filter("events IS NOT NULL")
        ),
        bucket_cols,
    )
    summaries_table = Table(
        spark, output, "page_summaries", new_summaries.schema, "bucket"
    )
    summaries_table.replace_partitions(
        new_summaries.unionByName(placeholders, allowMissingColumns=True)
    )
    return summaries_table.read().filter("size IS NOT NULL")
