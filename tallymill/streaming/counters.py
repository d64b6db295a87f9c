"""Streaming jobs that update the counter star schema and each counter's latest reading from log lines.

Lines must arrive in load order across batches. ``manifest_path`` is the path of the ``counter_files`` table, which is
reread for every batch and must list a file before its lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.calendar import epoch_minutes
from tallymill.plans.counters.loader import Load
from tallymill.plans.counters.mapping import (
    FACT_KEY,
    FACT_KEY_SCHEMA,
    HOST_KEY,
    HOST_SCHEMA,
    Mapping,
)
from tallymill.plans.counters.metrics import LOOKBACK_MINUTES
from tallymill.plans.counters.monitoring import SERIES_KEY
from tallymill.plans.counters.records import parse_all_records
from tallymill.plans.counters.shapes import unpivot_facts
from tallymill.plans.counters.star import Star
from tallymill.sources.inputs import LOG_FILES, LOG_LINES
from tallymill.sources.logs import Logs
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import Table, collect_distinct_values
from tallymill.streaming.batches import start_foreach_batch


def start_star_load_stream(
    lines: DataFrame,
    manifest_path: str,
    star: Star,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each batch of lines into the star schema. Headers are persisted, so a batch may start mid-file."""
    headers_table = Table(
        star.spark,
        star.output,
        "log_headers",
        f"{LOG_LINES.schema}, landed_on date",
        "landed_on",
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        manifest = LOG_FILES.read(star.spark, manifest_path).withColumn(
            "landed_on", F.col("landed_at").cast("date")
        )
        batch_files = scratch.keep(
            manifest.join(batch_df.select("file_id").distinct(), "file_id", "left_semi")
        )
        landing_dates = collect_distinct_values(batch_files, "landed_on")
        headers_table.insert_absent(
            batch_files.join(batch_df.filter("line_no = 1"), "file_id"),
            ["file_id"],
            landing_dates,
        )
        logs = Logs(
            batch_files,
            headers_table.read(landing_dates)
            .drop("landed_on")
            .unionByName(batch_df.filter("line_no > 1")),
        )
        Load(
            parse_all_records(logs, star.mapping), star, scratch, run=batch_id + 1
        ).finish()

    return start_foreach_batch(
        lines, process_batch, star.output, "star", trigger_interval
    )


def _get_current_values_table(spark: SparkSession, output: str) -> Table:
    schema = f"table_name string, field_name string, {HOST_SCHEMA}, date_time_key timestamp_ntz, value double"
    return Table(spark, output, "current_values", f"{schema}, bucket int", "bucket")


def start_current_values_stream(
    lines: DataFrame,
    manifest_path: str,
    mapping: Mapping,
    output: str,
    trigger_interval: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Upsert the latest reading per counter and host from batches of complete files; see :func:`read_current_values`.

    Hosts are hashed into ``num_buckets`` buckets, and a batch rewrites only the buckets of its hosts. The bucket count
    must not change for an existing output folder.

    All fact keys are also stored for deduplication across batches. Otherwise, a duplicate record for a minute loaded
    by an earlier batch could supply a field that the retained record lacks.
    """
    spark = lines.sparkSession
    current_values_table = _get_current_values_table(spark, output)
    fact_keys_table = Table(
        spark,
        output,
        "fact_keys",
        f"table_name string, {FACT_KEY_SCHEMA}, fact_date date",
        "fact_date",
    )

    def merge_latest_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
        latest_aggs = [
            F.max("date_time_key").alias("date_time_key"),
            F.max_by("value", "date_time_key").alias("value"),
        ]
        return (
            stored.unionByName(readings.select(stored.columns))
            .groupBy(*SERIES_KEY, "bucket")
            .agg(*latest_aggs)
        )

    def process_batch(batch_df: DataFrame, _: int, scratch: ScratchSpace) -> None:
        records = parse_all_records(
            Logs(LOG_FILES.read(spark, manifest_path), batch_df), mapping
        ).kept(scratch)
        facts = records.new_facts(
            fact_keys_table.read(collect_distinct_values(records.rows, "logged_on")),
            scratch,
        ).by_table()

        # Write the readings first: once their keys are stored, a retried batch would no longer see the facts as new.
        current_values_table.merge(
            unpivot_facts(facts, mapping).withColumn(
                "bucket", F.pmod(F.hash(*HOST_KEY), num_buckets)
            ),
            merge_latest_readings,
        )
        fact_keys_table.append(
            facts.withColumn("fact_date", F.col("date_time_key").cast("date"))
        )

    return start_foreach_batch(
        lines, process_batch, output, current_values_table.name, trigger_interval
    )


def read_current_values(
    spark: SparkSession, output: str, stale_after_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Read the latest readings. ``is_stale`` flags those over ``stale_after_minutes`` older than the latest overall."""
    readings = _get_current_values_table(spark, output).read().drop("bucket")
    minute = epoch_minutes("date_time_key")
    return readings.withColumn(
        "is_stale", readings.agg(F.max(minute)).scalar() - minute > stale_after_minutes
    )
