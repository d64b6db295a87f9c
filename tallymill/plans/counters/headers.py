"""Log header reports: the counter catalogue, schema drift and mapping coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import period_start
from tallymill.functions.log_text import (
    UNKNOWN,
    parse_header_cells,
    metric_name,
    server_name,
)
from tallymill.operators.ordered import with_previous
from tallymill.plans.counters.mapping import HOST_KEY
from tallymill.sources.logs import Logs


def file_headers(logs: Logs, *extra_columns: str) -> DataFrame:
    """Return one row per listed file that has a header line, with its server, host and counter ``metrics``.

    ``host`` is the reported address and may be null; ``host_name`` is the value used in the fact key.
    """
    cells = F.col("cells")
    return (
        logs.first_lines()
        .join(logs.files, "file_id")
        .withColumn("cells", parse_header_cells(F.col("line_text")))
        .select(
            "file_id",
            "landed_at",
            server_name(F.get(cells, 1)).alias("server_name"),
            F.coalesce("host_name", F.lit(UNKNOWN)).alias("host_name"),
            F.col("host_name").alias("host"),
            F.col("line_text").alias("header"),
            F.transform(F.slice(cells, 2, F.size(cells)), metric_name).alias("metrics"),
            *extra_columns,
        )
    )


def header_catalogue(logs: Logs) -> DataFrame:
    """Return one row per counter cell in each header."""
    cells_df = file_headers(logs).selectExpr(
        "file_id", "server_name", "posexplode(metrics) AS (place, metric)"
    )
    return cells_df.selectExpr(
        "file_id", "place + 2 AS cell_no", "server_name", "metric"
    )


def header_drift(logs: Logs) -> DataFrame:
    """Return the counters added or removed since the same host's previous file, in landing order."""
    headers_df = (
        file_headers(logs)
        .filter("size(metrics) > 0")
        .select("file_id", "landed_at", *HOST_KEY, "metrics")
    )
    landing_hour = period_start("landed_at", "hour")
    changes_sql = """stack(2, 'added', array_except(metrics, previous.metrics),
                          'removed', array_except(previous.metrics, metrics)) AS (change, changed)"""
    return (
        with_previous(
            headers_df,
            HOST_KEY,
            ["landed_at", "file_id"],
            landing_hour,
            ["file_id", "metrics"],
        )
        .selectExpr(
            "file_id", *HOST_KEY, "previous.file_id AS previous_file_id", changes_sql
        )
        .selectExpr(
            "file_id",
            "explode(changed) AS metric",
            *HOST_KEY,
            "previous_file_id",
            "change",
        )
    )


def mapping_coverage(logs: Logs, etl_fields: DataFrame) -> DataFrame:
    """Classify each logged metric and mapping target as ``mapped``, ``unmapped`` (silently ignored) or ``unused``."""
    record_counts_df = logs.lines.groupBy("file_id").agg(
        F.expr("count_if(line_no > 1) AS records")
    )
    logged_df = (
        file_headers(logs)
        .join(record_counts_df, "file_id")
        .withColumn("metric", F.explode(F.array_distinct("metrics")))
        .groupBy("metric")
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("server_name").alias("servers"),
            F.sum("records").alias("records"),
        )
    )
    targets_df = etl_fields.selectExpr(
        "replace(field_description, ' ', '_') AS metric", "table_name", "field_name"
    )
    return logged_df.join(targets_df.dropna().distinct(), "metric", "full").selectExpr(
        *targets_df.columns,
        "CASE WHEN files IS NULL THEN 'unused' WHEN table_name IS NULL THEN 'unmapped' ELSE 'mapped' END AS state",
        *[
            f"coalesce({column}, 0) AS {column}"
            for column in ("files", "servers", "records")
        ],
    )
