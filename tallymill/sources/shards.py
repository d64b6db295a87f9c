"""Daily export shards of web events, stored as one table partitioned by ``table_suffix``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.inputs import WEB_EVENTS
from tallymill.sources.tables import Table


class ShardRange(NamedTuple):
    """Inclusive bounds on the shard suffix. They are compared lexicographically and need not be complete dates."""

    first: str
    last: str


# Default range for the report. The seven-digit upper bound sorts after every day of 2021, and before 2022 and
# the "intraday_" shards.
REPORT_SHARDS = ShardRange("20210101", "2021231")


def write_shards(events: DataFrame, output: str) -> str:
    """Write events partitioned by shard and return the table path. Only the shards in ``events`` are overwritten."""
    table = Table(
        events.sparkSession, output, "event_shards", WEB_EVENTS.schema, "table_suffix"
    )
    table.replace_partitions(events)
    return table.path


def read_shards(
    spark: SparkSession, path: str, shard_range: ShardRange = REPORT_SHARDS
) -> DataFrame:
    """Read the events in a shard range. If the data is partitioned by shard, all other partitions are pruned."""
    return WEB_EVENTS.read(spark, path).filter(
        F.col("table_suffix").between(shard_range.first, shard_range.last)
    )
