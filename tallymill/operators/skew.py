"""Skew-aware joins and first-row selection that salt hot keys across many tasks.

A key is hot if it has more rows than one task should process (the session setting ``spark.tallymill.hotKeyRows``). Hot
keys are detected up front from a sampled count, and their rows are distributed over salt buckets (``lanes``) that are
shuffled separately. Detection only affects partitioning: the result is the same whichever keys it finds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources.scratch import materialize

HOT_KEY_SETTING = "spark.tallymill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000
_FEWEST_LANES, _MOST_LANES = 16, 8192


@dataclass(frozen=True)
class HotKeys:
    """A predicate selecting the rows to salt, and the number of salt buckets."""

    is_hot: Column
    lanes: int

    def lane(self, spread_by: Sequence[Column | str]) -> Column:
        """Return a row's salt, derived from its ``spread_by`` values and input partition ID. The partition ID separates
        duplicate rows and, unlike a random salt, is deterministic across task retries.
        """
        raw_salt = (
            F.pmod(F.xxhash64(*spread_by), F.lit(self.lanes)) + F.spark_partition_id()
        )
        return F.when(
            self.is_hot, F.pmod(raw_salt, F.lit(self.lanes)).cast("int")
        ).otherwise(0)

    def every_lane(self) -> Column:
        """Return a generator column that replicates a row for each salt bucket of its key."""
        return F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot, self.lanes - 1).otherwise(0))
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> HotKeys | None:
    """Detect hot keys from a sample, weighting each row by ``fan_out``. Return None if there are none.

    At most the 1,000 largest keys are collected. Any other key holds under 0.1% of the rows and is shuffled as usual.
    """
    threshold = max(
        int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        / fan_out,
        1,
    )
    sample_fraction = min(_SAMPLES_PER_HOT_KEY / threshold, 1.0)
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    key_counts_df = (
        df.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = (
        key_counts_df.filter(F.col("count") > threshold * sample_fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    num_buckets = math.ceil(hot_key_counts[0]["count"] / sample_fraction / threshold)
    return HotKeys(
        key_hash.isin([row["key"] for row in hot_key_counts]),
        min(max(num_buckets, _FEWEST_LANES), _MOST_LANES),
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    fan_out: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where ``df`` may be heavily skewed on the join key.

    ``spread_by`` names columns that vary within a key, and ``fan_out`` is the approximate number of output rows per
    input row. The keys of ``df`` are read twice, so ``df`` should be materialized.
    """
    return salted_join(
        df, lookup_df, keys, spread_by, find_hot_keys(df, keys, fan_out), how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Perform :func:`skew_join` with known hot keys, replicating their ``lookup_df`` rows to every salt bucket."""
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    salted_df = df.withColumn("_lane", hot_keys.lane(spread_by))
    return salted_df.join(
        lookup_df.withColumn("_lane", hot_keys.every_lane()), [*keys, "_lane"], how
    ).drop("_lane")


def with_share(
    df: DataFrame, keys: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its key's total ``amount_col``. ``df`` should be materialized and have non-null keys."""
    totals_df = df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    joined_df = skew_join(df, totals_df, keys, spread_by=df.columns)
    return joined_df.select(
        *df.columns, F.try_divide(amount_col, "_total").alias(output_col)
    )


def mark_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key: the first in ``order``."""

    def is_first_row(*partition_cols: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
            == 1
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(flag_col, is_first_row(*keys))
    flagged_df = df.withColumn("_lane", hot_keys.lane(order)).withColumn(
        flag_col, is_first_row(*keys, "_lane")
    )
    flagged_df = materialize(flagged_df.drop("_lane"))
    is_candidate = hot_keys.is_hot & F.col(flag_col)
    return flagged_df.filter(~is_candidate).unionByName(
        flagged_df.filter(is_candidate).withColumn(flag_col, is_first_row(*keys))
    )
