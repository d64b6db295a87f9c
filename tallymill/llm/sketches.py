"""Mergeable quantile sketches of non-negative numbers (Masson, Rim and Lee, "DDSketch", 2019), stored as rows.

A sketch counts values in bins whose widths grow geometrically. It has a few hundred rows regardless of input size.
Merging sums the counts, so the result is independent of partitioning and merge order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_THRESHOLD = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, with the key columns, ``bin`` and ``count``. Null values are ignored."""
    bin_index = F.ceil(
        F.log(_BIN_GROWTH_FACTOR, F.greatest(value_col, F.lit(_ZERO_THRESHOLD)))
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches_df.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and one quantile column per named probability, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") * 2 / (1 + _BIN_GROWTH_FACTOR)
    estimates = [
        F.min(F.when(F.col("so_far") >= p, bin_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches_df.withColumn("so_far", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
