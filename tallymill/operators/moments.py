"""Mergeable summary statistics for computing Pearson correlations.

A summary holds a group's row count, means, min/max values and central second moments. Summaries can be weighted and
merged, so a correlation over a many-to-many join never materializes the joined pairs. Raw sums of squares are avoided
because they suffer catastrophic cancellation for large values with low variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Moments:
    """Summary statistic columns for pairs of numeric, non-null columns. The ``size`` column holds the row count."""

    def __init__(self, *pairs: tuple[str, str]):
        self._variables = list(dict.fromkeys(name for pair in pairs for name in pair))
        self._products = [(name, name) for name in self._variables] + list(pairs)

    @property
    def columns(self) -> list[str]:
        """Names of the summary columns, excluding ``size``. All are doubles."""
        univariate_cols = [
            f"{stat}_{x}" for x in self._variables for stat in ("avg", "min", "max")
        ]
        return univariate_cols + [f"covar_{x}_{y}" for x, y in self._products]

    def summarise(self) -> list[Column]:
        """Return the aggregate expressions that compute a group's summary."""
        univariate_exprs = [
            f"{stat}(double({x})) AS {stat}_{x}"
            for x in self._variables
            for stat in ("avg", "min", "max")
        ]
        covariance_exprs = [
            f"covar_pop({x}, {y}) AS covar_{x}_{y}" for x, y in self._products
        ]
        return [
            F.expr(sql)
            for sql in ("count(*) AS size", *univariate_exprs, *covariance_exprs)
        ]

    def pool(
        self, summaries_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the summaries into one per key, summing the ``sum_cols`` columns.

        Groups of equal size have equal weight, so Spark's numerically stable built-in aggregates can merge them before
        the shuffle. That leaves one row per key and distinct size, fewer than the square root of twice the key's total
        size.
        """
        rollup_exprs = [
            f"{stat}({stat}_{x}) AS {stat}_{x}"
            for x in self._variables
            for stat in ("min", "max")
        ]
        rollup_exprs += [f"sum({name}) AS {name}" for name in sum_cols]
        unweighted_exprs = [f"avg(avg_{x}) AS avg_{x}" for x in self._variables] + [
            f"avg(covar_{x}_{y}) + covar_pop(avg_{x}, avg_{y}) AS covar_{x}_{y}"
            for x, y in self._products
        ]
        by_size_df = summaries_df.groupBy(*keys, "size").agg(
            *map(F.expr, ["sum(size) AS weight", *unweighted_exprs, *rollup_exprs])
        )

        key_window = Window.partitionBy(*keys)
        weighted_means = {
            f"centre_{x}": F.expr(f"sum(weight * avg_{x})").over(key_window)
            / F.sum("weight").over(key_window)
            for x in self._variables
        }
        weighted_exprs = [f"max(centre_{x}) AS avg_{x}" for x in self._variables] + [
            f"sum(weight * (covar_{x}_{y} + (avg_{x} - centre_{x}) * (avg_{y} - centre_{y}))) / sum(weight) "
            f"AS covar_{x}_{y}"
            for x, y in self._products
        ]
        pooled_aggs = map(
            F.expr, ["sum(weight) AS size", *weighted_exprs, *rollup_exprs]
        )
        return by_size_df.withColumns(weighted_means).groupBy(*keys).agg(*pooled_aggs)

    @staticmethod
    def correlation(x: str, y: str) -> Column:
        """Return the Pearson correlation from a summary: null for a single row, NaN if either column is constant."""
        return F.expr(
            f"""
            CASE WHEN size < 2 THEN null
                 WHEN min_{x} = max_{x} OR min_{y} = max_{y} THEN double('NaN')
                 ELSE try_divide(covar_{x}_{y}, sqrt(covar_{x}_{x} * covar_{y}_{y})) END"""
        )
