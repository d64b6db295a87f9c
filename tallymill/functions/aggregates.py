"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def first_in_order(*columns: str, where: Column | None = None) -> Column:
    """Return a struct of ``columns`` from the group's first row, ordered by those columns with nulls last.

    Unlike a ``row_number`` window, this is partially aggregated before the shuffle, so large groups do not cause skew.
    """
    fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]
    row = F.struct(*fields)
    return F.min(row if where is None else F.when(where, row))


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct values (up to about 32 KiB, standard error below 0.6%)."""
    return F.hll_sketch_agg(F.xxhash64(*columns), 15)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge the group's sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def percentiles(column: str, *percents: int) -> list[Column]:
    """Estimate ``p50``, ``p90``, ... from one mergeable sketch. Results are input values within 0.05% rank error."""
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], 2000
    )
    return [estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)]
