"""``lag``, ``lead`` and running aggregates over window partitions that may be too large for one task.

Each key's rows are split into *slices* by an expression that is non-decreasing in the sort order, such as the day of a
timestamp. Slices are processed in parallel, and only one or two rows per slice go through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's following row, or null for its last row.

    ``order`` must uniquely identify each row within a key.
    """
    return _with_neighbour(
        rows, keys, order, slice_by, F.struct(*columns), "next", F.lead, F.lag
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``order`` must uniquely identify each row within a key.
    """
    return _with_neighbour(
        rows, keys, order, slice_by, F.struct(*columns), "previous", F.lag, F.lead
    )


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value: Column,
    output_col: str,
    offset_fn: Callable[[Column], Column],
    reverse_offset_fn: Callable[[Column], Column],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    flagged_df = rows.withColumn("_slice", slice_by).withColumns(
        {
            output_col: offset_fn(value).over(slice_window),
            "_is_edge": reverse_offset_fn(F.col("_slice")).over(slice_window).isNull(),
        }
    )
    is_unresolved = F.col(output_col).isNull()
    boundary_df = (
        flagged_df.filter(is_unresolved | F.col("_is_edge"))
        .withColumn(
            "_across", offset_fn(value).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(is_unresolved)
        .withColumn(output_col, F.col("_across"))
        .drop("_across")
    )
    return (
        flagged_df.filter(~is_unresolved)
        .unionByName(boundary_df)
        .drop("_slice", "_is_edge")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    measures: dict[str, tuple[Callable[[str], Column], Column]],
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row and its ties.

    ``measures`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate. ``rows`` is
    read twice, so it should be cheap to compute.
    """
    sort_fn = F.desc if descending else F.asc
    measure_inputs = {name: value for name, (_, value) in measures.items()}
    sliced_df = rows.withColumns(
        {"_slice": slice_by, "_is_carry": F.lit(False), **measure_inputs}
    )

    # Prepend a carry row to each slice, holding the aggregate of all preceding slices.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_fn("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .withColumn("_is_carry", F.lit(True))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc("_is_carry"), *map(sort_fn, order)
    )
    return (
        sliced_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(slice_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter(~F.col("_is_carry"))
        .drop("_slice", "_is_carry")
    )
