"""Ranks within a trailing time window, without sorting a window in one task or replicating rows into every window.

A row's rank is one plus the number of rows in its window that sort before it. Time is split into spans whose lengths
are powers of two, as in a segment tree: a row belongs to one span of each length, and a window is the union of at most
two spans of each length. Within a span, a running count in sort order gives the number of preceding rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordered import with_running_aggregates
from tallymill.sources.scratch import materialize


def trailing_ranks(
    df: DataFrame,
    id_cols: Sequence[str],
    key: str,
    order: str,
    tick: str,
    lookback: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return each row's ``id_cols`` and its ``rank`` by the SQL ordering ``order``, among the key's rows from
    ``tick - lookback`` to the row's own ``tick``."""
    escaped_order = order.replace("{", "{{").replace("}", "}}")
    sorted_df = df.sparkSession.sql(
        f"SELECT * FROM {{rows}} ORDER BY {key}, {escaped_order}", rows=df
    )
    local_rank_expr = (
        f"rank() OVER (PARTITION BY {key}, _range ORDER BY {order}) AS _place"
    )
    partitioned_df = materialize_fn(
        sorted_df.withColumn("_range", F.spark_partition_id())
    )
    partitioned_df = partitioned_df.selectExpr(
        f"struct({', '.join(id_cols)}) AS _row", key, tick, "_range", local_rank_expr
    )

    start_span = f"shiftright({tick} - {lookback} - 1, _level) + 1"
    stop_span = f"shiftright({tick} + 1, _level)"
    spans_expr = f"""stack(3, shiftright({tick}, _level), 1,
                         if({start_span} < {stop_span} AND ({start_span}) % 2 != 0, {start_span}, null), 0,
                         if({start_span} < {stop_span} AND {stop_span} % 2 != 0, {stop_span} - 1, null), 0) AS (_span, _is_member)"""
    spans_df = partitioned_df.withColumn(
        "_level", F.explode(F.lit(list(range((lookback + 1).bit_length()))))
    )
    spans_df = spans_df.selectExpr("*", spans_expr).filter("_span IS NOT NULL")
    spans_df = spans_df.withColumn("_row", F.expr("if(_is_member = 0, _row, null)"))
    measures = {"_earlier": (F.sum, F.col("_is_member"))}
    counts_df = with_running_aggregates(
        spans_df,
        [key, "_level", "_span"],
        ["_place", "_is_member"],
        F.col("_range"),
        measures,
    )
    ranks_df = (
        counts_df.filter("_is_member = 0")
        .groupBy("_row")
        .agg((F.sum("_earlier") + 1).alias("rank"))
    )
    return ranks_df.select("_row.*", "rank")
