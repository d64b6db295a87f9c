"""Evaluate aggregate and window calls over each fact's lookback window, using the cheapest exact strategy for each.

* Sums, counts, means, min/max and covariances merge partial aggregates, with at most two copies of each fact. Groups
  that span hosts are pre-aggregated to one row per minute, so a fleet-wide metric never shuffles all facts to one task.
* Calls limited to a host's latest rows, including ``lag``, use native window functions over the same two copies.
* Per-host medians and other interpolated percentiles use native window functions in the same way.
* Ranks count the facts that sort earlier, with the sort order range-partitioned across tasks.
* Any other call, such as a mode, replicates each fact into every lookback window that contains it. An ordered window
  of this kind is sorted by a single task per lookback window, so it needs a ``PARTITION BY`` on a large fleet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallymill.functions.calendar import epoch_minutes
from tallymill.operators.ranks import trailing_ranks
from tallymill.operators.skew import skew_join
from tallymill.operators.trailing import (
    with_latest_values,
    with_trailing,
    with_trailing_covariance,
    with_trailing_percentiles,
)
from tallymill.plans.counters.calls import Call
from tallymill.plans.counters.mapping import FACT_KEY, HOST_KEY

Materializer = Callable[[DataFrame], DataFrame]

_GROUP_MINUTE_KEY = ["_group", "_minute"]
# Functions that merge per-minute partial aggregates over a lookback window. Means are derived from sum and count.
_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}


def with_aggregate_columns(
    df: DataFrame, calls: Sequence[Call], lookback: int, materializer: Materializer
) -> DataFrame:
    """Add each call's result column to a wide fact table. ``materializer`` persists intermediate results."""
    minute = epoch_minutes("date_time_key")
    result_df = df
    host_aggregates = {}
    percentiles = {}
    row_frame_calls = []
    calls_by_window = defaultdict(list)
    for call in dict.fromkeys(calls):
        window_minutes = lookback if call.reach is None else min(call.reach, lookback)
        if call.rows:
            row_frame_calls.append(call)
        elif (
            call.is_per_host
            and call.is_mergeable
            and len(call.arguments) == 1
            and window_minutes == lookback
        ):
            host_aggregates[call.column] = (call.function, *call.arguments)
        elif (
            call.is_per_host
            and call.percentile
            and _is_numeric_expression(df, call.percentile[1])
        ):
            percentiles[call.column] = call.percentile
        else:
            calls_by_window[call.partition, window_minutes].append(call)

    if host_aggregates:
        result_df = with_trailing(
            result_df, HOST_KEY, minute, lookback, host_aggregates
        )
    if percentiles:
        result_df = with_trailing_percentiles(
            result_df, HOST_KEY, minute, lookback, percentiles
        )
    if row_frame_calls:
        array_specs = {
            call.column: (call.rows, f"array({', '.join(call.arguments)})")
            for call in row_frame_calls
        }
        result_df = with_latest_values(
            result_df, HOST_KEY, minute, lookback, array_specs
        )
        result_df = result_df.withColumns(
            {
                call.column: F.expr(_build_array_aggregate_sql(call))
                for call in row_frame_calls
            }
        )
    for (partition, window_minutes), window_calls in calls_by_window.items():
        key_columns = {
            "_group": F.expr(f"struct({partition})" if partition else "0"),
            "_minute": minute,
        }
        result_df = result_df.withColumns(key_columns)
        for agg_df, join_keys in _compute_call_results(
            df.withColumns(key_columns), window_calls, window_minutes, materializer
        ):
            result_df = result_df.join(agg_df, join_keys)
    return result_df


def _is_numeric_expression(df: DataFrame, sql: str) -> bool:
    return isinstance(df.selectExpr(sql).schema[0].dataType, NumericType)


def _build_array_aggregate_sql(call: Call) -> str:
    """Build SQL that aggregates the call's array column, which holds the argument values of the latest rows."""
    non_null = f"filter({call.column}, entry -> entry[0] IS NOT NULL)"

    def build_sum_sql(term: str) -> str:
        return f"aggregate({non_null}, double(null), (so_far, entry) -> nvl(so_far, 0) + {term})"

    def build_avg_sql(term: str) -> str:
        return f"try_divide({build_sum_sql(term)}, size({non_null}))"

    x, y = [f"(entry[{i}] - {non_null}[0][{i}])" for i in (0, 1)]
    sql_by_function = {
        "sum": build_sum_sql("entry[0]"),
        "avg": build_avg_sql("entry[0]"),
        "count": f"size({non_null})",
        "min": f"array_min({non_null})[0]",
        "max": f"array_max({non_null})[0]",
        "covar_pop": f"{build_avg_sql(f'{x} * {y}')} - {build_avg_sql(x)} * {build_avg_sql(y)}",
    }
    return sql_by_function[call.function]


def _compute_call_results(
    df: DataFrame, calls: Sequence[Call], lookback: int, materializer: Materializer
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield result DataFrames and their join keys for calls that share the grouping column ``_group``."""
    if mergeable_calls := [call for call in calls if call.is_mergeable]:
        # Materializing gives Spark size statistics, so it can broadcast the results to avoid shuffling the facts.
        yield materializer(
            _merge_minute_aggregates(df, mergeable_calls, lookback)
        ), _GROUP_MINUTE_KEY

    rank_calls = [
        call
        for call in calls
        if call.function == "rank" and call.ordering and not call.arguments
    ]
    for call in rank_calls:
        order_by = call.ordering.removeprefix("order by ")
        ranked_df = trailing_ranks(
            df, FACT_KEY, "_group", order_by, "_minute", lookback, materializer
        )
        yield ranked_df.withColumnRenamed("rank", call.column), list(FACT_KEY)

    if other_calls := [
        call for call in calls if call not in mergeable_calls + rank_calls
    ]:
        exploded_df = _explode_lookback_windows(df, lookback)
        if aggregates := [
            F.expr(call.sql).alias(call.column)
            for call in other_calls
            if not call.ordering
        ]:
            yield exploded_df.groupBy("_group", F.col("_until").alias("_minute")).agg(
                *aggregates
            ), _GROUP_MINUTE_KEY
        over = "OVER (PARTITION BY _group, _until"
        if windows := {
            call.column: F.expr(f"{call.sql} {over} {call.ordering})")
            for call in other_calls
            if call.ordering
        }:
            yield exploded_df.withColumns(windows).filter("_minute = _until").select(
                *FACT_KEY, *windows
            ), list(FACT_KEY)


def _merge_minute_aggregates(
    df: DataFrame, calls: Sequence[Call], lookback: int
) -> DataFrame:
    minute_aggregates = []
    merge_specs = {}
    covariances = {}
    result_exprs = []
    for call in calls:
        if call.function == "covar_pop":
            x, y = call.arguments
            # When all values are equal, use that value as the mean so the variance is exactly 0.
            means = ", ".join(
                f"if(min({arg}) = max({arg}), min({arg}), avg({arg}))" for arg in (x, y)
            )
            minute_aggregates.append(
                f"array(count({x}), {means}, {call.sql}) AS {call.column}_of_minute"
            )
            covariances[call.column] = f"{call.column}_of_minute"
            result_exprs.append(call.column)
            continue
        functions = ["sum", "count"] if call.function == "avg" else [call.function]
        partials = {function: f"_{function}{call.column}" for function in functions}
        for function, name in partials.items():
            minute_aggregates.append(
                f"{function}({', '.join(call.arguments)}) AS {name}_of_minute"
            )
            merge_specs[name] = (_MERGE_FUNCTIONS[function], f"{name}_of_minute")
        sql = (
            f"try_divide({partials['sum']}, {partials['count']})"
            if call.function == "avg"
            else partials[call.function]
        )
        result_exprs.append(f"{sql} AS {call.column}")

    merged_df = df.groupBy(*_GROUP_MINUTE_KEY).agg(*map(F.expr, minute_aggregates))
    for merge, measures in (
        (with_trailing, merge_specs),
        (with_trailing_covariance, covariances),
    ):
        if measures:
            merged_df = merge(
                merged_df, ["_group"], F.col("_minute"), lookback, measures
            )
    return merged_df.selectExpr(*_GROUP_MINUTE_KEY, *result_exprs)


def _explode_lookback_windows(df: DataFrame, lookback: int) -> DataFrame:
    """Replicate each row for every lookback window of its group that contains it; ``_until`` is the window end."""
    minutes_df = df.select(*_GROUP_MINUTE_KEY).distinct()
    window_ends_df = with_trailing(
        minutes_df,
        ["_group"],
        -F.col("_minute"),
        lookback,
        {"_ahead": ("collect_list", "_minute")},
    )
    joined_df = skew_join(
        df, window_ends_df, _GROUP_MINUTE_KEY, spread_by=HOST_KEY, fan_out=lookback + 1
    )
    return joined_df.withColumn("_until", F.explode("_ahead")).drop("_ahead")
