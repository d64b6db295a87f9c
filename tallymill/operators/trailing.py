"""Aggregates over a trailing time window, at a per-row cost independent of the window length.

A sliding ``RANGE`` frame re-aggregates the entire frame for every row, and sorts a key's full history in one task.
This module instead splits time into blocks as long as the window. A row's window then consists of a prefix of its own
block (*near*) and a suffix of the previous block (*far*), both of which are plain running aggregates. Each row is sent
to its own block and replicated to the next, so a window partition never holds more than two window lengths of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tallymill.functions.names import quoted


class _AggregateSpec(NamedTuple):
    """The partial aggregates an aggregate needs, and a function building SQL to merge their near and far results."""

    parts: tuple[str, ...]
    merge: Callable[[dict[str, str], dict[str, str]], str]


def _merge_count(near: dict[str, str], far: dict[str, str]) -> str:
    return f"({near['count']} + {far['count']})"


def _merge_sum(near: dict[str, str], far: dict[str, str]) -> str:
    return f"coalesce({near['sum']} + {far['sum']}, {near['sum']}, {far['sum']})"


def _merge_sample_variance(near: dict[str, str], far: dict[str, str]) -> str:
    """Merge both sides with the parallel variance algorithm (Chan, Golub and LeVeque), which avoids cancellation.

    A constant side's mean is taken from a value rather than from a rounded sum, so equal values give exactly 0.
    """
    within_term = " + ".join(
        f"coalesce({side['count']} * {side['var_pop']}, 0)" for side in (near, far)
    )
    means = [
        f"if({side['var_pop']} > 0, {side['sum']} / {side['count']}, {side['min']})"
        for side in (near, far)
    ]
    between_term = f"pow({' - '.join(means)}, 2) * {near['count']} * {far['count']}"
    count = _merge_count(near, far)
    return f"if({count} > 1, ({within_term} + coalesce(try_divide({between_term}, {count}), 0)) / ({count} - 1), null)"


def _merge_list(near: dict[str, str], far: dict[str, str]) -> str:
    return f"reverse({far['collect_list']}) || {near['collect_list']}"


_VARIANCE_PARTIALS = ("count", "sum", "min", "var_pop")
_AGGREGATE_SPECS = {
    "count": _AggregateSpec(("count",), _merge_count),
    "sum": _AggregateSpec(("sum",), _merge_sum),
    "avg": _AggregateSpec(
        ("sum", "count"),
        lambda near, far: f"try_divide({_merge_sum(near, far)}, {_merge_count(near, far)})",
    ),
    "min": _AggregateSpec(
        ("min",), lambda near, far: f"least({near['min']}, {far['min']})"
    ),
    "max": _AggregateSpec(
        ("max",), lambda near, far: f"greatest({near['max']}, {far['max']})"
    ),
    "variance": _AggregateSpec(_VARIANCE_PARTIALS, _merge_sample_variance),
    "stddev": _AggregateSpec(
        _VARIANCE_PARTIALS,
        lambda near, far: f"sqrt({_merge_sample_variance(near, far)})",
    ),
    "collect_list": _AggregateSpec(("collect_list",), _merge_list),
}
TRAILING_AGGREGATES = frozenset(_AGGREGATE_SPECS)
_RUNNING_FRAME_PREFIX = "RANGE BETWEEN UNBOUNDED PRECEDING AND"


def with_trailing(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    lookback: int,
    measures: dict[str, tuple[str, str]],
    include_current: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add aggregates over the key's rows from ``tick - lookback`` to the row's own ``tick``, inclusive.

    ``measures`` maps each output column to one of ``TRAILING_AGGREGATES`` and the SQL expression to aggregate. A key
    should have few rows per tick; pre-aggregate by tick otherwise. Spark sizes tasks by their compressed input, so
    with many measures, set ``tasks`` high enough that each task's sort fits in memory.
    """
    input_aliases = {
        sql: f"_input{i}"
        for i, sql in enumerate(dict.fromkeys(sql for _, sql in measures.values()))
    }
    near_window, far_window = _near_and_far_windows(keys, include_current)

    running_exprs, output_exprs = {}, []
    for name, (agg_name, sql) in measures.items():
        spec, input_col = _AGGREGATE_SPECS[agg_name], input_aliases[sql]
        near_cols = {partial: f"_near_{partial}{input_col}" for partial in spec.parts}
        far_cols = {partial: f"_far_{partial}{input_col}" for partial in spec.parts}
        for partial in spec.parts:
            running_exprs[near_cols[partial]] = (
                f"{partial}(if(_is_far, null, {input_col})) {near_window}"
            )
            running_exprs[far_cols[partial]] = (
                f"{partial}(if(_is_far, {input_col}, null)) {far_window}"
            )
        output_exprs.append(f"{spec.merge(near_cols, far_cols)} AS {quoted(name)}")

    blocks_df = _replicate_to_next_block(rows, keys, tick, lookback + 1, input_aliases)
    if tasks:
        blocks_df = blocks_df.repartition(tasks, "_fingerprint")
    return _restore_original_rows(
        blocks_df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in running_exprs.items()]
        ),
        rows,
        keys,
        output_exprs,
    )


def with_trailing_covariance(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    lookback: int,
    summaries: dict[str, str],
) -> DataFrame:
    """Add population covariances from pre-aggregated rows, over the same window as :func:`with_trailing`.

    ``summaries`` maps each output column to an array of the row's pair count, two means and covariance. To avoid
    cancellation, values are shifted by the first row of each side (near or far), which always lies in the window.
    """
    input_aliases = {sql: f"_input{i}" for i, sql in enumerate(summaries.values())}
    pivot_exprs = []
    running_exprs = []
    output_exprs = []
    for name, sql in summaries.items():
        input_col, pivot_col = input_aliases[sql], f"_pivot{input_aliases[sql]}"
        pivot_order = f"if({input_col}[0] > 0, if(_is_far, -_offset, _offset), null)"
        pivot_exprs.append(
            f"min_by({input_col}, {pivot_order}) OVER (PARTITION BY {_block_partition_keys(keys)}, _is_far) AS {pivot_col}"
        )
        x, y = [f"({input_col}[{i}] - {pivot_col}[{i}])" for i in (1, 2)]
        for side, predicate, window in zip(
            ("near", "far"), ("NOT _is_far", "_is_far"), _near_and_far_windows(keys)
        ):
            count = f"sum(if({predicate}, {input_col}[0], 0)) {window}"
            shift_x, shift_y, mean_product = [
                f"try_divide(sum(if({predicate}, {input_col}[0] * {term}, null)) {window}, {count})"
                for term in (x, y, f"({input_col}[3] + {x} * {y})")
            ]
            side_pivot = f"(max(if({predicate}, {pivot_col}, null)) {window})"
            moments = f"{side_pivot}[1] + {shift_x}, {side_pivot}[2] + {shift_y}, {mean_product} - {shift_x} * {shift_y}"
            running_exprs.append(
                f"array(nvl({count}, 0), {moments}) AS _{side}{input_col}"
            )
        near = f"_near{input_col}"
        far = f"_far{input_col}"
        weight = f"try_divide({near}[0] * {far}[0], {near}[0] + {far}[0])"
        between_term = f"({near}[1] - {far}[1]) * ({near}[2] - {far}[2]) * {weight}"
        comoment = f"nvl({near}[0] * {near}[3], 0) + nvl({far}[0] * {far}[3], 0) + nvl({between_term}, 0)"
        output_exprs.append(
            f"try_divide({comoment}, {near}[0] + {far}[0]) AS {quoted(name)}"
        )

    blocks_df = _replicate_to_next_block(rows, keys, tick, lookback + 1, input_aliases)
    return _restore_original_rows(
        blocks_df.selectExpr("*", *pivot_exprs).selectExpr("*", *running_exprs),
        rows,
        keys,
        output_exprs,
    )


def with_latest_values(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    lookback: int,
    list_specs: dict[str, tuple[int, str]],
) -> DataFrame:
    """Add arrays of values from the key's latest rows, limited to the same window as :func:`with_trailing`.

    ``list_specs`` maps each output column to a row count, including the current row, and an SQL expression.
    """
    window_exprs, output_exprs = [], []
    for i, (name, (num_rows, _)) in enumerate(list_specs.items()):
        window_spec = f"PARTITION BY {_block_partition_keys(keys)} ORDER BY _since ROWS {num_rows - 1} PRECEDING"
        window_exprs.append(
            f"collect_list(struct(_since, _values.col{i + 1} AS value)) OVER ({window_spec}) AS _list{i}"
        )
        output_exprs.append(
            f"filter(_list{i}, entry -> entry._since >= _since - {lookback}).value AS {quoted(name)}"
        )
    values_expr = f"struct({', '.join(f'{sql} AS col{i}' for i, (_, sql) in enumerate(list_specs.values(), 1))})"
    blocks_df = _replicate_to_next_block(
        rows, keys, tick, lookback + 1, {values_expr: "_values"}
    )
    offsets_df = blocks_df.selectExpr(
        "*", f"_offset - if(_is_far, {lookback + 1}, 0) AS _since"
    )
    return _restore_original_rows(
        offsets_df.selectExpr("*", *window_exprs), rows, keys, output_exprs
    )


def with_trailing_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    lookback: int,
    percentiles: dict[str, tuple[float, str]],
) -> DataFrame:
    """Add exact, interpolated percentiles over the window of :func:`with_trailing`, for keys with few rows per tick.

    ``percentiles`` maps each output column to a fraction and an SQL expression. A window's values are collected only
    while its row is evaluated, so the arrays are neither shuffled nor spilled.
    """
    input_aliases = {
        sql: f"_input{i}"
        for i, sql in enumerate(dict.fromkeys(sql for _, sql in percentiles.values()))
    }
    window_spec = f"PARTITION BY {_block_partition_keys(keys)} ORDER BY _offset - if(_is_far, {lookback + 1}, 0) RANGE {lookback} PRECEDING"
    window_exprs = [
        f"sort_array(collect_list(double({input_col})) OVER ({window_spec})) AS _sorted{input_col}"
        for input_col in input_aliases.values()
    ]
    output_exprs = []
    for name, (fraction, sql) in percentiles.items():
        position = f"((size(_sorted{input_aliases[sql]}) - 1) * {fraction}d)"
        lower, upper = [
            f"get(_sorted{input_aliases[sql]}, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        ]
        interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
        output_exprs.append(
            f"if({lower} = {upper}, {lower}, {interpolated}) AS {quoted(name)}"
        )
    blocks_df = _replicate_to_next_block(rows, keys, tick, lookback + 1, input_aliases)
    return _restore_original_rows(
        blocks_df.selectExpr("*", *window_exprs), rows, keys, output_exprs
    )


def _block_partition_keys(keys: Sequence[str]) -> str:
    """Return the ``PARTITION BY`` column list for a block, with the hash first.

    Spark sorts fastest on a leading numeric column, and the hash resolves most comparisons without reading the keys.
    """
    return ", ".join(["_fingerprint", *map(quoted, keys), "_block"])


def _near_and_far_windows(
    keys: Sequence[str], include_current: bool = True
) -> tuple[str, str]:
    window_prefix = f"OVER (PARTITION BY {_block_partition_keys(keys)} ORDER BY _offset"
    near_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    return (
        f"{window_prefix} {_RUNNING_FRAME_PREFIX} {near_end})",
        f"{window_prefix} DESC {_RUNNING_FRAME_PREFIX} 1 PRECEDING)",
    )


def _restore_original_rows(
    blocks_df: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    output_exprs: Sequence[str],
) -> DataFrame:
    """Drop the replicas from :func:`_replicate_to_next_block` and select the original columns plus ``output_exprs``."""
    original_cols = [
        quoted(name) if name in keys else f"_row.{quoted(name)}"
        for name in rows.columns
    ]
    return blocks_df.filter("NOT _is_far").selectExpr(*original_cols, *output_exprs)


def _replicate_to_next_block(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    block_width: int,
    input_aliases: dict[str, str],
) -> DataFrame:
    """Assign each row to its time block and replicate only its keys and aggregate inputs to the next block."""
    key_cols = [quoted(key) for key in keys]
    non_key_cols = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    block_expr = f"(_tick - _offset) div {block_width} + int(_is_far)"
    return (
        rows.withColumn("_tick", tick)
        .selectExpr(
            "*",
            f"pmod(_tick, {block_width}) AS _offset",
            "explode(array(false, true)) AS _is_far",
        )
        .selectExpr(
            *key_cols,
            f"{block_expr} AS _block",
            f"xxhash64({', '.join([*key_cols, block_expr])}) AS _fingerprint",
            "_offset",
            "_is_far",
            f"if(_is_far, null, struct({non_key_cols})) AS _row",
            *[f"{sql} AS {name}" for sql, name in input_aliases.items()],
        )
    )
