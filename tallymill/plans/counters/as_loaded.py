"""Point-in-time rolling metrics that match a record-by-record loader: computed at load time and never updated.

A fact's window contains the facts that are both within its lookback and loaded no later than itself. A window frame
can express only one of these conditions, so each host's history is split into slices of a few days and each slice is
evaluated with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import epoch_minutes, period_index
from tallymill.functions.names import quoted
from tallymill.plans.counters.mapping import FACT_KEY, HOST_KEY, Mapping
from tallymill.plans.counters.metrics import (
    LOOKBACK_MINUTES,
    METRIC_KEY_SCHEMA,
    define_metrics,
)
from tallymill.plans.counters.records import LOAD_ORDER
from tallymill.session import register_pickle_by_value
from tallymill.sources.tables import create_empty_df

register_pickle_by_value(__name__)

_LOOKBACKS_PER_SLICE = 8
_RESULT_SCHEMA = f"{METRIC_KEY_SCHEMA}, value double, samples bigint"


def metrics_as_of_load(
    facts_df: DataFrame, mapping: Mapping, lookback: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Compute the ``value`` and number of ``samples`` of every standard per-host metric as of its fact's load time."""
    metric_structs = []
    for table in mapping.tables:
        readings = {
            quoted(field.column): F.get("readings", i)
            for i, field in enumerate(table.fields)
        }
        for metric in define_metrics(facts_df.sparkSession, table, free_form=False)[0]:
            for call in [call for call in metric.calls if call.is_per_host]:
                has_reading = readings[quoted(metric.formula.field.column)].isNotNull()
                operand = readings[call.arguments[0]]
                metric_struct = F.struct(
                    F.lit(metric.formula.name),
                    F.lit(call.function),
                    operand,
                    has_reading,
                )
                metric_structs.append(
                    F.when(F.col("table_name") == table.name, metric_struct)
                )
    if not metric_structs:
        return create_empty_df(facts_df.sparkSession, _RESULT_SCHEMA)

    minute = F.col("minute")
    slice_width = _LOOKBACKS_PER_SLICE * (lookback + 1)
    slice_index = period_index(minute, slice_width)
    return (
        facts_df.select(
            "table_name",
            *FACT_KEY,
            *LOAD_ORDER,
            epoch_minutes("date_time_key").alias("minute"),
            F.inline(F.array(*metric_structs)).alias(
                "agg_name", "function", "operand", "is_wanted"
            ),
        )
        .filter("is_wanted OR operand IS NOT NULL")
        .withColumn(
            "slice",
            F.explode(
                F.sequence(slice_index, period_index(minute + lookback, slice_width))
            ),
        )
        .withColumn("is_wanted", F.col("is_wanted") & (F.col("slice") == slice_index))
        .groupBy("table_name", "agg_name", *HOST_KEY, "slice")
        .applyInArrow(
            lambda slice_table: _evaluate_slice(slice_table, lookback), _RESULT_SCHEMA
        )
    )


def _evaluate_slice(slice_table: pa.Table, lookback: int) -> pa.Table:
    """Evaluate one metric for one host and slice. There is at most one row per minute, which bounds all array sizes."""
    slice_table = slice_table.sort_by([(name, "ascending") for name in LOAD_ORDER])
    load_rank = np.argsort(slice_table["minute"].to_numpy())
    slice_table = slice_table.take(load_rank)
    minute = slice_table["minute"].to_numpy()
    operand = slice_table["operand"].to_numpy()
    preceding_counts = np.arange(len(minute)) - np.searchsorted(
        minute, minute - lookback
    )
    max_preceding = preceding_counts.max()

    def build_trailing_windows(column: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.pad(column, (max_preceding, 0)), max_preceding + 1
        )

    in_lookback = np.arange(max_preceding, -1, -1) <= preceding_counts[:, None]
    sample_mask = in_lookback & (
        build_trailing_windows(np.where(np.isnan(operand), len(minute), load_rank))
        <= load_rank[:, None]
    )
    sample_counts = sample_mask.sum(axis=1)
    function = slice_table["function"][0].as_py()
    ufunc, identity = {"min": (np.minimum, np.inf), "max": (np.maximum, -np.inf)}.get(
        function, (np.add, 0.0)
    )
    values = ufunc.reduce(
        build_trailing_windows(operand), axis=1, where=sample_mask, initial=identity
    )
    if function == "avg":
        values /= np.maximum(sample_counts, 1)
    return (
        slice_table.select(["table_name", *FACT_KEY, "agg_name"])
        .append_column("value", pa.array(values, mask=sample_counts == 0))
        .append_column("samples", pa.array(sample_counts))
        .filter(slice_table["is_wanted"])
    )
