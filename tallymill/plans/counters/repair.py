"""The two jobs that update stored facts: metric repair after late-arriving logs, and backfill of a new field."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.names import quoted
from tallymill.plans.counters.calls import Call
from tallymill.plans.counters.formulas import Metric
from tallymill.plans.counters.loader import Load
from tallymill.plans.counters.mapping import (
    FACT_KEY,
    RECORD_KEY,
    TIME_KEY_COLUMNS,
    FactTable,
)
from tallymill.plans.counters.metrics import (
    METRIC_KEY_SCHEMA,
    unpivot_metrics,
    with_metrics,
)
from tallymill.plans.counters.records import parse_all_records
from tallymill.plans.counters.shapes import (
    wide_rows_to_facts,
    facts_to_wide_rows,
    with_time_keys,
)
from tallymill.plans.counters.star import Star
from tallymill.session import run_concurrently
from tallymill.sources.logs import Logs
from tallymill.sources.scratch import ScratchSpace, materialize
from tallymill.sources.tables import collect_distinct_values, create_empty_df

_REPAIRS_SCHEMA = (
    f"{METRIC_KEY_SCHEMA}, late_values bigint, old_value double, new_value double"
)
_BACKFILL_COUNTS = {
    "facts_before": "old_record IS NOT NULL",
    "facts_after": "new_record IS NOT NULL",
    "facts_filled": "is_filled",
    "facts_removed": "new_record IS NULL",
    "facts_added": "old_record IS NULL",
    "facts_replaced": "old_record != new_record",
}


def load_and_repair(logs: Logs, star: Star, run_id: int | None = None) -> DataFrame:
    """Load the logs and recompute the stored metrics whose lookback window receives late-arriving values.

    Returns each affected metric with its number of ``late_values`` and its old and new value. Stored metrics are
    corrected before the new facts are appended, so a restarted job can still identify which facts are new.
    """
    with ScratchSpace(star.spark) as scratch:
        load = Load(parse_all_records(logs, star.mapping), star, scratch, run_id)
        rolling = {
            table: [metric for metric in metrics if metric.calls]
            for table, metrics in star.metrics.items()
        }
        repair_tasks = [
            partial(
                _store_repairs,
                load,
                table,
                metrics,
                _recompute_metrics(load, table, metrics),
            )
            for table, metrics in rolling.items()
            if metrics
        ]
        reports = run_concurrently(star.spark, repair_tasks)
        load.finish()
    return reduce(
        DataFrame.unionByName, reports, create_empty_df(star.spark, _REPAIRS_SCHEMA)
    )


def _recompute_metrics(
    load: Load, table: FactTable, metrics: list[Metric]
) -> DataFrame:
    """Return the stored rows that new facts may affect, with ``_new_<i>`` and ``_late_<i>`` for the i-th metric."""

    def with_output_column(metric: Metric, column: str) -> Metric:
        return replace(metric, formula=metric.formula._replace(column=column))

    def build_late_count(metric: Metric) -> Metric:
        """Build a metric counting late inputs: one field's values if standard, or all new facts if free-form."""
        counts = tuple(
            Call(
                "count",
                (
                    f"if(_is_new, {call.arguments[0] if metric.is_standard else 1}, null)",
                ),
                call.partition,
            )
            for call in metric.calls
        )
        return Metric(
            metric.formula,
            f"greatest(0, {', '.join(call.column for call in counts)})",
            counts,
        )

    lookback = load.star.lookback
    stored_df = load.star.fact_tables[table].read(
        load.days(before=lookback, after=lookback)
    )
    combined_df = stored_df.withColumn("_is_new", F.lit(False)).unionByName(
        facts_to_wide_rows(load.new_facts, table).withColumn("_is_new", F.lit(True)),
        allowMissingColumns=True,
    )
    output_metrics = [
        with_output_column(metric, f"_new_{i}") for i, metric in enumerate(metrics)
    ]
    output_metrics += [
        with_output_column(build_late_count(metric), f"_late_{i}")
        for i, metric in enumerate(metrics)
    ]
    may_be_affected = ~F.col("_is_new") & F.col("fact_date").isin(
        load.days(after=lookback)
    )
    return with_metrics(combined_df, output_metrics, lookback).filter(may_be_affected)


def _store_repairs(
    load: Load, table: FactTable, metrics: list[Metric], recomputed: DataFrame
) -> DataFrame:
    """Overwrite the date partitions that contain affected metrics, and return those metrics."""
    df = with_time_keys(load.scratch.keep(recomputed.drop(*TIME_KEY_COLUMNS)))
    changes = {
        metric: {
            "late_values": F.col(f"_late_{i}").cast("bigint"),
            "old_value": F.col(quoted(metric.formula.column)),
            "new_value": F.col(f"_new_{i}"),
        }
        for i, metric in enumerate(metrics)
    }
    affected_df = materialize(
        unpivot_metrics(df, table, changes).filter("late_values > 0")
    )
    if days := collect_distinct_values(
        affected_df.selectExpr("date(date_time_key) AS fact_date"), "fact_date"
    ):
        corrected = {
            metric.formula.column: F.when(
                change["late_values"] > 0, change["new_value"]
            ).otherwise(change["old_value"])
            for metric, change in changes.items()
        }
        load.star.fact_tables[table].rewrite(
            df.filter(F.col("fact_date").isin(days)).withColumns(corrected)
        )
    return affected_df


def backfill_field(logs: Logs, star: Star, field_name: str) -> DataFrame:
    """Backfill a field newly added to ``star``'s mapping, using the raw logs the tables were loaded from.

    Records in the input files are revalidated: one with an invalid cell for the field is now rejected, and its fact is
    replaced by a later record with the same key or removed. Facts from files no longer in the input are retained
    without the field. Tables without the field are unchanged, as is each record's original load status. Returns the
    change counts per table and day.
    """
    mapping = star.mapping.only(
        *[table for table, field in star.mapping.counters if field == field_name]
    )
    counts_schema = ", ".join(f"{name} bigint" for name in _BACKFILL_COUNTS)
    reports = [
        create_empty_df(
            star.spark, f"table_name string, fact_date date, {counts_schema}"
        )
    ]
    with ScratchSpace(star.spark) as scratch:
        load = Load(parse_all_records(logs, mapping), star, scratch)
        run_concurrently(star.spark, [load.write_dimensions, load.write_errors])
        input_file_ids = scratch.keep(load.records.rows.select("file_id").distinct())
        for table in mapping.tables:
            target_table = star.fact_tables[table]
            old_df = target_table.read()
            retained_df = scratch.keep(
                wide_rows_to_facts(
                    old_df.join(input_file_ids, "file_id", "left_anti"), table
                )
            )
            new_df = facts_to_wide_rows(
                load.records.new_facts(retained_df, scratch).by_table(), table
            ).union(facts_to_wide_rows(retained_df, table))
            reports.append(
                materialize(_build_backfill_report(table, field_name, old_df, new_df))
            )
            target_table.rewrite(
                with_metrics(new_df, star.metrics[table], star.lookback), whole=True
            )
    return reduce(DataFrame.unionByName, reports)


def _build_backfill_report(
    table: FactTable, field_name: str, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    (column,) = [field.column for field in table.fields if field.name == field_name]
    join_keys = [*FACT_KEY, "fact_date"]
    record = F.struct(*RECORD_KEY)
    return (
        old_df.select(*join_keys, record.alias("old_record"))
        .join(
            new_df.select(
                *join_keys,
                record.alias("new_record"),
                F.isnotnull(quoted(column)).alias("is_filled"),
            ),
            join_keys,
            "full",
        )
        .groupBy(F.lit(table.name).alias("table_name"), "fact_date")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _BACKFILL_COUNTS.items()
            ]
        )
    )
