"""Compute the mapping's derived metrics for every fact. An invalid or failing formula does not affect the others."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark import errors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.attempts import raises_error
from tallymill.functions.names import quoted
from tallymill.plans.counters.formulas import (
    Metric,
    InvalidFormulaError,
    parse_free_form_metric,
    parse_standard_metric,
)
from tallymill.plans.counters.lookbacks import Materializer, with_aggregate_columns
from tallymill.plans.counters.mapping import (
    COMMON_FACT_COLUMNS,
    FACT_KEY,
    FACT_KEY_SCHEMA,
    FAILED_METRICS,
    TIME_KEY_COLUMNS,
    FactTable,
    Formula,
    Mapping,
)
from tallymill.plans.counters.shapes import by_table, facts_to_wide_rows, with_time_keys
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import create_empty_df

log = logging.getLogger(__name__)

LOOKBACK_MINUTES = 10 * 60 + 10
METRIC_KEY_SCHEMA = f"table_name string, {FACT_KEY_SCHEMA}, agg_name string"

_DATA_ERRORS = (
    errors.ArithmeticException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
)


def build_wide_schema(table: FactTable, metrics: Sequence[Metric] = ()) -> str:
    measures = [field.column for field in table.fields] + [
        metric.formula.column for metric in metrics
    ]
    columns = (
        COMMON_FACT_COLUMNS
        | dict.fromkeys(measures, "double")
        | {FAILED_METRICS: "array<string>"}
    )
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def define_metrics(
    spark: SparkSession, table: FactTable, free_form: bool = True
) -> tuple[list[Metric], list[Formula]]:
    """Compile a table's formulas and return its metrics and its invalid formulas, which are also logged.

    If formulas share a name, the first valid one is used. If ``free_form`` is false, only standard forms are valid.
    """
    metrics, invalid_formulas = {}, []
    for formula in table.formulas:
        try:
            metrics.setdefault(
                formula.name, _compile_metric(spark, formula, table, free_form)
            )
        except (InvalidFormulaError, errors.AnalysisException, *_DATA_ERRORS) as exc:
            reason = str(exc).strip().splitlines()[0]
            log.warning(
                "%s.%s is not computed from %r: %s",
                table.name,
                formula.name,
                formula.text,
                reason,
            )
            invalid_formulas.append(formula)
    return list(metrics.values()), invalid_formulas


def _compile_metric(
    spark: SparkSession, formula: Formula, table: FactTable, free_form: bool
) -> Metric:
    """Compile a formula, validating free-form SQL on an empty DataFrame so that errors surface before a load."""
    if metric := parse_standard_metric(formula, table):
        return metric
    if not free_form:
        raise InvalidFormulaError("it has none of the standard forms")
    metric = parse_free_form_metric(spark, formula, table)
    with_metrics(
        create_empty_df(spark, build_wide_schema(table)), [metric], store=lambda df: df
    )
    return metric


def with_metrics(
    df: DataFrame,
    metrics: Sequence[Metric],
    lookback: int = LOOKBACK_MINUTES,
    store: Materializer = materialize,
) -> DataFrame:
    """Add one column per metric to a wide fact table, populated where the metric's field is not null.

    A metric that fails for a row is set to null and listed in ``failed_metrics``, unless ``df`` already has that
    column. ``df`` is rescanned for each grouping other than the host, so it should be materialized.
    """
    columns, failures = [], []
    for metric in metrics:
        has_field = F.isnotnull(quoted(metric.formula.field.column))
        failed = F.expr(raises_error(*metric.risks) if metric.risks else "false")
        columns.append(
            F.when(has_field & ~failed, F.expr(metric.expression).cast("double")).alias(
                metric.formula.column
            )
        )
        failures.append(F.when(has_field & failed, metric.formula.name))
    if FAILED_METRICS not in df.columns:
        columns.append(
            F.array_compact(F.array(*failures).cast("array<string>")).alias(
                FAILED_METRICS
            )
        )
    calls = [call for metric in metrics for call in metric.calls]
    formula_text = " ".join(metric.formula.text for metric in metrics).lower()
    pruned_df = df.drop(
        *[name for name in TIME_KEY_COLUMNS if name not in formula_text]
    )
    return with_time_keys(
        with_aggregate_columns(pruned_df, calls, lookback, store)
    ).select(*map(quoted, df.columns), *columns)


def isolate_failures(
    df: DataFrame, metrics: Sequence[Metric], lookback: int
) -> list[Metric]:
    """Dry-run the free-form metrics and return all metrics. An error inside an aggregate cannot be attributed to a
    single row, so the affected metric is replaced with one that fails for every row."""

    def dry_run(metric: Metric) -> Metric:
        try:
            with_metrics(df, [metric], lookback).write.format("noop").mode(
                "overwrite"
            ).save()
        except _DATA_ERRORS as exc:
            log.warning(
                "%s fails on this load's facts: %s",
                metric.formula.name,
                str(exc).strip().splitlines()[0],
            )
            return replace(
                metric, expression="null", calls=(), risks=("raise_error('')",)
            )
        return metric

    return [metric if metric.is_standard else dry_run(metric) for metric in metrics]


def unpivot_metrics(
    df: DataFrame, table: FactTable, values: dict[Metric, dict[str, Column]]
) -> DataFrame:
    """Unpivot to one row per fact and metric with its named ``values``, skipping metrics whose field is null."""

    def build_struct(metric: Metric) -> Column:
        value_columns = [value.alias(name) for name, value in values[metric].items()]
        metric_struct = F.struct(
            F.lit(metric.formula.name).alias("agg_name"), *value_columns
        )
        return F.when(F.isnotnull(quoted(metric.formula.field.column)), metric_struct)

    exploded = F.inline(F.array(*map(build_struct, values)))
    return df.select(F.lit(table.name).alias("table_name"), *FACT_KEY, exploded).filter(
        "agg_name IS NOT NULL"
    )


def compute_metric_values(
    facts: DataFrame,
    mapping: Mapping,
    free_form: bool = True,
    lookback: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Compute each metric's ``value`` for every fact where the metric's field is not null."""
    spark = facts.sparkSession
    facts = materialize(by_table(facts))

    def compute_for_table(table: FactTable, metrics: list[Metric]) -> DataFrame:
        wide_df = with_metrics(facts_to_wide_rows(facts, table), metrics, lookback)
        return unpivot_metrics(
            wide_df,
            table,
            {
                metric: {"value": F.col(quoted(metric.formula.column))}
                for metric in metrics
            },
        )

    metrics_by_table = {
        table: define_metrics(spark, table, free_form)[0] for table in mapping.tables
    }
    dfs = run_concurrently(
        spark,
        [
            partial(compute_for_table, table, metrics)
            for table, metrics in metrics_by_table.items()
            if metrics
        ],
    )
    return reduce(
        DataFrame.unionByName,
        dfs,
        create_empty_df(spark, f"{METRIC_KEY_SCHEMA}, value double"),
    )
