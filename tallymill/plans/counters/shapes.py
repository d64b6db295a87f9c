"""Reshape facts into long format (one row per value), wide format (one column per field) and per-server snapshots.

Between job steps, the facts of all tables share one DataFrame, with their values in the ``readings`` array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import time_keys
from tallymill.functions.names import typed_literal, quoted
from tallymill.plans.counters.mapping import (
    COMMON_FACT_COLUMNS,
    FACT_KEY,
    RECORD_KEY,
    RECORD_ID,
    FactTable,
    Mapping,
)

COUNTER_KEY = ("table_name", "field_name")
VALUE_COUNT = "bigint(size(array_compact(readings)))"
VALUE_SUM = "aggregate(readings, 0d, (total, reading) -> total + coalesce(reading, 0))"


def unpivot_facts(
    facts: DataFrame, mapping: Mapping, extra_exprs: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return one row per fact and non-null field. ``extra_exprs`` may reference the field's index as ``place``."""
    fields_by_table = {
        table.name: [field.name for field in table.fields] for table in mapping.tables
    }
    field_names = typed_literal(fields_by_table, "map<string, array<string>>")[
        F.col("table_name")
    ]
    return (
        facts.select("*", F.posexplode(field_names).alias("place", "field_name"))
        .selectExpr(
            "table_name",
            *FACT_KEY,
            "field_name",
            "readings[place] AS value",
            *extra_exprs,
        )
        .filter("value IS NOT NULL")
    )


def by_table(facts: DataFrame) -> DataFrame:
    """Sort facts by table within each partition before writing, so Parquet reads of one table can skip the others."""
    return facts.sortWithinPartitions("table_name")


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add the time keys and labels. They are derived from ``date_time_key``, so they never need to be shuffled."""
    return df.withColumns(time_keys("date_time_key"))


def facts_to_wide_rows(facts: DataFrame, table: FactTable) -> DataFrame:
    """Return one table's facts in wide format, with time keys, labels and one column per field."""
    fields = [
        f"get(readings, {i}) AS {quoted(field.column)}"
        for i, field in enumerate(table.fields)
    ]
    return (
        facts.filter(F.col("table_name") == table.name)
        .withColumns(
            {**time_keys("date_time_key"), "fact_date": F.expr("date(date_time_key)")}
        )
        .selectExpr(*COMMON_FACT_COLUMNS, *fields)
    )


def wide_rows_to_facts(df: DataFrame, table: FactTable) -> DataFrame:
    """Pack the field columns back into the ``readings`` array. Inverse of :func:`facts_to_wide_rows`."""
    readings = f"cast(array({', '.join(quoted(field.column) for field in table.fields)}) AS array<double>) AS readings"
    return df.select(
        F.lit(table.name).alias("table_name"), *FACT_KEY, *RECORD_ID, F.expr(readings)
    )


def pivot_counters(
    facts: DataFrame,
    mapping: Mapping,
    counters: dict[str, tuple[str, str]],
    *extra_keys: str,
) -> DataFrame:
    """Pivot counters from multiple tables into one row per minute, server and host.

    ``counters`` maps each output column to a table and field. Counters missing from the mapping are null.
    """
    indices = {
        (table.name, field.name): i
        for table in mapping.tables
        for i, field in enumerate(table.fields)
    }
    columns = [
        F.max(
            F.when(
                F.col("table_name") == table,
                F.get("readings", indices.get((table, field), -1)),
            )
        ).alias(column)
        for column, (table, field) in counters.items()
    ]
    keys = [*FACT_KEY, *extra_keys]
    return (
        facts.groupBy(*keys).agg(*columns)
        if columns
        else facts.select(*keys).distinct()
    )
