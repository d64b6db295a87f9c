"""The manually maintained source-to-target mapping from counters to fact table columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

HOST_KEY = ("server_name", "host_name")
FACT_KEY = ("date_time_key", *HOST_KEY)
RECORD_KEY = ("file_id", "line_no")
# Live logs are overwritten from the start, so a text hash is needed to distinguish records with the same file and line.
RECORD_ID = (*RECORD_KEY, "text_hash")
FAILED_METRICS = "failed_metrics"
HOST_SCHEMA = "server_name string, host_name string"
FACT_KEY_SCHEMA = f"date_time_key timestamp_ntz, {HOST_SCHEMA}"
RECORD_ID_SCHEMA = "file_id bigint, line_no bigint, text_hash bigint"
TIME_KEY_COLUMNS = {
    "date_time_hour_key": "timestamp_ntz",
    "date_time_day_key": "timestamp_ntz",
    "date_time_month_key": "timestamp_ntz",
    "label_yyyy_mm_dd_hh_mm": "string",
    "label_yyyy_mm_dd_hh": "string",
    "label_yyyy_mm_dd": "string",
    "label_yyyy_mm": "string",
}
COMMON_FACT_COLUMNS = {
    "date_time_key": "timestamp_ntz",
    **dict.fromkeys(HOST_KEY, "string"),
    **TIME_KEY_COLUMNS,
    "fact_date": "date",
    **dict.fromkeys(RECORD_ID, "bigint"),
}

MAX_MAPPING_ROWS = 20_000


class Field(NamedTuple):
    """A measure column of a fact table and its source metrics in the logs."""

    name: str
    column: str
    metrics: tuple[str, ...]


class Formula(NamedTuple):
    """A user-defined derived column, populated for facts where ``field`` is not null."""

    name: str
    column: str
    field: Field
    text: str | None


@dataclass(frozen=True)
class FactTable:
    name: str
    fields: tuple[Field, ...]
    formulas: tuple[Formula, ...]


@dataclass(frozen=True)
class Mapping:
    """Fact tables and their fields, both sorted by name."""

    tables: tuple[FactTable, ...]

    def only(self, *table_names: str) -> Mapping:
        """Filter the mapping to the given tables. Tables load independently, so their results are unaffected."""
        return Mapping(
            tuple(table for table in self.tables if table.name in table_names)
        )

    @property
    def counters(self) -> list[tuple[str, str]]:
        """All (table name, field name) pairs."""
        return [
            (table.name, field.name) for table in self.tables for field in table.fields
        ]


def read_mapping(
    etl_fields: DataFrame, etl_formulas: DataFrame | None = None
) -> Mapping:
    """Collect the mapping to the driver, including any additional formulas for its fields.

    The mapping is configuration that defines table schemas, so it has a row limit and is not designed to scale.
    """
    if etl_formulas is not None:
        extra_formulas_df = etl_formulas.join(
            etl_fields, ["table_name", "field_name"], "left_semi"
        )
        etl_fields = etl_fields.unionByName(extra_formulas_df, allowMissingColumns=True)
    rows = etl_fields.filter("table_name IS NOT NULL").take(MAX_MAPPING_ROWS + 1)
    if len(rows) > MAX_MAPPING_ROWS:
        raise ValueError(
            f"a mapping of more than {MAX_MAPPING_ROWS} rows defines more columns than tables can hold"
        )
    rows.sort(key=lambda row: row.table_name)
    return Mapping(
        tuple(
            _build_fact_table(name, group)
            for name, group in groupby(rows, lambda row: row.table_name)
        )
    )


def _build_fact_table(name: str, rows: Iterable[Row]) -> FactTable:
    rows = [row for row in rows if row.field_name is not None]
    used_names = {*COMMON_FACT_COLUMNS, FAILED_METRICS}

    def reserve_column_name(base_name: str) -> str:
        """Reserve a unique column name, ignoring case as Spark does. Leading underscores are for internal columns."""
        column = base_name if base_name[:1] not in ("", "_") else f"field{base_name}"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        return column

    metrics: dict[str, set[str]] = {row.field_name: set() for row in rows}
    for row in rows:
        if row.field_description is not None:
            metrics[row.field_name].add(row.field_description.replace(" ", "_"))
    fields = {
        field: Field(field, reserve_column_name(field), tuple(sorted(metrics[field])))
        for field in sorted(metrics)
    }

    formula_rows = [row for row in rows if row.field_agg_name not in (None, "NULL")]
    columns = {
        agg_name: reserve_column_name(agg_name)
        for agg_name in sorted({row.field_agg_name for row in formula_rows})
    }
    formulas = {
        Formula(
            row.field_agg_name,
            columns[row.field_agg_name],
            fields[row.field_name],
            row.field_agg_formula,
        )
        for row in formula_rows
    }
    by_precedence = sorted(
        formulas,
        key=lambda formula: (formula.name, formula.field.name, formula.text or ""),
    )
    return FactTable(name, tuple(fields.values()), tuple(by_precedence))
