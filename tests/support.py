"""Helpers to write small input tables, run SQL over them in DuckDB and compare results."""

from __future__ import annotations

import math
import re
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.paths import ManagedFolder
from tallymill.sources.tables import Table

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_REAL = pa.float64()
_PARAM_VALUE_TYPE = pa.struct(
    {
        "string_value": _TEXT,
        "int_value": _ID,
        "float_value": _REAL,
        "double_value": _REAL,
    }
)
_INPUT_SCHEMAS = {
    "game_payments": {
        "payment_id": _ID,
        "user_id": _ID,
        "payment_date": _TIME,
        "revenue_amount_usd": pa.decimal128(18, 2),
        "loaded_at": _TIME,
    },
    "paid_users": {
        "user_id": _ID,
        "game_name": _TEXT,
        "language": _TEXT,
        "has_older_device_model": pa.bool_(),
    },
    "web_events": {
        "table_suffix": _TEXT,
        "event_timestamp": _ID,
        "event_name": _TEXT,
        "user_pseudo_id": _TEXT,
        "traffic_source": pa.struct({"source": _TEXT, "medium": _TEXT}),
        "event_params": pa.list_(pa.struct({"key": _TEXT, "value": _PARAM_VALUE_TYPE})),
        "device_category": _TEXT,
    },
    "counter_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "host_name": _TEXT,
        "landed_at": _TIME,
    },
    "counter_lines": {"file_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "etl_fields": dict.fromkeys(
        [
            "field_description",
            "field_name",
            "table_name",
            "field_agg_name",
            "field_agg_formula",
        ],
        _TEXT,
    ),
    "etl_formulas": dict.fromkeys(
        ["table_name", "field_name", "field_agg_name", "field_agg_formula"], _TEXT
    ),
}


def write_inputs(input_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _INPUT_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_epoch_micros(text: str) -> int:
    return round(
        parse_timestamp(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000
    )


def make_payment(
    user_id: int | None,
    paid_at: str,
    amount: str | int | None,
    loaded: str | None = None,
    payment_id: int = 0,
):
    return (
        payment_id,
        user_id,
        parse_timestamp(paid_at),
        None if amount is None else Decimal(amount),
        parse_timestamp(loaded or paid_at),
    )


def make_event_param(key: str | None, value: str | int | float | None) -> dict:
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": field and {field: value}}


def make_event(
    visitor_id,
    session_id,
    event_name,
    event_time="2021-06-01 12:00",
    medium="organic",
    shard=None,
    **params,
) -> tuple:
    """Build a web event row, adding non-null ``params`` to its ``event_params``."""
    event_params = [
        make_event_param(key, value)
        for key, value in {"ga_session_id": session_id, **params}.items()
        if value is not None
    ]
    traffic_source = {"source": "search", "medium": medium}
    return (
        shard or f"{parse_timestamp(event_time):%Y%m%d}",
        to_epoch_micros(event_time),
        event_name,
        visitor_id,
        traffic_source,
        event_params,
        "mobile",
    )


def make_log_line(*fields) -> str:
    return ",".join(f'"{field}"' for field in fields)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in filter(Path.is_file, Path(input_dir).glob("*.parquet")):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = [
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, input_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the reference query result."""
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the final physical plan of each query run in the block, including writes."""

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    first_execution_id = get_last_execution_id() + 1
    yield plans
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        plan = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("== Initial Plan ==")[0]
        )
        plans.append(re.sub(r"\*\(\d+\) |#\d+L?", "", plan))


def get_parquet_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``directory``, keyed by path."""
    return {str(path): path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@contextmanager
def failing_write(table_name: str) -> Iterator[None]:
    """Inject a failure at the start of a write to the named table and assert that the block raises it."""
    original_writer = Table._writer

    def create_writer_or_fail(table: Table, df: DataFrame):
        if table.name == table_name:
            raise OSError("the machine was lost")
        return original_writer(table, df)

    with patch.object(Table, "_writer", create_writer_or_fail), pytest.raises(
        Exception, match="the machine was lost"
    ):
        yield


@contextmanager
def killed_while_appending(*table_names: str) -> Iterator[None]:
    """Simulate a job kill after the tasks appending to the named tables finish, and assert that the block raises.

    The staged output remains, and a copy is left in the table's ``_temporary`` directory to mimic an uncommitted job.
    """
    original_move = ManagedFolder.move_data_to

    def move_or_fail(
        staging_dir: ManagedFolder, table_path: str, *partition: str
    ) -> None:
        if Path(table_path).name not in table_names:
            return original_move(staging_dir, table_path, *partition)
        shutil.copytree(
            staging_dir.path,
            f"{table_path}/_temporary/0/task_202101010000_0001_m_000000",
            dirs_exist_ok=True,
        )
        raise OSError("the job was killed")

    with patch.object(ManagedFolder, "move_data_to", move_or_fail), pytest.raises(
        Exception, match="the job was killed"
    ):
        yield


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    ranks = pa.array(scores).to_pandas().rank()
    positives = sum(labels)
    rank_sum = sum(rank for rank, label in zip(ranks, labels) if label)
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels: Sequence[int], scores: Sequence[float]) -> float:
    return -sum(
        math.log(score if label else 1 - score) for label, score in zip(labels, scores)
    ) / len(labels)


def assert_close_in_rank(values: Sequence, estimates: dict[float, float]) -> None:
    """Assert that each quantile estimate occurs in ``values`` and has a rank error of at most 0.5%."""
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
            values
        )
        assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(
            values
        )


def solve_hitting_probabilities(target, transition_counts: dict[tuple, int]) -> dict:
    """Solve a dense linear system for the probability of reaching ``target`` from each state with outgoing transitions."""
    state_indices = {
        state: index
        for index, state in enumerate(
            dict.fromkeys(origin for origin, _ in transition_counts)
        )
    }
    coefficients = np.zeros((len(state_indices), len(state_indices)))
    target_counts = np.zeros(len(state_indices))
    for (origin, destination), count in transition_counts.items():
        coefficients[state_indices[origin], state_indices[origin]] += count
        if destination == target:
            target_counts[state_indices[origin]] += count
        elif destination in state_indices:
            coefficients[state_indices[origin], state_indices[destination]] -= count
    return dict(
        zip(state_indices, np.linalg.solve(coefficients, target_counts).tolist())
    )


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
