"""Check custom formulas against a reference that runs one query per minute over only that minute's lookback window."""

from collections.abc import Sequence
from datetime import timedelta
from random import Random
from unittest.mock import patch

import duckdb
import pytest

from tallymill.plans.counters import reports, sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    make_log_line,
    get_physical_plan,
    write_inputs,
)

HOST_WINDOW = "partition by server_name, host_name"
ORDERED_HOST_WINDOW = f"{HOST_WINDOW} order by date_time_key"

# Maps each formula to its DuckDB equivalent, or None if the SQL is identical.
FORMULAS = {
    "(x + 1) * abs(y) - 2": None,
    "x / (y - 1) as f1": "x / nullif(y - 1, 0)",
    "avg(x) / max(y)": f"avg(x) over ({HOST_WINDOW}) / nullif(max(y) over ({HOST_WINDOW}), 0)",
    "COUNT(*)": f"count(*) over ({HOST_WINDOW})",
    "x - avg(x * y) over () + count(y) over ()": None,
    f"stddev(x) OVER ({ORDERED_HOST_WINDOW})": None,
    "stddev_pop(x) over ()": None,
    "median(x) over (partition by host_name)": None,
    "count(distinct server_name) over (partition by date_time_hour_key)": None,
    "max(x) over (partition by y > 0, lower(server_name))": None,
    "sum(x) filter (where host_name <> ') over (') over ()": None,
    f"covar_pop(abs(x), y) over ({HOST_WINDOW})": None,
    f"x - lag(x) over ({ORDERED_HOST_WINDOW})": None,
    f"lag(y, 2, -1) over ({ORDERED_HOST_WINDOW})": None,
    f"avg(x) over ({ORDERED_HOST_WINDOW} rows between 3 preceding and current row)": None,
    f"row_number() over ({ORDERED_HOST_WINDOW})": None,
    f"first_value(y) ignore nulls over ({ORDERED_HOST_WINDOW})": f"first_value(y ignore nulls) over ({ORDERED_HOST_WINDOW})",
    f"lead(x) over ({HOST_WINDOW} order by date_time_key desc)": None,
    "rank() over (order by x desc)": None,
    "percent_rank() over (partition by date_time_key order by x)": None,
    "case when x > avg(x) over (partition by server_name) then sum(y) over (order by x) end": None,
    "percentile_cont(0.9) within group (order by x)": f"quantile_cont(x, 0.9) over ({HOST_WINDOW})",
    "mode(length(host_name))": "2",
    "regr_count(x, y)": f"regr_count(x, y) over ({HOST_WINDOW})",
    "count_if(x > y) over ()": "count(*) filter (where x > y) over ()",
    "corr(x, y) over (partition by host_name)": "nullif(corr(x, y) over (partition by host_name), 'NaN')",
    "var_samp(x + 1e6) over ()": "var_samp(x) over ()",
    f"var_pop(y) over ({ORDERED_HOST_WINDOW} rows between 2 preceding and 2 following)": None,
    f"first_value(y) over ({ORDERED_HOST_WINDOW})": None,
    "max(x) over (order by date_time_key range between interval '5' hour preceding and current row)": None,
    "rank() over (partition by host_name order by y desc nulls first, x % 3)": None,
    "avg(x / y)": f"if(y = 0, null, avg(x / nullif(y, 0)) over ({HOST_WINDOW}))",
}
INVALID_FORMULAS = [
    None,
    "NULL",
    "max(x",
    "x +",
    "avg(nothing)",
    "no_such(x)",
    "avg(max(x))",
    "rank()",
    "array(x)",
]
INVALID_FORMULAS += ["x; select 1", "avg(x) over w", "(select 1)", "rand()"]
INVALID_FORMULAS += [
    "reflect('java.lang.System', 'nanoTime')",
    "x), (y",
    "explode(array(x))",
]


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    """Return (minute, server, host, x, y) rows spaced to cover both boundaries of the lookback window."""
    rng = Random(5)
    minutes = [0, 1, 2, 300, 609, 610, 611, 612, 910, 911, 1220, 1221, 1222, 2500]
    start_time = parse_timestamp("2021-03-01")
    return [
        (
            start_time + timedelta(minutes=minute),
            server,
            host,
            rng.randint(-3, 9),
            rng.choice([None, 0, 1, 4]),
        )
        for server, host in [("A", "h1"), ("A", "h2"), ("a", "h1")]
        for minute in rng.sample(minutes, 11)
    ]


def write_formula_inputs(
    folder,
    samples: list[tuple],
    formulas: list[str | None],
    further: Sequence[tuple] = (),
) -> str:
    files, lines = [], []
    for file_id, (minute, server, host, x, y) in enumerate(samples):
        cells = {"x": x} if y is None else {"x": x, "y": y}
        files.append((file_id, "log.csv", host, minute))
        lines.append(
            (
                file_id,
                1,
                make_log_line("banner", *[rf"\\{server}\Box\{name}" for name in cells]),
            )
        )
        lines.append(
            (file_id, 2, make_log_line(f"{minute:%m/%d/%Y %H:%M:%S}", *cells.values()))
        )
    mapping = [
        ("Box/x", "x", "box", f"f{i}", formula) for i, formula in enumerate(formulas)
    ]
    mapping.append(("Box/y", "y", "box", None, None))
    return write_inputs(
        folder,
        counter_files=files,
        counter_lines=lines,
        etl_fields=mapping,
        etl_formulas=further,
    )


def compute_expected_with_duckdb(
    samples: list[tuple], formulas: list[str]
) -> list[tuple]:
    with duckdb.connect() as connection:
        schema = "date_time_key TIMESTAMP, server_name TEXT, host_name TEXT, x DOUBLE, y DOUBLE"
        connection.execute(f"CREATE TABLE box ({schema})")
        connection.executemany("INSERT INTO box VALUES (?, ?, ?, ?, ?)", samples)
        return [
            row
            for minute in {sample[0] for sample in samples}
            for i, formula in enumerate(formulas)
            for row in connection.sql(f"""
                SELECT 'box', date_time_key, server_name, host_name, 'f{i}',
                       ({FORMULAS[formula] or formula})::DOUBLE
                FROM (SELECT *, date_trunc('hour', date_time_key) AS date_time_hour_key FROM box)
                WHERE date_diff('minute', date_time_key, TIMESTAMP '{minute}') BETWEEN 0 AND 610
                QUALIFY date_time_key = max(date_time_key) OVER ()""").fetchall()
        ]


@pytest.mark.parametrize("containing", ["", "lag(x)", "lag(y", "rows between"])
def test_formulas_match_duckdb_reference(spark, tmp_path, samples, containing):
    formulas = [formula for formula in FORMULAS if containing in formula]
    with patch.object(
        type(spark.conf),
        "set",
        side_effect=AssertionError("a session setting was changed"),
    ):
        result_df = reports.counter_custom_formulas(
            spark, write_formula_inputs(tmp_path, samples, formulas)
        )
    assert_same_rows(result_df, compute_expected_with_duckdb(samples, formulas))
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_invalid_formulas_are_logged_and_skipped(spark, tmp_path, samples, caplog):
    result_df = reports.counter_custom_formulas(
        spark, write_formula_inputs(tmp_path, samples, ["COUNT(*)", *INVALID_FORMULAS])
    )
    assert_same_rows(result_df, compute_expected_with_duckdb(samples, ["COUNT(*)"]))
    assert all(
        f"box.f{i} is not computed" in caplog.text
        for i in range(1, len(INVALID_FORMULAS) + 1)
    )


def test_standard_formulas_match_rolling_metrics_when_run_as_custom_formulas(
    spark, typical
):
    assert_matches_sql(
        reports.counter_custom_formulas(spark, typical), typical, sql.ROLLING_METRICS
    )


def test_common_window_functions_avoid_lookback_fan_out(spark, tmp_path, samples):
    common_formulas = [
        formula
        for formula in FORMULAS
        if formula.startswith(("var", "std", "corr", "lag", "rank", "max", "avg"))
    ]
    assert "_until" not in get_physical_plan(
        reports.counter_custom_formulas(
            spark, write_formula_inputs(tmp_path, samples, common_formulas)
        )
    )
