"""Test percentiles, correlations over long periods, and detection of incidents injected into normal logs."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.plans.counters import joint, reports, sql
from tallymill.plans.counters.mapping import read_mapping
from tallymill.plans.counters.records import parse_all_records
from tallymill.sources.inputs import FIELD_MAPPING
from tallymill.sources.logs import read_log_tables
from tests.support import (
    assert_close_in_rank,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    make_log_line,
    collect_rows,
    run_sql,
    write_inputs,
)

BEGIN = parse_timestamp("2021-03-01")
STEP = timedelta(minutes=10)
BUSY_CPU_ON_IDLE_SERVER = slice(1544, 1552)
MEMORY_SPIKE = slice(2600, 2606)


@pytest.fixture(scope="module")
def three_weeks(tmp_path_factory) -> str:
    """Write synthetic logs for two servers with a daily load cycle, injecting two incidents on the second."""
    rng = np.random.default_rng(0)
    steps = np.arange(3000)
    load = 50 + 40 * np.sin(2 * np.pi * steps / 144)
    files, lines = [], []
    for server in ("calm", "troubled"):
        counters = {
            "jobs": load + rng.normal(0, 1.5, len(steps)),
            "cpu": 10 + 0.8 * load + rng.normal(0, 1.5, len(steps)),
            "memory": 4000 + 10 * load + rng.normal(0, 40, len(steps)),
            "done_total": np.cumsum(rng.poisson(10 * load)) % 700_000,
            "threads": np.full(len(steps), 8),
            "queue": load / 2 + rng.normal(0, 1, len(steps)),
        }
        if server == "troubled":
            counters["cpu"][BUSY_CPU_ON_IDLE_SERVER] = 65
            counters["memory"][MEMORY_SPIKE] = 9000
        for file_steps in np.array_split(steps, 10):
            file_id = len(files)
            logged_counters = list(counters)[: 6 - file_id % 2]
            files.append(
                (file_id, "log.csv", "h", BEGIN + timedelta(hours=file_id * 7 % 10))
            )
            lines.append(
                (
                    file_id,
                    1,
                    make_log_line(
                        "banner",
                        *[rf"\\{server}\Box\{name}" for name in logged_counters],
                    ),
                )
            )
            for line_no, step in enumerate(file_steps.tolist(), 2):
                cells = [round(counters[name][step], 3) for name in logged_counters]
                lines.append(
                    (
                        file_id,
                        line_no,
                        make_log_line(
                            f"{BEGIN + step * STEP:%m/%d/%Y %H:%M:%S}", *cells
                        ),
                    )
                )
    mapping = [
        (f"Box/{name}", name, "box", f"{name}_avg", f"avg({name})") for name in counters
    ]
    return write_inputs(
        tmp_path_factory.mktemp("weeks"),
        counter_files=files,
        counter_lines=lines,
        etl_fields=mapping,
    )


def test_detects_exactly_the_injected_incidents(spark, three_weeks):
    def to_time_range(steps: slice) -> tuple:
        return BEGIN + steps.start * STEP, BEGIN + (steps.stop - 1) * STEP

    incidents_df = reports.counter_incident_detection(spark, three_weeks)
    assert_same_rows(
        incidents_df.select(
            "server_name",
            "started_at",
            "ended_at",
            "counters",
            "hidden_from_thresholds",
        ),
        [
            ("troubled", *to_time_range(BUSY_CPU_ON_IDLE_SERVER), "box.cpu", True),
            ("troubled", *to_time_range(MEMORY_SPIKE), "box.memory", False),
        ],
    )


def test_incident_detection_is_invariant_to_time_shifts(spark, typical):
    mapping = read_mapping(FIELD_MAPPING.read_in(spark, typical))
    facts_df = parse_all_records(read_log_tables(spark, typical), mapping).facts()

    def detect_with_time_shift(days: int) -> list[tuple]:
        incidents_df = joint.detect_incidents(
            facts_df.withColumn(
                "date_time_key", F.col("date_time_key") + timedelta(days)
            ),
            mapping,
        )
        return collect_rows(
            incidents_df.withColumns(
                {
                    column: F.col(column) - timedelta(days)
                    for column in ("started_at", "ended_at")
                }
            )
        )

    # An 11-day shift puts a time block boundary in the middle of these logs.
    baseline = detect_with_time_shift(0)
    assert baseline
    assert_same_rows(detect_with_time_shift(11), baseline, tolerance=1e-6)


def test_incidents_are_rare_and_list_contributing_counters(spark, folder):
    incidents = collect_rows(
        reports.counter_incident_detection(spark, folder).select("samples", "counters")
    )
    host_minutes = run_sql(
        folder,
        f"SELECT DISTINCT date_time_key, server_name, host_name FROM ({sql.STORED_VALUES})",
    )
    assert sum(sample_count for sample_count, _ in incidents) <= 0.05 * len(
        host_minutes
    )
    assert all(counters for _, counters in incidents)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (reports.counter_correlations, sql.CORRELATIONS),
        (reports.counter_rolling_as_loaded, sql.METRICS_AS_LOADED),
    ],
    ids=["correlations", "as_loaded"],
)
def test_series_spanning_multiple_time_blocks_match_reference_sql(
    spark, three_weeks, query, statement
):
    assert_matches_sql(query(spark, three_weeks), three_weeks, statement)


def test_daily_percentiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for table, minute, _, _, field, value, _, _ in collect_rows(
        run_sql(folder, sql.STORED_VALUES)
    ):
        groups[table, field, minute.date()].append(value)
    result = collect_rows(reports.counter_daily_percentiles(spark, folder))
    assert_same_rows(
        [row[:5] for row in result],
        [(*key, len(values), max(values)) for key, values in groups.items()],
    )
    for row in result:
        assert_close_in_rank(groups[row[:3]], dict(zip([0.5, 0.95, 0.99], row[5:])))
