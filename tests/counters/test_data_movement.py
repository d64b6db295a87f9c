"""Test which data the counter jobs shuffle and write to scratch tables. All logs are synthetic."""

from collections.abc import Iterator
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallymill.plans.counters import reports
from tallymill.sources.logs import Logs, read_log_tables
from tallymill.sources.scratch import ScratchSpace
from tallymill.sources.tables import ASSIGNED_FILE_COLUMN, Table
from tallymill.streaming.counters import (
    start_current_values_stream,
    read_current_values,
)
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_log_line,
    get_physical_plan,
    collect_rows,
    with_settings,
    write_inputs,
)

MAPPING = [("Box/x", "x", "box", "x_avg", "avg(x)"), ("Box/y", "y", "box", None, None)]
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_counter_inputs(folder, *logs: dict[int, int], further=()) -> str:
    """Write input tables for one host. Each log maps a minute offset to the value of both counters."""
    files, lines = [], []
    for file_id, log in enumerate(logs):
        files.append((file_id, "log.csv", "h1", parse_timestamp("2021-03-01")))
        raw_lines = [make_log_line("banner", r"\\S\Box\x", r"\\S\Box\y")]
        raw_lines += [
            make_log_line(f"03/01/2021 {minute // 60:02}:{minute % 60:02}:00", x, x)
            for minute, x in log.items()
        ]
        lines += [(file_id, line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    return write_inputs(
        folder,
        counter_files=files,
        counter_lines=lines,
        etl_fields=MAPPING,
        etl_formulas=further,
    )


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema string of each shuffle in the physical plan."""

    def walk_plan(node) -> Iterator[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield node.schema().catalogString()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def shuffles():
    """Record the shuffle schemas of every DataFrame written to Parquet during the test."""
    schemas = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
        schemas.extend(get_shuffle_schemas(writer._df))
        original_parquet(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield schemas


def test_percentiles_avoid_lookback_fan_out_and_error_traces_shuffle_text_once(
    spark, tmp_path, shuffles
):
    formulas = {
        "p90": "percentile_cont(0.9) within group (order by x)",
        "middle": "median(x)",
        "broken": "max(x",
    }
    extra_formulas = [("box", "x", name, formula) for name, formula in formulas.items()]
    folder = write_counter_inputs(
        tmp_path, {0: 30, 1: 10, 610: 20, 611: 0}, further=extra_formulas
    )
    errors_df = reports.counter_formula_errors(spark, folder, f"{tmp_path}/star")
    assert_same_rows(
        errors_df.select("line_no", "agg_name"),
        [(line_no, "broken") for line_no in (2, 3, 4, 5)],
    )
    facts_df = spark.read.parquet(f"{tmp_path}/star/facts/box").select(
        "line_no", "p90", "middle"
    )
    assert_same_rows(
        facts_df, [(2, 30.0, 30.0), (3, 28.0, 20.0), (4, 28.0, 20.0), (5, 18.0, 10.0)]
    )
    assert not any("_until" in schema for schema in shuffles)
    assert (
        sum(
            "agg_name" in schema and ("line_text" in schema or "message" in schema)
            for schema in shuffles
        )
        == 1
    )


def test_each_assigned_file_gets_its_own_spark_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), "numbers", "id bigint, day date", "day")
    df = spark.range(600).selectExpr(
        "id", "date'2021-03-01' + int(nullif(id % 3, 2)) AS day"
    )
    repartitioned_df = table.dealt(
        df, {date(2021, 3, 1): 4, date(2021, 3, 2): 1, None: 3}, F.xxhash64("id")
    )
    assignments = collect_rows(
        repartitioned_df.select(
            F.spark_partition_id(), "day", ASSIGNED_FILE_COLUMN
        ).distinct()
    )
    assert sorted(partition_id for partition_id, _, _ in assignments) == list(range(8))
    table.append(repartitioned_df)
    assert len(table.read().inputFiles()) == 8
    table.compact()
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.read(), df)


def test_latest_load_handles_edge_cases_with_one_scan_each_of_records_and_deduplicated_rows(
    spark, tmp_path
):
    header = make_log_line("banner", r"\\S\Box\x", r"\\S\Box\y")
    hosts = [None, None, "half", "lone", "blank"]
    files = [
        (file_id, "log.csv", host, parse_timestamp("2021-03-01"))
        for file_id, host in enumerate(hosts)
    ]
    valid_line = make_log_line("03/01/2021 00:00:00", 1, 2)
    bad_value_line = make_log_line("03/01/2021 00:00:00", "n/a", 2)
    lines = [(file_id, 1, header) for file_id in range(len(hosts))]
    lines += [
        (0, 2, valid_line),
        (0, 2, valid_line),
        (1, 2, valid_line),
        (2, 2, bad_value_line),
        (4, 2, None),
    ]
    mapping = [*MAPPING, ("Box/y", "y", "crate", None, None)]
    folder = write_inputs(
        tmp_path, counter_files=files, counter_lines=lines, etl_fields=mapping
    )
    status_df = reports.counter_latest_load(spark, folder)
    expected = [
        (0, "ok", 2, 3, 5.0),
        (1, "duplicate key", 0, 0, 0.0),
        (2, "bad value", 1, 1, 2.0),
    ]
    expected += [(3, "bad time", 0, 0, 0.0), (4, "bad time", 0, 0, 0.0)]
    assert_same_rows(
        status_df.select(
            "file_id", "status", "tables_stored", "values_stored", "value_sum"
        ),
        expected,
    )
    assert get_physical_plan(status_df).count("FileScan") == 2


def test_lines_of_filtered_out_files_are_not_shuffled(spark, tmp_path):
    logs = read_log_tables(
        spark, write_counter_inputs(tmp_path, {0: 1}, dict.fromkeys(range(500), 2))
    ).of_files("file_id = 0")

    def count_shuffled_rows(node) -> int:
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records_df = logs.records_with(
            spark.createDataFrame([(0, "banner")], "file_id bigint, header string")
        )
        assert [record.line_no for record in records_df.collect()] == [2]
    assert count_shuffled_rows(records_df._jdf.queryExecution().executedPlan()) == 2


def test_baselines_are_computed_before_facts_are_unpivoted(spark, tmp_path):
    folder = write_counter_inputs(
        tmp_path, {minute: minute % 2 for minute in range(30)} | {30: 9}
    )
    anomalies_df = reports.counter_anomalies(spark, folder)
    assert not any(
        "field_name" in schema for schema in get_shuffle_schemas(anomalies_df)
    )
    scores_df = anomalies_df.select(
        "field_name", "value", "baseline_samples", "baseline_mean", "z_score"
    )
    assert_same_rows(
        scores_df, [(field, 9.0, 30, 0.5, 8.5 / (7.5 / 29) ** 0.5) for field in "xy"]
    )
