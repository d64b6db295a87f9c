"""Tests for table storage, scratch space, event shards and text logs."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallymill.sources.inputs import WEB_EVENTS
from tallymill.sources.logs import read_logs
from tallymill.sources.scratch import ScratchSpace, shared_root
from tallymill.sources.shards import ShardRange, read_shards, write_shards
from tallymill.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_event,
    collect_rows,
    with_settings,
    write_inputs,
)

SCHEMA = "day int, amount bigint"


def add(stored, changes):
    return stored.union(changes).groupBy("day").sum("amount").toDF("day", "amount")


@pytest.fixture
def table(spark, tmp_path):
    stored = Table(spark, str(tmp_path), "sums", SCHEMA, "day")
    stored.replace(spark.createDataFrame([(1, 10), (2, 20), (None, 30)], SCHEMA))
    return stored


def test_merge_is_idempotent_per_change_id(spark, table):
    for _ in range(2):
        table.merge(
            spark.createDataFrame([(2, 1), (3, 1), (None, 1)], SCHEMA),
            add,
            change_id="batch-7",
        )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (3, 1), (None, 31)])


def test_merge_recovers_from_interrupted_partition_swap(spark, table, tmp_path):
    def remove_partition_and_fail(*_):
        Path(table.path, "day=2").rename(tmp_path / "lost")
        raise OSError("the machine was lost")

    changes = spark.createDataFrame([(1, 1), (2, 1)], SCHEMA)
    with patch.object(
        Table, "replace_partitions", remove_partition_and_fail
    ), pytest.raises(OSError):
        table.merge(changes, add, change_id="batch-0")
    table.merge(changes, add, change_id="batch-0")
    table.merge(changes, add, change_id="batch-1")
    assert_same_rows(table.read(), [(1, 12), (2, 22), (None, 30)])


def test_failed_replace_preserves_existing_table(spark, table):
    with pytest.raises(Exception, match="no such amount"):
        table.replace(
            spark.range(1).selectExpr(
                "1 AS day", "bigint(raise_error('no such amount')) AS amount"
            )
        )
    assert_same_rows(table.read(), [(1, 10), (2, 20), (None, 30)])


def test_only_absent_keys_are_inserted(spark, table):
    table.insert_absent(
        spark.createDataFrame([(2, 0), (None, 0), (4, 40)], SCHEMA),
        ["day"],
        [2, None, 4],
    )
    assert_same_rows(table.read(), [(1, 10), (2, 20), (4, 40), (None, 30)])


def test_scratch_space_uses_shared_root_and_cleans_up_only_own_files(spark, tmp_path):
    (tmp_path / "someone_elses").touch()
    with patch(
        "tallymill.sources.scratch.shared_root", return_value=str(tmp_path)
    ), ScratchSpace(spark) as scratch:
        assert str(tmp_path) in scratch.keep(spark.range(3)).inputFiles()[0]
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_shard_round_trip_preserves_events(spark, awkward, tmp_path):
    events_df = WEB_EVENTS.read_in(spark, awkward)
    stored_df = read_shards(
        spark, write_shards(events_df, str(tmp_path)), ShardRange("0", "z")
    )
    assert_same_rows(
        *[
            df.select(F.to_json(F.struct(events_df.columns)))
            for df in (stored_df, events_df)
        ]
    )


def test_shards_are_overwritten_individually_and_pruned_by_range(spark, tmp_path):
    def ingest_shards(name: str, *shards: str) -> str:
        input_dir = write_inputs(
            tmp_path / name,
            web_events=[make_event("u", 1, name, shard=shard) for shard in shards],
        )
        return write_shards(WEB_EVENTS.read_in(spark, input_dir), str(tmp_path))

    out_of_range_shards = ("20201231", "20220101", "intraday_20210615")
    ingest_shards("first", "20210101", "20211231", *out_of_range_shards)
    path = ingest_shards("second", "20211231")
    for shard in out_of_range_shards:
        # Write deliberately corrupt files so the test fails if an out-of-range shard is read.
        Path(path, f"table_suffix={shard}", "broken.parquet").write_text("not Parquet")
    in_range_df = read_shards(spark, path).select("table_suffix", "event_name")
    assert_same_rows(in_range_df, [("20210101", "first"), ("20211231", "second")])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        ("2001-db8 a+b ", "long.csv"): [
            f"line {line_no} é" if line_no % 50 else "" for line_no in range(1, 1001)
        ],
        ("h2", "long.csv"): ["only"],
    }
    for (host, file_name), lines in lines_by_file.items():
        (tmp_path / host).mkdir()
        (tmp_path / host / file_name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )
    (tmp_path / "h2" / "empty.csv").touch()
    (tmp_path / "h2" / "notes.txt").write_text("no log")

    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        logs = read_logs(spark, str(tmp_path))
    actual_df = logs.files.join(logs.lines, "file_id").select(
        "host_name", "file_name", "line_no", "line_text"
    )
    expected = [
        (*file_key, line_no, line)
        for file_key, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(collect_rows(actual_df), expected)
