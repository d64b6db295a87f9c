"""Read counter logs as two DataFrames: file metadata and numbered lines.

A log location is a folder in one of three layouts:

* the tables ``counter_files.parquet`` and ``counter_lines.parquet``;
* text files ``.../<host>/<any name>.csv``, identified by their path relative to the folder, with the modification time
  as the landing time;
* text files ``<file_id>/<any name>.csv`` or ``<file_id>.csv`` alongside a ``counter_files.parquet`` manifest. A
  growing log may be shipped in segments ``<file_id>.<number of the first line>.csv``.

Spark splits a large file into blocks whose lines are already ordered. A line number is the line's position in its block
plus the line counts of the preceding blocks, so numbering does not sort or shuffle the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.skew import find_hot_keys, salted_join
from tallymill.sources import paths
from tallymill.sources.inputs import LOG_FILES, LOG_LINES
from tallymill.sources.scratch import ScratchSpace, materialize
from tallymill.sources.tables import create_empty_df

# Log text has a small character set but few long repeats, and Parquet's default codec only exploits repeats.
TEXT_COMPRESSION = "zstd"

_LISTED_NAME_PATTERN = r"^(-?\d+)(?:/|(?:\.(\d+))?\.csv$)"


@dataclass(frozen=True)
class Logs:
    files: DataFrame
    lines: DataFrame

    def of_files(self, condition: str) -> Logs:
        """Filter the files by a SQL condition. Lines from other files are treated as unlisted and ignored."""
        return replace(self, files=self.files.filter(condition))

    def first_lines(self) -> DataFrame:
        return self.lines.filter("line_no = 1")

    def records_with(self, headers: DataFrame) -> DataFrame:
        """Join every line after the first to its file's row in ``headers``."""
        records = self.lines.filter("line_no > 1")
        hot_keys = find_hot_keys(records, ["file_id"])
        if hot_keys is None:
            # The IDs alone can usually be broadcast, which filters out lines of unlisted files before the shuffle.
            records = records.join(self.files.select("file_id"), "file_id", "left_semi")
        # Without the hint Spark could broadcast the lines, whose size it knows, and parse them all in one task.
        return salted_join(
            records, headers.hint("merge"), ["file_id"], ["line_no"], hot_keys
        )


@dataclass(frozen=True)
class _TextLogs(Logs):
    text: DataFrame
    blocks: DataFrame

    def first_lines(self) -> DataFrame:
        return self.blocks.filter("first.line_no = 1").select("file_id", "first.*")

    def records_with(self, headers: DataFrame) -> DataFrame:
        """Add line numbers and headers in a single join. The join key is the block, whose bounded size avoids skew."""
        blocks_with_headers = materialize(
            self.blocks.select("block", "file_id", "shift").join(headers, "file_id")
        )
        return _with_line_numbers(self.text, blocks_with_headers).filter("line_no > 1")


def read_log_tables(spark: SparkSession, folder: str) -> Logs:
    return Logs(LOG_FILES.read_in(spark, folder), LOG_LINES.read_in(spark, folder))


def read_logs(
    spark: SparkSession, folder: str, boundary_lines_only: bool = False
) -> Logs:
    """Read logs in any supported layout. A missing folder, or a file deleted during the read, yields no lines.

    With ``boundary_lines_only``, only each log's first and last lines are guaranteed to be included, which avoids
    copying or shuffling the text.
    """
    if not paths.exists(spark, folder):
        return Logs(
            create_empty_df(spark, LOG_FILES.schema),
            create_empty_df(spark, LOG_LINES.schema),
        )
    if paths.exists(spark, LOG_LINES.path_in(folder)):
        return read_log_tables(spark, folder)

    has_manifest = paths.exists(spark, LOG_FILES.path_in(folder))
    raw_lines = _read_text(spark, folder)
    if not boundary_lines_only:
        # Live logs can change between reads, so take a snapshot.
        raw_lines = ScratchSpace(spark).keep(raw_lines, TEXT_COMPRESSION)
    blocks = materialize(_summarise_blocks(raw_lines, folder, has_manifest))
    files = (
        LOG_FILES.read_in(spark, folder)
        if has_manifest
        else _derive_files_from_paths(blocks)
    )
    if boundary_lines_only:
        return Logs(
            files,
            blocks.select(
                "file_id", F.inline(F.array_distinct(F.array("first", "last")))
            ),
        )
    return _TextLogs(
        files,
        _with_line_numbers(raw_lines, blocks.select("block", "file_id", "shift")),
        raw_lines,
        blocks,
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line with its file ``path``, ``block`` ID and ``place``, an index that is consecutive per block."""
    options = {
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": "true",
        "ignoreMissingFiles": "true",
    }
    return (
        spark.read.options(**options)
        .text(folder, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block_start",
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
            "unix_micros(_metadata.file_modification_time) AS modified_micros",
            "monotonically_increasing_id() AS place",
            r"trim(TRAILING '\r' FROM value) AS line_text",
        )
    )


def _summarise_blocks(
    raw_lines: DataFrame, folder: str, has_manifest: bool
) -> DataFrame:
    """Return each block's file, ``first`` and ``last`` lines, and offset (``shift``) from ``place`` to line number."""
    depth = len(
        [
            part
            for part in paths.qualify_path(raw_lines.sparkSession, folder).split("/")
            if part
        ]
    )
    relative_path = F.expr(
        f"url_decode(replace(regexp_replace(path, '^(?:[^/]+/+){{{depth}}}', ''), '+', '%2B'))"
    )
    file_id = F.xxhash64(relative_path)
    first_line_no = F.lit(1)
    if has_manifest:
        file_id, first_line_no = [
            F.regexp_extract(relative_path, _LISTED_NAME_PATTERN, group).try_cast(
                "bigint"
            )
            for group in (1, 2)
        ]

    line = F.struct("place", "line_text")
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(
        F.expr("sum(last.place - first.place + 1)").over(preceding_window), F.lit(0)
    )
    boundary_lines = {
        end: F.expr(f"struct({end}.place + shift AS line_no, {end}.line_text)")
        for end in ("first", "last")
    }
    return (
        raw_lines.groupBy("block", "path", "block_start", "modified_micros")
        .agg(F.min(line).alias("first"), F.max(line).alias("last"))
        .withColumn(
            "shift",
            F.coalesce(first_line_no, F.lit(1))
            + preceding_line_count
            - F.col("first.place"),
        )
        .withColumns({"file_id": file_id, "name": relative_path, **boundary_lines})
    )


def _derive_files_from_paths(blocks: DataFrame) -> DataFrame:
    return blocks.filter("first.line_no = 1").selectExpr(
        "file_id",
        "substring_index(name, '/', -1) AS file_name",
        "try_element_at(split(name, '/'), -2) AS host_name",
        "timestamp_ntz'1970-01-01' + interval 1 microsecond * modified_micros AS landed_at",
    )


def _with_line_numbers(raw_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    lines = raw_lines.select("block", "place", "line_text").join(blocks, "block")
    return lines.withColumn("line_no", F.col("place") + F.col("shift")).drop(
        "block", "place", "shift"
    )
